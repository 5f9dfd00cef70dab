"""Check the completeness of a release before it is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, replace, sequence

from regiometer.operators.reshape import unpivot_wide
from regiometer.operators.unions import union_sources
from regiometer.plans.construction.indicators import CODES, regional_construction
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.plans.indicators import SERIES_KEYS
from regiometer.plans.liveability.indicators import regional_liveability
from regiometer.plans.liveability.scores import PUBLISHED_MEASURES, PUBLISHED_YEARS
from regiometer.plans.population.indicators import regional_area_per_resident
from regiometer.plans.shortage.indicators import regional_shortage
from regiometer.plans.shortage.layouts import LAYOUTS
from regiometer.sources.literals import create_literal_table
from regiometer.sources.tables import read_table
from regiometer.storage.workspace import materialize

# Indicators expected in fixed years, and indicator groups expected in every year of a range.
_FIXED_YEARS = {
    **{code.lower(): PUBLISHED_YEARS for code in PUBLISHED_MEASURES.values()},
    "mo_11a": [layout.year for layout in LAYOUTS],
}
_YEARLY_INDICATOR_GROUPS = (list(CODES), ["mo_12d"])


def release_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the covered, missing and ambiguous regions per regional indicator and year.

    The indicator jobs neither fill gaps nor deduplicate revisions, so both reach the portal's maps.
    `n_ambiguous` counts the regions with two or more distinct values. Every expected year gets a
    row, even if no data was delivered for it.
    """
    wide_dfs = [
        regional_liveability(spark, input_dir),
        regional_shortage(spark, input_dir).drop("province"),
        regional_area_per_resident(spark, input_dir),
    ]
    long_dfs = [
        regional_construction(spark, input_dir),
        *(unpivot_wide(df, SERIES_KEYS, "indicator", "value") for df in wide_dfs),
    ]
    year = replace("period", lit("JJ00")).try_cast("int").alias("year")
    figures = materialize(
        union_sources(long_dfs)
        .dropna(subset=["geoitem", "period"])
        .groupBy("indicator", year, "geoitem")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    regions = filter_areas_by_level(read_table(spark, input_dir, "geo_areas"), "cr")
    return (
        figures.join(regions.select("geoitem"), "geoitem")
        .unionByName(_get_expected_indicator_years(figures), allowMissingColumns=True)
        .groupBy("indicator", "year")
        .agg(
            count("lowest").alias("n_covered"),
            (regions.count() - count("lowest")).alias("n_missing"),
            count_if(col("lowest") < col("highest")).alias("n_ambiguous"),
        )
    )


def _get_expected_indicator_years(figures: DataFrame) -> DataFrame:
    """Return each `indicator` and `year` the portal expects. Ranges use four-digit years only."""
    fixed_rows = [
        (code, year) for code, years in _FIXED_YEARS.items() for year in years
    ]
    range_dfs = [
        figures.filter(col("indicator").isin(codes) & col("year").between(1000, 9999))
        .agg(sequence(F.min("year"), F.max("year")).alias("years"))
        .withColumn("indicator", explode(lit(codes)))
        .select("indicator", explode("years").alias("year"))
        for codes in _YEARLY_INDICATOR_GROUPS
    ]
    fixed_df = create_literal_table(
        figures.sparkSession, fixed_rows, "indicator string, year int"
    )
    return union_sources([fixed_df, *range_dfs])
