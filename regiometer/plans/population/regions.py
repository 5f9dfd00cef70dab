"""Filter and normalise regions in a statistics table that mixes all geographic levels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from regiometer.functions.codes import NATIONAL_CODE, NATIONAL_NAME
from regiometer.functions.columns import prevent_pushdown
from regiometer.functions.periods import is_whole_year
from regiometer.functions.text import strip_level_suffix, normalize_name
from regiometer.operators.aggregates import total
from regiometer.operators.filters import retain_national_rows
from regiometer.operators.joins import lookup
from regiometer.operators.matching import find_substring_matches
from regiometer.operators.quality import require_columns
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.population.figures import with_area, with_standard_period
from regiometer.sources.tables import read_tables


def is_national_record() -> Column:
    """Check whether `regios` is the national name, ignoring case but without trimming."""
    return lower("regios") == NATIONAL_NAME.lower()


def build_area_name_lookup(areas: DataFrame, level: str) -> DataFrame:
    """Build a lookup from normalised `name` to `geoitem` for one level."""
    return build_area_code_lookup(areas, level, "name", normalize_name)


def normalize_names_at_level(
    statistics: DataFrame, level: str | None, is_national: Column
) -> DataFrame:
    """Add the normalised `name`. If `level` is given, filter to that level and strip its suffix.

    Records matching `is_national` bypass the level filter and get a null name.
    """
    normalized = statistics.withColumn(
        "name", prevent_pushdown(normalize_name("regios"))
    )
    if not level:
        return normalized
    filtered = retain_national_rows(
        normalized, is_national, col("name").endswith(f"({level})")
    )
    return filtered.withColumn(
        "name", prevent_pushdown(strip_level_suffix("name", level))
    )


def select_regions(
    statistics: DataFrame,
    areas: DataFrame,
    level: str | None = None,
    listed_only: bool = False,
    recode: bool = False,
    keep_national: bool = True,
) -> DataFrame:
    """Replace `regios` with the normalised name in `region`, optionally filtering and recoding.

    `level` keeps names with that level's suffix and strips it. `listed_only` keeps names that
    contain a region name from `areas`. `recode` maps exact matches to their area codes. With
    `keep_national`, national records bypass every filter without being duplicated.
    """
    require_columns(statistics, ["regios"], "population_stats")
    level = level and level.lower()
    if listed_only and level != "cr":
        raise ValueError("only level 'cr' can be cut down to the listed regions")

    is_national = is_national_record() & lit(keep_national)
    df = normalize_names_at_level(statistics, level, is_national)
    region = col("name")
    if level and (listed_only or recode):
        name_lookup = area_names = build_area_name_lookup(areas, level)
        if listed_only:
            unmatched = (
                df.select("name").distinct().join(area_names, "name", "left_anti")
            )
            name_lookup = area_names.unionByName(
                find_substring_matches(unmatched, area_names), allowMissingColumns=True
            )
        mapped_region = coalesce("geoitem", "name") if recode else region
        df = lookup(
            df, name_lookup.select("name", mapped_region.alias("known_as")), "name"
        )
        region = coalesce("known_as", "name")
    if listed_only:
        df = retain_national_rows(df, is_national, col("known_as").isNotNull())

    national_label = lit(NATIONAL_CODE) if recode else col("regios")
    region = when(is_national, national_label).otherwise(region).alias("region")
    return df.select(
        [region if name == "regios" else name for name in statistics.columns]
    )


def select_statistics_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the records of the listed regions and the country, mapping exact matches to codes."""
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    columns = ["record_id", "regios", "perioden", "bevolking_eind"]
    records = require_columns(statistics, columns, "population_stats").select(columns)
    return select_regions(records, areas, level="cr", listed_only=True, recode=True)


def statistics_filter_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the statistics records that pass each MO_12d filter step, in a single scan.

    If the source changes its region or period format, the affected step's count drops to 0.
    """
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    name_counts = (
        statistics.withColumn("name", normalize_name("regios"))
        .groupBy(
            strip_level_suffix("name", "cr").alias("name"),
            is_national_record().alias("national"),
            is_whole_year("perioden").alias("whole_year"),
        )
        .count()
        .join(build_area_name_lookup(areas, "cr"), "name", "left")
    )
    is_national = col("national")
    has_code = col("geoitem").isNotNull()
    steps = {
        "read": lit(True),
        "national": is_national,
        "level": col("name").isNotNull(),
        "coded": has_code,
        "with_national": is_national | has_code,
        "whole_years": (is_national | has_code) & col("whole_year"),
    }
    step_counts = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            total(when(condition, col("count"))).alias("n_rows"),
        )
        for step_no, (step, condition) in enumerate(steps.items(), 1)
    ]
    return name_counts.agg(array(*step_counts).alias("steps")).select(inline("steps"))


def harmonise_statistics_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every statistics record to an area code and a portal period label.

    A trailing `*` on the period marks the figure as `provisional`. Unrecognised areas and periods
    become null.
    """
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    enriched = with_area(statistics.select("record_id", "regios", "perioden"), areas)
    provisional = coalesce(trim("perioden").endswith("*"), lit(False)).alias(
        "provisional"
    )
    return with_standard_period(enriched).select(
        "record_id", "geoitem", "period", "period_year", "period_month", provisional
    )
