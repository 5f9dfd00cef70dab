"""MO_12d: square kilometres per 1,000 residents, the inverse of population density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from regiometer.functions.codes import NATIONAL_CODE, NATIONAL_NAME, classify_geolevel
from regiometer.functions.numbers import finite_or_null
from regiometer.functions.ratios import per_thousand
from regiometer.functions.text import normalize_name
from regiometer.operators.filters import filter_nulls, filter_whole_years
from regiometer.operators.lookups import attach_region_constant
from regiometer.operators.quality import require_columns
from regiometer.operators.reshape import add_constants
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.plans.indicators import SERIES_KEYS, apply_layouts
from regiometer.plans.population.regions import (
    is_national_record,
    normalize_names_at_level,
)
from regiometer.sources.deliveries import read_population
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.publication import publish_indicators
from regiometer.storage.workspace import materialize, resolve_output_folder

_REQUIRED_COLUMNS = ["regios", "perioden", "bevolking_eind"]


def compute_area_per_resident(
    statistics: DataFrame,
    areas: DataFrame,
    level: str = "cr",
    geolevel: str = "corop_id",
    whole_years: bool = True,
    national: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add `geoitem`, `geolevel`, `period` and `mo_12d` to the records at one geographic level.

    Records without a matching area, a surface area or residents are dropped. Revisions are not
    deduplicated. With `national`, the national value comes from the national records, never from
    a sum of regions. Only the required columns and the passthrough columns in `carry` are read.
    """
    statistics = require_columns(
        statistics, _REQUIRED_COLUMNS, "population_stats"
    ).select(*carry, *_REQUIRED_COLUMNS)
    records = filter_whole_years(statistics, "perioden") if whole_years else statistics
    normalized = normalize_names_at_level(
        records, level, is_national_record() & lit(national)
    )
    keyed = normalized.fillna({"name": NATIONAL_NAME})
    rates = attach_region_constant(
        keyed, "name", _build_surface_area_lookup(areas, level)
    ).select(
        *statistics.columns,
        "geoitem",
        classify_geolevel("name", NATIONAL_NAME, geolevel).alias("geolevel"),
        col("perioden").alias("period"),
        per_thousand("km2", "bevolking_eind").alias("mo_12d"),
    )
    return filter_nulls(rates, ["period", "mo_12d"])


def regional_area_per_resident(
    spark: SparkSession, input_dir: str, table_code: str | None = None
) -> DataFrame:
    """Compute regional and national MO_12d per whole year, without publishing it."""
    if table_code:
        statistics = read_population(spark, f"{input_dir}/population_stats", table_code)
    else:
        statistics = read_table(spark, input_dir, "population_stats")
    areas = read_table(spark, input_dir, "geo_areas")
    return compute_area_per_resident(statistics, areas).select(*SERIES_KEYS, "mo_12d")


def area_per_resident_datasets(rates: DataFrame) -> dict[str, DataFrame]:
    return apply_layouts({"MO_12d": rates})


def area_per_resident_indicator(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_code: str | None = None,
) -> DataFrame:
    """Publish square kilometres per 1,000 residents for each region and the country, per year.

    If `table_code` is given, read the statistics from that table's raw pages in `population_stats/`.
    """
    rates = materialize(regional_area_per_resident(spark, input_dir, table_code))
    publish_indicators(
        spark,
        area_per_resident_datasets(rates),
        resolve_output_folder(spark, output_dir),
    )
    return rates


def area_per_resident_all_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute square kilometres per 1,000 residents by municipality and period, months included."""
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    rates = compute_area_per_resident(
        statistics,
        areas,
        level="gm",
        geolevel="gemeente_code",
        whole_years=False,
        national=False,
        carry=["record_id"],
    )
    return rates.select("record_id", *SERIES_KEYS, "mo_12d")


def _build_surface_area_lookup(areas: DataFrame, level: str) -> DataFrame:
    """Build a lookup of `geoitem` and `km2` by normalised `name`.

    The national name stays capitalised so it cannot collide with a normalised area name.
    """
    require_columns(areas, ["area_km2"], "geo_areas")
    regions = filter_areas_by_level(areas, level).withColumn(
        "name", normalize_name("area_name")
    )
    country = add_constants(
        areas.filter(col("geoitem") == NATIONAL_CODE), name=NATIONAL_NAME
    )
    area_km2 = min_by(finite_or_null("area_km2"), "geoitem").alias("km2")
    return (
        regions.union(country)
        .groupBy("name")
        .agg(F.min("geoitem").alias("geoitem"), area_km2)
    )
