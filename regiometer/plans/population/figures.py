"""Resolve the area and period of statistics records and select their latest revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    regexp_replace,
    substring,
    trim,
    when,
)

from regiometer.functions.codes import NATIONAL_CODE, NATIONAL_NAME
from regiometer.functions.periods import month_label, statistics_month, statistics_year
from regiometer.functions.text import name_key
from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.filters import filter_whole_years
from regiometer.operators.joins import lookup
from regiometer.plans.geography.areas import filter_areas_by_level

# When a figure has several records, the last in this sort order is the current revision.
REVISION_ORDER = ("fetched_at", "record_id")

FIGURE_KEYS = ("region_key", "period")


def area_label_key() -> Column:
    """Build the `name_key` of a `geo_areas` row in the statistics table's `Name (GM)` format."""
    return name_key(concat("area_name", lit(" ("), "area_level", lit(")")))


def with_figure_keys(statistics: DataFrame) -> DataFrame:
    """Add normalised region and period keys, dropping records with a null region or period."""
    keys = [name_key("regios"), regexp_replace(trim("perioden"), r"JJ00\z", "")]
    valid_records = statistics.dropna(subset=["regios", "perioden"])
    return valid_records.withColumns(dict(zip(FIGURE_KEYS, keys)))


def with_standard_period(statistics: DataFrame) -> DataFrame:
    """Add `period_year`, `period_month` and the portal label `period`, ignoring a trailing `*`."""
    year = col("period_year")
    month = col("period_month")
    parts = {
        "period_year": statistics_year("period"),
        "period_month": statistics_month("period"),
    }
    return (
        statistics.withColumn("period", regexp_replace(trim("perioden"), r"\*\z", ""))
        .withColumns(parts)
        .withColumn("period", coalesce(month_label(year, month), year.cast("string")))
    )


def with_area(statistics: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `geoitem` and `parent_geoitem` by matching `regios` at any level; null if unmatched."""
    national_key = NATIONAL_NAME.lower()
    aliases = array(
        area_label_key(), when(col("geoitem") == NATIONAL_CODE, national_key)
    )
    by_key = (
        areas.select("geoitem", "parent_geoitem", explode(aliases).alias("region_key"))
        .dropna(subset="region_key")
        .groupBy("region_key")
        .agg(
            F.min("geoitem").alias("geoitem"),
            min_by("parent_geoitem", "geoitem").alias("parent_geoitem"),
        )
    )
    joined = lookup(
        statistics.withColumn("region_key", name_key("regios")), by_key, "region_key"
    )
    geoitem = when(col("region_key") == national_key, NATIONAL_CODE).otherwise(
        col("geoitem")
    )
    return joined.withColumn("geoitem", geoitem).drop("region_key")


def select_yearly_records(
    statistics: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Select `regios`, `year`, the revision columns and `value_columns` from whole-year records."""
    year = substring("perioden", 1, 4).try_cast("int").alias("year")
    return filter_whole_years(statistics, "perioden").select(
        "regios", year, *REVISION_ORDER, *value_columns
    )


def get_latest_by_area(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the latest `select_yearly_records` row for each known `geoitem` and `year`."""
    matched = with_area(records, areas).drop("regios").dropna(subset="geoitem")
    return get_latest_per_key(matched, ["geoitem", "year"], REVISION_ORDER).drop(
        *REVISION_ORDER
    )


def build_municipal_series(statistics: DataFrame) -> DataFrame:
    """Return the latest positive year-end `population` per municipal `region_key` and `year`."""
    records = (
        select_yearly_records(
            statistics.filter(col("bevolking_eind") > 0), ["bevolking_eind"]
        )
        .withColumn("region_key", name_key("regios"))
        .filter(col("region_key").endswith("(gm)"))
        .drop("regios")
    )
    latest = get_latest_per_key(records, ["region_key", "year"], REVISION_ORDER)
    return latest.select(
        "region_key", "year", col("bevolking_eind").alias("population")
    )


def get_municipal_populations(statistics: DataFrame, areas: DataFrame) -> DataFrame:
    """Inner join `build_municipal_series` with `areas` to add `geoitem` and `parent_geoitem`."""
    municipalities = filter_areas_by_level(areas, "gm").select(
        "geoitem", "parent_geoitem", area_label_key().alias("region_key")
    )
    return (
        build_municipal_series(statistics)
        .join(municipalities, "region_key")
        .drop("region_key")
    )
