"""Filters and lookups on `geo_areas`, whose levels are `nl`, `pv`, `cr` (region) and `gm`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from regiometer.operators.quality import require_columns


def filter_areas_by_level(areas: DataFrame, *levels: str) -> DataFrame:
    """Return the areas whose `area_level` is in `levels`."""
    validated_areas = require_columns(
        areas, ["geoitem", "area_name", "area_level"], "geo_areas"
    )
    return validated_areas.filter(col("area_level").isin(*levels))


def build_area_code_lookup(
    areas: DataFrame,
    level: str,
    key_column: str,
    key_func: Callable[[str], Column] = col,
) -> DataFrame:
    """Build a lookup from `key_func(area_name)`, aliased `key_column`, to `geoitem` for one level.

    Duplicate keys resolve to the smallest code, so joining on the lookup never causes fan-out.
    """
    grouped_areas = filter_areas_by_level(areas, level).groupBy(
        key_func("area_name").alias(key_column)
    )
    return grouped_areas.agg(F.min("geoitem").alias("geoitem"))
