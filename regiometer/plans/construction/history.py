"""Historical yearly data from the previous supplier, and its data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    lag,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from regiometer.functions.numbers import finite_or_null
from regiometer.operators.aggregates import total
from regiometer.operators.filters import filter_in_list
from regiometer.operators.quality import require_columns
from regiometer.operators.series import interpolate_missing_years
from regiometer.sources.tables import read_table, read_tables

# Indicator codes for gross and net additions, as they appear in the history table.
DWELLING_COUNTS = ("d_40a", "d_40b")

MIN_YEARS_FOR_OUTLIERS = 5
OUTLIER_THRESHOLD = 8

_SERIES_KEYS = ["geoitem", "indicator"]
_KEY_COLUMNS = ["geoitemcode", "geolevelcode", "periodcode"]


def normalize_history(history: DataFrame) -> DataFrame:
    """Map each row to `indicator`, `geoitem`, `geolevel`, `period` and a finite or null `value`."""
    require_columns(
        history, [*_KEY_COLUMNS, "variablecode", "waarde"], "construction_history"
    )
    return history.select(
        col("variablecode").alias("indicator"),
        col("geoitemcode").alias("geoitem"),
        col("geolevelcode").alias("geolevel"),
        col("periodcode").cast("string").alias("period"),
        finite_or_null("waarde").alias("value"),
    )


def build_history_series(history: DataFrame) -> DataFrame:
    """Deduplicate the history to one `value` per `geoitem`, `indicator` and `year`.

    Restated values have no ordering, so the maximum is used to keep the result deterministic.
    """
    rows = history.select(
        "geoitemcode", "variablecode", "periodcode", finite_or_null("waarde")
    )
    valid_rows = rows.toDF(*_SERIES_KEYS, "year", "value").dropna()
    return valid_rows.groupBy(*_SERIES_KEYS, "year").agg(F.max("value").alias("value"))


def build_regional_history(history: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Apply `build_history_series` to the given indicators at COROP region level."""
    regional = history.filter(col("geolevelcode") == "corop_code")
    return build_history_series(filter_in_list(regional, "variablecode", indicators))


def history_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return gap-filled yearly series for charts, flagging interpolated years as `is_estimated`."""
    series = build_history_series(read_table(spark, input_dir, "construction_history"))
    return interpolate_missing_years(series, _SERIES_KEYS)


def history_copied_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find years in which all of an area's values equal those of the previous year.

    A single match, or all zeros, can be coincidental, so a year is only flagged as copied if at
    least two indicators match and at least one of them is nonzero.
    """
    series = build_history_series(read_table(spark, input_dir, "construction_history"))
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("year")
    is_consecutive = lag("year").over(window) + 1 == col("year")
    value = col("value")
    return (
        series.withColumn("previous", when(is_consecutive, lag(value).over(window)))
        .dropna(subset="previous")
        .groupBy("geoitem", "year")
        .agg(
            count("*").alias("n_indicators"),
            (bool_and(value == col("previous")) & bool_or(value != 0)).alias("copied"),
        )
        .filter(col("copied") & (col("n_indicators") >= 2))
        .drop("copied")
    )


def history_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find outliers in each series of dwelling counts, such as data entry errors.

    Distance from the median is measured in median absolute deviations (MAD), which the outlier
    itself cannot inflate.
    """
    history = read_table(spark, input_dir, "construction_history")
    series = build_history_series(
        filter_in_list(history, "variablecode", DWELLING_COUNTS)
    )
    median = col("series_median")
    mad = col("series_mad")
    abs_deviations = transform("years.value", lambda value: F.abs(value - median))
    # A series has one value per year, so the array size is bounded by the number of years.
    return (
        series.groupBy(*_SERIES_KEYS)
        .agg(sort_array(collect_list(struct("value", "year"))).alias("years"))
        .filter(F.size("years") >= MIN_YEARS_FOR_OUTLIERS)
        .withColumn("series_median", _median_of_sorted(col("years.value")))
        .withColumn("distances", sort_array(abs_deviations))
        .withColumn("series_mad", _median_of_sorted(col("distances")))
        .select(*_SERIES_KEYS, median, mad, inline("years"))
        .filter(F.abs(col("value") - median) > when(mad > 0, mad * OUTLIER_THRESHOLD))
        .select(*_SERIES_KEYS, "year", "value", median, mad)
    )


def validate_indicator_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing keys and values, unknown areas and duplicate keys per indicator."""
    history, areas = read_tables(spark, input_dir, "construction_history", "geo_areas")
    value = finite_or_null("waarde")
    copies = col("copies")
    key_stats = history.groupBy(
        col("variablecode").alias("indicator"), *_KEY_COLUMNS
    ).agg(
        count("*").alias("copies"),
        count(value).alias("values"),
        (F.min(value) < F.max(value)).alias("conflicting"),
    )
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in _KEY_COLUMNS))
    is_unknown_area = col("geoitemcode").isNotNull() & col("geoitem").isNull()
    return (
        key_stats.join(
            areas.select("geoitem"), col("geoitemcode") == col("geoitem"), "left"
        )
        .groupBy("indicator")
        .agg(
            total(copies).alias("n_rows"),
            total(when(~has_key, copies)).alias("n_missing_key"),
            total(when(is_unknown_area, copies)).alias("n_unknown_area"),
            total(copies - col("values")).alias("n_missing_value"),
            count_if(has_key & (copies > 1)).alias("n_repeated_keys"),
            count_if(has_key & col("conflicting")).alias("n_conflicting_keys"),
        )
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
