"""Operators for grouped time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.balance import find_hot_keys
from regiometer.operators.ordering import (
    PARTITION_ID,
    filter_boundary_groups,
    range_partition,
)
from regiometer.storage.workspace import materialize


def interpolate_missing_years(
    df: DataFrame, keys: Sequence[str], year_col: str = "year", value_col: str = "value"
) -> DataFrame:
    """Linearly interpolate missing years within each series and flag them as `is_estimated`.

    `df` must have one row per series and year, so window size is bounded by the number of years.
    """
    window = Window.partitionBy(*keys).orderBy(year_col)
    intervals = df.withColumns(
        {
            "_years": coalesce(lead(year_col).over(window) - col(year_col), lit(1)),
            "_rise": lead(value_col).over(window) - col(value_col),
        }
    )
    step = col("_step")
    estimate = col(value_col) + col("_rise") * step / col("_years")
    return intervals.withColumn(
        "_step", explode(sequence(lit(0), col("_years") - 1))
    ).select(
        *keys,
        (col(year_col) + step).alias(year_col),
        when(step > 0, estimate).otherwise(col(value_col)).alias(value_col),
        (step > 0).alias("is_estimated"),
    )


def build_scd2_versions(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, tiebreak_col: str
) -> DataFrame:
    """Build SCD Type 2 rows with `version_no`, the value column, `valid_from` and `valid_to`.

    Observations are deduplicated per non-null key and time, keeping the last by `tiebreak_col`. A
    version starts at a key's first observation and whenever the value changes, using null-safe
    equality. If there are hot keys, the data is range-partitioned to avoid skew.
    """
    deduplicated = get_latest_per_key(
        df.select(*keys, time_col, value_col, tiebreak_col),
        [*keys, time_col],
        [tiebreak_col],
    )
    if not find_hot_keys(df, keys):
        return _number_versions(
            _detect_changes(deduplicated, keys, time_col, value_col),
            keys,
            time_col,
            value_col,
        )

    partitioned = range_partition(deduplicated, [*keys, time_col])
    partition_cols = [PARTITION_ID, *keys]
    boundary_changes = _detect_changes(
        filter_boundary_groups(partitioned, partitioned, keys),
        partition_cols,
        time_col,
        value_col,
    )
    # Safe to broadcast: at most two rows per partition.
    boundary_summary = broadcast(
        materialize(
            _summarize_partition_boundaries(boundary_changes, keys, time_col, value_col)
        )
    )
    continuations = boundary_summary.filter("_continues").select(
        *partition_cols, lit(True).alias("_leads")
    )
    changes = _detect_changes(partitioned, partition_cols, time_col, value_col).join(
        continuations, continuations.columns, "left_anti"
    )
    adjusted_cols = {
        "version_no": (col("version_no") + coalesce("_before", lit(0))).cast("int"),
        "valid_to": coalesce("valid_to", "_next_opening"),
    }
    versions = _number_versions(changes, partition_cols, time_col, value_col)
    return (
        versions.join(boundary_summary, partition_cols, "left")
        .withColumns(adjusted_cols)
        .select(versions.columns[1:])
    )


def _detect_changes(
    df: DataFrame, partition_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Keep each window partition's first row (flagged `_leads`) and rows whose value changed."""
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    is_first = lag(time_col).over(window).isNull()
    has_changed = ~lag(value_col).over(window).eqNullSafe(col(value_col))
    return df.withColumns({"_leads": is_first, "_kept": is_first | has_changed}).filter(
        "_kept"
    )


def _number_versions(
    changes: DataFrame, partition_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    return changes.select(
        *partition_cols,
        row_number().over(window).alias("version_no"),
        value_col,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
    )


def _summarize_partition_boundaries(
    changes: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Summarize how versions span partition boundaries, per key and partition.

    `_continues` flags a version continued from the previous partition, `_before` counts the
    versions in preceding partitions, and `_next_opening` is the first version start in later ones.
    """
    summary = changes.groupBy(PARTITION_ID, *keys).agg(
        count("*").alias("size"),
        min_by(value_col, time_col).alias("first_value"),
        max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_time"),
        F.min(when(~col("_leads"), col(time_col))).alias("second_time"),
    )
    window = Window.partitionBy(*keys).orderBy(PARTITION_ID)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    is_unchanged = lag("last_value").over(window).eqNullSafe(col("first_value"))
    is_continuation = col("_continues")
    first_version_start = when(is_continuation, col("second_time")).otherwise(
        col("first_time")
    )
    has_previous = lag(PARTITION_ID).over(window).isNotNull()
    return summary.withColumn("_continues", has_previous & is_unchanged).select(
        PARTITION_ID,
        *keys,
        is_continuation,
        F.sum(col("size") - is_continuation.cast("int"))
        .over(preceding)
        .alias("_before"),
        F.min(first_version_start).over(following).alias("_next_opening"),
    )
