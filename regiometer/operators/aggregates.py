"""Grouped sums, means and latest-record selection.

All of these use map-side partial aggregation, so even a heavily skewed group reaches its reducer
as one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    count,
    lit,
    max_by,
    struct,
    try_avg,
    when,
)

from regiometer.functions.columns import ColumnOrName, as_column
from regiometer.functions.numbers import finite_or_null
from regiometer.functions.ratios import percent_of


def total(measure: ColumnOrName) -> Column:
    """Sum `measure`, returning 0 for a group that has only nulls."""
    return coalesce(F.sum(measure), lit(0))


def net_total(plus_col: ColumnOrName, minus_col: ColumnOrName) -> Column:
    """Return the difference of two sums, so a null in one column does not exclude the row."""
    return total(plus_col) - total(minus_col)


def flagged_percentage(measure: ColumnOrName, flag: Column) -> Column:
    """Return flagged rows' percentage of the sum: 0 if none are flagged, null if the sum is 0."""
    return percent_of(total(when(flag, as_column(measure))), total(measure)) + 0.0


def exact_mean(measure: ColumnOrName) -> Column:
    """Average the finite values, using decimal arithmetic if all of them convert losslessly.

    Floating-point rounding depends on summation order. That is harmless in a published mean, but
    in a ranking it would break ties and report spurious changes.
    """
    value = finite_or_null(measure)
    decimal = value.try_cast("decimal(28,18)")
    is_lossless = bool_and(decimal.cast("double").eqNullSafe(value))
    return when(is_lossless, try_avg(decimal).cast("double")).otherwise(avg(value))


def group_mean(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and the unweighted mean of each measure's finite values per group."""
    means = [avg(finite_or_null(measure)).alias(measure) for measure in measures]
    return _group_by_non_null_keys(df, keys).agg(count("*").alias("n_rows"), *means)


def group_sum(
    df: DataFrame, keys: Sequence[str], measure: str, output_col: str = "total"
) -> DataFrame:
    """Compute the `total` of a measure per group."""
    return _group_by_non_null_keys(df, keys).agg(total(measure).alias(output_col))


def group_net(
    df: DataFrame,
    keys: Sequence[str],
    plus_col: str,
    minus_col: str,
    output_col: str = "net",
) -> DataFrame:
    """Compute the `net_total` of two measures per group."""
    return _group_by_non_null_keys(df, keys).agg(
        net_total(plus_col, minus_col).alias(output_col)
    )


def group_share(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    flag: Column,
    output_col: str = "share",
) -> DataFrame:
    """Compute the `flagged_percentage` of a measure per group."""
    return _group_by_non_null_keys(df, keys).agg(
        flagged_percentage(measure, flag).alias(output_col)
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key according to `order_by`, plus any `extra_aggs`.

    Unlike a window function, this never shuffles all rows of a key to one task, and it supports
    streaming DataFrames.
    """
    row = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(row, struct(*order_by)).alias("_winner"), *extra_aggs
    )
    return latest.select(*keys, "_winner.*", *latest.columns[len(keys) + 1 :])


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, dropping rows with a null key because they belong to no area or period."""
    return df.dropna(subset=list(keys)).groupBy(*keys)
