"""Sorting, row numbering and ranking without moving a whole table or group to one partition.

A window function processes each group in a single task. When a hot key is detected, the table is
range-partitioned evenly instead. The window then runs per partition, and the few groups that span
a partition boundary are corrected using a summary with at most two rows per partition.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from regiometer.functions.columns import ColumnOrName
from regiometer.functions.periods import portal_month, portal_year
from regiometer.operators.balance import find_hot_keys
from regiometer.sources.literals import create_literal_table
from regiometer.storage.workspace import materialize

PARTITION_ID = "_slice"


def sort_series(
    df: DataFrame, keys: Sequence[str] = ("geoitem",), period_col: str = "period"
) -> DataFrame:
    """Sort by `keys`, then chronologically, so `m9y2025` precedes `m10y2025`; nulls come last."""
    label = col(period_col).cast("string")
    # Precompute the sort keys, because a sort re-evaluates its expressions for every comparison.
    time_cols = {"_year": portal_year(label), "_month": portal_month(label)}
    order_by = [asc_nulls_last(name) for name in (*keys, *time_cols, period_col)]
    return df.withColumns(time_cols).orderBy(order_by).drop(*time_cols)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `name`.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by `order_by`. The result is materialized."""
    id_cols = {PARTITION_ID: spark_partition_id(), name: monotonically_increasing_id()}
    return _apply_partition_offsets(
        materialize(df.orderBy(*order_by).withColumns(id_cols)), name
    )


def add_row_numbers_in_file_order(scan: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers from 1 in part-file order, without sorting.

    `scan` must not split files. There is one file for each partition that wrote the dataset.
    """
    id_cols = {
        PARTITION_ID: col("_metadata.file_name"),
        name: monotonically_increasing_id(),
    }
    return _apply_partition_offsets(materialize(scan.withColumns(id_cols)), name)


def range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order_by` and add `PARTITION_ID`, which increases in that order.

    The result is materialized so that all consumers see the same partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(PARTITION_ID, spark_partition_id())
    )


def filter_boundary_groups(
    df: DataFrame, partitioned: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Keep rows in the first or last group of each partition; only these can span partitions."""
    group_key = struct(*group_cols)
    bounds = partitioned.groupBy(PARTITION_ID).agg(
        array(F.min(group_key), F.max(group_key)).alias("ends")
    )
    boundary_groups = bounds.select(PARTITION_ID, inline("ends"))
    return df.join(broadcast(boundary_groups), [PARTITION_ID, *group_cols], "left_semi")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: str, name: str
) -> DataFrame:
    """Add each row's SQL `RANK` within its group by descending `value_col`, which must be non-null.

    `row_key` identifies rows within a group, so that many tied rows can still be split across
    partitions. Rows with a null in `group_cols` get a null rank.
    """
    if find_hot_keys(df, group_cols):
        ranked = _rank_across_partitions(df, group_cols, value_col, row_key)
    else:
        window = Window.partitionBy(*group_cols).orderBy(desc(value_col))
        ranked = df.withColumn("_rank", F.rank().over(window).cast("bigint"))
    has_group_key = reduce(
        operator.and_, (col(column).isNotNull() for column in group_cols)
    )
    return ranked.select(*df.columns, when(has_group_key, col("_rank")).alias(name))


def add_quantile_buckets(
    df: DataFrame, period_col: str, value_col: str, row_key: str, bands: int, name: str
) -> DataFrame:
    """Add each row's exact quantile bucket, from 1 to `bands`, by `value_col` within its period.

    Ties share a bucket. If `b` of a period's `n` rows are strictly lower, the bucket is
    `floor(bands * b / n) + 1`. This equals 1 plus the number of cut points below the value, where
    cut point `k` is the value at sorted position `ceil(k * n / bands)`. `row_key` identifies rows
    within a period. Only one row per period is collected and broadcast.
    """
    numbered = add_row_numbers(df, [period_col, value_col, row_key], "_place")
    period_stats = (
        numbered.groupBy(period_col).agg(F.min("_place"), count("*")).collect()
    )
    cut_positions = [
        (first + (k * n - 1) // bands,)
        for _, first, n in period_stats
        for k in range(1, bands)
    ]
    cut_points = (
        numbered.join(
            broadcast(
                create_literal_table(df.sparkSession, cut_positions, "_place bigint")
            ),
            "_place",
        )
        .groupBy(period_col)
        .agg(collect_list(value_col).alias("_cuts"))
    )
    lower_cut_points = F.filter("_cuts", lambda cut_point: cut_point < col(value_col))
    with_cut_points = numbered.join(broadcast(cut_points), period_col)
    return with_cut_points.select(
        *df.columns, (F.size(lower_cut_points) + 1).alias(name)
    )


def _apply_partition_offsets(df: DataFrame, name: str) -> DataFrame:
    """Convert IDs that are consecutive within each partition to global row numbers from 1."""
    partition_stats = sorted(
        df.groupBy(PARTITION_ID).agg(F.min(name), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    schema = f"{PARTITION_ID} {dict(df.dtypes)[PARTITION_ID]}, _shift bigint"
    with_offsets = df.join(
        broadcast(create_literal_table(df.sparkSession, offsets, schema)), PARTITION_ID
    )
    return with_offsets.withColumn(name, col(name) + col("_shift")).drop(
        PARTITION_ID, "_shift"
    )


def _rank_across_partitions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Compute `_rank` as the local rank plus the group's row count in preceding partitions.

    Ties that span a partition boundary get the same rank.
    """
    partitioned = range_partition(df, [*group_cols, desc(value_col), row_key])
    local_window = Window.partitionBy(PARTITION_ID, *group_cols).orderBy(
        desc(value_col)
    )
    ranked = partitioned.withColumn("_rank", F.rank().over(local_window))

    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_tie = struct("_lowest", (col("_before") + col("_last_rank")).alias("rank"))
    boundary_summary = (
        filter_boundary_groups(ranked, partitioned, group_cols)
        .groupBy(PARTITION_ID, *group_cols)
        .agg(
            count("*").alias("_size"),
            F.min(value_col).alias("_lowest"),
            F.max("_rank").alias("_last_rank"),
        )
        .withColumn("_before", coalesce(F.sum("_size").over(preceding), lit(0)))
        .select(
            PARTITION_ID,
            *group_cols,
            "_before",
            F.min(last_tie).over(preceding).alias("_open_tie"),
        )
    )
    tied_rank = when(col(value_col) == col("_open_tie._lowest"), col("_open_tie.rank"))
    rank = tied_rank.otherwise(col("_rank") + coalesce("_before", lit(0)))
    return ranked.join(
        broadcast(boundary_summary), [PARTITION_ID, *group_cols], "left"
    ).withColumn("_rank", rank)
