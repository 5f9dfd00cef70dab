"""Table size estimation and skew detection for choosing a partitioning strategy."""

import math
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from regiometer.session import SHUFFLE_PARTITIONS

COPIES = "_copies"

# A key is treated as hot and split once it exceeds this fraction of an average shuffle partition.
HOT_LOAD = 1 / 8

# Key counts are sharded across top-k sketches so that no single task merges them all. The product
# of these two settings caps the number of hot keys.
SKETCHES = 64
KEYS_PER_SKETCH = 16

# Target rows per task for high-cardinality aggregations, which hold nearly every row in memory.
ROWS_PER_TASK = 250_000

# Byte thresholds for compute-heavy rows: the minimum input that justifies a task, and the input
# per core at which the scan alone gives every core a task.
_WORTH_A_TASK = 256 * 1024
_FILLS_A_CORE = 32 * 1024 * 1024


def fits_broadcast(*tables: DataFrame) -> bool:
    """Whether Spark sizes every table within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = tables[0].sparkSession._jsparkSession.sessionState().conf()
    return all(
        _size_in_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()
        for table in tables
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to the number of buckets to split its rows into."""
    hashed = df.select(xxhash64(*keys).alias("hash"))
    sketch = expr(f"approx_top_k(hash, {KEYS_PER_SKETCH}, {16 * KEYS_PER_SKETCH})")
    sketches = (
        hashed.groupBy(pmod("hash", SKETCHES)).agg(F.count("*"), sketch).collect()
    )
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bucket_size = max(
        sum(n_rows for _, n_rows, _ in sketches) / n_partitions * HOT_LOAD, 1
    )
    counts = (entry for _, _, top_keys in sketches for entry in top_keys)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts
        if count > bucket_size
    }


def count_with_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Count rows and run `find_hot_keys` in a single pass. Task retries may double-count rows."""
    observation = Observation()
    hot_keys = find_hot_keys(
        df.select(*keys).observe(observation, F.count("*").alias("n_rows")), keys
    )
    try:
        return observation.get.get("n_rows", 0), hot_keys
    except Py4JJavaError:
        # Adaptive query execution prunes empty stages from the plan, along with their metrics.
        return 0, hot_keys


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return the session's shuffle partition count, raised if needed to meet `ROWS_PER_TASK`."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil(n_rows / ROWS_PER_TASK)
    )


def repartition_for_aggregation(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    hot_keys: Collection[int] | None = None,
) -> DataFrame:
    """Repartition by `keys` for an aggregation with nearly as many groups as rows.

    Spark's default map-side aggregation saves nothing at this cardinality and holds a whole input
    split uncompressed in memory. Instead, rows are shuffled directly into bounded partitions. Only
    duplicate rows of hot keys are pre-aggregated; `COPIES` holds the number of input rows that
    each output row represents.

    Passing `n_rows` or `hot_keys` saves one scan each. They only affect how work is distributed.
    """
    n_rows = df.count() if n_rows is None else n_rows
    weighted = df.withColumn(COPIES, lit(1).cast("long"))
    if n_rows > ROWS_PER_TASK and (
        hot_keys := find_hot_keys(df, keys) if hot_keys is None else hot_keys
    ):
        is_hot = xxhash64(*keys).isin(list(hot_keys))
        weighted = weighted.filter(~is_hot).union(
            df.filter(is_hot).groupBy(df.columns).count()
        )
    return weighted.repartition(estimate_num_partitions(df.sparkSession, n_rows), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy inputs, such as compressed files, across the cores.

    Spark splits scans by size, so a table of a few megabytes gets one task however expensive it is
    to process. Tables large enough to occupy all cores are not shuffled.
    """
    n_bytes = _size_in_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_bytes // _WORTH_A_TASK, n_cores)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * _FILLS_A_CORE
        else df
    )


def _size_in_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
