"""Session and per-scan configuration, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # ICU case mapping gives the same area names, but stalls a new executor for many seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of areas, so it is kept on disk and not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`.

    By default, a local session uses one shuffle partition and one state store per core.
    """
    builder = SparkSession.builder.appName("regiometer")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scan_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, object],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Run `scan` with file listing and splitting `defaults`, unless the session overrides them.

    Spark reads these settings only from the session that opens the files, so the scan uses a copy
    of the session. The result is still bound to `spark`, whose configuration is unchanged.
    """
    scan_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - scan_session.conf.getAll.items():
        # Reusing a session can leave it with static configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    df = scan(scan_session)
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
