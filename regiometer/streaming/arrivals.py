"""Read incoming files as a stream and write each micro-batch to a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiometer.sources.schemas import SCHEMAS
from regiometer.storage.locations import Location
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import materialize

# A backlog is split into micro-batches of this size, which limits reprocessing after a restart.
BYTES_PER_BATCH = 256 * 1024**3


def read_source_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a source table's Parquet files as a stream, using its declared schema."""
    if not Location(spark, f"{input_dir}/{table}.parquet").exists():
        raise FileNotFoundError(f"{input_dir} has no table {table}")
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=BYTES_PER_BATCH,
        # By default, Spark ignores files that are over a week older than the latest file.
        maxFileAge="36500d",
    )
    # Use a glob pattern so that the path can match either a single file or a folder.
    return reader.parquet(f"{input_dir}/{{{table}}}.parquet")


def drain(
    stream: DataFrame,
    checkpoint: Location,
    store: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to `store`, with a label that is stable across replays."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: store(batch_df, f"micro-batch {batch_id}")
        )
        .option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_changes(
    aggregate: DataFrame,
    checkpoint: Location,
    table: StoredTable,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert the rows of a streaming aggregation that were updated in each micro-batch.

    A replayed micro-batch is rewritten rather than skipped: the upsert is idempotent, and Spark
    only commits the aggregation state if the rows are consumed.
    """
    drain(
        aggregate, checkpoint, lambda batch_df, _: table.add(finish(batch_df)), "update"
    )


def add_to_totals(table: StoredTable, increments_df: DataFrame, label: str) -> None:
    """Add `increments_df` to the stored totals per key. Idempotent for a given `label`."""
    if table.has(label):
        return
    if table.exists():
        increments_df = materialize(increments_df)
        existing_df = table.read(within=increments_df.select(table.keys))
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in table.keys
        ]
        increments_df = (
            increments_df.unionByName(existing_df).groupBy(table.keys).agg(*sums)
        )
    table.add(increments_df, label)
