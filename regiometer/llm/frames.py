"""How the operators take their input, hand it to Python in bounded batches and keep results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, pmod, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regiometer.functions.columns import named
from regiometer.llm.arrays import lengths_to_offsets, find_runs
from regiometer.storage.locations import Location
from regiometer.storage.workspace import get_scratch_folder

# A batch holds this much text, plus at most one document.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folder: ContextVar[Location | None] = ContextVar("step_folder", default=None)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """One row per `key`: of rows that share it, that with the greatest `value`. Null keys go.

    The keys are counted first, so that a table without repeats is not shuffled.
    """
    keyed = df.where(col(key).isNotNull()).withColumn(key, col(key).cast("long"))
    if keyed.groupBy(key).count().where("count > 1").count() == 0:
        return keyed
    row = struct(*map(named, df.columns))
    chosen = max_by(row, struct(value, to_json(row)))
    return keyed.groupBy(key).agg(chosen.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, size: int, lot: Column) -> DataFrame:
    """At most `size` rows, chosen by the hash `lot`. Only about twice as many are ever ranked."""
    drawn = df.where(pmod(lot, max(df.count(), 1)) < 2 * size)
    return drawn.orderBy(lot).limit(size)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder, and free the executors' disks of the shuffles behind it."""
    return _write(df, _get_working_folder(df.sparkSession).unused("table"))


@contextmanager
def passing_table(df: DataFrame) -> Iterator[DataFrame]:
    """A `working_table` that is too large to keep, and is deleted when the block ends."""
    folder = _get_working_folder(df.sparkSession).unused("table")
    try:
        yield _write(df, folder)
    finally:
        folder.discard()


def clears_working_tables(step: Callable) -> Callable:
    """Make a function of `docs` delete the working tables that it wrote, when it returns or fails.

    A DataFrame that it returns is first written to a working table of its caller.
    """

    @wraps(step)
    def clearing(docs: DataFrame, *args, **kwargs):
        outer = _get_working_folder(docs.sparkSession)
        own = outer.unused("step")
        entered = _step_folder.set(own)
        try:
            made = step(docs, *args, **kwargs)
            return (
                _write(made, outer.unused("table"))
                if isinstance(made, DataFrame)
                else made
            )
        finally:
            _step_folder.reset(entered)
            own.discard()

    return clearing


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    sized_by: str | None = "text",
) -> DataFrame:
    """Turn each batch of rows into the columns of `schema`, as `function` returns them.

    Batches are cut to `BATCH_BYTES` of the text or binary column `sized_by`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _split_batch(batch, sized_by) if sized_by else [batch]:
                yield pa.record_batch(list(function(part)), schema=target)

    convert.__name__ = _get_function_name(function)
    # `mapInArrow` cannot take a column whose name holds a dot or a backtick.
    names = [
        name if name.isidentifier() else f"column {n}"
        for n, name in enumerate(df.columns)
    ]
    return df.toDF(*names).mapInArrow(convert, schema)


def with_columns(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str | None = "text",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that `function` computes per batch; they replace any of the same name."""
    added = StructType.fromDDL(schema)
    replaced = {name.lower() for name in [*added.names, *drop]}
    kept = [n for n, name in enumerate(df.columns) if name.lower() not in replaced]

    def extended(batch: pa.RecordBatch) -> list:
        return [*(batch.column(n) for n in kept), *function(batch)]

    extended.__name__ = _get_function_name(function)
    fields = [df.schema[n] for n in kept] + added.fields
    return map_batches(df, extended, StructType(fields), sized_by)


def map_groups(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    function: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Call `function` with one batch per side, for each group that all of one or two sides have.

    A group is held in memory, so `keys` must bound its size.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def convert(*tables):
        if not all(table.num_rows for table in tables):
            return target.empty_table()
        batches = [table.combine_chunks().to_batches()[0] for table in tables]
        return pa.table(list(function(*batches)), schema=target)

    # Naming the columns anew lets both sides come from the same table.
    first, *second = (side.toDF(*side.columns).groupBy(*keys) for side in sides)
    apply = (
        (lambda left, right: convert(left, right))
        if second
        else (lambda rows: convert(rows))
    )
    apply.__name__ = _get_function_name(function)
    return (first.cogroup(*second) if second else first).applyInArrow(apply, schema)


def get_texts(batch: pa.RecordBatch) -> list[str]:
    """The batch's texts, with an empty one for each null."""
    return batch["text"].fill_null("").to_pylist()


def rows_to_columns(rows: Sequence[Sequence], width: int) -> list[Sequence]:
    """Rows of `width` values as columns, also if there are no rows."""
    return list(zip(*rows)) or [[]] * width


def _get_working_folder(spark: SparkSession) -> Location:
    return _step_folder.get() or get_scratch_folder(spark)


def _write(df: DataFrame, folder: Location) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(str(folder))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(str(folder))


def _split_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // BATCH_BYTES)):
        yield batch.slice(start, length)


def _get_function_name(function: Callable) -> str:
    """The name under which a function, or a partial application of it, shows in query plans."""
    return getattr(function, "func", function).__name__.strip("_")
