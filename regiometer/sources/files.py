"""Read files from storage into a DataFrame with the `landed_files` schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_validate_utf8,
    url_decode,
    xxhash64,
)

from regiometer.functions.columns import ColumnOrName, prevent_pushdown
from regiometer.session import scan_with_defaults
from regiometer.storage.locations import Location, Paths

# By default, Spark assumes a 4 MB open cost per file and launches one listing task per folder.
_OPEN_COST_IN_BYTES = 64 * 1024
_LISTING_TASKS_PER_CORE = 4

# Spark packs files largest first, so a default-sized partition would get all the expensive ones.
_BYTES_PER_TASK = 32 * 1024 * 1024


def require_existing_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Normalize one or more paths to a list; raise `FileNotFoundError` if any is missing."""
    input_paths = [
        str(path) for path in (paths if isinstance(paths, (list, tuple)) else [paths])
    ]
    missing = [path for path in input_paths if not Location(spark, path).exists()]
    if missing:
        raise FileNotFoundError(f"no such file or folder: {', '.join(missing)}")
    return input_paths


def read_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file under `paths` as a row of `file_path`, `province`, `landed_at`, `file_bytes`.

    Suppliers deliver to a folder named after them, so `province` is the parent folder name.
    """
    scan_df = _scan_files(spark, paths)
    non_empty_files = scan_df.select(
        "file_path",
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("file_bytes"),
    )
    empty_files = _list_empty_files(scan_df).withColumn("file_bytes", lit(b""))
    files = non_empty_files.unionByName(empty_files, allowMissingColumns=True)
    return files.select(
        "file_path", parent_folder_name().alias("province"), "landed_at", "file_bytes"
    )


def list_file_ids(spark: SparkSession, paths: Paths) -> DataFrame:
    """List each `file_path` under `paths` with its `source_file_id` as `file` (null if empty)."""
    scan_df = _scan_files(spark, paths)
    non_empty_files = scan_df.select("file", "file_path")
    return non_empty_files.unionByName(
        _list_empty_files(scan_df), allowMissingColumns=True
    ).distinct()


def fingerprint_files(spark: SparkSession, paths: Paths) -> str:
    """Return a fingerprint of the paths, sizes and modification times of files under `paths`."""
    file_hash = xxhash64("path", "length", "modificationTime")
    return str(
        tuple(_scan_files(spark, paths).agg(count("*"), bit_xor(file_hash)).first())
    )


def source_file_path() -> Column:
    """Return the path of each row's source file in a file scan."""
    return _uri_to_path("_metadata.file_path")


def source_file_id() -> Column:
    """Return a compact file ID, for use where `source_file_path` would dominate the row size."""
    return xxhash64("_metadata.file_path")


def file_name(path: ColumnOrName = "file_path") -> Column:
    return substring_index(path, "/", -1)


def parent_folder_name(path: ColumnOrName = "file_path") -> Column:
    return substring_index(substring_index(path, "/", -2), "/", 1)


def has_extension(extension: str) -> Column:
    return col("file_path").endswith(extension)


def utf8_text() -> Column:
    """The content of a file as text, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("file_bytes").cast("string"))


def _scan_files(spark: SparkSession, paths: Paths) -> DataFrame:
    def scan(session: SparkSession) -> DataFrame:
        reader = session.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load(require_existing_paths(spark, paths))
        return files.withColumns(
            {"file": source_file_id(), "file_path": source_file_path()}
        )

    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_IN_BYTES,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        # Skip block location lookups: locality does not help a task that reads hundreds of files.
        "spark.sql.sources.ignoreDataLocality": True,
    }
    return scan_with_defaults(spark, settings, scan)


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_path` of each empty file. Scans skip these, but they must be reported.

    The scan's file listing does include them. It is parallelized on the JVM, bypassing Python.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    n_partitions = spark.sparkContext.defaultParallelism
    uris_rdd = spark._jsc.sc().parallelize(
        input_files, n_partitions, string_encoder.clsTag()
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    )
    paths_df = uris_df.select(_uri_to_path("value").alias("file_path"))
    empty_files = paths_df.join(
        scan_df.select("file_path").hint("merge"), "file_path", "anti"
    )
    # Prevent filter pushdown so that readers of different file types can reuse the same anti join.
    empty_paths = empty_files.select(
        prevent_pushdown(col("file_path")).alias("file_path")
    )
    return empty_paths.filter(~file_name().startswith("_"))


def _uri_to_path(uri: ColumnOrName) -> Column:
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(path, r"^file:/+|^([^:/]+:)///", "$1/")
