"""The portal's CSV dialect: UTF-8, header row, semicolons, decimal commas and minimal quoting."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from regiometer.functions.columns import named
from regiometer.functions.formatting import format_decimal_comma
from regiometer.session import run_in_parallel
from regiometer.storage.locations import Location, Path
from regiometer.storage.workspace import get_scratch_folder

SEPARATOR = ";"

# Spark's defaults would trim strings, backslash-escape quotes and write `""` for empty strings.
CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Replaced output is archived in this subfolder, which readers ignore.
REPLACED_DIR = "_replaced"


def write_portal_csv(df: DataFrame, path: Path) -> None:
    """Write `df` in parallel as a new CSV dataset. Part file names preserve any sort order."""
    columns = [
        (
            format_decimal_comma(named(field.name)).alias(field.name)
            if isinstance(field.dataType, FractionalType)
            else named(field.name)
        )
        for field in df.schema
    ]
    # Fields starting with the comment character get quoted. Use the separator, quoted anyway.
    df.select(columns).write.options(**CSV_OPTIONS, comment=SEPARATOR).csv(str(path))


def read_portal_csv(
    spark: SparkSession, path: Path, columns: Sequence[str]
) -> DataFrame:
    """Read a CSV dataset with all columns as strings and empty fields as null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(str(path))
    )


def export_single_files(
    datasets: Mapping[str, tuple[Location, Sequence[str]]], folder: Location
) -> None:
    """Merge each dataset, given as `code: (location, columns)`, into a single `folder/<code>.csv`.

    If the file system supports native concat, executors write headerless parts for it to merge.
    Otherwise, a file allows only one writer, so the parts are streamed through the driver. No file
    is replaced until all are complete, and previous files are archived in `_replaced/`.
    """

    def merge_parts(code: str, dataset: Location, columns: Sequence[str]) -> None:
        header = (SEPARATOR.join(columns) + "\n").encode()
        temp_file = temp_dir / f"{code}.csv"
        if folder.can_concat():
            temp_file.write_concatenated(
                header, partial(_write_without_headers, dataset)
            )
        else:
            parts = [
                dataset / name for name in dataset.names() if name.startswith("part-")
            ]
            temp_file.write_joined(header, parts)

    with folder.attempt("_drafts") as temp_dir:
        run_in_parallel(
            folder.spark,
            [partial(merge_parts, code, *args) for code, args in datasets.items()],
        )
        archive_dir = (folder / REPLACED_DIR).unused("files")
        for name in (f"{code}.csv" for code in datasets):
            if (folder / name).exists():
                (folder / name).move_to(archive_dir / name)
            (temp_dir / name).move_to(folder / name)
    temp_dir.discard()


def publish_files(tables: Mapping[str, DataFrame], folder: Location) -> None:
    """Stage the tables as CSV datasets in parallel, then merge them with `export_single_files`."""
    staging_dir = get_scratch_folder(folder.spark).unused("datasets")
    write_tasks = [
        partial(write_portal_csv, df, staging_dir / code) for code, df in tables.items()
    ]
    run_in_parallel(folder.spark, write_tasks)
    export_single_files(
        {code: (staging_dir / code, df.columns) for code, df in tables.items()}, folder
    )


def _write_without_headers(dataset: Location, target: Location) -> None:
    """Copy a dataset's lines verbatim and in order, dropping the header of each part file."""
    lines_df = dataset.spark.read.text(
        str(dataset), lineSep="\n", pathGlobFilter="part-*"
    ).select(
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    row_number = F.row_number().over(
        Window.partitionBy("part", "split").orderBy("line")
    )
    numbered_df = lines_df.repartitionByRange("part", "split").withColumn(
        "number", row_number
    )
    body_df = numbered_df.filter("split > 0 OR number > 1").sortWithinPartitions(
        "part", "split", "line"
    )
    body_df.select("value").write.text(str(target), compression="none", lineSep="\n")
