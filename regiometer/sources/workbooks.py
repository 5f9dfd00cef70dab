"""Read multiple workbooks into one DataFrame. Each file is decoded by the task that reads it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from regiometer.operators.balance import spread
from regiometer.sources import xlsx
from regiometer.sources.files import read_files
from regiometer.sources.problems import filter_valid_rows
from regiometer.storage.locations import Path, Paths


def parse_workbook_cells(
    files_df: DataFrame,
    sheet_no: Column | int | None = None,
    sheet_name: Column | str | None = None,
    carry: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Parse `file_bytes` into one row per cell with a value, passing the `carry` columns through.

    Output columns: `sheet_no`, `sheet_name`, `row_no` and `col_no` (zero-based), `kind`, one of
    `text_value`, `number_value` and `date_value`, and the value as a string in `cell`. A corrupt
    workbook or a missing sheet yields a single row with `problem` set. Filters are not pushed down
    to the decoder, so select a sheet with `sheet_no` or `sheet_name`; either may vary per file.
    """
    return _decode_workbooks(files_df, sheet_no, sheet_name, carry, as_records=False)


def parse_workbook_records(
    files_df: DataFrame, carry: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse the first sheet of each workbook into the schema of `delimited.parse_csv_files`."""
    return _decode_workbooks(files_df, 0, None, carry, as_records=True)


def scan_workbooks(
    spark: SparkSession,
    paths: Paths,
    sheet: str | None = None,
    skip_rows: int = 0,
    quarantine: Path | None = None,
) -> DataFrame:
    """Read the cells of the first or named sheet of `.xlsx` files, skipping `skip_rows` title rows.

    `row_no` starts at 0 after the skipped rows. A corrupt workbook or a missing sheet raises an
    error, unless a `quarantine` path is given to record it in.
    """
    decoded_df = parse_workbook_cells(
        read_files(spark, paths), None if sheet else 0, sheet
    )
    cells_df = filter_valid_rows(decoded_df, quarantine)
    return cells_df.withColumn("row_no", col("row_no") - skip_rows).where(
        col("row_no") >= 0
    )


def _decode_workbooks(
    files_df: DataFrame,
    sheet_no: Column | int | None,
    sheet_name: Column | str | None,
    carry: Sequence[str],
    as_records: bool,
) -> DataFrame:
    input_df = spread(files_df).select(
        *carry,
        "file_bytes",
        lit(sheet_no).cast("int").alias("wanted_no"),
        lit(sheet_name).cast("string").alias("wanted_name"),
    )
    decoded_schema = from_arrow_schema(
        xlsx.RECORD_SCHEMA if as_records else xlsx.CELL_SCHEMA
    )
    output_schema = StructType([*files_df.select(*carry).schema, *decoded_schema])
    return input_df.mapInArrow(
        partial(xlsx.decode_files, as_records=as_records), output_schema
    )
