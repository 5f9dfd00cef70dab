"""Jobs that parse the landing folder. Invalid files are recorded in `quarantine` and skipped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode_outer

from regiometer.functions.text import empty_to_null
from regiometer.sources.delimited import parse_csv_files
from regiometer.sources.files import has_extension
from regiometer.sources.forms import FORM_HEADERS
from regiometer.sources.problems import filter_valid_rows
from regiometer.sources.statistics import (
    POPULATION_FIELDS,
    POPULATION_TABLE,
    parse_page_records,
)
from regiometer.sources.tables import read_landed_files
from regiometer.sources.workbooks import parse_workbook_cells
from regiometer.storage.workspace import resolve_output_folder


def scan_csv_fields(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all landed CSV files into one long-format table, using each file's own header.

    The data steward column is excluded.
    """
    records = parse_csv_files(
        read_landed_files(spark, input_dir).filter(has_extension(".csv"))
    )
    is_invalid = col("problem").isNotNull()
    fields = (
        records.filter((col("record_no") > 0) | is_invalid)
        .select("*", posexplode_outer("header").alias("col_no", "column_name"))
        .filter(~col("column_name").eqNullSafe(FORM_HEADERS["databewaker"]))
        .withColumn("value", empty_to_null(get("fields", "col_no")))
        .select("file_path", "record_no", "col_no", "column_name", "value", "problem")
    )
    return filter_valid_rows(
        fields, resolve_output_folder(spark, output_dir) / "quarantine"
    )


def scan_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all landed workbooks into a single typed `cells` table.

    All cells are kept, including data steward names, so the table is as sensitive as the workbooks.
    """
    output = resolve_output_folder(spark, output_dir)
    cells = parse_workbook_cells(
        read_landed_files(spark, input_dir).filter(has_extension(".xlsx"))
    )
    return filter_valid_rows(
        cells.drop("cell"), output / "quarantine", output / "cells"
    )


def ingest_statistics_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_code: str = POPULATION_TABLE,
    fields: Mapping[str, tuple[str, str]] = POPULATION_FIELDS,
) -> DataFrame:
    """Load the landed JSON pages of one statistics table into a typed `records` table.

    `fields` maps each output column to the name and type of its source field.
    """
    output = resolve_output_folder(spark, output_dir)
    pages = read_landed_files(spark, input_dir, f"statistics/{table_code}").filter(
        has_extension(".json")
    )
    return filter_valid_rows(
        parse_page_records(pages, fields), output / "quarantine", output / "records"
    )
