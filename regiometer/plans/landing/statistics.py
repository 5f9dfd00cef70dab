"""Statistics ingestion with table discovery and schema inference."""

from collections.abc import Collection
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    inline,
    map_from_arrays,
    regexp_extract,
    when,
)

from regiometer.functions.columns import deduplicate_names
from regiometer.operators.quality import MissingColumnsError
from regiometer.session import run_in_parallel
from regiometer.sources.files import has_extension
from regiometer.sources.problems import filter_valid_rows
from regiometer.sources.statistics import parse_page_fields
from regiometer.sources.tables import read_landed_files
from regiometer.storage.locations import Location
from regiometer.storage.publication import encode_dataset_name
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import resolve_output_folder

_RECORD_KEYS = ["file_path", "record_no"]


def ingest_statistics_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_codes: str | Collection[str] = (),
    required: Collection[str] = (),
) -> DataFrame:
    """Load landed statistics tables with all their fields, and return one row per field value.

    Each table in `table_codes` (default: all tables with pages) is saved as `tables/<code>` with
    the union of its pages' fields as columns. A column is `bigint`, `double` or `boolean` if all
    of its non-null values are, and `string` otherwise. Malformed pages are recorded in
    `quarantine`. Raises `MissingColumnsError` if a `required` field is absent from every page.
    """
    output = resolve_output_folder(spark, output_dir)
    table_code = regexp_extract(
        "file_path", "(?:^|/landed_files/)statistics/([^/]+)/", 1
    )
    requested_codes = (
        [table_codes] if isinstance(table_codes, str) else list(table_codes)
    )
    pages = (
        read_landed_files(spark, input_dir, "statistics")
        .filter(
            has_extension(".json")
            & (
                table_code.isin(requested_codes)
                if requested_codes
                else table_code != ""
            )
        )
        .withColumn("table_code", table_code)
    )
    parsed = parse_page_fields(pages, carry=["table_code", "file_path"])
    # Sort by table code so that Parquet statistics let each read skip other tables' records.
    records = filter_valid_rows(
        parsed.sortWithinPartitions("table_code"), output / "quarantine"
    )
    field_values = records.select("table_code", *_RECORD_KEYS, inline("fields"))

    # Collects only one row per column of each table.
    columns = sorted(
        field_values.groupBy("table_code", "field")
        .agg(_infer_field_type().alias("type"))
        .collect()
    )
    if missing := sorted(set(required) - {column.field for column in columns}):
        raise MissingColumnsError(
            f"missing from the statistics pages: {', '.join(missing)}"
        )
    columns_by_table = groupby(columns, lambda column: column.table_code)
    run_in_parallel(
        spark,
        [
            partial(_save_typed_tables, records, list(table_columns), output)
            for _, table_columns in columns_by_table
        ],
    )
    return field_values.drop("written")


def _infer_field_type() -> Column:
    """Infer the narrowest type that can hold all values of a field."""

    def all_non_null_match(condition: Column) -> Column:
        return bool_and(when(col("kind") != "null", condition))

    is_number = col("kind") == "number"
    return (
        when(
            all_non_null_match(is_number & col("written").rlike(r"^-?\d{1,18}$")),
            "bigint",
        )
        .when(all_non_null_match(is_number), "double")
        .when(all_non_null_match(col("kind") == "boolean"), "boolean")
        .otherwise("string")
    )


def _save_typed_tables(
    records: DataFrame, columns: list[Row], output: Location
) -> None:
    table_code = columns[0].table_code
    field_map = map_from_arrays("fields.field", "fields.written")
    typed_cols = [col("fields")[column.field].cast(column.type) for column in columns]
    column_names = deduplicate_names(
        [*_RECORD_KEYS, *(column.field for column in columns)]
    )
    table_records = records.filter(col("table_code") == table_code).withColumn(
        "fields", field_map
    )
    save_table(
        table_records.select(*_RECORD_KEYS, *typed_cols).toDF(*column_names),
        output / "tables" / encode_dataset_name(table_code),
    )
