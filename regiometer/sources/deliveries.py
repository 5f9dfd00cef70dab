"""Readers that load supplier files into the source tables used by the jobs.

These readers are strict, because an indicator computed without one of its files would look
complete: a missing path, an invalid file, a missing required column or a malformed record raises
an error that names the file.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    regexp_replace,
    replace,
    size,
    when,
)
from pyspark.sql.types import NumericType, StructType

from regiometer.functions.csv_text import get_field_by_name
from regiometer.functions.numbers import NUMBER_PATTERN
from regiometer.operators.ordering import add_row_numbers
from regiometer.operators.quality import require_columns
from regiometer.operators.reshape import add_constants
from regiometer.operators.unions import union_sources
from regiometer.session import run_in_parallel
from regiometer.sources.delimited import apply_schema
from regiometer.sources.files import (
    require_existing_paths,
    file_name,
    parent_folder_name,
    has_extension,
    read_files,
    utf8_text,
)
from regiometer.sources.forms import FORM_HEADERS, to_form_entries, parse_form_records
from regiometer.sources.large_csv import read_csv_records
from regiometer.sources.mixed import parse_file_records, require_headers
from regiometer.sources.problems import require_valid_rows, filter_valid_rows
from regiometer.sources.schemas import SOURCE_HEADERS, SCHEMAS
from regiometer.sources.statistics import (
    FLOW_FIELDS,
    POPULATION_FIELDS,
    POPULATION_TABLE,
    scan_statistics_table,
)
from regiometer.sources.workbooks import parse_workbook_cells
from regiometer.storage.locations import Path, Paths

# A delivery is rejected if it lacks any of these columns; the table's other columns are optional.
REQUIRED_COLUMNS = {
    "geo_areas": ["geoitem", "area_name", "area_level"],
    "neighbourhood_scores": ["bu_code", "jaar", "lbm", "fys", "vrz"],
    "code_corrections": ["buurt_code", "buurt_code_correctie"],
    "neighbourhood_crosswalk": ["bu_code", "corop_naam"],
    "population_stats": ["regios", "perioden", "bevolking_eind"],
    "building_records": list(SOURCE_HEADERS["building_records"]),
    "construction_history": [
        "geoitemcode",
        "geolevelcode",
        "periodcode",
        "variablecode",
        "waarde",
    ],
}

# Matches an empty field or any placeholder that suppliers use for a missing number.
_MISSING_NUMBER_PATTERN = r"(?i)^ *(?:[.-]|na|[+-]?(?:nan|inf|infinity))? *\z"


def read_areas(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `geo_areas` from workbooks or semicolon-delimited files."""
    return _apply_table_schema(_scan_sheets(spark, paths, "geo_areas"), "geo_areas")


def read_scores(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `neighbourhood_scores` from comma-delimited files, whose column order may differ."""
    return _read_csv(spark, paths, "neighbourhood_scores", ",")


def read_corrections(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `code_corrections` from workbooks or semicolon CSVs, numbered by file and record."""
    return _read_ordered_sheets(spark, paths, "code_corrections")


def read_crosswalk(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `neighbourhood_crosswalk` from workbooks or semicolon CSVs, numbered in source order."""
    return _read_ordered_sheets(spark, paths, "neighbourhood_crosswalk")


def read_history(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `construction_history` from one or more workbooks or semicolon-delimited files."""
    input_paths = require_existing_paths(spark, paths)
    return union_sources(
        [_read_large_file(spark, path, "construction_history") for path in input_paths]
    )


def read_batches(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `building_records` from yearly files; `batch_no` is the file's position in `paths`."""
    read_batch = partial(_read_large_file, spark, table="building_records")
    batches = run_in_parallel(
        spark,
        [partial(read_batch, path) for path in require_existing_paths(spark, paths)],
    )
    return union_sources(
        [add_constants(df, batch_no=n) for n, df in enumerate(batches, 1)]
    )


def read_population(
    spark: SparkSession,
    root: Path,
    table_code: str = POPULATION_TABLE,
    fields: Mapping[str, tuple[str, str]] = POPULATION_FIELDS | FLOW_FIELDS,
) -> DataFrame:
    """Read `population_stats` from the pages in `root/<table_code>/`, numbered by page and record.

    JSON has no header, so a field in `fields` is considered missing if it is null in every record.
    Its column is then dropped, so any job that needs it fails.
    """
    records = scan_statistics_table(spark, root, table_code, fields)
    counts = records.agg(*(count(name).alias(name) for name in fields)).first().asDict()
    missing_columns = [
        name for name in POPULATION_FIELDS | FLOW_FIELDS if not counts.get(name)
    ]
    require_columns(
        records.drop(*missing_columns),
        REQUIRED_COLUMNS["population_stats"],
        f"table {table_code}",
    )
    numbered_df = add_row_numbers(records, ["file_path", "record_no"], "record_id")
    renamed_df = numbered_df.withColumnRenamed("landed_at", "fetched_at")
    return _apply_table_schema(renamed_df, "population_stats").drop(*missing_columns)


def read_form_entries(
    spark: SparkSession, paths: Paths, province: str | None = None
) -> DataFrame:
    """Read `form_entries` from exports for a single `province`, or from one folder per province.

    The steward column is included only if at least one export still has it. In that case it also
    remains in a working table until the application ends, because it is needed to redact names
    from notes.
    """
    files = read_files(spark, paths)
    if province:
        files = add_constants(files, province=province)
    records = filter_valid_rows(parse_form_records(files, list(FORM_HEADERS)))
    entries = apply_schema(to_form_entries(records), SCHEMAS["form_entries"])
    return (
        entries.drop("databewaker")
        if records.filter("has_steward").isEmpty()
        else entries
    )


def read_survey_exports(
    spark: SparkSession, paths: Paths, geolevel: str | None = None
) -> DataFrame:
    """Read `survey_exports` from cross-tabs for one `geolevel`, or from one folder per level."""
    exports = read_files(spark, paths).select(
        "file_path",
        (lit(geolevel) if geolevel else parent_folder_name()).alias("geolevel"),
        utf8_text().alias("csv_text"),
        "landed_at",
    )
    problem = when(col("csv_text").isNull(), "not valid UTF-8")
    return filter_valid_rows(exports.withColumn("problem", problem))


def read_sheet_cells(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `sheet_cells` from `<province>/<workbook>.xlsx` files."""
    cells = parse_workbook_cells(
        read_files(spark, paths), carry=["file_path", "province"]
    )
    workbook_cells = cells.withColumn(
        "workbook", regexp_replace(file_name(), r"\.xlsx\z", "")
    )
    columns = StructType.fromDDL(SCHEMAS["sheet_cells"]).names
    return filter_valid_rows(
        workbook_cells.select("file_path", *columns, "problem")
    ).drop("file_path")


def _read_large_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file in parallel splits, or a workbook whole (zip archives are not splittable)."""
    if path.endswith(".csv"):
        return _read_csv(spark, path, table, ";")
    return _apply_table_schema(_scan_sheets(spark, path, table), table)


def _read_csv(
    spark: SparkSession, paths: Paths, table: str, separator: str
) -> DataFrame:
    required = _get_source_headers(table, REQUIRED_COLUMNS[table])
    headers = _get_source_headers(table)
    checks = _build_numeric_checks(table, decimal_comma=separator != ",")
    records, _ = read_csv_records(spark, paths, separator, required, headers, checks)
    return _apply_table_schema(
        _select_validated_fields(require_valid_rows(records), table),
        table,
        separator != ",",
    )


def _read_ordered_sheets(spark: SparkSession, paths: Paths, table: str) -> DataFrame:
    records = _scan_sheets(spark, paths, table)
    return _apply_table_schema(
        add_row_numbers(records, ["file_path", "record_no"], "row_id"), table
    )


def _scan_sheets(spark: SparkSession, paths: Paths, table: str) -> DataFrame:
    """Read and validate the records of `table` from workbooks or CSV files.

    Workbook rows end at their last cell, but a CSV record must include every required field.
    """
    required = _get_source_headers(table, REQUIRED_COLUMNS[table])
    records = require_headers(
        parse_file_records(read_files(spark, paths)), [[h] for h in required]
    )
    min_field_count = greatest(*(array_position("header", name) for name in required))
    has_invalid_width = has_extension(".csv") & ~size("fields").between(
        min_field_count, size("header")
    )
    malformed_message = when(
        (col("record_no") > 0) & has_invalid_width | col("is_unclosed"),
        concat(lit("malformed record "), "record_no"),
    )
    fields = array(
        *(
            get_field_by_name(name, "header", "fields")
            for name in _get_source_headers(table)
        )
    )
    problem = coalesce("problem", malformed_message).alias("problem")
    selected_df = records.select(
        "file_path", "record_no", fields.alias("fields"), problem
    )
    checks = _build_numeric_checks(table, decimal_comma=True)
    valid_df = filter_valid_rows(
        selected_df.withColumn("problem", coalesce("problem", *checks))
    )
    return _select_validated_fields(valid_df, table).filter("record_no > 0")


def _build_numeric_checks(table: str, decimal_comma: bool) -> list[Column]:
    """Build one check per required numeric field, yielding an error message for invalid values."""
    headers, checks = _get_source_headers(table), []
    for index, column in enumerate(StructType.fromDDL(SCHEMAS[table])):
        if column.name in REQUIRED_COLUMNS[table] and isinstance(
            column.dataType, NumericType
        ):
            raw_value = col("fields")[index]
            normalized = (
                replace(raw_value, lit(","), lit(".")) if decimal_comma else raw_value
            )
            is_invalid = ~normalized.rlike(
                f"{NUMBER_PATTERN}|{_MISSING_NUMBER_PATTERN}"
            )
            checks.append(
                when(is_invalid, concat(lit(f"{headers[index]} holds "), raw_value))
            )
    return checks


def _select_validated_fields(valid_df: DataFrame, table: str) -> DataFrame:
    """Expand the `fields` array of validated records into one column per source header."""
    fields = (
        col("fields")[index].alias(name)
        for index, name in enumerate(_get_source_headers(table))
    )
    return valid_df.select(*valid_df.drop("fields").columns, *fields)


def _get_source_headers(table: str, columns: Sequence[str] | None = None) -> list[str]:
    """Return the supplier headers for `columns`, defaulting to all of the table's columns."""
    columns = columns or StructType.fromDDL(SCHEMAS[table]).names
    return [SOURCE_HEADERS.get(table, {}).get(name, name) for name in columns]


def _apply_table_schema(
    raw_df: DataFrame, table: str, decimal_comma: bool = True
) -> DataFrame:
    return apply_schema(
        raw_df, SCHEMAS[table], SOURCE_HEADERS.get(table), decimal_comma
    )
