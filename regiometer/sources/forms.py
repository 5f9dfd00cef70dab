"""Parse CSV and workbook exports of the manual-entry form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_sort,
    col,
    exists,
    lit,
    size,
    struct,
    transform,
    when,
)

from regiometer.functions.csv_text import get_field_by_name
from regiometer.sources.mixed import parse_file_records, require_headers
from regiometer.sources.schemas import SOURCE_HEADERS

FORM_HEADERS = SOURCE_HEADERS["form_entries"]

# Some exports have the entry date under this header.
FALLBACK_DATE_HEADER = "period"

REQUIRED_HEADERS = [
    [FORM_HEADERS["datum_van_invoer"], FALLBACK_DATE_HEADER],
    [FORM_HEADERS["indicator_nr"]],
    [FORM_HEADERS["invoerveld"]],
]


def has_steward_header() -> Column:
    """Return whether an export has the data steward name column."""
    return array_contains("header", FORM_HEADERS["databewaker"])


def parse_form_records(
    files: DataFrame, columns: Sequence[str], include_other_fields: bool = False
) -> DataFrame:
    """Extract the requested `form_entries` columns from each record, using its file's header.

    The row with `record_no` 0 holds file-level metadata: it reports `has_steward`, and is the only
    row for a file with a `problem`. Columns that are not requested never leave the task.

    With `include_other_fields`, add `is_filled` (whether any column is non-empty) and
    `other_fields` (the `header` and `value` of every remaining column except the steward's).
    """
    default_date_header = FORM_HEADERS["datum_van_invoer"]
    date_header = when(
        array_contains("header", default_date_header), default_date_header
    ).otherwise(FALLBACK_DATE_HEADER)
    headers = FORM_HEADERS | {"datum_van_invoer": date_header}
    passthrough_columns = ["file_path", "province", "landed_at"]
    excluded_headers = [lit(headers[name]) for name in [*columns, "databewaker"]]
    other_headers = array_sort(
        array_except(array_compact("header"), array(*excluded_headers, lit("")))
    )

    def to_field_struct(name: Column) -> Column:
        return struct(
            name.alias("header"),
            get_field_by_name(name, "header", "fields").alias("value"),
        )

    is_filled = exists(F.slice("fields", 1, size("header")), lambda field: field != "")
    extra_columns = [
        is_filled.alias("is_filled"),
        transform(other_headers, to_field_struct).alias("other_fields"),
    ]
    return require_headers(
        parse_file_records(files, passthrough_columns), REQUIRED_HEADERS
    ).select(
        *passthrough_columns,
        "record_no",
        *(
            get_field_by_name(headers[name], "header", "fields").alias(name)
            for name in columns
        ),
        *(extra_columns if include_other_fields else []),
        has_steward_header().alias("has_steward"),
        "problem",
    )


def to_form_entries(records: DataFrame) -> DataFrame:
    """Return the data rows of valid `parse_form_records` output, with `form_entries` names."""
    column_mapping = {
        "file_path": "source_file",
        "record_no": "row_no",
        "landed_at": "exported_at",
    }
    return (
        records.filter(col("record_no") > 0)
        .drop("has_steward")
        .withColumnsRenamed(column_mapping)
    )
