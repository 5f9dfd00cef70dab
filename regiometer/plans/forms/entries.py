"""Date parsing, validation and monthly deduplication of form entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, trunc, when

from regiometer.functions.columns import prevent_pushdown
from regiometer.functions.periods import (
    effective_date,
    effective_date_text,
    month_period,
)
from regiometer.functions.text import empty_to_null
from regiometer.operators.quality import require_columns
from regiometer.operators.reshape import pivot_first
from regiometer.plans.indicators import SERIES_KEYS

# The name of the data steward is personal data.
STEWARD_COLUMN = "databewaker"

FORM_LEVEL = "prov_id"

# A series is identified by province and indicator, across all files.
FORM_SERIES_KEYS = ("province", "indicator_nr")

# Deduplication key: only the first entry per file, series and month is kept.
FILE_MONTH_KEYS = ("source_file", *FORM_SERIES_KEYS, "month")

_REQUIRED_COLUMNS = [
    "source_file",
    "row_no",
    "province",
    "indicator_nr",
    "invoerveld",
    "datum_van_invoer",
]


def parse_entry_dates(entries: DataFrame) -> DataFrame:
    """Add `date_text` and parse it into `entry_date` and `month`, both null if parsing fails."""
    require_columns(entries, _REQUIRED_COLUMNS, "form_entries")
    date_override = col("peildatum") if "peildatum" in entries.columns else lit("")
    return (
        entries.withColumn(
            "date_text", effective_date_text(date_override, "datum_van_invoer")
        )
        .withColumn(
            "entry_date",
            prevent_pushdown(effective_date(date_override, "datum_van_invoer")),
        )
        .withColumn("month", trunc("entry_date", "month"))
    )


def entry_reject_reason() -> Column:
    """Return the first validation failure for a row from `parse_entry_dates`, or null if valid."""
    return (
        when(col("date_text").isNull(), "no_date")
        .when(col("entry_date").isNull(), "bad_date")
        .when(empty_to_null("indicator_nr").isNull(), "no_code")
        .when(empty_to_null("invoerveld").isNull(), "no_value")
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Parse entry dates, keep only valid entries and drop the steward column."""
    has_code_and_value = (col("indicator_nr") != "") & (col("invoerveld") != "")
    return (
        parse_entry_dates(entries)
        .drop(STEWARD_COLUMN)
        .filter(has_code_and_value & col("entry_date").isNotNull())
    )


def export_precedence() -> list[Column]:
    """Return sort keys for ascending precedence: the latest export's first row sorts last."""
    return [col("exported_at"), col("source_file"), -col("row_no").cast("bigint")]


def get_monthly_values(entries: DataFrame) -> DataFrame:
    """Return the first valid `value` per `source_file`, `indicator`, province and month."""
    first_values = (
        filter_valid_entries(entries)
        .groupBy(*FILE_MONTH_KEYS)
        .agg(min_by("invoerveld", "row_no").alias("value"))
    )
    return first_values.select(
        "source_file", col("indicator_nr").alias("indicator"), *_series_keys(), "value"
    )


def form_entries(
    entries: DataFrame, codes: Sequence[str] | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Pivot an export to one row per province and month, with one column per indicator code.

    `codes` defaults to all codes found in the data. `per` lists additional grouping columns.
    """
    group_keys = [*per, "province", "month"]
    pivoted = pivot_first(
        filter_valid_entries(entries),
        group_keys,
        "indicator_nr",
        "invoerveld",
        "row_no",
        codes,
    )
    # Rename by position, because codes that differ only in case are ambiguous column names in Spark.
    code_columns = pivoted.columns[len(group_keys) :]
    positional_names = [str(index) for index in range(len(code_columns))]
    with_series_keys = pivoted.toDF(*group_keys, *positional_names).select(
        *per, *_series_keys(), *positional_names
    )
    return with_series_keys.toDF(*per, *SERIES_KEYS, *code_columns)


def combine_form_entries(
    entries: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Apply `form_entries` per source file, so a month present in two exports yields two rows."""
    return form_entries(entries, codes, per=["source_file"])


def _series_keys() -> list[Column]:
    return [
        col("province").alias("geoitem"),
        lit(FORM_LEVEL).alias("geolevel"),
        month_period("month").alias("period"),
    ]
