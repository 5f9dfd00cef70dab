"""Missed refresh detection and monthly forward fill for manually entered series."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    element_at,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    lead,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
    when,
    year,
)

from regiometer.functions.periods import MONTH_NAMES, month_period
from regiometer.operators.aggregates import get_latest_per_key
from regiometer.plans.forms.entries import (
    FORM_SERIES_KEYS,
    export_precedence,
    filter_valid_entries,
)
from regiometer.sources.tables import read_table

# Inclusive bounds of the current reporting period, as month start dates.
FIRST_MONTH = date(2025, 1, 1)
LAST_MONTH = date(2026, 12, 1)

MONTHLY_FREQUENCY = "maandelijks"

# Matches a JSON array of strings. `from_json` alone would also accept numbers and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_JSON_WHITESPACE}'
)
_JSON_STRING_ARRAY = rf"^{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?\]{_JSON_WHITESPACE}\z"


def form_missed_refreshes(
    spark: SparkSession,
    input_dir: str,
    first: date = FIRST_MONTH,
    last: date = LAST_MONTH,
) -> DataFrame:
    """Find months in which a series was due under its latest refresh schedule but has no value."""
    entries = filter_valid_entries(read_table(spark, input_dir, "form_entries"))
    entry_date = col("entry_date")
    month = col("month")
    schedule = col("verversingsfrequentie")
    recency = when(
        schedule.rlike(_JSON_STRING_ARRAY), struct(entry_date, "source_file", "row_no")
    )
    # The collected set is bounded: at most one date per day of the period for each series.
    series = entries.groupBy(*FORM_SERIES_KEYS).agg(
        from_json(max_by(schedule, recency), "array<string>").alias("due"),
        collect_set(when(month.between(first, last), entry_date)).alias("days"),
        F.max(when(month < first, entry_date)).alias("before_period"),
    )
    due_labels = array(
        element_at(lit(MONTH_NAMES), F.month(month)), lit(MONTHLY_FREQUENCY)
    )
    has_entry = exists("days", lambda day: trunc(day, "month") == month)
    previous_entry_date = greatest(
        "before_period", array_max(F.filter("days", lambda day: day < month))
    )
    return (
        series.withColumn("due", transform("due", lambda label: lower(label)))
        .withColumn("month", _explode_months(lit(first), lit(last)))
        .filter(arrays_overlap("due", due_labels) & ~has_entry)
        .select(
            *FORM_SERIES_KEYS,
            month_period(month).alias("period"),
            previous_entry_date.alias("last_entry_on"),
        )
    )


def form_monthly_carry_forward(
    spark: SparkSession,
    input_dir: str,
    first: date = FIRST_MONTH,
    last: date = LAST_MONTH,
) -> DataFrame:
    """Forward-fill each series so that every month has its most recent value.

    `age_months` measures staleness. Entries are first deduplicated to one per month, with earlier
    entries clamped to the period's first month, so the period length bounds each window partition.
    """
    entries = filter_valid_entries(read_table(spark, input_dir, "form_entries"))
    month = col("month")
    month_start = col("month_start")
    candidates = entries.filter(month <= last).select(
        *FORM_SERIES_KEYS,
        greatest(month, lit(first)).alias("since"),
        month,
        "invoerveld",
        struct("entry_date", *export_precedence()).alias("recency"),
    )
    next_entry_month = lead("since").over(
        Window.partitionBy(*FORM_SERIES_KEYS).orderBy("since")
    )
    return (
        get_latest_per_key(candidates, [*FORM_SERIES_KEYS, "since"], ["recency"])
        .withColumn("until", coalesce(add_months(next_entry_month, -1), lit(last)))
        .withColumn("month_start", _explode_months(col("since"), col("until")))
        .select(
            *FORM_SERIES_KEYS,
            month_period(month_start).alias("period"),
            month_start,
            col("invoerveld").alias("value"),
            (_month_index(month_start) - _month_index(month)).alias("age_months"),
        )
    )


def _explode_months(first: Column, last: Column) -> Column:
    return explode(sequence(first, last, expr("INTERVAL 1 MONTH")))


def _month_index(date_column: Column) -> Column:
    return year(date_column) * 12 + F.month(date_column)
