"""Data quality reports for users of the data entry form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    struct,
    trunc,
    when,
)

from regiometer.functions.columns import prevent_pushdown
from regiometer.functions.periods import (
    extract_first_date_text,
    parse_long_date,
    month_period,
)
from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.joins import lookup
from regiometer.plans.forms.entries import (
    FILE_MONTH_KEYS,
    FORM_SERIES_KEYS,
    parse_entry_dates,
    entry_reject_reason,
    filter_valid_entries,
)
from regiometer.sources.tables import read_table
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import resolve_output_folder


def form_entry_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every entry that would be silently dropped from publication, with its `reason`.

    An entry is `shadowed` if an earlier valid row in the same file has the same series and month.
    Rejects are written to `quarantine`, excluding the steward and the free-text note.
    """
    entries = parse_entry_dates(read_table(spark, input_dir, "form_entries")).select(
        *FILE_MONTH_KEYS,
        "row_no",
        "invoerveld",
        "date_text",
        entry_reject_reason().alias("fault")
    )
    duplicate_keys = (
        entries.filter(col("fault").isNull())
        .groupBy(*FILE_MONTH_KEYS)
        .agg(F.min("row_no").alias("topmost"), F.max("row_no").alias("lowest"))
        .filter(col("topmost") < col("lowest"))
    )
    reason = coalesce("fault", when(col("row_no") > col("topmost"), "shadowed"))
    output_columns = ["source_file", "row_no", "indicator_nr", "date_text", "reason"]
    rejects = (
        lookup(entries, duplicate_keys, FILE_MONTH_KEYS)
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .select(*output_columns, "province", "invoerveld")
    )
    return save_table(
        rejects, resolve_output_folder(spark, output_dir) / "quarantine"
    ).select(output_columns)


def form_value_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find months with conflicting values across exports; the portal would show every value."""
    entries = filter_valid_entries(read_table(spark, input_dir, "form_entries"))
    candidates = entries.select(*FILE_MONTH_KEYS, "row_no", "invoerveld", "exported_at")
    first_per_file = get_latest_per_key(
        candidates, FILE_MONTH_KEYS, [-col("row_no").cast("bigint")]
    )
    latest_export = F.max(struct("exported_at", "source_file", "invoerveld"))
    return (
        first_per_file.groupBy(*FORM_SERIES_KEYS, "month")
        .agg(
            count("*").alias("n_files"),
            count_distinct("invoerveld").alias("n_values"),
            latest_export["source_file"].alias("latest_file"),
            latest_export["invoerveld"].alias("latest_value"),
        )
        .filter(col("n_values") > 1)
        .withColumn("month", month_period("month"))
        .withColumnRenamed("month", "period")
    )


def form_note_date_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entries whose note mentions a reference date outside their reporting month.

    Only the first date in a note is considered, regardless of its position in the text.
    """
    entries = parse_entry_dates(read_table(spark, input_dir, "form_entries"))
    return (
        entries.dropna(subset=["toelichting"])
        .withColumn("mention", prevent_pushdown(extract_first_date_text("toelichting")))
        .withColumn("note_date", prevent_pushdown(parse_long_date("mention")))
        .filter(trunc("note_date", "month") != col("month"))
        .withColumn("days_off", datediff("entry_date", "note_date"))
        .select(
            "source_file",
            "row_no",
            "indicator_nr",
            "entry_date",
            "note_date",
            "days_off",
        )
    )
