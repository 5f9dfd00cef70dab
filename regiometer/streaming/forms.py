"""Streaming upsert of the latest value of each manually entered indicator from form exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiometer.functions.periods import month_period
from regiometer.operators.aggregates import get_latest_per_key
from regiometer.plans.forms.entries import export_precedence, filter_valid_entries
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import resolve_output_folder
from regiometer.streaming.arrivals import read_source_stream, upsert_changes


def stream_form_current_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest exported value per province, indicator and month into `values`.

    Only the columns selected here are stored in the streaming state and the table, so neither
    contains the data steward's name.
    """
    output = resolve_output_folder(spark, output_dir)
    entries = filter_valid_entries(
        read_source_stream(spark, input_dir, "form_entries")
    ).select(
        col("province").alias("geoitem"),
        col("indicator_nr").alias("indicator"),
        month_period("month").alias("period"),
        col("invoerveld").alias("value"),
        "source_file",
        "row_no",
        "exported_at",
    )
    values = StoredTable(spark, output / "values", ["geoitem", "indicator", "period"])
    latest_entries = get_latest_per_key(entries, values.keys, export_precedence())
    upsert_changes(latest_entries, output / "checkpoint", values)
    return values.read().drop("exported_at")
