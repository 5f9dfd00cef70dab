"""Streaming upsert of the latest population figures, handling out-of-order revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from regiometer.operators.aggregates import get_latest_per_key
from regiometer.plans.population.figures import (
    FIGURE_KEYS,
    REVISION_ORDER,
    with_figure_keys,
)
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import resolve_output_folder
from regiometer.streaming.arrivals import read_source_stream, upsert_changes


def stream_population_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record per region and period into `figures`.

    Records are ordered by download time, so a late-arriving older one only increments `n_records`.
    """
    output = resolve_output_folder(spark, output_dir)
    records = with_figure_keys(
        read_source_stream(spark, input_dir, "population_stats")
    ).select(*FIGURE_KEYS, "record_id", "bevolking_eind", "fetched_at")
    latest_records = get_latest_per_key(
        records, FIGURE_KEYS, REVISION_ORDER, count("*").alias("n_records")
    )
    figures = StoredTable(spark, output / "figures", FIGURE_KEYS)
    upsert_changes(latest_records, output / "checkpoint", figures)
    return figures.read()
