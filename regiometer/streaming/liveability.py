"""Streaming regional liveability means, updated incrementally as scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from regiometer.plans.liveability.scores import (
    PUBLISHED_MEASURES,
    select_finite_scores,
    enrich_scores_with_regions,
)
from regiometer.sources.tables import read_tables
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import resolve_output_folder
from regiometer.streaming.arrivals import add_to_totals, read_source_stream, drain


def stream_liveability_means(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the liveability means per region and year without rereading earlier scores.

    The `means` table stores each mean as a running sum and count, incremented by each micro-batch.
    Lookups run per micro-batch so that hot keys can be spread across partitions, which a streaming
    join cannot do.
    """
    output = resolve_output_folder(spark, output_dir)
    lookup_tables = read_tables(
        spark, input_dir, "code_corrections", "neighbourhood_crosswalk"
    )
    scores = select_finite_scores(
        read_source_stream(spark, input_dir, "neighbourhood_scores"), PUBLISHED_MEASURES
    )
    means = StoredTable(spark, output / "means", ["corop_naam", "year"])

    def update_means(batch: DataFrame, batch_label: str) -> None:
        enriched_scores = enrich_scores_with_regions(batch, *lookup_tables).dropna(
            subset=means.keys
        )
        increments = enriched_scores.groupBy(means.keys).agg(
            count("*").alias("n_rows"),
            *(F.sum(measure).alias(f"{measure}_sum") for measure in PUBLISHED_MEASURES),
            *(
                count(measure).alias(f"{measure}_count")
                for measure in PUBLISHED_MEASURES
            ),
        )
        add_to_totals(means, increments, batch_label)

    drain(scores, output / "checkpoint", update_means)
    mean_columns = [
        try_divide(f"{m}_sum", f"{m}_count").alias(m) for m in PUBLISHED_MEASURES
    ]
    return means.read().select(*means.keys, "n_rows", *mean_columns)
