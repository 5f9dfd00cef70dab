"""Regression and clustering models over the five liveability dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, upper

from regiometer.operators.aggregates import exact_mean
from regiometer.operators.learning import fit_least_squares, fit_kmeans
from regiometer.operators.ordering import add_row_numbers
from regiometer.plans.liveability.scores import (
    DIMENSIONS,
    select_finite_scores,
    enrich_scores_with_regions,
    read_score_inputs,
)
from regiometer.sources.tables import read_table
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import resolve_output_folder

MIN_ROWS_TO_FIT = 30


def liveability_driver_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression of the overall score on the five dimensions per region."""
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    valid_scores = select_finite_scores(scores).drop("year").dropna()
    enriched = enrich_scores_with_regions(valid_scores, corrections, crosswalk).dropna(
        subset="corop_naam"
    )
    fits = fit_least_squares(enriched, ["corop_naam"], DIMENSIONS, "lbm")
    return fits.filter(col("n_rows") >= MIN_ROWS_TO_FIT)


def neighbourhood_typology(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    n_types: int = 5,
) -> DataFrame:
    """Cluster neighbourhoods on the five dimensions so that similar ones can be compared.

    K-means is initialized from equal-sized buckets of the amenities score, which separates urban
    from rural areas. The result is deterministic and independent of row order and partitioning.
    The cluster centroids are saved as `centres`.
    """
    scores = read_table(spark, input_dir, "neighbourhood_scores").filter(
        col("jaar") == year
    )
    features = (
        select_finite_scores(scores, DIMENSIONS)
        .dropna()
        .groupBy(upper("bu_code").alias("bu_code"))
        .agg(*(exact_mean(dimension).alias(dimension) for dimension in DIMENSIONS))
    )
    ranked = add_row_numbers(features, ["vrz", "bu_code"], "place")
    initial_cluster = floor((col("place") - 1) * n_types / max(ranked.count(), 1))
    clustered, centroids = fit_kmeans(ranked, DIMENSIONS, initial_cluster, "type_no")
    save_table(centroids, resolve_output_folder(spark, output_dir) / "centres")
    return clustered.drop("place")
