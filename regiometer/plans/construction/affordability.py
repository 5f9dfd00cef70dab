"""Imputation of the probability that a dwelling is affordable when its price class is missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, struct

from regiometer.functions.ratios import percent_of
from regiometer.operators.aggregates import flagged_percentage, total
from regiometer.operators.joins import lookup
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    AFFORDABLE_CLASSES,
    batch_year,
)
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.sources.literals import create_literal_table
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import materialize, resolve_output_folder

DEFAULT_PRIOR = 0.5


def fit_affordability(records: DataFrame) -> DataFrame:
    """Estimate `p_affordable` per `segment`, with a null-segment fallback row for unseen segments.

    Each segment's rate is shrunk toward the overall rate using Buhlmann-Straub credibility.
    Shrinkage is stronger for segments with fewer records and when between-segment variance is low.
    """
    n, positives = col("n"), col("hits")
    segments = materialize(
        records.dropna(subset="prijsklasse")
        .groupBy(_segment_key())
        .agg(
            count("*").cast("double").alias("n"),
            count_if(_is_affordable()).alias("hits"),
        )
    )
    agg_exprs = [
        count("*"),
        F.sum(n),
        F.sum(positives),
        F.sum(positives / n * positives),
        F.sum(n * n),
    ]
    n_segments, n_records, n_positives, weighted_sum_squares, sum_n_squared = (
        segments.agg(*agg_exprs).first()
    )
    overall_rate = n_positives / n_records if n_segments else DEFAULT_PRIOR
    credibility = lit(0.0)
    if 1 < n_segments < n_records:
        within_variance = (n_positives - weighted_sum_squares) / (
            n_records - n_segments
        )
        excess_sum_squares = (
            weighted_sum_squares
            - n_positives * overall_rate
            - (n_segments - 1) * within_variance
        )
        between_variance = excess_sum_squares / (n_records - sum_n_squared / n_records)
        if between_variance > 0:
            credibility = n / (n + max(within_variance, 0.0) / between_variance)
    probability = credibility * positives / n + (1 - credibility) * overall_rate
    fallback = create_literal_table(
        records.sparkSession, [(overall_rate,)], "p_affordable double"
    )
    fitted = segments.select(
        "segment", least(probability, lit(1.0)).alias("p_affordable")
    )
    return fitted.unionByName(fallback, allowMissingColumns=True)


def score_affordability(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add `p_affordable` using a model returned by `fit_affordability`."""
    (fallback,) = model.filter(col("segment").isNull()).select("p_affordable").first()
    scored = lookup(records.withColumn("segment", _segment_key()), model, "segment")
    return scored.drop("segment").fillna({"p_affordable": fallback})


def affordability_imputation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every record in the latest batch with an affordability model fitted on earlier batches.

    Without imputation, records with no price class count as unaffordable. `is_affordable` holds the
    actual label where known. The model is saved as `model` for scoring later batches.
    """
    records = read_table(spark, input_dir, "building_records")
    latest_batch_no = lit(records.agg(F.max("batch_no")).first()[0])
    fitted = fit_affordability(records.filter(col("batch_no") < latest_batch_no))
    model = save_table(fitted, resolve_output_folder(spark, output_dir) / "model")
    latest_records = records.filter(col("batch_no") == latest_batch_no).select(
        "plan_id",
        "gemeente",
        "huur_koop",
        "woningtype",
        ADDITIONS_COLUMN,
        _is_affordable(),
    )
    return score_affordability(latest_records, model)


def affordable_share_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the affordable share per region and year, imputing records with no price class.

    D_41a, here `published_pct`, counts such dwellings as unaffordable. `unknown_pct` is their share
    of the additions, and `estimated_pct` weights each by a probability fitted on labelled records.
    """
    records, areas = read_tables(spark, input_dir, "building_records", "geo_areas")
    keys = ["corop", batch_year(), "huur_koop", "woningtype", _is_affordable()]
    additions = col(ADDITIONS_COLUMN)
    is_affordable = col("is_affordable")
    segments = records.groupBy(keys).agg(total(additions).alias(ADDITIONS_COLUMN))
    probability = coalesce(is_affordable.cast("double"), "p_affordable")
    shares = (
        score_affordability(segments, fit_affordability(records))
        .groupBy("corop", "year")
        .agg(
            flagged_percentage(additions, is_affordable).alias("published_pct"),
            flagged_percentage(additions, is_affordable.isNull()).alias("unknown_pct"),
            percent_of(total(additions * probability), total(additions)).alias(
                "estimated_pct"
            ),
        )
    )
    with_area_codes = shares.join(build_area_code_lookup(areas, "cr", "corop"), "corop")
    return with_area_codes.select("geoitem", *shares.drop("corop").columns)


def _segment_key() -> Column:
    """Combine tenure and dwelling type into a null-safe composite join key."""
    return struct("huur_koop", "woningtype").alias("segment")


def _is_affordable() -> Column:
    return col("prijsklasse").isin(*AFFORDABLE_CLASSES).alias("is_affordable")
