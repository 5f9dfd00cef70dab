"""Map neighbourhood scores with possibly outdated codes to the current geography."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, upper

from regiometer.functions.numbers import finite_or_null
from regiometer.operators.balance import fits_broadcast
from regiometer.operators.joins import lookup
from regiometer.operators.lookups import (
    attach_parent_region,
    correct_codes,
    build_correction_links,
)
from regiometer.operators.quality import require_columns
from regiometer.sources.tables import read_tables

# Physical environment, safety, cohesion, amenities and housing; `lbm` is the overall score.
DIMENSIONS = ("fys", "onv", "soc", "vrz", "won")
MEASURES = ("lbm", *DIMENSIONS)

# Published measures mapped to their indicator codes, and the years to publish.
PUBLISHED_MEASURES = {"lbm": "MO_10a", "fys": "D_39a", "vrz": "D_39aa"}
PUBLISHED_YEARS = (2014, 2018, 2020, 2022, 2024)


def read_score_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the scores, code corrections and crosswalk tables."""
    table_names = [
        "neighbourhood_scores",
        "code_corrections",
        "neighbourhood_crosswalk",
    ]
    return read_tables(spark, input_dir, *table_names)


def select_finite_scores(
    scores: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Select `bu_code`, `year` and `measures`, replacing NaN and infinite scores with null."""
    finite_cols = (finite_or_null(measure).alias(measure) for measure in measures)
    return scores.select("bu_code", col("jaar").alias("year"), *finite_cols)


def enrich_scores_with_regions(
    scores: DataFrame,
    corrections: DataFrame,
    crosswalk: DataFrame,
    parent_cols: Sequence[str] = ("corop_naam",),
    crosswalk_as_written: bool = False,
) -> DataFrame:
    """Uppercase and correct `bu_code`, then add `is_member` and the crosswalk's `parent_cols`.

    If both lookup tables can be broadcast, the scores are not shuffled. Otherwise, their codes are
    first resolved into a single lookup table so that the scores are shuffled once instead of twice.
    """
    require_columns(scores, ["bu_code"], "neighbourhood_scores")
    require_columns(
        crosswalk, ["row_id", "bu_code", *parent_cols], "neighbourhood_crosswalk"
    )
    if not crosswalk_as_written:
        crosswalk = crosswalk.withColumn("bu_code", upper("bu_code"))

    def resolve_codes(df: DataFrame, code_col: str) -> DataFrame:
        corrected = correct_codes(df, code_col, corrections)
        return attach_parent_region(corrected, code_col, crosswalk, parent_cols)

    if fits_broadcast(corrections, crosswalk):
        return resolve_codes(scores, "bu_code")

    codes = (
        build_correction_links(corrections)
        .select("code")
        .union(crosswalk.select("bu_code"))
    )
    distinct_codes = codes.dropna().distinct().withColumn("current_code", col("code"))
    code_lookup = resolve_codes(distinct_codes, "current_code")
    return (
        lookup(scores.withColumn("code", upper("bu_code")), code_lookup, "code")
        .withColumn("bu_code", coalesce("current_code", "code"))
        .drop("code", "current_code")
        .fillna({"is_member": False})
    )
