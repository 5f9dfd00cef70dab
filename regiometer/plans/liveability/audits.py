"""Audits of how code corrections and crosswalk matching affect the regional means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper, when

from regiometer.functions.numbers import finite_or_null
from regiometer.operators.aggregates import group_mean
from regiometer.operators.filters import filter_in_list
from regiometer.operators.joins import lookup
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.geography.upkeep import resolve_correction_chains
from regiometer.plans.liveability.scores import (
    PUBLISHED_YEARS,
    enrich_scores_with_regions,
    read_score_inputs,
)
from regiometer.sources.tables import read_table


def neighbourhood_scores_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every score row with its corrected code, crosswalk membership flag and region.

    Crosswalk codes are not normalized here, so scores whose crosswalk entry is in lower case are
    reported as non-members.
    """
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    selected = scores.select(
        col("bu_code").alias("source_code"),
        "bu_code",
        "jaar",
        finite_or_null("lbm").alias("lbm"),
    )
    enriched = enrich_scores_with_regions(
        selected, corrections, crosswalk, crosswalk_as_written=True
    )
    return enriched.select(*selected.columns, "is_member", "corop_naam")


def unmatched_neighbourhood_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report corrected codes excluded from the regional means, with the reason and row counts."""
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    regions = build_area_code_lookup(
        read_table(spark, input_dir, "geo_areas"), "cr", "corop_naam"
    )
    selected = scores.select(upper("bu_code").alias("source_code"), "bu_code", "jaar")
    enriched_crosswalk = lookup(crosswalk, regions, "corop_naam")
    reason = (
        when(col("bu_code").isNull(), "null_code")
        .when(~col("is_member"), "not_in_crosswalk")
        .when(col("corop_naam").isNull(), "no_region")
        .otherwise("unknown_region")
    )
    return (
        enrich_scores_with_regions(
            selected, corrections, enriched_crosswalk, ["corop_naam", "geoitem"]
        )
        .filter(col("geoitem").isNull())
        .groupBy("bu_code", reason.alias("reason"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("source_code") != col("bu_code")).alias("n_corrected"),
            F.min("jaar").alias("first_year"),
            F.max("jaar").alias("last_year"),
        )
    )


def correction_chain_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare MO_10a under single-hop corrections and fully resolved correction chains.

    Returns the row count and mean score for both strategies, per region and published year.
    Codes in a cycle are left uncorrected in the resolved result.
    """
    scores, corrections, crosswalk = read_score_inputs(spark, input_dir)
    regions = build_area_code_lookup(
        read_table(spark, input_dir, "geo_areas"), "cr", "corop_naam"
    )
    resolved_corrections = resolve_correction_chains(spark, input_dir).select(
        lit(1).alias("row_id"),
        "buurt_code",
        col("final_code").alias("buurt_code_correctie"),
    )
    selected = filter_in_list(scores, "jaar", PUBLISHED_YEARS).select(
        "bu_code", "jaar", "lbm"
    )

    def compute_means(code_corrections: DataFrame, suffix: str) -> DataFrame:
        means = group_mean(
            enrich_scores_with_regions(selected, code_corrections, crosswalk),
            ["corop_naam", "jaar"],
            ["lbm"],
        )
        return means.toDF("corop_naam", "year", f"n_{suffix}", f"lbm_{suffix}")

    return (
        compute_means(corrections, "published")
        .join(
            compute_means(resolved_corrections, "resolved"),
            ["corop_naam", "year"],
            "full",
        )
        .join(regions, "corop_naam")
        .fillna(0, ["n_published", "n_resolved"])
        .select(
            "geoitem",
            "year",
            "n_published",
            "n_resolved",
            "lbm_published",
            "lbm_resolved",
        )
    )
