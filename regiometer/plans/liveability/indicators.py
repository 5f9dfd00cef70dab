"""MO_10a, D_39a and D_39aa: mean liveability, physical environment and amenities per region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from regiometer.operators.aggregates import group_mean
from regiometer.operators.filters import filter_in_list
from regiometer.operators.quality import require_columns, require_rows
from regiometer.operators.reshape import split_wide_indicators
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.indicators import SERIES_KEYS, apply_layouts
from regiometer.plans.liveability.scores import (
    PUBLISHED_MEASURES,
    PUBLISHED_YEARS,
    enrich_scores_with_regions,
    read_score_inputs,
)
from regiometer.sources.tables import read_table
from regiometer.storage.publication import publish_indicators
from regiometer.storage.workspace import materialize, resolve_output_folder


def aggregate_liveability_scores(
    scores: DataFrame,
    corrections: DataFrame,
    crosswalk: DataFrame,
    areas: DataFrame,
    years: Sequence[int] = PUBLISHED_YEARS,
) -> DataFrame:
    """Compute yearly means of the three published measures for each region in `areas`.

    All score rows have equal weight, even when a correction merges two neighbourhoods.
    """
    required_cols = ["bu_code", "jaar", *PUBLISHED_MEASURES]
    selected = require_columns(scores, required_cols, "neighbourhood_scores").select(
        required_cols
    )
    enriched = enrich_scores_with_regions(
        filter_in_list(selected, "jaar", years), corrections, crosswalk
    )
    means = group_mean(enriched, ["corop_naam", "jaar"], list(PUBLISHED_MEASURES))
    return means.join(
        build_area_code_lookup(areas, "cr", "corop_naam"), "corop_naam"
    ).select(
        "geoitem",
        lit("corop_id").alias("geolevel"),
        col("jaar").cast("string").alias("period"),
        *(
            col(measure).alias(code.lower())
            for measure, code in PUBLISHED_MEASURES.items()
        ),
    )


def regional_liveability(
    spark: SparkSession, input_dir: str, years: Sequence[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Return the three liveability means per region and year, without publishing them."""
    areas = read_table(spark, input_dir, "geo_areas")
    return aggregate_liveability_scores(
        *read_score_inputs(spark, input_dir), areas, years
    )


def liveability_datasets(means: DataFrame) -> dict[str, DataFrame]:
    """Build the three indicator datasets.

    Fails on empty input, which indicates a bad crosswalk and must not overwrite the portal's data.
    """
    require_rows(means, "no neighbourhood score matches the crosswalk")
    code_by_column = {code.lower(): code for code in PUBLISHED_MEASURES.values()}
    tables = split_wide_indicators(means, SERIES_KEYS, list(code_by_column))
    return apply_layouts(
        {code_by_column[column]: table for column, table in tables.items()}
    )


def liveability_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PUBLISHED_YEARS,
) -> DataFrame:
    """Publish mean liveability, physical-environment and amenities scores per region and year.

    Scores can also be read from CSV files (`deliveries.read_scores`). Nothing is published
    if a required column is missing or no score matches the crosswalk.
    """
    means = materialize(regional_liveability(spark, input_dir, years))
    publish_indicators(
        spark, liveability_datasets(means), resolve_output_folder(spark, output_dir)
    )
    return means
