"""D_40a, D_40b and D_41a: gross additions, net additions and the affordable share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from regiometer.operators.filters import filter_in_list
from regiometer.operators.reshape import split_long_indicators, unpivot_wide
from regiometer.operators.unions import union_sources
from regiometer.plans.construction.history import normalize_history
from regiometer.plans.construction.records import (
    FIRST_BATCH_YEAR,
    compute_construction_metrics,
)
from regiometer.plans.indicators import SERIES_KEYS, apply_layouts
from regiometer.sources.tables import read_tables
from regiometer.storage.publication import publish_indicators
from regiometer.storage.workspace import materialize, resolve_output_folder

# Maps each indicator's code in the historical data to its portal code.
CODES = {"d_40a": "D_40a", "d_40b": "D_40b", "d_41a": "D_41a"}


def build_construction_series(
    history: DataFrame,
    records: DataFrame,
    areas: DataFrame,
    first_year: int = FIRST_BATCH_YEAR,
) -> DataFrame:
    """Union the history of the three indicators with the yearly batch metrics, in long format.

    Rows are not deduplicated; use `ConstructionStore` for a series with one value per year.
    """
    batch_metrics = compute_construction_metrics(records, areas, first_year).select(
        "geoitem",
        lit("corop_code").alias("geolevel"),
        col("year").cast("string").alias("period"),
        *(col(code).cast("double") for code in CODES),
    )
    history_metrics = filter_in_list(normalize_history(history), "indicator", CODES)
    return union_sources(
        [
            history_metrics,
            unpivot_wide(batch_metrics, SERIES_KEYS, "indicator", "value"),
        ]
    )


def regional_construction(
    spark: SparkSession, input_dir: str, first_year: int = FIRST_BATCH_YEAR
) -> DataFrame:
    """Build the three construction series from the input tables without publishing them."""
    table_names = ["construction_history", "building_records", "geo_areas"]
    return build_construction_series(
        *read_tables(spark, input_dir, *table_names), first_year
    )


def construction_datasets(series: DataFrame) -> dict[str, DataFrame]:
    tables = split_long_indicators(series, "indicator", list(CODES))
    return apply_layouts(
        {CODES[indicator]: table for indicator, table in tables.items()}
    )


def construction_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_BATCH_YEAR,
) -> DataFrame:
    """Publish gross additions, net additions and the affordable share, sorted by area and year.

    The input may also be a history file and ordered batch files (`deliveries.read_batches`).
    """
    series = materialize(regional_construction(spark, input_dir, first_year))
    publish_indicators(
        spark, construction_datasets(series), resolve_output_folder(spark, output_dir)
    )
    return series
