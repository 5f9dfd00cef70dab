"""Compare net construction with the housing shortage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from regiometer.functions.ratios import percent_of
from regiometer.operators.aggregates import group_net, total
from regiometer.operators.joins import lookup
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    WITHDRAWALS_COLUMN,
    batch_year,
)
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.plans.shortage.indicators import (
    POSITION_KEYS,
    extract_count_row,
    get_area_positions,
)
from regiometer.plans.shortage.layouts import COUNTS_2023
from regiometer.sources.tables import read_tables


def shortage_versus_construction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each region's 2023 shortage, in dwellings, with its net additions since then.

    `covered_in` is the first year in which the running total reached the shortage.
    """
    cells, records, areas = read_tables(
        spark, input_dir, "sheet_cells", "building_records", "geo_areas"
    )
    balances = extract_count_row(cells, COUNTS_2023.shortage, "balance").dropna(
        subset="balance"
    )
    regions = lookup(
        get_area_positions(filter_areas_by_level(areas, "cr")),
        balances,
        POSITION_KEYS,
        "inner",
    ).select(
        "geoitem", col("area_name").alias("corop"), F.abs("balance").alias("shortage")
    )
    annual_net_additions = group_net(
        records.withColumn("year", batch_year()),
        ["corop", "year"],
        ADDITIONS_COLUMN,
        WITHDRAWALS_COLUMN,
    )
    running_total = F.sum("net").over(Window.partitionBy("corop").orderBy("year"))
    is_covered = col("so_far") >= col("shortage")
    return (
        regions.join(
            annual_net_additions.withColumn("so_far", running_total), "corop", "left"
        )
        .groupBy("corop", "geoitem", "shortage")
        .agg(
            total("net").alias("net_built"),
            percent_of(total("net"), "shortage").alias("covered_pct"),
            F.min(when(is_covered, col("year"))).alias("covered_in"),
        )
        .drop("corop")
    )
