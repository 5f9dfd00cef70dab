"""Examples of lookups, joins and aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiometer.functions.codes import flag_membership
from regiometer.functions.numbers import finite_or_null
from regiometer.operators import aggregates, joins, lookups
from regiometer.plans.construction.history import build_history_series
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    AFFORDABLE_CLASSES,
    WITHDRAWALS_COLUMN,
)
from regiometer.plans.liveability.scores import PUBLISHED_MEASURES
from regiometer.plans.shortage.indicators import housing_shortage
from regiometer.plans.shortage.layouts import NATIONAL_SHORTAGE
from regiometer.sources.literals import create_literal_table
from regiometer.sources.tables import read_table, read_tables


def current_score_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """`correct_codes`: map each score row to its current neighbourhood code."""
    corrections = read_table(spark, input_dir, "code_corrections")
    return lookups.correct_codes(
        _read_score_codes(spark, input_dir), "bu_code", corrections
    )


def listed_score_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_by_membership`: keep score rows whose uncorrected code is in the crosswalk."""
    crosswalk = read_table(spark, input_dir, "neighbourhood_crosswalk")
    return lookups.filter_by_membership(
        _read_score_codes(spark, input_dir), "bu_code", crosswalk
    )


def score_codes_with_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """`attach_parent_region`: look up each score row's region by its uncorrected code."""
    crosswalk = read_table(spark, input_dir, "neighbourhood_crosswalk")
    return lookups.attach_parent_region(
        _read_score_codes(spark, input_dir), "bu_code", crosswalk
    )


def gross_beside_net(spark: SparkSession, input_dir: str) -> DataFrame:
    """`join_measures`: inner join gross and net additions on area and year."""
    series = build_history_series(read_table(spark, input_dir, "construction_history"))
    gross, net = (
        series.filter(col("indicator") == code).select(
            "geoitem", "year", col("value").alias(code)
        )
        for code in ("d_40a", "d_40b")
    )
    return joins.join_measures(gross, net, ["geoitem", "year"])


def history_with_surface(spark: SparkSession, input_dir: str) -> DataFrame:
    """`attach_region_constant`: add the region's surface area to each history row."""
    history, areas = read_tables(spark, input_dir, "construction_history", "geo_areas")
    history_keys = history.select(
        col("geoitemcode").alias("geoitem"), "variablecode", "periodcode"
    )
    surface_areas = areas.select(
        "geoitem", finite_or_null("area_km2").alias("area_km2")
    )
    return lookups.attach_region_constant(history_keys, "geoitem", surface_areas)


def shortage_beside_national(spark: SparkSession, input_dir: str) -> DataFrame:
    """`create_literal_table`: join each workbook's shortage to its year's fixed national value."""
    national_rows = [
        (str(year), percent) for year, percent in NATIONAL_SHORTAGE.items()
    ]
    national = create_literal_table(
        spark, national_rows, "period string, national double"
    )
    cells, areas = read_tables(spark, input_dir, "sheet_cells", "geo_areas")
    regional = housing_shortage(cells, areas, national={}).select(
        "period", "geoitem", "mo_11a"
    )
    return joins.lookup(regional, national, "period")


def national_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """`group_mean`: average the scores of all neighbourhoods by year."""
    scores = read_table(spark, input_dir, "neighbourhood_scores")
    return aggregates.group_mean(scores, ["jaar"], list(PUBLISHED_MEASURES))


def additions_by_kind_of_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """`group_sum`: sum gross additions by region and construction type."""
    records = read_table(spark, input_dir, "building_records")
    return aggregates.group_sum(records, ["corop", "soort"], ADDITIONS_COLUMN)


def net_additions_by_tenure(spark: SparkSession, input_dir: str) -> DataFrame:
    """`group_net`: compute net additions by municipality and tenure."""
    records = read_table(spark, input_dir, "building_records")
    return aggregates.group_net(
        records, ["gemeente", "huur_koop"], ADDITIONS_COLUMN, WITHDRAWALS_COLUMN
    )


def affordable_share_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """`group_share`: compute the affordable share of additions by region and dwelling type."""
    records = read_table(spark, input_dir, "building_records")
    is_affordable = flag_membership("prijsklasse", AFFORDABLE_CLASSES)
    return aggregates.group_share(
        records, ["corop", "woningtype"], ADDITIONS_COLUMN, is_affordable
    )


def _read_score_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "neighbourhood_scores").select(
        "bu_code", "jaar"
    )
