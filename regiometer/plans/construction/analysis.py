"""Construction breakdowns by dwelling type, per capita rates and trends."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from regiometer.functions.ratios import per_thousand
from regiometer.operators.aggregates import group_net, get_latest_per_key
from regiometer.operators.reshape import (
    add_constants,
    rename_columns,
    slugify_dimensions,
)
from regiometer.plans.construction.history import build_regional_history
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    WITHDRAWALS_COLUMN,
    affordable_percent,
    list_batch_numbers,
    batch_year,
    compute_construction_metrics,
    aggregate_construction_totals,
)
from regiometer.plans.geography.areas import (
    filter_areas_by_level,
    build_area_code_lookup,
)
from regiometer.plans.population.figures import area_label_key, build_municipal_series
from regiometer.sources.tables import read_table, read_tables

BREAKDOWNS = ("huur_koop", "woningtype", "locatie")
UNKNOWN_ITEM = "onbekend"

# 2**14 buckets give a standard error of 0.8%; a small group's sketch stays small and near exact.
SKETCH_PRECISION = 14


def construction_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate construction per region and year by tenure, dwelling type and location.

    All subtotals are included, marked by a null dimension. The grouping sets run on pre-aggregated
    totals to avoid expanding the raw records eightfold.
    """
    records, areas = read_tables(spark, input_dir, "building_records", "geo_areas")
    column_mapping = {column: f"dim_{column}" for column in BREAKDOWNS}
    dimensions = list(column_mapping.values())
    base_totals = aggregate_construction_totals(
        records, ["corop", batch_year(), *BREAKDOWNS]
    )
    with_area_codes = rename_columns(base_totals, column_mapping).join(
        build_area_code_lookup(areas, "cr", "corop"), "corop"
    )
    keys = ["geoitem", "year"]
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [*keys, *subset] for size in sizes for subset in combinations(dimensions, size)
    ]
    return (
        slugify_dimensions(with_area_codes)
        .fillna(UNKNOWN_ITEM, dimensions)
        .groupingSets(grouping_sets, *keys, *dimensions)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("gross", "net", "affordable")
            )
        )
        .select(
            *keys,
            *dimensions,
            "gross",
            "net",
            affordable_percent().alias("affordable_pct"),
        )
    )


def construction_per_thousand_residents(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Compute net additions per 1,000 residents for every municipality and batch year."""
    records, population_stats, areas = read_tables(
        spark, input_dir, "building_records", "population_stats", "geo_areas"
    )
    batch_numbers = lit(list_batch_numbers(records)).cast("array<int>")
    municipality_batches = filter_areas_by_level(areas, "gm").select(
        "geoitem",
        col("area_name").alias("gemeente"),
        area_label_key().alias("region_key"),
        explode(batch_numbers).alias("batch_no"),
    )
    join_keys = ["gemeente", "batch_no"]
    return (
        municipality_batches.join(
            group_net(records, join_keys, ADDITIONS_COLUMN, WITHDRAWALS_COLUMN),
            join_keys,
            "left",
        )
        .fillna({"net": 0})
        .withColumn("year", batch_year())
        .join(build_municipal_series(population_stats), ["region_key", "year"], "left")
        .withColumn("net_per_1000", per_thousand("net", "population"))
        .select("geoitem", "year", "net", "population", "net_per_1000")
    )


def construction_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute regional net additions, yearly change, three-year moving average and running total.

    Building records take precedence over the provisional historical value for the same year.
    Window frames are range-based on the calendar year, so they do not stretch over missing years.
    """
    history, records, areas = read_tables(
        spark, input_dir, "construction_history", "building_records", "geo_areas"
    )
    keys = ["geoitem", "year"]
    historical = build_regional_history(history, ["d_40b"]).select(
        *keys, col("value").alias("net")
    )
    recent = compute_construction_metrics(records, areas).select(
        *keys, col("d_40b").cast("double")
    )
    combined = add_constants(historical, is_recent=False).union(
        add_constants(recent, is_recent=True)
    )
    window = Window.partitionBy("geoitem").orderBy(col("year").cast("bigint"))
    return get_latest_per_key(combined, keys, ["is_recent"]).select(
        *keys,
        "net",
        (col("net") - F.max("net").over(window.rangeBetween(-1, -1))).alias(
            "net_change"
        ),
        avg("net").over(window.rangeBetween(-2, 0)).alias("mean_3y"),
        F.sum("net").over(window).alias("running_total"),
    )


def distinct_plans_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct plans with completions, per region and year and in total.

    A null region or year marks a total. Totals merge the per-group HyperLogLog sketches, so a
    plan that spans years or regions counts once.
    """
    records = read_table(spark, input_dir, "building_records").dropna(
        subset=["plan_id", "corop"]
    )
    sketches = records.groupBy("corop", batch_year()).agg(
        count("*").alias("n_records"),
        hll_sketch_agg("plan_id", SKETCH_PRECISION).alias("plans"),
    )
    merged = sketches.cube("corop", "year").agg(
        F.sum("n_records").alias("n_records"), hll_union_agg("plans").alias("plans")
    )
    # A sketch's estimate depends on insertion order until it is merged with another full sketch.
    # Union it with itself so that the estimate depends only on the set of plans.
    estimate = hll_sketch_estimate(hll_union("plans", "plans"))
    return merged.select("corop", "year", "n_records", estimate.alias("n_plans"))
