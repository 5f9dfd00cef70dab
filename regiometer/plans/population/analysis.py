"""Population consistency checks and comparisons across geographic levels and periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    struct,
    when,
)

from regiometer.functions.codes import NATIONAL_CODE
from regiometer.functions.periods import statistics_month, statistics_year
from regiometer.functions.ratios import gap_percent
from regiometer.functions.text import name_key
from regiometer.operators.aggregates import get_latest_per_key, total
from regiometer.operators.joins import lookup
from regiometer.operators.ordering import rank_descending
from regiometer.operators.quality import require_columns
from regiometer.plans.population.figures import (
    REVISION_ORDER,
    get_latest_by_area,
    with_standard_period,
    select_yearly_records,
)
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.workspace import materialize

_FLOW_COLUMNS = ["geboorten", "sterfte", "vestiging", "vertrek"]


def population_rollup_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each area's reported population with the sum of its direct children.

    The levels are sourced separately. Compare `n_reporting` with `n_children` to tell a real
    discrepancy from one caused by a missing child.
    """
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    records = select_yearly_records(
        statistics.dropna(subset="bevolking_eind"), ["bevolking_eind"]
    )
    roles = array(
        struct(col("geoitem"), lit(False).alias("as_child")),
        struct(col("parent_geoitem").alias("geoitem"), lit(True).alias("as_child")),
    )
    as_child = col("as_child")
    population = col("bevolking_eind")
    totals = (
        get_latest_by_area(records, areas)
        .select("year", population, inline(roles))
        .groupBy("geoitem", "year")
        .agg(
            F.max(when(~as_child, population)).alias("reported"),
            count_if(as_child).alias("n_reporting"),
            total(when(as_child, population)).alias("children_sum"),
        )
        .dropna(subset="reported")
    )
    by_parent = areas.groupBy(col("parent_geoitem").alias("geoitem"))
    return totals.join(by_parent.agg(count("*").alias("n_children")), "geoitem").select(
        "geoitem",
        "year",
        "reported",
        "n_children",
        "n_reporting",
        "children_sum",
        (col("reported") - col("children_sum")).alias("difference"),
    )


def population_growth_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each area's yearly growth, the parent and national rates, and its sibling rank."""
    statistics, areas = read_tables(spark, input_dir, "population_stats", "geo_areas")
    require_columns(
        statistics, ["bevolking_begin", "bevolking_eind"], "population_stats"
    )
    populated = statistics.filter(
        (col("bevolking_begin") > 0) & (col("bevolking_eind") > 0)
    )
    records = populated.withColumn(
        "growth_pct", gap_percent("bevolking_eind", "bevolking_begin")
    )
    growth = materialize(
        get_latest_by_area(select_yearly_records(records, ["growth_pct"]), areas)
    )

    rates = growth.select("geoitem", "year", "growth_pct")
    parent_rates = rates.toDF("parent_geoitem", "year", "parent_growth_pct")
    # Safe to broadcast: at most one row per four-digit year.
    national_rates = rates.filter(col("geoitem") == NATIONAL_CODE).drop("geoitem")
    parent_keys = ["parent_geoitem", "year"]
    joined = lookup(growth, parent_rates, parent_keys).join(
        broadcast(national_rates.toDF("year", "national_growth_pct")), "year", "left"
    )
    ranked = rank_descending(joined, parent_keys, "growth_pct", "geoitem", "rank")
    sibling_rank = col("rank").cast("int").alias("sibling_rank")
    return ranked.select(
        *rates.columns, "parent_growth_pct", "national_growth_pct", sibling_rank
    )


def population_year_from_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly births, deaths and migration by year.

    An incomplete year gets year-to-date totals. For a year with all twelve months, `difference` is
    the yearly record's net change minus the sum of the monthly changes.
    """
    statistics = read_table(spark, input_dir, "population_stats")
    changes = (
        require_columns(statistics, _FLOW_COLUMNS, "population_stats")
        .select(
            name_key("regios").alias("region_key"),
            statistics_year("perioden").alias("year"),
            statistics_month("perioden").alias("month"),
            (col("geboorten") - col("sterfte")).alias("natural"),
            (col("vestiging") - col("vertrek")).alias("moved"),
            *REVISION_ORDER,
        )
        .dropna(subset=["region_key", "year", "natural", "moved"])
    )
    is_monthly = col("month").isNotNull()
    natural = col("natural")
    migration = col("moved")
    difference = col("yearly") - col("natural_change") - col("net_migration")
    return (
        get_latest_per_key(changes, ["region_key", "year", "month"], REVISION_ORDER)
        .groupBy("region_key", "year")
        .agg(
            count("month").alias("n_months"),
            F.sum(when(is_monthly, natural)).alias("natural_change"),
            F.sum(when(is_monthly, migration)).alias("net_migration"),
            F.sum(when(~is_monthly, natural + migration)).alias("yearly"),
        )
        .filter(col("n_months") > 0)
        .withColumn("difference", when(col("n_months") == 12, difference))
        .drop("yearly")
    )


def population_balance_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest records that do not reconcile with their flows or an adjacent period.

    `balance_gap` is the closing population minus the sum of the opening population, natural change
    and net migration. `opening_gap` is the opening population minus the previous year's or month's
    closing population. `closing_gap` is a year's closing population minus that of its December.
    """
    measures = ["bevolking_begin", *_FLOW_COLUMNS, "bevolking_eind"]
    statistics = read_table(spark, input_dir, "population_stats")
    keyed = (
        with_standard_period(require_columns(statistics, measures, "population_stats"))
        .withColumn("region_key", name_key("regios"))
        .dropna(subset=["region_key", "period"])
        .select(
            "region_key",
            "period",
            "period_year",
            "period_month",
            *measures,
            *REVISION_ORDER,
        )
    )
    opening, births, deaths, arrivals, departures, closing = map(col, measures)
    is_yearly = col("period_month").isNull()
    end_month_index = col("period_year") * 12 + coalesce("period_month", lit(12))

    def lag_closing(months_back: int, yearly: bool) -> Column:
        # Deduplication leaves one record per period, which bounds the window partition size.
        window = Window.partitionBy("region_key").orderBy(end_month_index)
        frame = window.rangeBetween(-months_back, -months_back)
        return F.max(when(is_yearly == yearly, closing)).over(frame)

    previous_closing = when(is_yearly, lag_closing(12, True)).otherwise(
        lag_closing(1, False)
    )
    gaps = {
        "balance_gap": closing - (opening + births - deaths + arrivals - departures),
        "opening_gap": opening - previous_closing,
        "closing_gap": when(is_yearly, closing - lag_closing(0, False)),
    }
    latest = get_latest_per_key(
        keyed, ["region_key", "period"], REVISION_ORDER
    ).withColumns(gaps)
    inconsistent = latest.filter(exists(array(*gaps), lambda gap: gap != 0))
    return inconsistent.select("region_key", "period", "record_id", closing, *gaps)
