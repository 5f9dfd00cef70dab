"""Wide dashboard table with the main indicators for a single year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from regiometer.operators.filters import filter_in_list
from regiometer.plans.construction.records import (
    FIRST_BATCH_YEAR,
    compute_construction_metrics,
)
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.plans.liveability.indicators import aggregate_liveability_scores
from regiometer.plans.liveability.scores import read_score_inputs
from regiometer.plans.population.figures import REVISION_ORDER
from regiometer.plans.population.indicators import compute_area_per_resident
from regiometer.plans.shortage.indicators import housing_shortage
from regiometer.plans.shortage.layouts import LAYOUTS
from regiometer.sources.tables import read_tables


def regional_profile(
    spark: SparkSession, input_dir: str, year: int = 2024
) -> DataFrame:
    """Return each region's liveability, shortage, area per resident and construction for `year`.

    Each source is filtered to that year at scan time and aggregated to one row per region before
    the join. A metric without a source row is null, never 0.
    """
    areas, cells, statistics, records = read_tables(
        spark,
        input_dir,
        "geo_areas",
        "sheet_cells",
        "population_stats",
        "building_records",
    )
    liveability = aggregate_liveability_scores(
        *read_score_inputs(spark, input_dir), areas, [year]
    )
    shortage = housing_shortage(
        cells, areas, [layout for layout in LAYOUTS if layout.year == year], {}
    )
    annual_stats = filter_in_list(statistics, "perioden", [f"{year}", f"{year}JJ00"])
    area_per_resident = compute_area_per_resident(
        annual_stats, areas, national=False, carry=REVISION_ORDER
    )
    batch = records.filter(col("batch_no") == year - FIRST_BATCH_YEAR + 1)
    metric_tables = [
        liveability.drop("geolevel", "period"),
        shortage.groupBy("geoitem").agg(F.max("mo_11a").alias("mo_11a")),
        area_per_resident.groupBy("geoitem").agg(
            max_by("mo_12d", struct(*REVISION_ORDER)).alias("mo_12d")
        ),
        compute_construction_metrics(batch, areas).drop("year", "n_records"),
    ]
    profile = filter_areas_by_level(areas, "cr").select(
        "geoitem", "area_name", col("parent_geoitem").alias("province")
    )
    for table in metric_tables:
        profile = profile.join(table, "geoitem", "left")
    return profile
