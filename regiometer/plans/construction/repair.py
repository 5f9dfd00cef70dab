"""Fallback region matching for building records that the exact-match lookup drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from regiometer.functions.text import name_key
from regiometer.operators.aggregates import total
from regiometer.operators.joins import lookup
from regiometer.plans.construction.records import (
    batch_year,
    aggregate_construction_totals,
)
from regiometer.plans.geography.areas import (
    filter_areas_by_level,
    build_area_code_lookup,
)
from regiometer.sources.tables import read_tables
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import materialize, resolve_output_folder


def construction_region_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare gross and net additions before and after correcting misspelled region names.

    Regions are matched by exact name, then by normalized name (ignoring case and hyphens), then by
    the municipality's parent region. `d_40a` and `d_40b` include only exact matches, like the
    published indicators. Unmatched records have a null `geoitem` and are also written to
    `quarantine`.
    """
    records, areas = read_tables(spark, input_dir, "building_records", "geo_areas")
    keyed_records = records.withColumn("names", struct("corop", "gemeente"))
    totals = materialize(
        aggregate_construction_totals(keyed_records, ["names", batch_year()])
    )
    region_lookup = materialize(
        _match_regions(totals.select("names").distinct(), areas)
    )

    unmatched = lookup(
        keyed_records,
        region_lookup.filter("geoitem IS NULL").select("names"),
        "names",
        "left_semi",
    )
    save_table(
        unmatched.drop("names"), resolve_output_folder(spark, output_dir) / "quarantine"
    )

    is_exact = col("exact").isNotNull()
    return (
        totals.join(region_lookup, "names")
        .groupBy("geoitem", "year")
        .agg(
            total("n_records").alias("n_records"),
            total(when(~is_exact, col("n_records"))).alias("n_dropped"),
            total(when(is_exact, col("gross"))).alias("d_40a"),
            total(when(is_exact, col("net"))).alias("d_40b"),
            total("gross").alias("d_40a_repaired"),
            total("net").alias("d_40b_repaired"),
        )
    )


def _match_regions(name_pairs: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the exact region match (`exact`) and best match (`geoitem`) for each `names` pair."""
    regions = filter_areas_by_level(areas, "cr").select(col("geoitem").alias("parent"))
    municipalities = filter_areas_by_level(areas, "gm").groupBy(
        name_key("area_name").alias("key")
    )
    parents = municipalities.agg(min_by("parent_geoitem", "geoitem").alias("parent"))
    match_rules = {
        "exact": (col("names.corop"), build_area_code_lookup(areas, "cr", "key")),
        "respelt": (
            name_key("names.corop"),
            build_area_code_lookup(areas, "cr", "key", name_key),
        ),
        "parent": (
            name_key("names.gemeente"),
            lookup(parents, regions, "parent", "left_semi"),
        ),
    }
    for rule_name, (join_key, code_lookup) in match_rules.items():
        name_pairs = lookup(
            name_pairs.withColumn("key", join_key),
            code_lookup.toDF("key", rule_name),
            "key",
        )
    return name_pairs.select("names", "exact", coalesce(*match_rules).alias("geoitem"))
