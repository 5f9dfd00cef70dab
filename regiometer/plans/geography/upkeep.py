"""Maintenance jobs for the code corrections, crosswalk and area reference tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lower,
    max_by,
    struct,
    upper,
)

from regiometer.functions.text import name_key
from regiometer.operators.graphs import resolve_chains, find_ancestors
from regiometer.operators.lookups import build_correction_links, deduplicate_keep_last
from regiometer.operators.matching import fuzzy_match_names
from regiometer.operators.reshape import add_constants
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import materialize, resolve_output_folder


def lookup_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report codes with conflicting correction or crosswalk mappings, and which row is applied.

    Lookups silently keep the last row per code, so an erroneous row can move a neighbourhood to
    another region. Null counts as a distinct target; rows with the same target do not conflict.
    """
    corrections, crosswalk = read_tables(
        spark, input_dir, "code_corrections", "neighbourhood_crosswalk"
    )
    region_mappings = crosswalk.select(
        "row_id", upper("bu_code").alias("code"), col("corop_naam").alias("target")
    )
    mappings = add_constants(
        build_correction_links(corrections), lookup="corrections"
    ).union(add_constants(region_mappings, lookup="crosswalk"))
    return (
        mappings.filter(col("code").isNotNull())
        .groupBy("lookup", "code", "target")
        .agg(count("*").alias("n_rows"), F.max("row_id").alias("row_id"))
        .groupBy("lookup", "code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_targets"),
            F.max("row_id").alias("winning_row_id"),
            max_by("target", "row_id").alias("winning_target"),
        )
        .filter(col("n_targets") > 1)
    )


def resolve_correction_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each outdated neighbourhood code to its final code and flag cycles.

    The indicators apply only one correction, so they drop codes that were renumbered twice. A code
    in or leading into a cycle has `never_ends` set and null `final_code` and `hops`.
    """
    edges = build_correction_links(read_table(spark, input_dir, "code_corrections"))
    return resolve_chains(deduplicate_keep_last(edges, "code", ["target"])).select(
        col("code").alias("buurt_code"),
        "final_code",
        col("hops").cast("int"),
        col("final_code").isNull().alias("never_ends"),
    )


def geo_ancestors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map every neighbourhood, district and higher-level area to all of its ancestors.

    Codes are lowercased and `distance` is the shortest path length to the ancestor. The mapping is
    saved as `ancestors` so that other jobs can roll up to any level with a single join.
    """
    areas, crosswalk = read_tables(
        spark, input_dir, "geo_areas", "neighbourhood_crosswalk"
    )
    normalized = crosswalk.withColumns(
        {c: lower(c) for c in ("bu_code", "wk_code", "gm_code")}
    )
    edge_structs = [
        struct(col(child_col).alias("code"), col(parent_col).alias("ancestor"))
        for child_col, parent_col in [("bu_code", "wk_code"), ("wk_code", "gm_code")]
    ]
    crosswalk_edges = deduplicate_keep_last(
        normalized, "bu_code", ["wk_code", "gm_code"]
    ).select(inline(array(*edge_structs)))
    edges = crosswalk_edges.union(
        areas.select(lower("geoitem"), lower("parent_geoitem"))
    )
    return save_table(
        find_ancestors(edges), resolve_output_folder(spark, output_dir) / "ancestors"
    )


def municipality_name_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each unmatched municipality name in the building records.

    Suggests the closest name within an edit distance of two, ignoring case, hyphens and leading or
    trailing spaces. `n_records` is the number of affected records.
    """
    records, areas = read_tables(spark, input_dir, "building_records", "geo_areas")
    municipalities = filter_areas_by_level(areas, "gm")
    unmatched = materialize(
        records.filter(col("gemeente").isNotNull())
        .groupBy("gemeente")
        .agg(count("*").alias("n_records"))
        .join(municipalities, col("gemeente") == col("area_name"), "left_anti")
        .withColumn("name", name_key("gemeente"))
    )
    candidates = municipalities.select(
        name_key("area_name").alias("name"), col("geoitem").alias("id")
    )
    return unmatched.join(
        fuzzy_match_names(unmatched, candidates, max_distance=2), "name", "left"
    ).select("gemeente", "n_records", col("id").alias("suggested_geoitem"), "distance")
