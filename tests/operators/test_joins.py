import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from regiometer.operators import lookups
from regiometer.operators.joins import join_measures, lookup
from regiometer.operators.quality import MissingColumnsError
from regiometer.sources.literals import create_literal_table
from regiometer.sources.schemas import SCHEMAS
from tests.support import get_physical_plan, rows


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and another third a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 48_000, numPartitions=48).select(key.cast("int").alias("key"))


@pytest.fixture
def table(spark):
    keys_df = spark.range(7, 9_000, 2).union(spark.range(7, 8))
    return keys_df.select(col("id").alias("key"), (col("id") * 10).alias("value"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(either_size, skewed_facts, table, how):
    assert rows(lookup(skewed_facts, table, "key", how)) == rows(
        skewed_facts.join(table, "key", how)
    )


def test_lookup_preserves_column_order(either_size, skewed_facts, table):
    facts_df = skewed_facts.select(lit(1).alias("a.b"), "key")
    assert lookup(facts_df, table, "key").columns == ["a.b", "key", "value"]


def test_lookup_broadcasts_small_table(skewed_facts, table):
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed_facts, table, "key"))


def test_lookup_distributes_hot_keys_above_broadcast_threshold(
    as_if_large, skewed_facts, table
):
    joined_df = lookup(skewed_facts, table, "key")
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_ids_df = joined_df.select(spark_partition_id().alias("task"), "value")
    partition_sizes = [
        size
        for _, size, _ in rows(
            partition_ids_df.groupBy("task").agg(count("*"), F.max("value"))
        )
    ]
    assert max(partition_sizes) < 48_000 / 4


def test_lookup_rejects_full_outer_join(skewed_facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed_facts, table, "key", "full")


def test_correct_codes_applies_latest_correction_without_chaining(spark, either_size):
    data = [
        (1, "a", "x"),
        (2, "A", "b"),
        (3, "B", "C"),
        (4, "D", "E"),
        (5, "d", None),
        (6, None, "Z"),
    ]
    corrections_df = create_literal_table(spark, data, SCHEMAS["code_corrections"])
    facts_df = create_literal_table(
        spark, list(enumerate(["a", "b", "d", " a", None])), "n int, code string"
    )
    corrected_df = lookups.correct_codes(facts_df, "code", corrections_df)
    assert rows(corrected_df) == list(enumerate(["B", "C", "D", " A", None]))


def test_membership_and_region_lookups_match_codes_exactly(spark, either_size):
    data = [
        (1, "A", "Oost"),
        (2, "A", "West"),
        (3, "b", "Oost"),
        (4, "C", "Oost"),
        (5, "C", None),
    ]
    crosswalk_df = create_literal_table(
        spark, data, "row_id long, bu_code string, corop_naam string"
    )
    facts_df = create_literal_table(
        spark, [("A",), ("A",), ("B",), ("C",), (None,)], "code string"
    )
    assert rows(lookups.filter_by_membership(facts_df, "code", crosswalk_df)) == [
        ("A",),
        ("A",),
        ("C",),
    ]
    assert rows(lookups.attach_parent_region(facts_df, "code", crosswalk_df)) == [
        (None, False, None),
        ("A", True, "West"),
        ("A", True, "West"),
        ("B", False, None),
        ("C", True, None),
    ]
    with pytest.raises(MissingColumnsError, match="corop_naam"):
        lookups.attach_parent_region(facts_df, "code", crosswalk_df.drop("corop_naam"))


def test_join_measures_requires_distinct_measure_names(spark):
    stock_df = create_literal_table(
        spark, [("a", 10), ("b", 20)], "k string, stock int"
    )
    demand_df = create_literal_table(
        spark, [("b", 22), ("c", 33)], "k string, demand int"
    )
    assert rows(join_measures(stock_df, demand_df, ["k"])) == [("b", 20, 22)]
    with pytest.raises(ValueError, match="stock"):
        join_measures(stock_df, stock_df, ["k"])


def test_lookup_distributes_hot_key_from_single_partition(spark, as_if_large, table):
    facts_df = spark.range(0, 48_000, numPartitions=1).withColumn("key", lit(9))
    partition_sizes_df = (
        lookup(facts_df, table, "key").groupBy(spark_partition_id()).agg(count("value"))
    )
    assert max(size for _, size in rows(partition_sizes_df)) < 48_000 / 3
