import math

import pytest
from pyspark.sql.functions import col, count

from regiometer.operators import aggregates
from regiometer.sources.literals import create_literal_table
from tests.support import rows


@pytest.fixture
def counts(spark):
    data = [
        ("a", 15, None, False),
        ("a", 1, 3, True),
        ("b", None, 2, True),
        ("c", 4, None, None),
    ]
    return create_literal_table(
        spark, [*data, (None, 9, 9, True)], "k string, p long, m long, f boolean"
    )


def test_sums_drop_null_keys_and_count_null_values_as_zero(counts):
    assert rows(aggregates.group_sum(counts, ["k"], "p")) == [
        ("a", 16),
        ("b", 0),
        ("c", 4),
    ]
    assert rows(aggregates.group_net(counts, ["k"], "p", "m")) == [
        ("a", 13),
        ("b", -2),
        ("c", 4),
    ]


def test_share_is_zero_without_flagged_rows_and_null_without_total(counts):
    shares_df = aggregates.group_share(counts, ["k"], "p", col("f"))
    assert rows(shares_df) == [("a", 6.25), ("b", None), ("c", 0.0)]


def test_group_mean_skips_null_and_non_finite_values_per_column(spark):
    data = [
        ("a", 1.0, math.nan),
        ("a", 3.0, None),
        ("a", math.inf, -math.inf),
        (None, 5.0, 5.0),
    ]
    df = create_literal_table(spark, data, "k string, x double, y double")
    assert rows(aggregates.group_mean(df, ["k"], ["x", "y"])) == [("a", 3, 2.0, None)]


def test_exact_mean_of_identical_values_has_no_rounding_error(spark):
    data = [("plain", 0.1)] * 3 + [
        ("plain", math.nan),
        ("huge", 1e300),
        ("tiny", 1e-30),
        ("no", None),
    ]
    means_df = (
        create_literal_table(spark, data, "k string, v double")
        .groupBy("k")
        .agg(aggregates.exact_mean("v"))
    )
    assert dict(rows(means_df)) == {
        "plain": 0.1,
        "huge": 1e300,
        "tiny": 1e-30,
        "no": None,
    }


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    data = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 5, None),
        (None, 1, 1, "keyless"),
    ]
    df = create_literal_table(spark, data, "k string, day int, id int, v string")
    latest_df = aggregates.get_latest_per_key(
        df, ["k"], ["day", "id"], count("*").alias("n")
    )
    assert rows(latest_df) == [(None, 1, 1, "keyless", 1), ("a", 2, 5, None, 3)]
