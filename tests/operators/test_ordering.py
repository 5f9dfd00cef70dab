import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc

from regiometer.operators import ordering
from regiometer.operators.series import interpolate_missing_years, build_scd2_versions
from regiometer.sources.literals import create_literal_table
from tests.support import sort_rows, get_physical_plan, rows


@pytest.fixture
def scored():
    """Return (id, group, value) rows skewed towards one group and one value."""
    rng = random.Random(5)
    groups = rng.choices("abcdefg", weights=[1, 1, 1, 20, 1, 1, 0.05], k=900)
    return [
        (n, g, float(rng.choice([5, 5, rng.randrange(12)])))
        for n, g in enumerate(groups)
    ]


def test_series_sort_by_time_with_nulls_last(spark):
    expected = [
        ("a", "2024"),
        ("a", "m9y2025"),
        ("a", "m10y2025"),
        ("a", "m1y2026"),
        ("a", None),
    ]
    expected += [("b", "2004"), (None, "2004")]
    df = create_literal_table(spark, expected[::-1], "geoitem string, period string")
    assert [tuple(row) for row in ordering.sort_series(df).collect()] == expected


def test_rows_are_numbered_without_gaps(spark, either_size, scored):
    numbered_df = ordering.add_row_numbers(
        create_literal_table(spark, scored, "n int, g string, v double"),
        ["v", "n"],
        "i",
    )
    sorted_rows = sorted(scored, key=lambda row: (row[2], row[0]))
    assert rows(numbered_df, "i", "n") == [
        (i, row[0]) for i, row in enumerate(sorted_rows, 1)
    ]


def test_rank_is_one_plus_count_of_greater_values(spark, either_size, scored):
    df = create_literal_table(
        spark, [*scored, (-1, None, 1.0)], "n int, g string, v double"
    )
    expected = [
        (n, 1 + sum(g == h and w > v for _, h, w in scored)) for n, g, v in scored
    ]
    ranked_df = ordering.rank_descending(df, ["g"], "v", "n", "rank")
    assert rows(ranked_df, "n", "rank") == [(-1, None), *expected]


def test_quantile_buckets_match_reference_implementation(spark, either_size, scored):
    def compute_bucket(group, value):
        values = [v for _, g, v in scored if g == group]
        return 5 * sum(v < value for v in values) // len(values) + 1

    df = create_literal_table(spark, scored, "n int, g string, v double")
    bucketed_df = ordering.add_quantile_buckets(df, "g", "v", "n", 5, "band")
    assert rows(bucketed_df, "n", "band") == [
        (n, compute_bucket(g, v)) for n, g, v in scored
    ]


def test_range_partition_splits_skewed_group(spark, as_if_large, scored):
    df = create_literal_table(spark, scored, "n int, g string, v double")
    sizes_df = (
        ordering.range_partition(df, ["g", "v", "n"])
        .groupBy(ordering.PARTITION_ID)
        .count()
    )
    assert max(size for _, size in rows(sizes_df)) < len(scored) / 4


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("g", col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["g"], [desc("id")], 2, "place")
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_missing_years_are_linearly_interpolated_without_extrapolation(spark):
    data = [("a", 2010, 1.0), ("a", 2014, 9.0), ("a", 2015, 0.0), ("b", 2012, 4.0)]
    filled_df = interpolate_missing_years(
        create_literal_table(spark, data, "k string, year int, value double"), ["k"]
    )
    estimates = [("a", 2011, 3.0, True), ("a", 2012, 5.0, True), ("a", 2013, 7.0, True)]
    assert rows(filled_df) == sorted([*estimates, *((*row, False) for row in data)])


@pytest.mark.parametrize("change_rate", [0.004, 0.5])
def test_scd2_versions_collapse_consecutive_equal_values(
    spark, either_size, change_rate
):
    rng = random.Random(2)
    value = None
    observations = []
    for time, key in enumerate(sorted(rng.choices("abcde", [1, 2, 30, 1, 1], k=1200))):
        value = rng.choice([None, 1, 2]) if rng.random() < change_rate else value
        observations.append((key, time, value))
    expected = []
    for key, series in groupby(observations, lambda row: row[0]):
        changes = [next(run) for _, run in groupby(series, lambda row: row[2])]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        expected += [
            (key, n + 1, v, time, end_times[n])
            for n, (_, time, v) in enumerate(changes)
        ]
    data = [(*row, 1) for row in observations] + [
        (key, time, 9, 0) for key, time, _ in observations[::7]
    ]
    df = create_literal_table(spark, data, "k string, t int, v int, n int")
    assert rows(build_scd2_versions(df, ["k"], "t", "v", "n")) == sort_rows(expected)
