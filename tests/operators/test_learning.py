import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from regiometer.operators.learning import fit_least_squares, fit_kmeans
from regiometer.sources.literals import create_literal_table
from tests.support import rows


def fit(spark, x, z, y):
    df = create_literal_table(spark, list(zip(x, z, y)), "x double, z double, y double")
    return fit_least_squares(
        df.withColumn("g", lit("g")), ["g"], ["x", "z"], "y"
    ).first()


def test_least_squares_matches_numpy_with_large_feature_offset(spark):
    noise = np.random.default_rng(1).normal(size=(3, 200))
    x = 1e4 + noise[0]
    z = 1e-3 * noise[1] + 1e-3 * noise[0]
    y = 2 * x - 500 * z + noise[2]
    design_matrix = np.column_stack([np.ones(200), x, z])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
    row = fit(spark, x, z, y)
    assert [row.intercept, row.b_x, row.b_z] == pytest.approx(coefficients, rel=1e-6)
    assert row.r2 == pytest.approx(1 - rss / (200 * y.var()))


@pytest.mark.parametrize(
    "second", [lambda x: 0.3 - 7 * x, lambda x: np.full_like(x, 0.1)]
)
def test_collinear_or_constant_feature_yields_null_coefficients(spark, second):
    x, y = np.random.default_rng(2).normal(size=(2, 90))
    assert fit(spark, x, second(x), y)[1:] == (90, None, None, None, None)


def test_constant_target_yields_coefficients_with_null_r2(spark):
    x, z = np.random.default_rng(3).normal(size=(2, 90))
    row = fit(spark, x, z, [4.1] * 90)
    assert [row.intercept, row.b_x, row.b_z] == pytest.approx([4.1, 0, 0])
    assert row.r2 is None


def test_kmeans_converges_from_poor_initialisation(spark):
    points_df = create_literal_table(
        spark, [(v,) for v in (0.0, 0.0, 3.0, 100.0, 102.0)], "x double"
    )
    clustered_df, centroids_df = fit_kmeans(
        points_df, ["x"], (col("x") > 1).cast("int"), "c"
    )
    assert rows(centroids_df) == [(0, 1.0), (1, 101.0)]
    assert rows(clustered_df) == [
        (0, 0, 1),
        (0, 0, 1),
        (3, 0, 2),
        (100, 1, 1),
        (102, 1, 1),
    ]
