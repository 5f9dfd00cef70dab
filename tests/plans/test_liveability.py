import math
from collections import defaultdict

import numpy as np
import pytest

from regiometer.operators.quality import MissingColumnsError, NoRowsError
from regiometer.plans.liveability import analysis, audits, indicators, models
from regiometer.plans.liveability.scores import DIMENSIONS, MEASURES, read_score_inputs
from regiometer.plans.liveability.sql import LOCATED
from regiometer.sources.tables import read_table
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.plans.areas import AREAS, NORTH, SOUTH
from tests.support import append_source_tables, records, rows, run_sql, read_source_rows

REFERENCE_TABLES = {
    "geo_areas": AREAS,
    "code_corrections": records(
        "buurt_code buurt_code_correctie", ("old", "a"), ("OLDER", "OLD")
    ),
    "neighbourhood_crosswalk": records(
        "bu_code corop_naam",
        ("A", SOUTH),
        ("a", NORTH),
        ("B", NORTH),
        ("C", "Elders"),
        ("D", None),
    ),
}
SCORES = records(
    "bu_code jaar lbm fys vrz",
    ("A", 2024, 4.0, 0.5, None),
    ("Old", 2024, 4.0, math.nan, None),
    ("b", 2024, 4.75, -1.5, math.inf),
    ("B", 2012, 9.0, 9.0, 9.0),
    *((code, 2024, 9.0, 9.0, 9.0) for code in ("OLDER", "C", "D", " A", None)),
)


def test_publishes_regional_means_after_single_code_correction(spark, tmp_path):
    inputs = append_source_tables(
        tmp_path / "in", neighbourhood_scores=SCORES, **REFERENCE_TABLES
    )
    means_df = indicators.liveability_indicators(spark, inputs, tmp_path / "out")
    assert rows(means_df) == [("cr1", "corop_id", "2024", 4.25, -0.5, None)]
    Publication(spark, tmp_path / "out").export_files(tmp_path / "files")
    assert {path.name: path.read_text() for path in tmp_path.glob("files/*.csv")} == {
        "MO_10a.csv": "geoitem;geolevel;period;MO_10a\ncr1;corop_id;2024;4,25\n",
        "D_39a.csv": "geoitem;geolevel;period;D_39a\ncr1;corop_id;2024;-0,5\n",
        "D_39aa.csv": "geoitem;geolevel;period;D_39aa\ncr1;corop_id;2024;\n",
    }


def test_nothing_is_published_if_no_score_matches(spark, tmp_path):
    inputs = append_source_tables(
        tmp_path / "in", neighbourhood_scores=SCORES[-2:], **REFERENCE_TABLES
    )
    with pytest.raises(NoRowsError, match="crosswalk"):
        indicators.liveability_indicators(spark, inputs, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_error_lists_missing_score_columns(spark, small_tables):
    scores_df, *lookup_dfs = read_score_inputs(spark, small_tables)
    areas_df = read_table(spark, small_tables, "geo_areas")
    with pytest.raises(MissingColumnsError, match="neighbourhood_scores: jaar, vrz"):
        indicators.aggregate_liveability_scores(
            scores_df.drop("vrz", "jaar"), *lookup_dfs, areas_df
        )


def test_reports_reason_for_each_unmatched_code(spark, tmp_path):
    inputs = append_source_tables(
        tmp_path, neighbourhood_scores=SCORES, **REFERENCE_TABLES
    )
    unmatched_df = audits.unmatched_neighbourhood_codes(spark, inputs)
    assert rows(unmatched_df, "bu_code", "reason", "n_corrected") == [
        (None, "null_code", 0),
        (" A", "not_in_crosswalk", 0),
        ("C", "unknown_region", 0),
        ("D", "no_region", 0),
        ("OLD", "not_in_crosswalk", 1),
    ]


def test_duplicate_scores_do_not_produce_false_decline(spark, tmp_path):
    scores = [("A", 2014, 0.1)] * 3 + [
        ("A", 2024, 0.1),
        ("B", 2014, 4.5),
        ("B", 2024, 4.0),
    ]
    inputs = append_source_tables(
        tmp_path,
        neighbourhood_scores=records("bu_code jaar lbm", *scores),
        **REFERENCE_TABLES,
    )
    declines_df = analysis.liveability_largest_declines(spark, inputs)
    assert rows(declines_df, "bu_code", "decline") == [("B", 0.5)]


def test_correlation_is_null_for_constant_measure(spark, tmp_path):
    for part in range(3):
        scores = [(2024, 0.1, n + part, -2.0 * (n + part)) for n in range(7 + part)]
        append_source_tables(
            tmp_path, neighbourhood_scores=records("jaar lbm fys vrz", *scores)
        )
    actual = rows(analysis.liveability_correlations(spark, tmp_path))
    assert len(actual) == 15
    assert [row for row in actual if row[3]] == [
        (2024, "fys", "lbm", 24, None),
        (2024, "fys", "vrz", 24, pytest.approx(-1)),
        (2024, "lbm", "vrz", 24, None),
    ]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, odd_tables):
    groups = defaultdict(list)
    for score in read_source_rows(odd_tables, "neighbourhood_scores"):
        for measure in MEASURES:
            if (
                score["jaar"]
                and score[measure] is not None
                and math.isfinite(score[measure])
            ):
                groups[score["jaar"], measure].append(score[measure])
    actual = rows(analysis.liveability_quantiles_approx(spark, odd_tables))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for year, measure, n, *estimates in actual:
        values = np.array(groups[year, measure])
        for probability, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.005) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * n - 1


def test_regional_regressions_match_numpy(spark, odd_tables):
    query = f"WITH {LOCATED} SELECT corop_naam, {', '.join(MEASURES)} FROM located"
    located_pdf = run_sql(query, odd_tables).to_pandas()
    scores_pdf = located_pdf.replace([math.inf, -math.inf], None).dropna()
    expected = []
    for region, group in scores_pdf.groupby("corop_naam"):
        if len(group) >= 30:
            x = group[list(DIMENSIONS)].to_numpy(float)
            y = group["lbm"].to_numpy(float)
            coefficients, (rss,), *_ = np.linalg.lstsq(
                np.column_stack([np.ones(len(y)), x]), y
            )
            fit = [*coefficients, 1 - rss / (len(y) * y.var())]
            expected.append(
                (region, len(y), *(pytest.approx(value, abs=1e-9) for value in fit))
            )
    assert expected
    assert rows(models.liveability_driver_regression(spark, odd_tables)) == expected


def test_clusters_converge_with_inertia_no_higher_than_amenity_bins(
    spark, odd_tables, tmp_path
):
    clustered_pdf = models.neighbourhood_typology(
        spark, odd_tables, tmp_path
    ).toPandas()
    finite_predicate = " AND ".join(f"isfinite({name})" for name in DIMENSIONS)
    query = f"""SELECT upper(bu_code), {", ".join(f"avg({name})" for name in DIMENSIONS)}
        FROM neighbourhood_scores WHERE jaar = 2024 AND bu_code IS NOT NULL AND {finite_predicate}
        GROUP BY 1 ORDER BY 1"""
    expected = run_sql(query, odd_tables).to_pandas().iloc[:, 1:].to_numpy()
    assert clustered_pdf.sort_values("bu_code")[
        list(DIMENSIONS)
    ].to_numpy() == pytest.approx(expected)

    features = clustered_pdf[list(DIMENSIONS)].to_numpy()
    centroids = clustered_pdf.groupby("type_no")[list(DIMENSIONS)].mean().to_numpy()
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert clustered_pdf["distance"].to_numpy() == pytest.approx(
        distances[clustered_pdf.index, clustered_pdf["type_no"]]
    )
    assert (distances.argmin(axis=1) == clustered_pdf["type_no"]).mean() >= 0.98
    amenity_bins = np.array_split(features[clustered_pdf["vrz"].argsort()], 5)
    assert (clustered_pdf["distance"] ** 2).sum() <= sum(
        len(amenity_bin) * amenity_bin.var(axis=0).sum() for amenity_bin in amenity_bins
    )
    stored_centroids = np.array(rows(StoredTable(spark, tmp_path / "centres").read()))
    assert stored_centroids[:, 1:] == pytest.approx(centroids)


def test_clusters_are_independent_of_row_order_and_file_layout(
    spark, small_tables, tmp_path
):
    scores = read_source_rows(small_tables, "neighbourhood_scores")[::-1]
    for part in range(4):
        append_source_tables(tmp_path, neighbourhood_scores=scores[part::4])
    original_df, reordered_df = (
        models.neighbourhood_typology(spark, inputs)
        for inputs in (small_tables, tmp_path)
    )
    assert rows(original_df, "bu_code", "type_no") == rows(
        reordered_df, "bu_code", "type_no"
    )


def test_identical_features_are_assigned_to_same_cluster(spark, tmp_path):
    scores = [
        {"bu_code": f"B{n}", "jaar": 2024, **dict.fromkeys(DIMENSIONS, 0.1)}
        for n in range(17)
    ]
    clustered_df = models.neighbourhood_typology(
        spark, append_source_tables(tmp_path, neighbourhood_scores=scores)
    )
    assert len(set(rows(clustered_df, "type_no"))) == 1
