import statistics
from datetime import datetime

import pytest

from regiometer.operators.quality import MissingColumnsError
from regiometer.plans.population import analysis, indicators, regions
from regiometer.plans.population.forecast import population_forecast
from regiometer.plans.population.revisions import (
    RevisionHistory,
    population_revision_history,
)
from regiometer.plans.population.sql import POPULATION_REVISION_HISTORY
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.publication import Publication
from tests.plans.areas import AREAS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_tables,
    records,
    rows,
    read_source_rows,
)

AREA_NAME_VARIANTS = [
    "NEDERLAND",
    " Nederland",
    "noord heuvelland (cr)\t",
    "Oud-Noord-Heuvelland (CR)",
    "Elders (CR)",
    "Heuvelland (PV)",
    None,
]


@pytest.fixture
def spelt(spark, tmp_path):
    append_source_tables(
        tmp_path,
        geo_areas=AREAS,
        population_stats=[{"regios": name} for name in AREA_NAME_VARIANTS],
    )
    return read_tables(spark, tmp_path, "population_stats", "geo_areas")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"listed_only": True, "recode": True},
            ["nl00", "cr1", "oud noord heuvelland"],
        ),
        (
            {"listed_only": True},
            ["NEDERLAND", "noord heuvelland", "oud noord heuvelland"],
        ),
        (
            {"recode": True, "keep_national": False},
            ["cr1", "oud noord heuvelland", "elders"],
        ),
        ({"level": "PV", "recode": True}, ["nl00", "pv1"]),
    ],
)
def test_select_regions_steps_are_optional(spelt, options, expected):
    selected_df = regions.select_regions(*spelt, **{"level": "cr", **options})
    assert [
        region for _, region in rows(selected_df, "record_id", "region")
    ] == expected


def test_select_regions_without_filters_preserves_row_count(spelt):
    assert regions.select_regions(*spelt).count() == len(AREA_NAME_VARIANTS)


def test_rejects_invalid_options_and_missing_columns(spelt):
    with pytest.raises(ValueError, match="only level 'cr'"):
        regions.select_regions(*spelt, level="gm", listed_only=True)
    with pytest.raises(MissingColumnsError, match="regios"):
        regions.select_regions(spelt[0].drop("regios"), spelt[1])
    with pytest.raises(MissingColumnsError, match="perioden, bevolking_eind"):
        indicators.compute_area_per_resident(spelt[0].select("regios"), spelt[1])


def test_area_per_resident_requires_surface_area_population_and_annual_period(
    spark, tmp_path
):
    input_rows = records(
        "regios perioden bevolking_eind",
        ("Nederland", "2023", 16000),
        ("Noord-Heuvelland (CR)", "2024JJ00", 200000),
        ("Noord-Heuvelland (CR)", "2025 maart", 1),
        ("Midden-Heuvelland (CR)", "2023", 1),
        ("Zuid-Heuvelland (CR)", "2023", 0),
        ("Nederland (CR)", "2023", 1),
    )
    inputs = append_source_tables(
        tmp_path / "in", geo_areas=AREAS, population_stats=input_rows
    )
    indicators.area_per_resident_indicator(spark, inputs, tmp_path / "out")
    assert rows(Publication(spark, tmp_path / "out").read("MO_12d")) == [
        ("cr1", "2024JJ00", "2,5", "corop_id"),
        ("nl00", "2023", "250,0", "nederland"),
    ]


def test_rollup_distinguishes_province_and_municipality_with_same_name(spark, tmp_path):
    input_rows = records(
        "regios perioden bevolking_eind",
        ("Heuvelland (PV)", "2024", 70),
        ("Heuvelland (GM)", "2024", 10),
        ("HEUVELLAND (GM)", "2024JJ00", 11),
        ("Noord-Heuvelland (CR)", "2024", 30),
    )
    inputs = append_source_tables(
        tmp_path, geo_areas=AREAS, population_stats=input_rows
    )
    assert rows(analysis.population_rollup_check(spark, inputs)) == [
        ("cr1", 2024, 30, 2, 1, 11, 19),
        ("pv1", 2024, 70, 3, 1, 30, 40),
    ]


def test_history_merge_is_idempotent_and_order_independent(spark, odd_tables, tmp_path):
    population_df = read_table(spark, odd_tables, "population_stats")
    history = RevisionHistory(spark, tmp_path)
    for batch_no in (2, 0, 0, 1, 2):
        history.merge(population_df.filter(f"record_id % 3 = {batch_no}"))
    assert_matches_sql(history.read(), POPULATION_REVISION_HISTORY, odd_tables)


def test_late_arriving_record_splits_version_and_correction_merges_it(spark, tmp_path):
    january, may, july = (datetime(2025, month, 1) for month in (1, 5, 7))
    history = RevisionHistory(spark, tmp_path / "history")

    def merge_batch(name, *values):
        partial_rows = records("record_id fetched_at bevolking_eind", *values)
        input_rows = [
            {"regios": "A (GM)", "perioden": "2024", **row} for row in partial_rows
        ]
        inputs = append_source_tables(tmp_path / name, population_stats=input_rows)
        history.merge(read_table(spark, inputs, "population_stats"))
        return rows(
            history.read(), "version_no", "bevolking_eind", "valid_from", "valid_to"
        )

    assert merge_batch("first", (1, january, 10), (2, july, 10)) == [
        (1, 10, january, None)
    ]
    assert merge_batch("late", (3, may, None)) == [
        (1, 10, january, may),
        (2, None, may, july),
        (3, 10, july, None),
    ]
    assert rows(history.as_of(may), "version_no") == [(2,)]
    assert merge_batch("corrected", (4, may, 10)) == [(1, 10, january, None)]


def test_rerun_stores_only_new_or_corrected_records(spark, tmp_path):
    def run_and_count_changes(name, *populations):
        values = [
            (f"{n} (GM)", "2024", population)
            for n, population in enumerate(populations)
        ]
        input_rows = records("regios perioden bevolking_eind", *values)
        inputs = append_source_tables(tmp_path / name, population_stats=input_rows)
        history_df = population_revision_history(spark, inputs, tmp_path / "out")
        assert rows(history_df, "bevolking_eind") == [
            (population,) for population in populations
        ]
        return spark.read.parquet(f"{tmp_path}/out/records/change-*").count()

    assert [
        run_and_count_changes("first", 10, 20),
        run_and_count_changes("new", 10, 20, 30),
        run_and_count_changes("corrected", 11, 20, 30),
    ] == [2, 3, 4]


def test_earliest_years_influence_forecast(spark, tmp_path):
    def build_series(name, growth_start_year):
        growth_factors = {
            year: 1.02 ** (max(year, growth_start_year) - 2023)
            for year in range(2005, 2024)
        }
        return [
            (name, str(year), round(10**6 * factor))
            for year, factor in growth_factors.items()
        ]

    input_rows = records(
        "regios perioden bevolking_eind",
        *build_series("A (GM)", 0),
        *build_series("B (GM)", 2010),
    )
    forecast_df = population_forecast(
        spark, append_source_tables(tmp_path, population_stats=input_rows), horizon=1
    )
    (_, steady_growth_forecast), (_, late_growth_forecast) = rows(
        forecast_df, "region_key", "forecast"
    )
    assert steady_growth_forecast > late_growth_forecast + 1000


def test_forecast_beats_naive_baseline_on_holdout_years(spark, tables):
    holdout_rows = rows(
        population_forecast(spark, tables).dropna(), "actual", "baseline", "forecast"
    )
    assert len(holdout_rows) > 400
    baseline_error, forecast_error = (
        statistics.median(abs(row[n] / row[0] - 1) for row in holdout_rows)
        for n in (1, 2)
    )
    assert forecast_error < baseline_error


def test_holdout_data_does_not_leak_into_forecast(spark, tables, tmp_path):
    training_rows = [
        row
        for row in read_source_rows(tables, "population_stats")
        if (row["perioden"] or "") < "2024"
    ]
    training_only_df = population_forecast(
        spark, append_source_tables(tmp_path, population_stats=training_rows)
    )
    assert_same_rows(
        rows(training_only_df.drop("actual")),
        rows(population_forecast(spark, tables).drop("actual")),
    )


def test_edge_case_series_get_bounded_forecast_or_are_skipped(spark, tmp_path):
    series = {
        "Steady (GM)": {
            year: round(10**6 * 1.02 ** (year - 2023)) for year in range(2012, 2025)
        },
        "Wild (GM)": {2000: 1, 2001: 10**4, 2002: 10**9, 2003: 10**13, 2004: 10**18},
        "Short (GM)": {2019: 0, 2020: 5, 2021: 5, 2022: 5, 2023: 5, 2024: 5},
        "Steady (PV)": dict.fromkeys(range(2012, 2025), 7),
    }
    input_rows = [
        (name, str(year), n)
        for name, years in series.items()
        for year, n in years.items()
    ]
    inputs = append_source_tables(
        tmp_path,
        population_stats=records("regios perioden bevolking_eind", *input_rows),
    )
    forecast_rows = rows(population_forecast(spark, inputs))
    assert [row[0] for row in forecast_rows] == ["steady (gm)"] * 3 + ["wild (gm)"] * 3
    assert forecast_rows[0][1:] == (
        2024,
        10**6,
        1_020_000,
        pytest.approx(1_020_000, rel=1e-4),
    )
    assert all(0 < row[4] < 3 * row[2] for row in forecast_rows)
