"""Test analysis and audit jobs on small inputs against manually calculated results."""

import hashlib
from datetime import date, datetime

import pytest

from regiometer.catalogue import JOBS
from tests.plans.areas import AREAS, MIDDLE, NORTH, SOUTH
from tests.support import append_source_tables, records, rows, sheet

NEIGHBOURHOOD_TABLES = {
    "neighbourhood_scores": records(
        "bu_code jaar lbm fys vrz",
        ("bu0", 2024, 3.0, 0.5, None),
        ("BU1", 2024, 4.0, float("nan"), None),
        ("BU2", 2024, 8.0, 1.5, None),
        ("BU8", 2024, 1.0, 9.0, 9.0),
    ),
    "code_corrections": records(
        "buurt_code buurt_code_correctie", ("BU0", "bu1"), ("BU8", "BU0")
    ),
    "neighbourhood_crosswalk": records(
        "bu_code wk_code gm_code corop_naam",
        ("BU1", "WK9", "GM9", SOUTH),
        ("BU1", "WK1", "GM1", NORTH),
        ("BU2", None, "GM2", NORTH),
    ),
}
TOWN = "Heuvelland (GM)"
VILLAGE = "'S BEEKDAËL (O.) (gm)"
POPULATION_RECORDS = records(
    "regios perioden bevolking_eind",
    (TOWN, "2024", 999),
    (TOWN, "2024JJ00", 1000),
    (VILLAGE, "2024", 4000),
    (VILLAGE, "2025 maart", 5000),
    (VILLAGE, "2025", 0),
    ("Heuvelland (PV)", " 2025MM03* ", 7),
    ("NEDERLAND", "2024", 8),
    ("noord heuvelland (CR)", "2024", 2000),
    ("Noord-Heuvelland (CR)", "2024 mei", 9),
    ("Elders (CR)", "lente", 9),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return rows(
            JOBS[name](spark, append_source_tables(tmp_path, geo_areas=AREAS, **tables))
        )

    return run_job


@pytest.fixture
def all_sources():
    rates = [[NORTH, -0.25], [NORTH, "50%"], [SOUTH, "?"]]
    return {
        **NEIGHBOURHOOD_TABLES,
        "population_stats": POPULATION_RECORDS,
        "sheet_cells": sheet("shortage_2024", [[], [], *rates]),
        "construction_history": records(
            "geoitemcode periodcode variablecode waarde", ("cr1", 2022, "d_40a", 1.0)
        ),
        "building_records": records(
            "corop aantal_toevoegingen aantal_onttrekkingen prijsklasse",
            (NORTH, 2, 1, "Middeldure huur"),
            (NORTH, 6, None, None),
        ),
    }


def test_regional_profile(run, all_sources):
    assert run("regional_profile", **all_sources) == [
        ("cr1", NORTH, "pv1", 5.0, 1.0, None, 50.0, 250.0, 8, 7, 25.0),
        ("cr2", MIDDLE, "pv1", *[None] * 8),
        ("cr3", SOUTH, "pv1", *[None] * 8),
    ]


def test_release_coverage_includes_years_without_data(run, all_sources):
    actual = {row[:2]: row[2:] for row in run("release_coverage", **all_sources)}
    assert (actual["mo_10a", 2024], actual["d_39aa", 2024]) == ((1, 2, 0), (0, 3, 0))
    assert actual["mo_11a", 2024] == (1, 2, 1)
    keys_without_data = [
        ("mo_10a", 2022),
        ("mo_11a", 2025),
        ("d_40a", 2023),
        ("d_41a", 2022),
    ]
    assert [actual[key] for key in keys_without_data] == [(0, 3, 0)] * 4
    assert len(actual) == 3 * 5 + 6 + 3 * 3 + 1


def test_correction_chain_impact(run):
    assert run("correction_chain_impact", **NEIGHBOURHOOD_TABLES) == [
        ("cr1", 2024, 3, 4, 5.0, 4.0)
    ]


def test_liveability_all_levels(run):
    assert run("liveability_all_levels", **NEIGHBOURHOOD_TABLES) == [
        ("corop", NORTH, 2024, 3, 5.0, 1.0, None),
        ("gemeente", "GM1", 2024, 2, 3.5, 0.5, None),
        ("gemeente", "GM2", 2024, 1, 8.0, 1.5, None),
        ("wijk", "WK1", 2024, 2, 3.5, 0.5, None),
    ]


def test_liveability_population_weighted(run):
    actual = run(
        "liveability_population_weighted",
        population_stats=POPULATION_RECORDS,
        **NEIGHBOURHOOD_TABLES,
    )
    assert actual == [("cr1", 2024, 2, 5000, pytest.approx((3.5 + 4 * 8) / 5), 5.0)]


def test_republish_one_indicator(run, all_sources):
    assert run("republish_one_indicator", **all_sources) == [
        ("d_40a", "2022", 1, 1.0),
        ("d_40a", "2024", 1, 8.0),
    ]


def test_survey_grid_standardized(run):
    grid = [
        ["Titel"],
        [None, 2021.5, "totaal"],
        ["Blij, heel-erg", 0.25, 1],
        ["Boos", "x"],
        [7, 7],
    ]
    cells = sheet("grid_1", grid, 0, NORTH) + sheet("grid_1", grid[:3], 1, "Nederland")
    assert [row[2:] for row in run("survey_grid_standardized", sheet_cells=cells)] == [
        ("cr1", "corop_id", "2021", "blij_heel-erg", 0.25),
        ("cr1", "corop_id", "2021", "boos", None),
        ("nl00", "nederland", "2021", "blij_heel-erg", 0.25),
    ]


def test_area_per_resident_all_periods(run):
    assert run(
        "area_per_resident_all_periods", population_stats=POPULATION_RECORDS
    ) == [
        (1, "gm1", "gemeente_code", "2024", pytest.approx(50.05005005)),
        (2, "gm1", "gemeente_code", "2024JJ00", 50.0),
        (3, "gm2", "gemeente_code", "2024", 5.0),
        (4, "gm2", "gemeente_code", "2025 maart", 4.0),
    ]


def test_statistics_filter_counts(run):
    counts = run("statistics_filter_counts", population_stats=POPULATION_RECORDS)
    assert [n_rows for _, _, n_rows in counts] == [10, 1, 3, 2, 3, 2]


def test_harmonise_statistics_keys(run):
    actual = run("harmonise_statistics_keys", population_stats=POPULATION_RECORDS)
    assert [actual[n] for n in (1, 3, 5, 6, 9)] == [
        (2, "gm1", "2024", 2024, None, False),
        (4, "gm2", "m3y2025", 2025, 3, False),
        (6, "pv1", "m3y2025", 2025, 3, True),
        (7, "nl00", "2024", 2024, None, False),
        (10, None, None, None, None, False),
    ]


def test_population_growth_benchmark(run):
    stats = records(
        "regios perioden bevolking_begin bevolking_eind",
        ("Nederland", "2024", 400, 500),
        (f"{NORTH} (CR)", "2024", 100, 150),
        (TOWN, "2024", 80, 60),
        (TOWN, "2024", 0, 60),
        (VILLAGE, "2024JJ00", 10, 20),
    )
    assert run("population_growth_benchmark", population_stats=stats) == [
        ("cr1", 2024, 50.0, None, 25.0, 1),
        ("gm1", 2024, -25.0, 50.0, 25.0, 2),
        ("gm2", 2024, 100.0, 50.0, 25.0, 1),
        ("nl00", 2024, 25.0, None, 25.0, None),
    ]


def test_population_year_from_months(run):
    stats = records(
        "regios perioden geboorten sterfte vestiging vertrek",
        *(("A-B", f"2025MM{month:02d}", 3, 1, 5, 4) for month in range(1, 13)),
        ("a b", "2025 Maart", 13, 1, 5, 4),
        ("A-B", "2025", 40, 0, 10, 0),
        ("A-B", "2026MM01", 1, 2, 3, 5),
        ("A-B", "2026MM02", 1, None, 3, 5),
        ("A-B", "2026", 9, 9, 9, 9),
    )
    assert run("population_year_from_months", population_stats=stats) == [
        ("a b", 2025, 12, 34, 12, 4),
        ("a b", 2026, 1, -1, -2, None),
    ]


def test_population_balance_check(run):
    stats = records(
        "regios perioden bevolking_begin geboorten sterfte vestiging vertrek bevolking_eind",
        ("A", "2024", 90, 9, 9, 9, 9, 999),
        ("a", "2024JJ00", 90, 12, 4, 3, 1, 100),
        ("A", "2025*", 101, 5, 0, 0, 0, 110),
        ("A", "2025MM12", 100, None, 0, 0, 0, 107),
        ("A", "2026 januari", 0, 0, 0, 0, 0, 0),
        ("B", "2025", 5, 0, 0, 0, 0, 5),
    )
    assert run("population_balance_check", population_stats=stats) == [
        ("a", "2025", 3, 110, 4, 1, 3),
        ("a", "m1y2026", 5, 0, 0, -107, None),
    ]


def test_construction_breakdown(run):
    building_records = records(
        "corop huur_koop woningtype aantal_toevoegingen aantal_onttrekkingen prijsklasse",
        (NORTH, "Huur", "Flat, hoog", 2, 3, "Middeldure huur"),
        (NORTH, "Koop", "Flat, hoog", 6, None, None),
    )
    actual = {
        row[2:5]: row[5:]
        for row in run("construction_breakdown", building_records=building_records)
    }
    assert len(actual) == 12
    assert actual["huur", "flat_hoog", "onbekend"] == (2, -1, 100.0)
    assert actual["koop", None, None] == (6, 6, 0.0)
    assert actual[None, None, None] == actual[None, "flat_hoog", None] == (8, 5, 25.0)


def test_construction_per_thousand_residents(run):
    building_records = records(
        "gemeente batch_no aantal_toevoegingen aantal_onttrekkingen",
        ("Heuvelland", 1, 7, 2),
        ("heuvelland", 2, 9, 0),
    )
    tables = {
        "building_records": building_records,
        "population_stats": POPULATION_RECORDS,
    }
    assert run("construction_per_thousand_residents", **tables) == [
        ("gm1", 2024, 5, 1000, 5.0),
        ("gm1", 2025, 0, None, None),
        ("gm2", 2024, 0, 4000, 0.0),
        ("gm2", 2025, 0, None, None),
    ]


def test_construction_region_repair(run):
    building_records = records(
        "corop gemeente aantal_toevoegingen aantal_onttrekkingen",
        (NORTH, None, 1, 5),
        (" noord heuvelland", None, 10, None),
        (None, "HEUVELLAND", 100, 1),
        (SOUTH.upper(), "Heuvelland", 7, 0),
        ("Elders", None, None, 2),
    )
    assert run("construction_region_repair", building_records=building_records) == [
        (None, 2024, 1, 1, 0, 0, 0, -2),
        ("cr1", 2024, 3, 2, 1, -4, 111, 105),
        ("cr3", 2024, 1, 1, 0, 0, 7, 7),
    ]


def test_building_audit_sample(run):
    building_records = records(
        "corop plan_id aantal_toevoegingen", *((NORTH, n % 25, 2) for n in range(50))
    )
    plans_by_hash = sorted(
        range(25), key=lambda plan: hashlib.sha256(f"2024|{plan}".encode()).hexdigest()
    )
    expected = [
        (NORTH, 2024, plan, rank, 4, 2.5)
        for rank, plan in enumerate(plans_by_hash[:10], 1)
    ]
    assert run("building_audit_sample", building_records=building_records) == sorted(
        expected
    )


def test_history_copied_years(run):
    values_by_year = {
        2010: (5, 3),
        2011: (5, 3),
        2013: (5, 3),
        2014: (5, 4),
        2015: (0, 0),
        2016: (0, 0),
    }
    data = [
        ("cr1", year, *pair)
        for year, values in values_by_year.items()
        for pair in zip("ab", values)
    ]
    history = records(
        "geoitemcode periodcode variablecode waarde", *data, ("cr1", 2011, "a", 1)
    )
    assert run("history_copied_years", construction_history=history) == [
        ("cr1", 2011, 2)
    ]


def test_validate_indicator_series(run):
    history = records(
        "variablecode geoitemcode geolevelcode periodcode waarde",
        ("a", "cr1", "corop_code", 2020, 1),
        ("a", "cr1", "corop_code", 2020, 2),
        ("a", "cr1", "corop_code", 2021, 1),
        ("a", "cr1", "corop_code", 2021, float("nan")),
        ("a", "CR1", None, 2021, 1),
        (None, None, "corop_code", 2021, None),
    )
    assert run("validate_indicator_series", construction_history=history) == [
        (None, 1, 1, 0, 1, 0, 0),
        ("a", 5, 1, 1, 1, 2, 1),
    ]


def test_form_value_conflicts(run):
    july = datetime(2025, 7, 1)
    august = datetime(2025, 8, 1)
    entries = records(
        "source_file exported_at indicator_nr datum_van_invoer invoerveld",
        ("b.csv", july, "R_1", "2-6-2025", "5"),
        ("a.csv", august, "R_1", "30-6-2025", " 5"),
        ("b.csv", july, "R_2", "2-6-2025", "5"),
        ("b.csv", july, "R_2", "3-6-2025", "6"),
        ("a.csv", august, "R_2", "4-6-2025", "5"),
    )
    expected = [("pv1", "R_1", "m6y2025", 2, 2, "a.csv", " 5")]
    assert run("form_value_conflicts", form_entries=entries) == expected


def test_form_note_date_mismatches(run):
    notes = [
        "per\n30 MEI 2025",
        "per 1 juni 2025",
        "31 april 2025, 1 mei 2025",
        "130 mei 2025",
    ]
    entries = records(
        "datum_van_invoer toelichting", *(("2-6-2025", note) for note in notes)
    )
    expected = [("export.csv", 1, None, date(2025, 6, 2), date(2025, 5, 30), 3)]
    assert run("form_note_date_mismatches", form_entries=entries) == expected


def test_lookup_key_conflicts(run):
    pairs = [("a", "x"), ("A", "X"), ("b", "x"), ("B", None), (None, "x"), (None, "y")]
    corrections = {
        "code_corrections": records("buurt_code buurt_code_correctie", *pairs)
    }
    assert run("lookup_key_conflicts", **NEIGHBOURHOOD_TABLES | corrections) == [
        ("corrections", "B", 2, 2, 4, None),
        ("crosswalk", "BU1", 2, 2, 2, NORTH),
    ]
