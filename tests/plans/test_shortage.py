from collections import Counter

import pytest
from regiometer.plans.shortage import detection, indicators
from regiometer.plans.shortage.analysis import shortage_versus_construction
from regiometer.sources.tables import read_table
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.plans.areas import AREAS, MIDDLE, NORTH, SOUTH
from tests.support import (
    get_data_folder,
    append_source_tables,
    records,
    rows,
    sheet,
    workbook,
)


def to_dense_row(cells):
    return [cells.get(col_no) for col_no in range(max(cells) + 1)]


CELLS = [
    *sheet("stock_2019", [[]] * 4 + [to_dense_row({1: 200, 5: 0, 9: 50, 13: 1000})]),
    *sheet("demand_2019", [[]] * 4 + [to_dense_row({5: 150, 10: 5, 20: 1250})]),
    *sheet("shortage_2021", [[], [NORTH, 1, 0.99]], sheet_name="Leeswijzer"),
    *sheet("shortage_2021", [[], [NORTH, 1, -0.125]], 1, "Actueel woningtekort"),
    *sheet(
        "shortage_2022",
        [[], [SOUTH, 1, "-4.4%"], ["Elders", 1, 0.5], [NORTH, 1], [MIDDLE, 1, 1]],
    ),
    *sheet("shortage_2023", [[], [], [], [2023, -500, -1, "x", -9]]),
    *sheet(
        "shortage_2024", [["Titel"], ["Gebied", "Aandeel"], [MIDDLE, "geen cijfer"]]
    ),
]


def test_reads_each_year_from_its_own_workbook_and_layout(spark, tmp_path):
    inputs = append_source_tables(tmp_path / "in", geo_areas=AREAS, sheet_cells=CELLS)
    shortage_df = indicators.housing_shortage_indicator(spark, inputs, tmp_path)
    assert rows(
        shortage_df.filter("province = 'pv1'"),
        "period",
        "geoitem",
        "geolevel",
        "mo_11a",
    ) == [
        ("2019", "cr1", "corop_id", -25),
        ("2019", "cr2", "corop_id", None),
        ("2019", "nl00", "nederland", 25),
        ("2021", "cr1", "corop_id", 12.5),
        ("2022", None, "corop_id", 50),
        ("2022", "cr3", "corop_id", 4.4),
        ("2023", "cr1", "corop_id", 25),
        ("2023", "cr2", "corop_id", None),
        ("2023", "cr3", "corop_id", None),
        ("2024", "cr2", "corop_id", None),
    ]
    published_rows = rows(Publication(spark, tmp_path).read("MO_11a"))
    assert (
        len(published_rows) == 16
        and ("nl00", "nederland", "4,9", "2024") in published_rows
    )


def test_landed_workbooks_are_read_or_quarantined(spark, tmp_path):
    sheet_rows = [
        [],
        [NORTH, 7, -0.25],
        [f"{SOUTH} ", 7],
        [None, 7, "3%"],
        [MIDDLE, 7, 0.5],
    ]
    workbooks = {
        "a/shortage_2021.xlsx": workbook(
            Uitleg=[[], ["x"]], **{"Actueel woningtekort": sheet_rows}
        ),
        "b/shortage_2021.xlsx": workbook(Anders=sheet_rows),
        "b/shortage_2023.xlsx": workbook(Blad=sheet_rows),
        # Truncated to simulate a corrupt file.
        "b/shortage_2024.xlsx": workbook(Blad=sheet_rows)[:99],
        "b/shortage_2025.xlsx": workbook(
            Blad=[[], [], [SOUTH, True]], Ander=sheet_rows
        ),
    }
    files = [
        {"file_path": f"shortage/{name}", "file_bytes": content}
        for name, content in workbooks.items()
    ]
    inputs = append_source_tables(tmp_path / "in", geo_areas=AREAS, landed_files=files)
    assert rows(indicators.ingest_shortage_workbooks(spark, inputs, tmp_path)) == [
        ("shortage/a/shortage_2021.xlsx", 1, NORTH, "cr1", "2021", 25),
        ("shortage/a/shortage_2021.xlsx", 2, f"{SOUTH} ", None, "2021", None),
        ("shortage/a/shortage_2021.xlsx", 3, None, None, "2021", 3),
        ("shortage/b/shortage_2025.xlsx", 2, SOUTH, "cr3", "2025", None),
    ]
    assert rows(StoredTable(spark, tmp_path / "quarantine").read()) == [
        ("shortage/b/shortage_2021.xlsx", "the sheet is missing"),
        ("shortage/b/shortage_2024.xlsx", "damaged workbook (BadZipFile)"),
    ]


def test_shortage_stays_covered_when_running_total_decreases(spark, tmp_path):
    construction_rows = [
        (NORTH, 1, 300, None),
        (NORTH, 2, 200, 0),
        (NORTH, 3, None, 250),
    ]
    batches = records(
        "corop batch_no aantal_toevoegingen aantal_onttrekkingen", *construction_rows
    )
    inputs = append_source_tables(
        tmp_path, geo_areas=AREAS, sheet_cells=CELLS, building_records=batches
    )
    expected = [("cr1", 500, 250, 50, 2025), ("cr2", 1, 0, 0, None)]
    assert rows(shortage_versus_construction(spark, inputs)) == expected


def test_detects_known_layouts(spark):
    known_layouts = {
        "stock_2019": (4, 1, 0, 4, 3, "dwellings"),
        "demand_2019": (4, 5, 0, 5, 3, "dwellings"),
        "shortage_2021": (1, 2, 1, 0, 3, "fraction"),
        "shortage_2022": (1, 2, 1, 0, 3, "fraction"),
        "shortage_2023": (3, 1, 0, 1, 3, "dwellings"),
        "shortage_2024": (2, 1, 1, 0, 3, "fraction"),
        "shortage_2025": (2, 1, 1, 0, 3, "fraction"),
    }
    inputs = get_data_folder("sf0.1")
    layout_columns = [
        "value_row",
        "value_col",
        "row_step",
        "col_step",
        "n_regions",
        "unit",
    ]
    detected_layouts = rows(
        detection.detect_workbook_layouts(spark, inputs), "workbook", *layout_columns
    )
    match_counts = Counter(
        name
        for name, *layout in detected_layouts
        if tuple(layout) == known_layouts[name]
    )
    source_workbooks = set(
        rows(read_table(spark, inputs, "sheet_cells"), "workbook", "province")
    )
    for name in known_layouts:
        assert match_counts[name] >= 0.95 * sum(
            workbook_name == name for workbook_name, _ in source_workbooks
        ), name


def test_detects_and_reads_unseen_layouts(spark, either_size, tmp_path):
    horizontal_grid = [
        [None, None, SOUTH, None, NORTH.upper(), None, MIDDLE],
        [None, "Jaar", 2026, 2027, 2026, 2027, 2026, 2027],
        [None, "Woningen", 900, 910, 400, 420, 70, 75],
        [None, "Tekort (%)", 9.1, 3.2, 9.2, 4.4, 9.3, 2],
    ]
    vertical_grid = [[], [None, "Tekort 2028", "Tekort 2027", "Gebied"]]
    vertical_grid += [
        [None, -0.01, -0.09, NORTH],
        [None, "-2%", -0.09, MIDDLE],
        [None, -0.03, "x", SOUTH],
    ]
    cells = [
        *sheet("tekort_2027", [["Over", NORTH], ["Versie", 5]]),
        *sheet("tekort_2027", horizontal_grid, 1, "Cijfers"),
        *sheet("tekort_2028", vertical_grid),
        *sheet("notulen", [[NORTH], [SOUTH]]),
    ]
    append_source_tables(tmp_path, geo_areas=AREAS, sheet_cells=cells)
    layouts_df = detection.detect_workbook_layouts(spark, tmp_path)
    values_df = detection.read_proposed_cells(
        read_table(spark, tmp_path, "sheet_cells"), layouts_df
    )
    assert rows(values_df.drop("province")) == [
        ("tekort_2027", 0, SOUTH, "3.2", "percent"),
        ("tekort_2027", 1, NORTH.upper(), "4.4", "percent"),
        ("tekort_2027", 2, MIDDLE, "2", "percent"),
        ("tekort_2028", 0, NORTH, "-0.01", "fraction"),
        ("tekort_2028", 1, MIDDLE, "-2%", "fraction"),
        ("tekort_2028", 2, SOUTH, "-0.03", "fraction"),
    ]
