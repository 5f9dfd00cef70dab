from datetime import date

import pytest

from regiometer.operators.quality import (
    DataQualityWarning,
    MissingColumnsError,
    SensitiveDataWarning,
)
from regiometer.plans.forms import audits, indicators, timeline
from regiometer.plans.landing.scans import scan_csv_fields, scan_workbook_cells
from regiometer.sources.tables import read_table
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.support import append_source_tables, records, rows, workbook

# This name is made up for the tests.
STEWARD_NAME = "Q. Voorbeeldsma"

DATE_OVERRIDE_HEADER = "Peildatum (indien afwijkend van datum van invoer)"
ENTRIES = records(
    "indicator_nr invoerveld datum_van_invoer peildatum",
    ("R_118a", "", "2-6-2025", None),
    ("R_118a", "28", "30-06-2025", ""),
    ("R_118a", "29", "1-6-2025", None),
    ("R_119a", "2,5", "2-6-2025", "31-12-2024"),
    ("R_120a", "1", "2-6-2025", "volgt nog"),
    ("r_118a", "Nee", "2-6-2025", None),
    (None, "1", "2-6-2025", None),
    ("R_122a", "1", None, None),
)

# The malformed files among these exports are synthetic test cases.
EXPORTS = {
    "a.csv": f"\ufeffInvoerveld;Operationeel databewaker;period;Indicator_nr\r\n"
    f'"5\n6";{STEWARD_NAME};2-6-2025;R_1\r\n\r\n7;;3-6-2025;R_1\r\n'.encode(),
    "b.xlsx": workbook(
        Invoer=[
            [
                "Indicator_nr",
                "Invoerveld",
                "Datum van invoer",
                DATE_OVERRIDE_HEADER,
                "period",
            ],
            ["R_1", 28.0, date(2025, 6, 2)],
            [],
            ["R_2", 2.5, date(2025, 6, 2), "1-1-2025"],
            ["R_3", 1, 45810],
            ["R_4", 1, None, None, "2-6-2025"],
        ]
    ),
    "cut.xlsx": workbook(Invoer=[["x"]])[:100],
    "empty.csv": b"",
    "header.csv": b"Indicator_nr;Invoerveld;Datum van invoer\n",
    "latin.csv": "Eén".encode("latin-1"),
    "narrow.csv": b"Indicator_nr\nR_1\n",
    "old.xls": b"\xd0\xcf\x11\xe0",
}


@pytest.fixture
def landed(tmp_path):
    files = [
        {"file_path": f"forms/{name}", "file_bytes": body}
        for name, body in EXPORTS.items()
    ]
    return append_source_tables(tmp_path / "in", landed_files=files)


def test_only_indicators_with_rows_are_published(spark, tmp_path):
    input_dir = append_source_tables(tmp_path / "in", form_entries=ENTRIES)
    with pytest.warns(SensitiveDataWarning), pytest.warns(
        DataQualityWarning, match="^2 form entries"
    ):
        indicators.form_indicators(spark, input_dir, tmp_path / "out")
    Publication(spark, tmp_path / "out").export_files(tmp_path)
    assert {path.name: path.read_text() for path in tmp_path.glob("*.csv")} == {
        "R_118a.csv": "geoitem;geolevel;period;R_118a\npv1;prov_id;m6y2025;28\n",
        "R_119a.csv": "geoitem;geolevel;period;R_119a\npv1;prov_id;m12y2024;2,5\n",
    }


def test_schema_validation_allows_only_optional_columns_to_be_missing(spark, tmp_path):
    entries_df = read_table(
        spark, append_source_tables(tmp_path, form_entries=ENTRIES), "form_entries"
    )
    assert (
        indicators.materialize_form_values(
            entries_df.drop("peildatum", "databewaker")
        ).count()
        == 3
    )
    with pytest.raises(MissingColumnsError, match="indicator_nr, datum_van_invoer"):
        indicators.materialize_form_values(
            entries_df.drop("datum_van_invoer", "indicator_nr")
        )


def test_wide_table_pivots_all_codes_when_codes_is_none(spark, tmp_path):
    wide_df = indicators.form_entries_wide(
        spark, append_source_tables(tmp_path, form_entries=ENTRIES), codes=None
    )
    assert wide_df.columns[3:] == ["period", "R_118a", "R_119a", "r_118a"]
    assert [row[3:] for row in rows(wide_df)] == [
        ("m12y2024", None, "2,5", None),
        ("m6y2025", "28", None, "Nee"),
    ]


def test_rejects_are_quarantined_with_first_rejection_reason(spark, tmp_path):
    audits.form_entry_rejects(
        spark, append_source_tables(tmp_path / "in", form_entries=ENTRIES), tmp_path
    )
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert "databewaker" not in quarantine_df.columns
    expected_reasons = {
        1: "no_value",
        3: "shadowed",
        5: "bad_date",
        7: "no_code",
        8: "no_date",
    }
    assert dict(rows(quarantine_df, "row_no", "reason")) == expected_reasons


def test_public_entries_redact_steward_name_per_row(spark, tmp_path):
    note = f"Gebeld met {STEWARD_NAME}.\nQx Voorbeeldsma en {STEWARD_NAME}"
    entries = records(
        "source_file databewaker toelichting",
        ("a", f" {STEWARD_NAME} ", note),
        ("b", " ", "a b"),
    )
    with pytest.warns(SensitiveDataWarning, match="^1 file"):
        indicators.form_entries_public(
            spark, append_source_tables(tmp_path / "in", form_entries=entries), tmp_path
        )
    public_df = StoredTable(spark, tmp_path / "entries").read()
    assert "cyclus" in public_df.columns and "databewaker" not in public_df.columns
    assert rows(public_df, "had_steward", "toelichting") == [
        (False, "a b"),
        (True, "Gebeld met [verwijderd].\nQx Voorbeeldsma en [verwijderd]"),
    ]
    assert rows(StoredTable(spark, tmp_path / "steward_files").read()) == [("a", 1)]


def test_entry_before_period_start_is_carried_forward(spark, tmp_path):
    entries = records(
        "indicator_nr invoerveld datum_van_invoer verversingsfrequentie",
        ("R_1", "oud", "15-11-2024", '["Januari", "maart", "april", "soms"]'),
        ("R_1", "nieuw", "31-3-2025", '["mei"'),
    )
    input_dir = append_source_tables(tmp_path, form_entries=entries)
    end_month = date(2025, 4, 1)
    filled_df = timeline.form_monthly_carry_forward(spark, input_dir, last=end_month)
    assert [row[-2:] for row in rows(filled_df)] == [
        ("oud", 2),
        ("oud", 3),
        ("nieuw", 0),
        ("nieuw", 1),
    ]
    missed_df = timeline.form_missed_refreshes(spark, input_dir, last=end_month)
    expected = [("m1y2025", date(2024, 11, 15)), ("m4y2025", date(2025, 3, 31))]
    assert rows(missed_df, "period", "last_entry_on") == expected


def test_csv_scan_excludes_steward_field(spark, landed, tmp_path):
    fields_df = scan_csv_fields(spark, landed, tmp_path).filter("record_no = 1")
    assert rows(fields_df.drop("record_no")) == [
        ("forms/a.csv", 0, "Invoerveld", "5\n6"),
        ("forms/a.csv", 2, "period", "2-6-2025"),
        ("forms/a.csv", 3, "Indicator_nr", "R_1"),
        ("forms/narrow.csv", 0, "Indicator_nr", "R_1"),
    ]
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert rows(quarantine_df, "file_path") == [
        ("forms/empty.csv",),
        ("forms/latin.csv",),
    ]


def test_workbook_scan_writes_cell_and_quarantine_tables(spark, landed, tmp_path):
    scan_workbook_cells(spark, landed, tmp_path)
    cells_df = StoredTable(spark, tmp_path / "cells").read()
    assert cells_df.count() == 18
    assert rows(cells_df.filter("row_no = 1")) == [
        ("forms/b.xlsx", 0, "Invoer", 1, 0, "text", "R_1", None, None),
        ("forms/b.xlsx", 0, "Invoer", 1, 1, "number", None, 28.0, None),
        ("forms/b.xlsx", 0, "Invoer", 1, 2, "date", None, None, date(2025, 6, 2)),
    ]
    quarantined_files = rows(
        StoredTable(spark, tmp_path / "quarantine").read(), "file_path"
    )
    assert quarantined_files == [("forms/cut.xlsx",)]
