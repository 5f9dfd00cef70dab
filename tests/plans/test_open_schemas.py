"""Tests for jobs that ingest files whose schema is not known in advance."""

import json
from datetime import date

import pytest

from regiometer.operators.quality import MissingColumnsError, SensitiveDataWarning
from regiometer.plans.landing.statistics import ingest_statistics_tables
from regiometer.storage.stored_table import StoredTable
from tests.support import (
    append_source_tables,
    records,
    rows,
    read_source_rows,
    workbook,
)

# The errors in the last two pages are synthetic.
PAGES = {
    "A/1.json": r'{"value": [{"n": 0, "n": 1, "N": "1", "x": 1e999}, 7, "{\"n\": 9}", {},'
    r' {"n": null, "x": 0.5, "ok": true, "t": " \"é", "": "", "more": {"k": ["v"]}}]}',
    "B/1.json": '{\n"value": [\n{"n": 2.5}]}',
    "B/2.json": '{"value": [{"n": 3}',
    "B/3.json": '{"error": "busy"}',
}


def write_landed_files(folder, prefix, files):
    file_rows = [
        (f"{prefix}/{name}", content.encode() if isinstance(content, str) else content)
        for name, content in files.items()
    ]
    return append_source_tables(
        folder, landed_files=records("file_path file_bytes", *file_rows)
    )


def test_ingests_all_fields_of_all_tables(spark, tmp_path):
    result_df = ingest_statistics_tables(
        spark, write_landed_files(tmp_path / "in", "statistics", PAGES), tmp_path
    )
    assert rows(result_df.drop("file_path")) == [
        ("A", 1, "N", "text", None, "1"),
        ("A", 1, "n", "number", 1.0, None),
        ("A", 1, "x", "number", None, None),
        ("A", 5, "", "text", None, ""),
        ("A", 5, "more", "nested", None, None),
        ("A", 5, "n", "null", None, None),
        ("A", 5, "ok", "boolean", None, "true"),
        ("A", 5, "t", "text", None, ' "é'),
        ("A", 5, "x", "number", 0.5, None),
        ("B", 1, "n", "number", 2.5, None),
    ]
    stored_df = (
        StoredTable(spark, tmp_path / "tables/A")
        .read()
        .select("N", "n_1", "x", "ok", "more")
    )
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert rows(stored_df) == [
        (None, None, None, None, None),
        (None, None, 0.5, True, '{"k":["v"]}'),
        ("1", 1, None, None, None),
    ]
    assert rows(StoredTable(spark, tmp_path / "quarantine").read()) == [
        ("statistics/B/2.json", "not valid JSON"),
        ("statistics/B/3.json", "no records"),
    ]


def test_required_fields_must_exist_in_selected_tables(spark, tmp_path):
    inputs = write_landed_files(tmp_path, "statistics", PAGES)
    assert (
        ingest_statistics_tables(spark, inputs, table_codes="B", required=["n"]).count()
        == 1
    )
    with pytest.raises(MissingColumnsError, match="ok"):
        ingest_statistics_tables(spark, inputs, table_codes=["B"], required=["n", "ok"])


def test_fields_of_generated_pages_match_stdlib_json_parser(spark, tables):
    expected = []
    for file in read_source_rows(tables, "landed_files"):
        if file["file_path"].endswith(".json") and file["file_bytes"].rstrip().endswith(
            b"}"
        ):
            for record_no, record in enumerate(
                json.loads(file["file_bytes"]).get("value", []), 1
            ):
                expected += [
                    (file["file_path"], record_no, *field) for field in record.items()
                ]
    actual = rows(ingest_statistics_tables(spark, tables).drop("table_code", "kind"))
    assert [
        (*key, text if number is None else number) for *key, number, text in actual
    ] == sorted(expected)
