"""Tests that readers limit the number of scans over a delivery while still detecting all errors."""

import pytest

from regiometer.sources.deliveries import read_corrections, read_history
from regiometer.sources.large_csv import scan_csv
from regiometer.sources.problems import BadFilesError
from tests.support import (
    get_physical_plan,
    rows,
    session_settings,
    work_done,
    write_file,
)

HEADER = "geoitemcode;geolevelcode;periodcode;variablecode;value\n"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "20000"}


def history(n_records, level):
    return HEADER + "".join(
        f"cr{n};{level};2020;d_40a;{n},5\n" for n in range(n_records)
    )


@pytest.mark.parametrize(
    ("level", "splits"), [("corop", SMALL_SPLITS_CONF), ('"co\nrop"', {})]
)
def test_csv_delivery_is_read_and_validated_in_two_passes(
    spark, tmp_path, level, splits
):
    csv_text = history(10_000, level)
    with session_settings(spark, splits), work_done(spark) as stages:
        df = read_history(spark, write_file(tmp_path / "a.csv", csv_text))
    assert sum(stage.inputRecords() for stage in stages) < 2.2 * csv_text.count("\n")
    assert rows(df, "waarde") == [(n + 0.5,) for n in range(10_000)]
    assert "Join" not in get_physical_plan(df)


def test_preserves_multiline_field_present_only_in_last_split(spark, tmp_path):
    input_rows = [(f"{n:05d}", "a") for n in range(10_000)]
    csv_text = (
        "n;x\n" + "".join(f"{n};{x}\n" for n, x in input_rows) + 'last;"a\r\nb"\n'
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = scan_csv(spark, write_file(tmp_path / "a.csv", csv_text))
    assert rows(df) == [*input_rows, ("last", "a\r\nb")]


@pytest.mark.parametrize("level", ["corop", '"co\nrop"'])
def test_error_lists_all_invalid_files_in_delivery(spark, tmp_path, level):
    # The non-numeric value and the truncated record are synthetic.
    for name, last_line in (
        ("a", "cr;corop;2020;d_40a;veel\n"),
        ("b", "cr;corop\n"),
        ("c", ""),
    ):
        write_file(
            tmp_path / f"history.csv/{name}.csv", history(2000, level) + last_line
        )
    error_pattern = (
        r"2 unusable .*a\.csv: value holds veel, .*b\.csv: malformed record cr;corop$"
    )
    with session_settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        BadFilesError, match=error_pattern
    ):
        read_history(spark, tmp_path / "history.csv")


@pytest.mark.parametrize(
    ("level", "read"), [("corop", "corop"), ('"co\nrop"', "co\nrop")]
)
def test_preserves_empty_fields_and_duplicate_records(spark, tmp_path, level, read):
    write_file(
        tmp_path / "history.csv/a.csv", HEADER + f"cr1;{level};;;.\n" * 2 + ";;;;\n"
    )
    write_file(tmp_path / "history.csv/b.csv", HEADER)
    df = read_history(spark, tmp_path / "history.csv")
    actual = rows(df, "geoitemcode", "geolevelcode", "waarde")
    assert actual == [(None, None, None), *[("cr1", read, None)] * 2]


def test_delivery_without_records_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "none.csv").mkdir()
    assert rows(read_history(spark, tmp_path / "none.csv")) == []
    assert rows(read_history(spark, write_file(tmp_path / "a.csv", HEADER))) == []
    write_file(tmp_path / "codes/a.csv", "BUURT_CODE;BUURT_CODE_CORRECTIE\n")
    assert rows(read_corrections(spark, tmp_path / "codes")) == []
