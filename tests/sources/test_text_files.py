import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from regiometer.operators.quality import DataQualityWarning, MissingColumnsError
from regiometer.sources.delimited import (
    RECORDS_PER_CHUNK,
    parse_csv_chunks,
    split_csv_chunks,
)
from regiometer.sources.large_csv import read_csv_records, scan_csv
from regiometer.sources.literals import create_literal_table
from regiometer.sources.mixed import scan_mixed_files
from regiometer.sources.problems import BadFilesError
from regiometer.sources.statistics import parse_page_records, scan_statistics_table
from regiometer.sources.tables import read_table
from regiometer.storage.stored_table import StoredTable
from tests.support import (
    append_source_tables,
    rows,
    session_settings,
    workbook,
    write_file,
)

POPULATION_FIELD = "BevolkingAanHetEindeVanDePeriode_15"


def test_scan_csv_handles_bom_and_escaped_quotes(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", '\ufeff"a.b";c\n"[""mei""]";"x;\ny"\n')
    df = scan_csv(spark, path)
    assert (df.columns, rows(df)) == (["a.b", "c"], [('["mei"]', "x;\ny")])


def test_explicit_schema_matches_by_name_and_nulls_invalid_values(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "lbm,extra,jaar\n4.1,x,2024\nNaN,x,?\n")
    assert rows(scan_csv(spark, path, ",", "jaar int, lbm double")) == [
        (None, None),
        (2024, 4.1),
    ]
    with pytest.raises(MissingColumnsError, match="fys, vrz"):
        scan_csv(spark, path, ",", "jaar int, fys double, vrz double")


def test_scan_csv_uses_per_file_headers(spark, either_size, tmp_path):
    write_file(tmp_path / "a 1+%.csv", "x;y\n1;2\n")
    write_file(tmp_path / "b.csv", '\r\nz;y;x\r\n5" pipe;4;3\r\n')
    df = scan_csv(spark, tmp_path)
    assert rows(df, "x", "y", "z") == [("1", "2", None), ("3", "4", '5" pipe')]


def test_splitting_file_across_partitions_preserves_all_rows(spark, tmp_path):
    for name, text in (("plain.csv", "b"), ("broken.csv", '"a\nb"')):
        path = write_file(
            tmp_path / name, "x;y\n" + "".join(f"{n};{text}\n" for n in range(900))
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            assert rows(scan_csv(spark, path, schema="x int")) == [
                (n,) for n in range(900)
            ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, ending):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices([*'é;"\n\r', "\r\n"], k=1 + n % 7)) for n in range(600)
    ]
    texts += ["longer than a split\n" * 200, ";"]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [
        "\ufeff",
        "x;y;z",
        "",
        *(f'{text};{n}" pipe;{text}' for n, text in enumerate(quoted)),
    ]
    path = write_file(tmp_path / "a.csv", ending.join(lines).encode())
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        records_df, _ = read_csv_records(spark, path, ";", [])
        actual = records_df.select(
            "fields", "problem", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in actual}) > 1
    assert {row.problem for row in actual} == {None}
    expected = [[text, f'{n}" pipe', text] for n, text in enumerate(texts)]
    assert sorted(row.fields for row in actual) == sorted(expected)


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("x;y\n1;2\n3\n", "malformed record 3"),
        ('x;y\n"a\nb";2\n3;4;5\n', "malformed record 3;4;5"),
        ('x;y\n"a\nb";2\n"3"4;5\n', 'malformed record "3"4;5'),
        ('x;y\n1;"2\n3;4\n', "a quote that is never closed"),
        ("", "no header row"),
    ],
)
def test_malformed_file_error_includes_file_name_and_reason(
    spark, tmp_path, content, reason
):
    # The malformed content is synthetic.
    write_file(tmp_path / "good.csv", "x;y\n1;2\n")
    write_file(tmp_path / "bad.csv", content)
    with pytest.raises(BadFilesError, match=f"1 unusable.*bad.csv: {reason}"):
        scan_csv(spark, tmp_path)


def test_scan_mixed_files_drops_only_sensitive_columns(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x;name\n1;hidden\n")
    write_file(tmp_path / "b.xlsx", workbook(S=[["y.z", "X"], [7, 6]]))
    df = scan_mixed_files(spark, tmp_path, sensitive=["name"]).drop(
        "file_path", "record_no"
    )
    assert df.columns == ["x", "y.z", "X_1"]
    assert rows(df) == [(None, "7", "6"), ("1", None, None)]


def test_scan_mixed_files_uses_per_file_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x;y\n1;2\n\n3\n")
    write_file(tmp_path / "b.csv", "z;y;x\r\n9;5;4;surplus\r\n")
    write_file(tmp_path / "c.xlsx", workbook(S=[["y", "x"], [7, 6]]))
    df = scan_mixed_files(spark, tmp_path, ["x", "y"], ["z"])
    assert rows(df, "x", "y", "z", "record_no") == [
        ("1", "2", None, 1),
        ("3", None, None, 2),
        ("4", "5", "9", 1),
        ("6", "7", None, 1),
    ]


def test_bad_files_raise_or_are_quarantined(spark, tmp_path):
    # These invalid input files are synthetic.
    bad_files = {
        "empty.csv": (b"", "no header row"),
        "latin.csv": ("x\né".encode("latin-1"), "not valid UTF-8"),
        "narrow.csv": (b"y\n1\n2\n", "missing columns x"),
        "old.xls": (b"\xd0\xcf", "unsupported file type"),
    }
    for name, (content, _) in {**bad_files, "good.csv": (b"x\n1", None)}.items():
        write_file(tmp_path / "in" / name, content)
    with pytest.raises(
        BadFilesError, match="4 unusable.*narrow.csv: missing columns x"
    ):
        scan_mixed_files(spark, tmp_path / "in", ["x"])
    with pytest.warns(DataQualityWarning, match="4 unusable"):
        df = scan_mixed_files(spark, tmp_path / "in", ["x"], quarantine=tmp_path / "q")
    assert rows(df, "x") == [("1",)]
    expected = [
        (f"{tmp_path}/in/{name}", reason) for name, (_, reason) in bad_files.items()
    ]
    assert rows(StoredTable(spark, tmp_path / "q").read()) == expected


@pytest.mark.parametrize(
    "size", [RECORDS_PER_CHUNK - 1, RECORDS_PER_CHUNK, 9 * RECORDS_PER_CHUNK]
)
def test_chunking_preserves_header_and_record_numbers(spark, tmp_path, size):
    path = write_file(
        tmp_path / "a.csv", "y;x" + "".join(f'\n\n"a\n";{n}' for n in range(size))
    )
    actual = rows(scan_mixed_files(spark, path, ["x"]), "record_no", "x")
    assert actual == [(n + 1, str(n)) for n in range(size)]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = "x" + "".join(f"\n{hash(str(n))}" for n in range(100_000))
    append_source_tables(tmp_path, survey_exports=[{"csv_text": text}])
    records_df = parse_csv_chunks(
        split_csv_chunks(read_table(spark, tmp_path, "survey_exports"))
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_missing_path_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_mixed_files(
            spark, [write_file(tmp_path / "a.csv", "x"), tmp_path / "absent.csv"], ["x"]
        )


def parse_pages(spark, **contents):
    data = [
        (name, text.encode("utf-8", "surrogateescape"))
        for name, text in contents.items()
    ]
    return parse_page_records(
        create_literal_table(spark, data, "file_path string, file_bytes binary")
    )


def test_type_mismatch_nulls_field_and_keeps_record(spark):
    elements = [
        {
            "ID": 1,
            "RegioS": ' "Ëms" ',
            "Perioden": "2024",
            POPULATION_FIELD: 2**40,
            "Extra": [1],
        },
        {"ID": 2.0, "RegioS": "a", POPULATION_FIELD: "12"},
        {"ID": {"nested": 1}, "Perioden": "2025", POPULATION_FIELD: 10**30},
        {"ID": True, "RegioS": None},
        None,
        7,
    ]
    parsed_df = parse_pages(spark, p=json.dumps({"value": elements}, indent=2)).drop(
        "file_path", "problem"
    )
    assert rows(parsed_df) == [
        (1, 1, ' "Ëms" ', "2024", 2**40),
        (2, None, "a", None, None),
        (3, None, None, "2025", None),
        *((n, None, None, None, None) for n in (4, 5, 6)),
    ]


def test_malformed_page_yields_no_records(spark):
    valid_page = '{"value": [{"ID": 1}, {"ID": 2}]}'
    # The malformed pages are synthetic.
    malformed_pages = {
        "cut": valid_page[:-6],
        "junk": valid_page + " x",
        "twice": valid_page + valid_page,
        "bracket": valid_page + "]",
    }
    malformed_pages |= {
        "quotes": valid_page.replace('"', "'"),
        "list": f"[{valid_page}]",
        "empty": "",
    }
    malformed_pages |= {
        "error": '{"odata.error": {}}',
        "object": '{"value": {"ID": 1}}',
    }
    malformed_pages |= {"latin": valid_page.replace("ID", "\udce9")}
    actual = rows(
        parse_pages(spark, none='{"value": []}', **malformed_pages),
        "file_path",
        "record_no",
    )
    assert actual == [(name, None) for name in sorted(malformed_pages)]


def test_scan_statistics_table_selects_by_code_and_maps_fields(spark, tmp_path):
    write_file(tmp_path / "11111AAA/p1.json", '{"value": [{"Fietsen_1": 3}]}')
    write_file(tmp_path / "11111AAA/notes.txt", "no page")
    write_file(tmp_path / "22222BBB/p1.json", '{"value": [{"Fietsen_1": 4}]}')
    df = scan_statistics_table(
        spark, tmp_path, "11111AAA", {"bikes": ("Fietsen_1", "int")}
    )
    assert rows(df, "bikes") == [(3,)]
