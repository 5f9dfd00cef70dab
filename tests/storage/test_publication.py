import math
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from regiometer.sources.literals import create_literal_table
from regiometer.storage.locations import Location
from regiometer.storage.portal_csv import (
    export_single_files,
    read_portal_csv,
    write_portal_csv,
)
from regiometer.storage.publication import Publication, Release, publish_indicators
from tests.support import sort_rows, rows, write_file


def make_dataset(spark, *values):
    return create_literal_table(
        spark, [("cr1", value) for value in values], "geoitem string, v double"
    )


def get_file_mtimes(location):
    return {
        path.name: path.stat().st_mtime_ns for path in Path(str(location)).iterdir()
    }


def test_portal_csv_uses_minimal_quoting(spark, tmp_path):
    data = [
        ("#a ", 1, 0.00015),
        ('zei "ja"', None, 12.0),
        ("a;b", -2, math.nan),
        ("", 0, None),
    ]
    df = create_literal_table(spark, data, "t string, n int, v double").coalesce(1)
    write_portal_csv(df, tmp_path / "out")
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        part_file.read_bytes()
        == b't;n;v\n#a ;1;0,00015\n"zei ""ja""";;12,0\n"a;b";-2;\n;0;\n'
    )


def test_edge_case_strings_round_trip(spark, tmp_path):
    texts = [
        "#x",
        "a\rb",
        "a\r\nb",
        "a\nb",
        'a\\"b',
        '"',
        "\\",
        " ",
        "\t",
        "é",
        "NULL",
        "x" * 10**6,
    ]
    data = [(text, text) for text in [*texts, None]]
    write_portal_csv(
        create_literal_table(spark, data, "a string, b string"), tmp_path / "out"
    )
    assert rows(read_portal_csv(spark, tmp_path / "out", ["a", "b"])) == sort_rows(data)


def test_export_concatenates_parts_in_order_and_replaces_existing_file(
    spark, as_if_large, tmp_path
):
    folder = Location(spark, tmp_path)
    write_file(tmp_path / "one.csv", "earlier")
    write_portal_csv(spark.range(500).orderBy(desc("id")), folder / "parts")
    assert len(list(tmp_path.glob("parts/*.csv"))) > 1
    export_single_files({"one": (folder / "parts", ["id"])}, folder)
    assert (tmp_path / "one.csv").read_text().split() == [
        "id",
        *map(str, range(499, -1, -1)),
    ]
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/one.csv")] == [
        "earlier"
    ]


def test_single_file_export_handles_large_files(spark, tmp_path):
    size = 300 * 1024**2
    folder = Location(spark, tmp_path)
    os.truncate(write_file(tmp_path / "parts/part-0.csv", "id\n"), size)
    export_single_files({"large": (folder / "parts", ["id"])}, folder)
    assert (tmp_path / "large.csv").stat().st_size == size


def test_release_replaces_only_its_own_indicators(spark, tmp_path):
    unmanaged_file = write_file(tmp_path / "other_team.csv", "theirs")
    first = publish_indicators(
        spark, {"A": make_dataset(spark, 1, 2), "B": make_dataset(spark, 3)}, tmp_path
    )
    mtimes_before = get_file_mtimes(first.location("B"))
    second = publish_indicators(spark, {"A": make_dataset(spark, 9)}, tmp_path)
    assert {code: rows(second.read(code), "v") for code in second.codes} == {
        "A": [("9,0",)],
        "B": [("3,0",)],
    }
    assert get_file_mtimes(second.location("B")) == mtimes_before
    assert unmanaged_file.read_text() == "theirs"
    raw_df = spark.read.csv(
        str(tmp_path), sep=";", header=True, recursiveFileLookup=True
    )
    assert rows(raw_df, "v") == [("3,0",), ("9,0",)]
    (replaced_folder,) = second.unused_folders()
    assert rows(read_portal_csv(spark, replaced_folder, ["geoitem", "v"]), "v") == [
        ("1,0",),
        ("2,0",),
    ]


def test_unmanaged_folder_is_not_overwritten_or_deleted(spark, tmp_path):
    unmanaged_file = write_file(tmp_path / "A/theirs.csv", "theirs")
    with pytest.raises(FileExistsError, match="no release wrote it"):
        publish_indicators(spark, {"A": make_dataset(spark, 1)}, tmp_path)
    with pytest.raises(PermissionError):
        Location(spark, unmanaged_file.parent).discard()
    assert (
        unmanaged_file.read_text() == "theirs"
        and Publication(spark, tmp_path).codes == []
    )


def test_release_interrupted_after_commit_is_readable_and_recovered(
    spark, tmp_path, monkeypatch
):
    publish_indicators(
        spark, {"A": make_dataset(spark, 1), "B": make_dataset(spark, 1)}, tmp_path
    )
    with monkeypatch.context() as patch:
        patch.setattr(Release, "_move_into_place", lambda *_: None)
        interrupted = publish_indicators(
            spark, dict.fromkeys("AB", make_dataset(spark, 2)), tmp_path
        )
    assert [rows(interrupted.read(code), "v") for code in "AB"] == [[("2,0",)]] * 2
    publish_indicators(spark, {"C": make_dataset(spark, 3)}, tmp_path)
    assert rows(read_portal_csv(spark, tmp_path / "B", ["geoitem", "v"]), "v") == [
        ("2,0",)
    ]


def test_nothing_is_published_if_one_dataset_fails(spark, tmp_path):
    publish_indicators(spark, {"A": make_dataset(spark, 1)}, tmp_path)
    failing_df = spark.range(3).select((1 / col("id")).alias("v"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_indicators(
            spark, {"A": make_dataset(spark, 2), "B": failing_df}, tmp_path
        )
    publication = Publication(spark, tmp_path)
    assert (publication.codes, rows(publication.read("A"), "v")) == (["A"], [("1,0",)])


def test_restart_reuses_staged_datasets_and_ignores_partial_writes(spark, tmp_path):
    datasets = {"A": make_dataset(spark, 1), "B": make_dataset(spark, 2, 2)}
    Release(spark, tmp_path, "spring").stage({"A": datasets["A"]})
    (staged_folder,) = tmp_path.glob("_staging/spring/A-*")
    staged_mtimes = get_file_mtimes(staged_folder)
    # Simulate the partial output of a killed writer.
    write_file(
        tmp_path / "_staging/spring/B-killed/part-00000.csv", "geoitem;v\ncr1;2,0\ncr"
    )
    assert Publication(spark, tmp_path).codes == []

    publication = publish_indicators(spark, datasets, tmp_path, "spring")
    assert get_file_mtimes(publication.location("A")) == staged_mtimes
    assert rows(publication.read("B")) == [("cr1", "2,0")] * 2
    assert [folder.name for folder in publication.unused_folders()] == ["B-killed"]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 3
    )


def test_reusing_committed_release_name_starts_new_release(spark, tmp_path):
    for value in (1, 2):
        publication = publish_indicators(
            spark, {"A": make_dataset(spark, value)}, tmp_path, "spring"
        )
    assert rows(publication.read("A"), "v") == [("2,0",)]


def test_release_is_rewritten_after_its_folders_are_deleted(spark, tmp_path):
    publish_indicators(spark, {"A": make_dataset(spark, 1)}, tmp_path, "spring")
    for folder in publish_indicators(
        spark, {"A": make_dataset(spark, 2)}, tmp_path
    ).unused_folders():
        shutil.rmtree(str(folder))
    restored = publish_indicators(
        spark, {"A": make_dataset(spark, 1)}, tmp_path, "spring"
    )
    assert rows(restored.read("A"), "v") == [("1,0",)]


@pytest.mark.parametrize("code", ["../A", "", "_manifest", "a/b"])
def test_rejects_indicator_codes_that_are_unsafe_folder_names(spark, tmp_path, code):
    with pytest.raises(ValueError, match="folder name"):
        publish_indicators(spark, {code: make_dataset(spark, 1)}, tmp_path)
