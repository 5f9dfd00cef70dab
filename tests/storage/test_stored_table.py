from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from regiometer.sources.literals import create_literal_table
from regiometer.storage import stored_table
from regiometer.storage.locations import Location
from regiometer.storage.manifest import Manifest
from regiometer.storage.stored_table import StoredTable, save_table
from regiometer.storage.workspace import materialize, get_shared_folder
from tests.support import rows


def make_key_value_df(spark, *data):
    return create_literal_table(spark, data, "k string, v int")


def test_upsert_replaces_only_matching_keys(spark, either_size, tmp_path):
    table = StoredTable(spark, tmp_path, ["k"])
    table.add(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.add(make_key_value_df(spark, ("b", None), ("c", 2), (None, 2)))
    assert rows(table.read()) == [(None, 2), ("a", 1), ("b", None), ("c", 2)]
    assert rows(table.read(within=make_key_value_df(spark, ("b", 0)).select("k"))) == [
        ("b", None)
    ]


def test_read_does_not_require_key_columns(spark, tmp_path):
    for value in (1, 2):
        StoredTable(spark, tmp_path, ["k"]).add(make_key_value_df(spark, ("a", value)))
    assert rows(StoredTable(spark, tmp_path).read()) == [("a", 2)]


def test_labelled_write_is_idempotent_across_runs(spark, tmp_path):
    for label in ("first", "second", "first"):
        StoredTable(spark, tmp_path).add(make_key_value_df(spark, (label, 1)), label)
    table = StoredTable(spark, tmp_path)
    assert rows(table.read()) == [("first", 1), ("second", 1)]
    assert rows(table.read("second")) == [("second", 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["k"])
    table.add(make_key_value_df(spark, ("a", 1)))
    files_before = sorted(tmp_path.glob("*/*.parquet"))
    failing_df = spark.range(0, 8, numPartitions=8).select(
        col("id").cast("string").alias("k"),
        (7 / (7 - col("id"))).cast("int").alias("v"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.add(failing_df, "second")
    assert (rows(table.read()), table.has("second")) == ([("a", 1)], False)
    assert sorted(tmp_path.glob("*/*.parquet")) == files_before


def test_repeated_upserts_are_compacted_into_one_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_PARTS", 3)
    table = StoredTable(spark, tmp_path, ["k"])
    for n in range(3):
        table.add(make_key_value_df(spark, ("same", n), (f"own{n}", n)), f"change {n}")
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    table.add(make_key_value_df(spark, ("same", 0)), "change 0")
    table.add(make_key_value_df(spark, ("own0", 9)))
    assert rows(table.read()) == [("own0", 9), ("own1", 1), ("own2", 2), ("same", 2)]
    assert len(table.unused_folders()) == 3


def test_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    previous_df = save_table(make_key_value_df(spark, ("a", 1)), tmp_path)
    assert rows(save_table(make_key_value_df(spark), tmp_path)) == []
    assert rows(previous_df) == [("a", 1)]


def test_add_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.add(make_key_value_df(spark, ("a", 1)))
    table.add(make_key_value_df(spark, ("b", 2)).select("v", "k"))
    with pytest.raises(ValueError, match="other columns"):
        table.add(make_key_value_df(spark, ("c", 3)).withColumn("v", lit("three")))
    assert rows(table.read(), "k", "v") == [("a", 1), ("b", 2)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        Manifest(Location(spark, tmp_path)) for _ in range(2)
    )
    first_writer.commit(1, {"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.commit(1, {"by": "other"})
    assert second_writer.current() == (1, {"by": "one"})


def test_materialize_writes_to_shared_folder(spark):
    folder = str(get_shared_folder(spark)).removeprefix("file:")
    assert all(
        folder in file
        for file in materialize(make_key_value_df(spark, ("a", 1))).inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
