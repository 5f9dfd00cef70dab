"""Tests for reading folders of many small files, where per-file overhead dominates."""

import json
import re
import time

from pyspark.sql.functions import spark_partition_id

from regiometer.sources.files import read_files
from regiometer.sources.mixed import parse_file_records, scan_mixed_files
from regiometer.sources.statistics import POPULATION_TABLE, scan_statistics_table
from regiometer.sources.workbooks import scan_workbooks
from regiometer.storage.stored_table import StoredTable
from tests.support import rows, session_settings, work_done, workbook, write_file


def test_empty_file_detection_time_is_comparable_to_full_scan(spark, tmp_path):
    for n in range(6000):
        write_file(tmp_path / f"{n}.json", "{}" if n else "")
    baseline_start = time.monotonic()
    assert (
        len(rows(spark.read.format("binaryFile").load(str(tmp_path)), "content"))
        == 5999
    )
    baseline_end = time.monotonic()
    empty_files_df = read_files(spark, tmp_path).filter("length(file_bytes) = 0")
    assert rows(empty_files_df, "file_path") == [(f"{tmp_path}/0.json",)]
    assert time.monotonic() - baseline_end < 10 + 3 * (baseline_end - baseline_start)


def test_empty_page_detection_handles_special_characters_in_file_names(spark, tmp_path):
    folder = tmp_path / POPULATION_TABLE
    for n, name in enumerate(["a b", "a+b", "a%20b", "a#b"]):
        write_file(folder / f"{name}.json", json.dumps({"value": [{"ID": n}]}))
    write_file(folder / "_metadata.json", "{}")
    write_file(folder / "no + 100%.json", "")
    df = scan_statistics_table(spark, tmp_path, quarantine=tmp_path / "q")
    assert rows(df, "source_id") == [(0,), (1,), (2,), (3,)]
    quarantine_df = StoredTable(spark, tmp_path / "q").read()
    assert rows(quarantine_df, "file_path") == [(f"{folder}/no + 100%.json",)]


def test_small_workbooks_across_folders_are_packed_into_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    for n in range(40 * cores):
        write_file(tmp_path / f"pv{n}/a.xlsx", workbook(S=[[n]]))
    assert (
        read_files(spark, tmp_path).sparkSession is spark
        and spark.conf.getAll == original_conf
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        with work_done(spark) as stages:
            actual = rows(scan_workbooks(spark, tmp_path), "number_value")
    assert actual == [(n,) for n in range(40 * cores)]
    assert max(stage.numTasks() for stage in stages) <= 4 * cores


def test_small_csv_and_xlsx_files_are_packed_into_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for n in range(40 * cores):
        write_file(tmp_path / f"pv{n}/a.csv", f"x\ntext {n}")
        write_file(tmp_path / f"pv{n}/b.xlsx", workbook(S=[["x"], [f"cell {n}"]]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        with work_done(spark) as stages:
            actual = rows(scan_mixed_files(spark, tmp_path), "x")
    assert actual == sorted(
        (f"{prefix} {n}",) for prefix in ("text", "cell") for n in range(40 * cores)
    )
    assert max(stage.numTasks() for stage in stages) <= 4 * cores


def test_empty_file_detection_runs_once_for_csv_and_xlsx(spark, tmp_path):
    contents = {"a.csv": "x", "b.xlsx": workbook(S=[["x"]]), "c.csv": "", "d.xlsx": ""}
    for name, content in contents.items():
        write_file(tmp_path / name, content)
    records_df = parse_file_records(read_files(spark, tmp_path))
    with work_done(spark) as stages:
        problems = [problem for _, problem in rows(records_df, "file_path", "problem")]
    assert problems == [None, None, "no header row", "damaged workbook (BadZipFile)"]
    assert sum(stage.shuffleWriteRecords() > 0 for stage in stages) == 2


def test_workbook_partitions_precede_csv_partitions(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x")
    write_file(tmp_path / "b.xlsx", workbook(S=[["x"]]))
    records_df = parse_file_records(read_files(spark, tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    (_, csv_partition_id), (_, workbook_partition_id) = rows(
        records_df, "file_path", "task"
    )
    assert workbook_partition_id < csv_partition_id


def test_file_count_per_partition_is_capped(spark, tmp_path):
    for n in range(1500):
        write_file(tmp_path / f"{n}.csv", "x")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    partition_counts_df = (
        read_files(session, tmp_path).groupBy(spark_partition_id()).count()
    )
    counts = [count for (count,) in rows(partition_counts_df, "count")]
    assert sum(counts) == 1500 and max(counts) <= 512


def test_column_alignment_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    columns = [f"c{n}" for n in range(20)]
    write_file(tmp_path / "a.csv", "\n".join([";".join(columns)] * 2))
    write_file(tmp_path / "b.xlsx", workbook(S=[columns[::-1]] * 2))
    df = scan_mixed_files(spark, tmp_path)
    assert rows(df, *columns) == [tuple(columns)] * 2
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods whose bytecode exceeds this size.
    assert max(map(int, method_sizes)) <= 8000


def test_preserves_records_when_no_columns_are_selected(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "x\n1\n2")
    assert rows(scan_mixed_files(spark, path, optional=[])) == [
        (str(path), 1),
        (str(path), 2),
    ]
