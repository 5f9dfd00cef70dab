import csv
import io
import random

import pytest
from pyspark.sql import SparkSession

from regiometer.sources.large_csv import scan_csv
from tests.support import rows, session_settings, work_done, write_file


def to_csv_bytes(records, sep, line_ending):
    def format_record(record):
        csv.writer(buffer := io.StringIO(), delimiter=sep).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_ending

    return "".join(map(format_record, records)).encode()


@pytest.mark.parametrize(("sep", "ending"), [(";", "\n"), ("|", "\r\n"), ("§", "\r")])
def test_parses_records_across_split_and_batch_boundaries(spark, tmp_path, sep, ending):
    # These edge-case field values are synthetic.
    rng = random.Random(3)
    tokens = ["a", "é", " ", '"', "\n", "\r", "\r\n", "\ufeff", "\0", sep]
    input_rows = [["".join(rng.choices(tokens, k=n % 9)), str(n)] for n in range(400)]
    input_rows.insert(200, ["long\n" * 300, "long"])
    write_file(
        tmp_path / "a.csv",
        b"\n" * 600 + to_csv_bytes([["x", "n"], *input_rows], sep, ending),
    )
    write_file(tmp_path / "b.csv", f'n{sep}z{sep}x\n\ninch{sep}{sep}5" pipe')
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_splits_conf):
        actual = rows(scan_csv(spark, tmp_path, sep), "n", "x")
    assert actual == sorted(
        [("inch", '5" pipe'), *((n, x or None) for x, n in input_rows)]
    )


def test_multiline_fields_do_not_trigger_full_shuffle(spark, tmp_path):
    input_rows = [(f"{n:05d}", "a\nb") for n in range(20_000)]
    path = write_file(
        tmp_path / "a.csv", to_csv_bytes([("n", "x"), *input_rows], ";", "\n")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50001"}):
        with work_done(spark) as stages:
            assert rows(scan_csv(spark, path)) == input_rows
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 200


def test_scan_supports_existing_session_reused_with_startup_config(spark, tmp_path):
    jvm_session = spark.newSession()._jsparkSession
    reused_session = SparkSession(
        spark.sparkContext, jvm_session, {"spark.executor.memory": "3g"}
    )
    assert rows(scan_csv(reused_session, write_file(tmp_path / "a.csv", "x\n1"))) == [
        ("1",)
    ]
