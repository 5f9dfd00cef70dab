from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from regiometer.operators import balance
from regiometer.storage.manifest import Manifest
from regiometer.storage.stored_table import StoredTable
from regiometer.streaming import arrivals, sql
from regiometer.streaming.construction import (
    stream_construction_totals,
    stream_monthly_completions,
)
from regiometer.streaming.forms import stream_form_current_values
from regiometer.streaming.liveability import stream_liveability_means
from regiometer.streaming.population import stream_population_upsert
from regiometer.streaming.satisfaction import stream_survey_exports
from tests.plans.areas import AREAS, NORTH
from tests.support import (
    assert_matches_sql,
    append_source_tables,
    records,
    rows,
    read_source_rows,
    work_done,
)

STREAMS = {
    stream_construction_totals: "building_records",
    stream_monthly_completions: "building_records",
    stream_liveability_means: "neighbourhood_scores",
    stream_form_current_values: "form_entries",
    stream_population_upsert: "population_stats",
    stream_survey_exports: "survey_exports",
}
STATIC_TABLES = ["geo_areas", "code_corrections", "neighbourhood_crosswalk"]


def run_and_interrupt_at_commit(job, spark, input_dir, output_dir, after_commit):
    """Fail the job just before its next table commit, or between that commit and the checkpoint."""
    original_commit = Manifest.commit

    def failing_commit(*args):
        if after_commit:
            original_commit(*args)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Manifest, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, input_dir, output_dir)


@pytest.mark.parametrize(("job", "table"), STREAMS.items())
def test_exactly_once_with_restarts_and_out_of_order_input(
    spark, odd_tables, tmp_path, job, table
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_source_tables(
        input_dir,
        **{name: read_source_rows(odd_tables, name) for name in STATIC_TABLES},
    )
    unordered_rows = read_source_rows(odd_tables, table)

    append_source_tables(input_dir, **{table: unordered_rows[0::4]})
    job(spark, input_dir, output_dir)
    append_source_tables(input_dir, **{table: unordered_rows[1::4]})
    run_and_interrupt_at_commit(job, spark, input_dir, output_dir, after_commit=False)
    run_and_interrupt_at_commit(job, spark, input_dir, output_dir, after_commit=True)
    append_source_tables(input_dir, **{table: unordered_rows[2::4]})
    append_source_tables(input_dir, **{table: unordered_rows[3::4]})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrivals, "BYTES_PER_BATCH", 1)
        job(spark, input_dir, output_dir)

    change_dirs = sorted(output_dir.glob("*/change-*"))
    assert_matches_sql(
        job(spark, input_dir, output_dir), getattr(sql, job.__name__.upper()), input_dir
    )
    assert sorted(output_dir.glob("*/change-*")) == change_dirs


def test_writes_only_changed_totals_and_quarantines_unmatched_regions(spark, tmp_path):
    input_dir = append_source_tables(tmp_path / "in", geo_areas=AREAS)
    output_dir = tmp_path / "out"
    for batch in (
        [(NORTH, 1, 5), (NORTH, 2, 7), ("Elders", 1, 1)],
        [(NORTH, 2, 1), (None, 1, 2)],
    ):
        append_source_tables(
            tmp_path / "in",
            building_records=records("corop batch_no aantal_toevoegingen", *batch),
        )
        totals_df = stream_construction_totals(spark, input_dir, output_dir)
    assert rows(totals_df, "year", "d_40a") == [(2024, 5), (2025, 8)]
    (second_change_dir,) = output_dir.glob("totals/change-2-*")
    assert rows(spark.read.parquet(str(second_change_dir)), "year") == [(2025,)]
    assert rows(StoredTable(spark, output_dir / "quarantine").read(), "corop") == [
        (None,),
        ("Elders",),
    ]


def test_late_record_deduplication_scans_only_its_month_partition(spark, tmp_path):
    def run_batch(*months):
        data = [("A", date(2024, 1, 1), datetime(2024, month, 5)) for month in months]
        building_records = records("gemeente completed_on reported_at", *data)
        input_dir = append_source_tables(
            tmp_path / "in", building_records=building_records
        )
        return rows(stream_monthly_completions(spark, input_dir, tmp_path), "n_records")

    assert run_batch(1, 2, 3) == [(3,)]
    (february_file,) = tmp_path.glob("seen/change-*/reported_in=2024-02/*.parquet")
    # Deliberately corrupt this partition so that any scan of it fails.
    february_file.write_text("unreadable")
    assert run_batch(1, 9) == [(4,)]


def test_large_batch_is_aggregated_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    late_date = date(2024, 1, 1)
    on_time_date = date(2025, 6, 30)
    data = [(n, "A", late_date, 2) for n in range(1000)] + [
        (0, "A", late_date, 2)
    ] * 1000
    data += [(n, f"B{n:03d}", on_time_date, None) for n in range(1000)]
    building_records = records(
        "plan_id gemeente completed_on aantal_toevoegingen", *data
    )
    monthly_df = stream_monthly_completions(
        spark,
        append_source_tables(tmp_path / "in", building_records=building_records),
        tmp_path,
    )
    small_groups = [(f"B{n:03d}", "m6y2025", 1, 0, 0) for n in range(1000)]
    assert rows(monthly_df) == [("A", "m1y2024", 1000, 2000, 1000), *small_groups]
    assert len(monthly_df.inputFiles()) == 2000 // 100


@pytest.mark.parametrize(("n_in_one_month", "passes"), [(0, 4), (1000, 6)])
def test_single_scan_computes_sizes_for_both_groupings(
    spark, tmp_path, monkeypatch, n_in_one_month, passes
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1000)
    municipalities = ["A" if n < n_in_one_month else f"B{n}" for n in range(4000)]
    data = [(n, name, date(2025, 6, 30)) for n, name in enumerate(municipalities)]
    building_records = records("plan_id gemeente completed_on", *data)
    input_dir = append_source_tables(tmp_path / "in", building_records=building_records)
    with work_done(spark) as stages:
        monthly_df = stream_monthly_completions(spark, input_dir, tmp_path)
    assert 4000 <= sum(stage.inputRecords() for stage in stages) <= passes * 4000
    assert rows(monthly_df, "gemeente", "n_records") == sorted(
        Counter(municipalities).items()
    )


def test_batches_without_new_records_leave_monthly_totals_unchanged(spark, tmp_path):
    def run_batch(*data):
        building_records = records("gemeente completed_on aantal_toevoegingen", *data)
        input_dir = append_source_tables(
            tmp_path / "in", building_records=building_records
        )
        return rows(stream_monthly_completions(spark, input_dir, tmp_path))

    record = ("A", date(2025, 6, 30), None)
    assert run_batch((None, date(2025, 6, 30), 1), ("A", None, 1)) == []
    assert (
        run_batch(record, record)
        == run_batch(record)
        == run_batch()
        == [("A", "m6y2025", 1, 0, 0)]
    )


def test_duplicate_export_is_skipped(spark, tmp_path):
    exports = records(
        "file_path geolevel csv_text",
        ("a.csv", "prov_code", "Provincies;t|a|2009;t|b|2009;t|c|2009\n;0;.;-"),
        ("b.csv", "prov_code", "t|a|2009\n1"),
    )
    for _ in range(2):
        cells_df = stream_survey_exports(
            spark,
            append_source_tables(tmp_path / "in", survey_exports=exports),
            tmp_path,
        )
    assert rows(cells_df, "area_label", "answer", "value", "suppressed") == [
        (None, "a", 0, False),
        (None, "b", None, True),
    ]
    assert rows(StoredTable(spark, tmp_path / "quarantine").read(), "file_path") == [
        ("b.csv",)
    ]


def test_data_steward_is_excluded_from_output_and_state_store(spark, tmp_path):
    # The data steward's name is fictitious.
    entry = {"indicator_nr": "R_1", "invoerveld": "1", "datum_van_invoer": "2-6-2025"}
    input_dir = append_source_tables(
        tmp_path / "in", form_entries=[entry | {"databewaker": "Voorbeeldsma"}]
    )
    assert stream_form_current_values(spark, input_dir, tmp_path / "out").count() == 1
    assert (
        "databewaker" not in StoredTable(spark, tmp_path / "out/values").read().columns
    )
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/checkpoint"))
    assert "R_1" in str(state_df.collect()) and "Voorbeeldsma" not in str(
        state_df.collect()
    )
