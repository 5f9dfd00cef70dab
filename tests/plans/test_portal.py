from dataclasses import replace
from pathlib import Path

import pytest

from regiometer.plans.portal import archive, exports, maintenance, release
from regiometer.plans.portal.sql import PUBLISH_ALL_INDICATORS
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.support import (
    assert_matches_sql,
    append_source_tables,
    get_physical_plan,
    records,
    rows,
    read_source_rows,
)

FILES = records(
    "file_path release_no indicator_code csv_text",
    (
        "1.csv",
        1,
        "D_1a",
        "geoitem;period;d_1a\ncr1;2023;1,5\ncr2;2023;9\ncr2;2023;2\ncr3;2023;\ncr4;m6y2025;Ja\n",
    ),
    (
        "2.csv",
        2,
        "D_1a",
        'D_1a,period,geoitem\n1.50,2023,cr1\n"2,0",2023,cr2\n0,2023,cr3\n"a;b"\n',
    ),
)


def test_failed_release_publishes_nothing_and_rerun_completes_it(
    spark, small_tables, tmp_path
):
    def raise_error(_):
        raise RuntimeError("stopped")

    *other_jobs, last_job = release.INDICATOR_JOBS
    jobs = [*other_jobs, replace(last_job, datasets=raise_error)]
    with pytest.raises(RuntimeError, match="stopped"):
        release.publish_all_indicators(spark, small_tables, tmp_path, jobs=jobs)
    assert Publication(spark, tmp_path).codes == []
    assert len(list(tmp_path.glob("_staging/release-*/*/_SUCCESS"))) == 9

    for n_replaced in (0, 13):
        summary_df = release.publish_all_indicators(spark, small_tables, tmp_path)
        assert (
            assert_matches_sql(summary_df, PUBLISH_ALL_INDICATORS, small_tables) == 13
        )
        assert len(list(tmp_path.glob("*/_SUCCESS"))) == 13
        assert len(Publication(spark, tmp_path).unused_folders()) == n_replaced

    published_text = "".join(path.read_text() for path in tmp_path.rglob("*.csv"))
    data_stewards = {
        (row["databewaker"] or "").strip()
        for row in read_source_rows(small_tables, "form_entries")
    }
    assert len(data_stewards) > 1 and not any(
        name in published_text for name in data_stewards if name
    )


@pytest.mark.parametrize(
    "job", [maintenance.republish_one_indicator, maintenance.publish_resume_after_stop]
)
def test_job_leaves_no_stale_or_partial_output(spark, small_tables, tmp_path, job):
    job(spark, small_tables, tmp_path)
    folders = {
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.csv")
    }
    assert folders == {"d_40a", "d_40b", "d_41a"}


def test_release_name_changes_when_input_changes(spark, tmp_path):
    names = [
        release.build_release_name(
            spark, append_source_tables(tmp_path, portal_files=FILES)
        )
        for _ in range(2)
    ]
    assert names[0] != names[1] == release.build_release_name(spark, tmp_path)


def test_single_file_export_preserves_line_order(spark, either_size, tables, tmp_path):
    lines = [
        line
        for _, line in rows(
            exports.affordable_share_portal_lines(spark, tables, tmp_path)
        )
    ]
    written_lines = Path(tmp_path, "D_41a.csv").read_text().splitlines()
    assert written_lines == ["geoitem;geolevel;period;d_41a", *lines]


def test_release_diff_ignores_formatting_changes(spark, tmp_path):
    diff_df = archive.portal_release_diff(
        spark, append_source_tables(tmp_path, portal_files=FILES)
    )
    assert rows(diff_df, "geoitem", "change_type", "old_value", "new_value") == [
        (None, "added", None, "a;b"),
        ("cr3", "changed", None, "0"),
        ("cr4", "removed", "Ja", None),
    ]


def test_consolidated_table_supports_partition_pruning(spark, tmp_path):
    archive.consolidate_portal_files(
        spark, append_source_tables(tmp_path / "in", portal_files=FILES), tmp_path
    )
    consolidated_df = StoredTable(spark, tmp_path / "figures").read()
    filtered_df = consolidated_df.filter("release_no = 1 AND indicator_code = 'D_1a'")
    assert "PartitionFilters: [isnotnull(release_no" in get_physical_plan(filtered_df)
    last_record_df = filtered_df.filter("record_no = 5")
    assert rows(
        last_record_df, "period_year", "period_month", "value_text", "value"
    ) == [(2025, 6, "Ja", None)]
