from datetime import date

from regiometer.operators import balance
from regiometer.plans.construction.audits import building_double_counts
from tests.support import append_source_tables, records, rows, work_done


def test_duplicate_detection_bounds_shuffle_records_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    day = date(2024, 1, 1)
    data = (
        [(n, 1, day, 2) for n in range(2000)]
        + [(0, 1, day, 2)] * 600
        + [(0, 2, day, 2)] * 400
    )
    building_records = records(
        "plan_id batch_no completed_on aantal_toevoegingen", *data
    )
    with work_done(spark) as stages:
        actual = rows(
            building_double_counts(
                spark, append_source_tables(tmp_path, building_records=building_records)
            )
        )
    assert actual == [
        (None, 2024, 2600, 600, 0, 5200, 4000),
        (None, 2025, 400, 0, 400, 800, 0),
    ]
    assert all(stage.shuffleReadRecords() <= 100 * stage.numTasks() for stage in stages)
