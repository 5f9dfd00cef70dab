from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, raise_error, when

from regiometer.operators.quality import MissingColumnsError
from regiometer.plans.construction import (
    affordability,
    analysis,
    audits,
    history,
    indicators,
)
from regiometer.plans.construction.records import (
    AFFORDABLE_CLASSES,
    compute_construction_metrics,
)
from regiometer.plans.construction.repair import construction_region_repair
from regiometer.plans.construction.sql import CONSTRUCTION_STORE_UPSERT
from regiometer.plans.construction.store import (
    ConstructionStore,
    construction_store_upsert,
)
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.plans.areas import AREAS, MIDDLE, NORTH, SOUTH
from tests.support import (
    assert_matches_sql,
    append_source_tables,
    records,
    rows,
    run_sql,
    read_source_rows,
)

HISTORY_COLUMNS = "geoitemcode geolevelcode periodcode variablecode waarde"
BUILDING_RECORD_COLUMNS = (
    "corop batch_no aantal_toevoegingen aantal_onttrekkingen prijsklasse"
)


def test_published_series_are_sorted_with_share_rounded_to_one_decimal(spark, tmp_path):
    history_records = records(
        HISTORY_COLUMNS,
        ("cr2", "corop_code", 2023, "d_40a", 1025.0),
        (None, "corop_code", 2004, "d_40a", 1.5),
        ("cr1", "corop_code", 2023, "d_41a", 59.0),
        ("cr1", "corop_code", 2023, "D_40a", 7.0),
    )
    building_records = records(
        BUILDING_RECORD_COLUMNS,
        (NORTH, 1, 1, None, "Middeldure huur"),
        (NORTH, 1, 15, 20, "middeldure huur"),
        (MIDDLE, 2, -4, None, None),
        (SOUTH, 1, None, 3, "Middeldure huur"),
        ("Elders", 1, 99, 0, None),
    )
    append_source_tables(
        tmp_path / "in",
        geo_areas=AREAS,
        construction_history=history_records,
        building_records=building_records,
    )
    indicators.construction_indicators(spark, tmp_path / "in", tmp_path / "out")
    Publication(spark, tmp_path / "out").export_files(tmp_path)

    def read_csv_lines(code):
        return (
            (tmp_path / f"{code}.csv")
            .read_text()
            .replace(";corop_code", "")
            .split()[1:]
        )

    assert read_csv_lines("D_40a") == [
        "cr1;2024;16",
        "cr2;2023;1025",
        "cr2;2025;-4",
        "cr3;2024;0",
        ";2004;1,5",
    ]
    assert read_csv_lines("D_40b") == ["cr1;2024;-4", "cr2;2025;-4", "cr3;2024;-3"]
    assert read_csv_lines("D_41a") == [
        "cr1;2023;59,0",
        "cr1;2024;6,2",
        "cr2;2025;0,0",
        "cr3;2024;",
    ]


def test_error_lists_missing_building_record_columns(spark, small_tables):
    batch_df, areas_df = read_tables(
        spark, small_tables, "building_records", "geo_areas"
    )
    with pytest.raises(MissingColumnsError, match="building_records: prijsklasse"):
        compute_construction_metrics(batch_df.drop("prijsklasse"), areas_df)


def test_store_resumes_after_failed_batch(spark, small_tables, tmp_path):
    history_df, batches_df, areas_df = read_tables(
        spark, small_tables, "construction_history", "building_records", "geo_areas"
    )
    store = ConstructionStore(spark, tmp_path / "series")
    store.fill(history_df)
    failing_expr = when(col("batch_no") == 2, raise_error("stopped")).otherwise(
        col("corop")
    )
    with pytest.raises(Exception, match="stopped"):
        store.catch_up(batches_df.withColumn("corop", failing_expr), areas_df)
    assert set(rows(store.read().where("origin = 'batch'"), "year")) == {(2024,)}
    committed_files = set(store.read().inputFiles())

    result_df = construction_store_upsert(spark, small_tables, tmp_path)
    assert committed_files < set(result_df.inputFiles())
    assert_matches_sql(result_df, CONSTRUCTION_STORE_UPSERT, small_tables)


def test_completions_with_null_keys_are_not_counted_as_duplicates(spark, tmp_path):
    day = date(2024, 5, 1)
    data = (
        [(1, day, 1, 10)] * 2
        + [(1, day, 2, 10)] * 2
        + [(None, day, 2, 1), (1, None, 2, 1)] * 2
    )
    building_records = records(
        "plan_id completed_on batch_no aantal_toevoegingen", *data
    )
    result_df = audits.building_double_counts(
        spark, append_source_tables(tmp_path, building_records=building_records)
    )
    assert rows(result_df) == [
        (None, 2024, 2, 1, 0, 20, 10),
        (None, 2025, 6, 0, 2, 24, 4),
    ]


def test_extra_digit_is_flagged_as_outlier_except_in_flat_series(spark, tmp_path):
    series = {
        "cr1": [100, 104, 96, 1020, 98, 102],
        "cr2": [5, 5, 5, 5, 500],
        "cr3": [1, 2, 3, 999],
    }
    data = [
        (k, "x", 2010 + n, "d_40a", v)
        for k, values in series.items()
        for n, v in enumerate(values)
    ]
    input_dir = append_source_tables(
        tmp_path, construction_history=records(HISTORY_COLUMNS, *data)
    )
    assert rows(history.history_outliers(spark, input_dir)) == [
        ("cr1", "d_40a", 2013, 1020, 101, 3)
    ]


def test_approx_plan_counts_are_within_five_percent(spark, odd_tables):
    exact_counts = run_sql(
        """SELECT corop, year, count(*), count(DISTINCT plan_id)
           FROM (SELECT *, 2023 + batch_no AS year FROM building_records)
           WHERE plan_id IS NOT NULL AND corop IS NOT NULL GROUP BY CUBE (corop, year)""",
        odd_tables,
    )
    expected = {
        (corop, year): (n_records, pytest.approx(n_plans, rel=0.05, abs=2))
        for corop, year, n_records, n_plans in (
            row.values() for row in exact_counts.to_pylist()
        )
    }
    actual = rows(analysis.distinct_plans_approx(spark, odd_tables))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_approx_plan_counts_do_not_depend_on_duplicates_or_row_order(spark, tmp_path):
    sizes = {"few": 40, "some": 1200, "borderline": 1600, "many": 30_000}
    data = [
        {"corop": name, "plan_id": n}
        for name, size in sizes.items()
        for n in range(size)
    ]
    unique_dir = append_source_tables(tmp_path / "plain", building_records=data)
    for subset in (data[::-2], data[::3], data[-2::-2]):
        duplicated_dir = append_source_tables(
            tmp_path / "repeated", building_records=subset
        )
    expected_df, result_df = (
        analysis.distinct_plans_approx(spark, path)
        for path in (unique_dir, duplicated_dir)
    )
    assert rows(expected_df.drop("n_records")) == rows(result_df.drop("n_records"))


def test_predictions_are_as_accurate_as_segment_mean_baseline(spark, odd_tables):
    source_pdf = run_sql("FROM building_records", odd_tables).to_pandas()
    scored_pdf = affordability.affordability_imputation(spark, odd_tables).toPandas()
    assert len(scored_pdf) == (source_pdf["batch_no"] == 3).sum()
    assert scored_pdf["p_affordable"].between(0, 1).all()

    segment_cols = ["huur_koop", "woningtype"]
    train_pdf = source_pdf[
        (source_pdf["batch_no"] < 3) & source_pdf["prijsklasse"].notna()
    ]
    train_pdf = train_pdf.assign(
        share=train_pdf["prijsklasse"].isin(AFFORDABLE_CLASSES)
    )
    shares_pdf = train_pdf.groupby(segment_cols, dropna=False, as_index=False)[
        "share"
    ].mean()
    holdout_pdf = scored_pdf.dropna(subset="is_affordable").merge(
        shares_pdf, "left", segment_cols
    )
    labels = holdout_pdf["is_affordable"].astype(float)
    baseline = holdout_pdf["share"]
    baseline_mse = ((baseline.fillna(train_pdf["share"].mean()) - labels) ** 2).mean()
    assert ((holdout_pdf["p_affordable"] - labels) ** 2).mean() <= min(
        baseline_mse + 0.005, labels.var()
    )


def test_latest_batch_labels_do_not_leak_into_model(spark, small_tables, tmp_path):
    data = read_source_rows(small_tables, "building_records")
    masked_rows = [
        row | {"prijsklasse": None} if row["batch_no"] == 3 else row for row in data
    ]
    masked_df = affordability.affordability_imputation(
        spark, append_source_tables(tmp_path, building_records=masked_rows)
    )
    unmasked_df = affordability.affordability_imputation(spark, small_tables)
    assert rows(masked_df.drop("is_affordable")) == rows(
        unmasked_df.drop("is_affordable")
    )


def test_saved_model_scores_null_and_unseen_segments(spark, either_size, tmp_path):
    columns = "batch_no huur_koop prijsklasse"
    data = (
        [(1, None, "Middeldure huur")] * 3
        + [(1, "Koop", "Duur")] * 9
        + [(2, "Koop", None)]
    )
    training_dir = append_source_tables(
        tmp_path / "in", building_records=records(columns, *data)
    )
    affordability.affordability_imputation(spark, training_dir, tmp_path / "out")
    scoring_dir = append_source_tables(
        tmp_path / "later", building_records=records("huur_koop", (None,), ("Ruil",))
    )
    model_df = StoredTable(spark, tmp_path / "out/model").read()
    scored_df = affordability.score_affordability(
        read_table(spark, scoring_dir, "building_records"), model_df
    )
    assert rows(scored_df, "huur_koop", "p_affordable") == [(None, 1.0), ("Ruil", 0.25)]
    actual = rows(
        affordability.affordability_imputation(spark, scoring_dir), "p_affordable"
    )
    assert actual == [(0.5,)] * 2


def test_dwellings_without_price_class_are_weighted_by_probability(spark, tmp_path):
    data = [(NORTH, 1, 10, None, "Middeldure huur"), (NORTH, 1, 40, None, None)]
    data += [
        (NORTH, 1, None, None, "Duur"),
        (SOUTH, 1, 0, None, "Duur"),
        ("X", 1, 5, 0, "Duur"),
    ]
    input_dir = append_source_tables(
        tmp_path,
        geo_areas=AREAS,
        building_records=records(BUILDING_RECORD_COLUMNS, *data),
    )
    expected = [("cr1", 2024, 20, 80, 40), ("cr3", 2024, None, None, None)]
    assert rows(affordability.affordable_share_estimate(spark, input_dir)) == expected


def test_share_estimate_reduces_error_when_price_classes_are_masked(
    spark, tables, tmp_path
):
    labelled_rows = [
        row
        for row in read_source_rows(tables, "building_records")
        if row["prijsklasse"]
    ]
    masked_rows = [
        row if n % 3 else row | {"prijsklasse": None}
        for n, row in enumerate(labelled_rows)
    ]
    areas = read_source_rows(tables, "geo_areas")
    labelled_df, masked_df = (
        affordability.affordable_share_estimate(
            spark,
            append_source_tables(
                tmp_path / name, geo_areas=areas, building_records=data
            ),
        )
        for name, data in [("labelled", labelled_rows), ("hidden", masked_rows)]
    )
    ground_truth_df = labelled_df.select(
        "geoitem", "year", col("published_pct").alias("real")
    )
    mae_exprs = [
        avg(F.abs(col(pct) - col("real"))) for pct in ("published_pct", "estimated_pct")
    ]
    published_mae, estimated_mae = (
        masked_df.join(ground_truth_df, ["geoitem", "year"]).agg(*mae_exprs).first()
    )
    assert estimated_mae < published_mae / 3


def test_upsert_applies_corrections_to_earlier_batch(spark, tmp_path):
    for run_no, additions in enumerate((10, 77, 10, 10)):
        building_records = records(
            "corop batch_no aantal_toevoegingen", (NORTH, 1, additions), (NORTH, 2, 5)
        )
        tables = {
            "geo_areas": AREAS,
            "construction_history": [],
            "building_records": building_records,
        }
        store_df = construction_store_upsert(
            spark, append_source_tables(tmp_path / str(run_no), **tables), tmp_path
        )
        gross_df = store_df.where("indicator = 'd_40a'")
        assert rows(gross_df, "year", "value") == [(2024, additions), (2025, 5)]
    assert len(list(tmp_path.glob("series/change-*"))) == 5


def test_records_without_matching_region_are_quarantined(spark, tmp_path):
    building_records = records(
        "plan_id corop", (1, NORTH.lower()), (2, None), (3, "Elders")
    )
    input_dir = append_source_tables(
        tmp_path / "in", geo_areas=AREAS, building_records=building_records
    )
    construction_region_repair(spark, input_dir, tmp_path)
    assert rows(StoredTable(spark, tmp_path / "quarantine").read(), "plan_id") == [
        (2,),
        (3,),
    ]
