"""Physical plan tests: shuffle counts, join strategies, pruning, pushdown and Python UDF use."""

import re

import pytest

from regiometer.plans.construction.audits import building_double_counts
from regiometer.plans.construction.records import aggregate_yearly_totals
from regiometer.plans.forms.entries import get_monthly_values
from regiometer.plans.forms.indicators import form_entries_wide
from regiometer.plans.forms.timeline import form_missed_refreshes
from regiometer.plans.liveability.indicators import regional_liveability
from regiometer.plans.population.indicators import regional_area_per_resident
from regiometer.plans.portal.archive import portal_release_diff
from regiometer.plans.portal.profile import regional_profile
from regiometer.plans.portal.release import INDICATOR_JOBS
from regiometer.plans.satisfaction.grids import survey_year_grid
from regiometer.plans.satisfaction.indicators import survey_share_check
from regiometer.sources.tables import read_table
from tests.support import get_physical_plan, session_settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def monthly_form_values(spark, folder):
    return get_monthly_values(read_table(spark, folder, "form_entries"))


def find_table_scan(table, plan):
    (line,) = (line for line in plan.splitlines() if f"/{table}.parquet]" in line)
    return line


@pytest.mark.parametrize("compute", [job.compute for job in INDICATOR_JOBS])
def test_large_tables_avoid_udf_broadcast_and_single_partition(
    spark, as_if_large, tables, compute
):
    plan = get_physical_plan(compute(spark, tables))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        monthly_form_values,
        form_missed_refreshes,
        form_entries_wide,
        survey_year_grid,
        survey_share_check,
        portal_release_diff,
    ],
)
def test_job_uses_single_shuffle(spark, tables, job):
    assert get_physical_plan(job(spark, tables)).count("Exchange") == 1


def test_building_records_are_partially_aggregated_before_single_shuffle(spark, tables):
    plan = get_physical_plan(
        aggregate_yearly_totals(read_table(spark, tables, "building_records"))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )
    double_counts_plan = get_physical_plan(building_double_counts(spark, tables))
    assert len(re.findall("Exchange .*completed_on", double_counts_plan)) == 1


def test_scores_use_filter_pushdown_column_pruning_and_broadcast_join_when_small(
    spark, tables
):
    plan = get_physical_plan(regional_liveability(spark, tables))
    scan = find_table_scan("neighbourhood_scores", plan)
    assert "In(jaar, [2014,2018,2020,2022,2024])" in scan
    assert "struct<bu_code:string,jaar:int,lbm:double,fys:double,vrz:double>" in scan
    assert "SortMergeJoin" not in plan


def test_unused_statistics_columns_are_pruned(spark, either_size, tables):
    scan = find_table_scan(
        "population_stats", get_physical_plan(regional_area_per_resident(spark, tables))
    )
    assert "struct<regios:string,perioden:string,bevolking_eind:bigint>" in scan


def test_regional_profile_pushes_down_year_filters(spark, tables):
    plan = get_physical_plan(regional_profile(spark, tables))
    assert "EqualTo(batch_no,1)" in find_table_scan("building_records", plan)
    assert "EqualTo(jaar,2024)" in find_table_scan("neighbourhood_scores", plan)
    assert "In(perioden, [2024,2024JJ00])" in find_table_scan("population_stats", plan)
    assert "EqualTo(workbook,shortage_2024)" in find_table_scan("sheet_cells", plan)


def test_csv_parsing_is_not_duplicated_in_filter(spark, tables):
    plan = get_physical_plan(survey_share_check(spark, tables))
    assert len(re.findall(r"regexp_extract(_all)?\(csv_text", plan)) == 1
    assert not re.search("Filter .*regexp_extract", plan)
