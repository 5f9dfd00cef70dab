"""Compare every job and example that has a SQL equivalent with DuckDB on the generated tables."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from regiometer.catalogue import JOBS
from regiometer.examples import combining, expressions, filtering, publishing, reshaping
from regiometer.operators.quality import NoRowsError
from regiometer.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    append_source_tables,
    session_settings,
)

EXAMPLES = [
    function
    for module in (combining, expressions, filtering, publishing, reshaping)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# These jobs parse workbooks, compute estimates or train models. Their domain tests cover them.
JOBS_WITHOUT_SQL = {
    "affordability_imputation",
    "affordable_share_estimate",
    "detect_workbook_layouts",
    "distinct_plans_approx",
    "ingest_shortage_workbooks",
    "ingest_statistics_tables",
    "liveability_driver_regression",
    "liveability_quantiles_approx",
    "neighbourhood_typology",
    "population_forecast",
    "release_from_deliveries",
    "scan_workbook_cells",
}
JOBS_REQUIRING_SCORES = {
    "liveability_indicators",
    "publish_all_indicators",
    "release_from_deliveries",
}
JOBS_WITH_SQL = [job for name, job in JOBS.items() if name not in JOBS_WITHOUT_SQL]


def get_reference_sql(job):
    package = job.__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job.__name__.upper())


def run_selected_jobs(request, spark, folder):
    """Run the jobs of all tests that use the calling fixture, concurrently to reduce runtime."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job_fn: job_fn(spark, folder).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return append_source_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    return run_selected_jobs(request, spark, tables)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables):
    with session_settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(request, spark, odd_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return run_selected_jobs(request, spark, empty_tables)


@pytest.mark.parametrize(
    "other", [[("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("b", 1.0)]]
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
