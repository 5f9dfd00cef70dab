import pytest

from tests.roughen import write_dirty_copy
from tests.support import (
    LARGE_DATA_CONF,
    get_data_folder,
    session_settings,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def tables():
    """Return the folder of generated source tables for ten provinces."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    """Return the folder of generated source tables for one province."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tables, tmp_path_factory):
    """Copy `tables` with nulls, bad values, duplicates and a hot key in a third of each table."""
    return write_dirty_copy(tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark):
    """Run the test with broadcast joins and partition coalescing disabled."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test twice, with Spark's query plans for small tables and for large tables."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
