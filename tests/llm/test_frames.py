import pytest

from regiometer.llm.frames import clears_working_tables, materialize
from regiometer.storage.workspace import get_scratch_folder
from tests.support import rows


@clears_working_tables
def multiplied(docs, factor):
    return materialize(docs).selectExpr(f"id * {int(factor)} AS id")


def test_nested_steps_clean_up_working_tables_but_keep_input_and_result(spark):
    input_df = materialize(spark.range(3))
    tables_before = set(get_scratch_folder(spark).names())
    result = clears_working_tables(lambda docs: multiplied(multiplied(docs, 2), 5))(
        input_df
    )
    assert len(set(get_scratch_folder(spark).names()) - tables_before) == 1
    assert rows(result) == [(0,), (10,), (20,)]
    assert rows(input_df) == [(0,), (1,), (2,)]


def test_failed_step_cleans_up_working_tables(spark):
    tables_before = get_scratch_folder(spark).names()
    with pytest.raises(ValueError):
        multiplied(spark.range(3), "twice")
    assert get_scratch_folder(spark).names() == tables_before
