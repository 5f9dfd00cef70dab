"""Unions of source tables and batches, without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regiometer.operators.reshape import add_constants


def union_sources(tables: Sequence[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    if not tables:
        return SparkSession.active().range(0).select()
    if len(tables) == 1:
        return tables[0]
    # Build a balanced tree, because Spark re-analyses the entire left plan at every union.
    mid = len(tables) // 2
    left = union_sources(tables[:mid])
    right = union_sources(tables[mid:])
    return left.unionByName(right, allowMissingColumns=True)


def append_yearly_batches(
    history: DataFrame,
    batches: Sequence[DataFrame],
    first_year: int,
    year_col: str = "year",
) -> DataFrame:
    """Append batches that have no year column, assigning consecutive years from `first_year`."""
    dated_batches = [
        add_constants(batch, **{year_col: year})
        for year, batch in enumerate(batches, first_year)
    ]
    return union_sources([history, *dated_batches])
