"""Row filters with explicit null handling."""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from regiometer.functions.columns import ColumnOrName, as_column
from regiometer.functions.numbers import parse_number
from regiometer.functions.periods import is_whole_year
from regiometer.functions.text import strip_level_suffix


def filter_equals_ci(df: DataFrame, column: ColumnOrName, value: str) -> DataFrame:
    """Keep rows where `column` equals `value`, ignoring case. Whitespace is not trimmed."""
    return df.filter(lower(column) == value.lower())


def filter_in_list(
    df: DataFrame, column: ColumnOrName, values: Collection
) -> DataFrame:
    """Keep rows where `column` is in `values`."""
    return df.filter(as_column(column).isin(list(values)))


def filter_sentinel(
    df: DataFrame, column: ColumnOrName, sentinel: str = "-"
) -> DataFrame:
    """Drop rows where `column` is exactly `sentinel`. Nulls are kept."""
    return df.filter(~as_column(column).eqNullSafe(sentinel))


def filter_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of `subset` (default: all columns)."""
    return df.dropna(subset=None if subset is None else list(subset))


def filter_level_suffix(df: DataFrame, column: str, level: str) -> DataFrame:
    """Keep rows where `column` ends in `(level)`, and strip that text from the value."""
    return df.withColumn(column, strip_level_suffix(column, level)).filter(
        col(column).isNotNull()
    )


def filter_contains_any(
    df: DataFrame, column: ColumnOrName, substrings: Collection[str]
) -> DataFrame:
    """Keep rows containing any of a few literals. For a table, use `find_substring_matches`."""
    text = as_column(column)
    return df.filter(
        reduce(operator.or_, (text.contains(s) for s in substrings), lit(False))
    )


def filter_whole_years(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Keep rows with an annual period, such as `2023` or `2023JJ00`."""
    return df.filter(is_whole_year(column))


def filter_labelled_rows(
    df: DataFrame, label: ColumnOrName, value: ColumnOrName
) -> DataFrame:
    """Keep rows whose label is non-null and not numerically equal to `value`."""
    label_equals_value = coalesce(parse_number(label) == as_column(value), lit(False))
    return df.filter(as_column(label).isNotNull() & ~label_equals_value)


def retain_national_rows(
    df: DataFrame, is_national: Column, region_filter: Column
) -> DataFrame:
    """Keep rows that are national or match `region_filter`. Rows matching both appear once."""
    return df.filter(is_national | region_filter)
