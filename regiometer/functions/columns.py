"""Helpers for handling column names and reusing subexpressions."""

from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, since file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with `_1`, `_2`, etc., ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        unique_name = next(c for c in candidates if c.lower() not in unique_names)
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's expression. Without the
    generator, a parsed column would be parsed again for every reference to it in the filter.
    """
    return explode(array(value))
