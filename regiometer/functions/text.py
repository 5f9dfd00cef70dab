"""Normalize area names and dimension labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    lit,
    lower,
    regexp_extract,
    replace,
    trim,
    when,
)

from regiometer.functions.columns import ColumnOrName, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    text = as_column(text)
    return when(text != "", text)


def trim_white_space(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` only strips spaces."""
    return regexp_extract(text, r"(?sU)^\s*+(.*\S)?", 1)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase an area name, replace hyphens with spaces and trim whitespace."""
    return trim_white_space(_normalize_case_and_hyphens(name))


def name_key(name: ColumnOrName) -> Column:
    """Build the stored lookup key for a name. Like `normalize_name`, but trims only spaces."""
    return trim(_normalize_case_and_hyphens(name))


def strip_level_suffix(name: ColumnOrName, level: str) -> Column:
    """Remove `(level)` from a name ending in that suffix; return null for any other name."""
    suffix = lit(f"({level})")
    return when(endswith(name, suffix), trim_white_space(replace(name, suffix)))


def slugify(label: ColumnOrName) -> Column:
    """Convert a dimension label to a portal slug: lowercase, `_` for spaces and no commas."""
    return replace(replace(lower(label), lit(" "), lit("_")), lit(","))


def _normalize_case_and_hyphens(name: ColumnOrName) -> Column:
    return replace(lower(name), lit("-"), lit(" "))
