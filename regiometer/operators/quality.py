"""Data quality checks applied before source data is published to the portal."""

import warnings
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from regiometer.sources.literals import create_literal_table

_MAX_NAMES_IN_MESSAGE = 10


class InputError(ValueError):
    """Raised when a job cannot produce a reliable result from its input."""


class MissingColumnsError(InputError):
    """Raised when an input is missing required columns."""


class NoRowsError(InputError):
    """Raised when a result is unexpectedly empty."""


class DataQualityWarning(UserWarning):
    """Issued when a job skips part of its input and continues."""


class SensitiveDataWarning(UserWarning):
    """Issued when an input contains personal data, which is excluded from the output."""


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return `df`, or raise an error listing all missing columns. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"missing from {source}: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return `df`, or raise with `message` if it is empty. Triggers a job, so call it last."""
    if df.isEmpty():
        raise NoRowsError(message)
    return df


def drop_sensitive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given personal data columns and warn if any were present."""
    found = [name for name in columns if name in df.columns]
    if found:
        message = f"the input still has the sensitive column {', '.join(found)}; it is left out"
        warnings.warn(message, SensitiveDataWarning, stacklevel=2)
    return df.drop(*found)


def report(
    count: int, description: str, category: type[Warning] = DataQualityWarning
) -> None:
    """Issue a warning with `count` and `description` if `count` is nonzero."""
    if count:
        warnings.warn(f"{count} {description}", category, stacklevel=2)


def format_name_preview(df: DataFrame) -> str:
    """Format the first few rows of a DataFrame of strings for use in a message."""
    rows = df.orderBy(1).take(_MAX_NAMES_IN_MESSAGE + 1)
    preview = ", ".join(": ".join(row) for row in rows[:_MAX_NAMES_IN_MESSAGE])
    return f"{preview} and more" if len(rows) > _MAX_NAMES_IN_MESSAGE else preview


def summarize_indicator_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `indicator`, `n_rows`, `n_columns` and `header` for each table in a single query."""
    shapes = [
        table.agg(F.count("*").alias("n_rows")).select(
            lit(code).alias("indicator"),
            "n_rows",
            lit(len(table.columns)).alias("n_columns"),
            lit(";".join(table.columns)).alias("header"),
        )
        for code, table in tables.items()
    ]
    schema = "indicator string, n_rows bigint, n_columns int, header string"
    return reduce(
        DataFrame.union,
        shapes or [create_literal_table(SparkSession.active(), [], schema)],
    )
