"""Percentages and rates. Division precedes scaling, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_extract, try_divide

from regiometer.functions.columns import ColumnOrName, as_column
from regiometer.functions.numbers import finite_or_null, parse_number


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a signed percentage of `whole`."""
    return try_divide(part, whole) * 100


def abs_ratio_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the absolute value of `percent_of`, for sources that report shortages as negatives."""
    return F.abs(percent_of(part, whole))


def gap_percent(demand: ColumnOrName, stock: ColumnOrName) -> Column:
    """Return `demand - stock` as a percentage of `stock`. A surplus is negative."""
    return percent_of(as_column(demand) - as_column(stock), stock)


def per_thousand(amount: ColumnOrName, population: ColumnOrName) -> Column:
    """Return `amount` per 1,000 residents."""
    return try_divide(amount, population) * 1000


def fraction_to_percent(fraction: ColumnOrName, absolute: bool = True) -> Column:
    """Convert a fraction to a percentage, taking the absolute value by default."""
    return (F.abs(fraction) if absolute else as_column(fraction)) * 100


def rate_cell_percent(cell: ColumnOrName) -> Column:
    """Parse a fraction (`-0.044`) or percent string (`-4.4%`) as an absolute percentage."""
    percentage = parse_number(regexp_extract(cell, r"^([^%]*)% *\z", 1))
    return coalesce(
        finite_or_null(fraction_to_percent(parse_number(cell))), F.abs(percentage)
    )
