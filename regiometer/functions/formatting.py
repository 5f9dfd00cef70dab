"""Number formatting for the portal."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    greatest,
    lit,
    overlay,
    printf,
    regexp_replace,
    repeat,
    replace,
    sequence,
    substring_index,
    when,
)

from regiometer.functions.columns import ColumnOrName, as_column
from regiometer.functions.numbers import finite_or_null


def format_decimal_comma(value: ColumnOrName, places: int | None = None) -> Column:
    """Format a number with a decimal comma and no exponent or thousands separator.

    Without `places`, the output round-trips to the same double (`12,0`, `0,00015`). With `places`,
    the double's exact value is rounded half to even, so 6.25 becomes `6,2`. Zero is unsigned, and
    NaN and infinite values return null.
    """
    number = as_column(value).cast("double")
    magnitude = F.abs(number)
    if places is None:
        digits = _format_full_precision(magnitude)
        is_negative = number < 0
    else:
        pattern = "0." + "0" * places if places else "0"
        digits = call_function("format_number", magnitude, lit(pattern))
        is_negative = (number < 0) & (digits != pattern)
    sign = when(is_negative, "-").otherwise("")
    text = concat(sign, replace(digits, lit("."), lit(",")))
    return when(finite_or_null(number).isNotNull(), text)


def format_count(value: ColumnOrName) -> Column:
    """Format like `format_decimal_comma`, but omit the decimals for whole numbers."""
    return regexp_replace(format_decimal_comma(value), r",0\z", "")


def _format_full_precision(magnitude: Column) -> Column:
    """Return Spark's string cast if it has no exponent, else the shortest round-trip decimal."""

    def keep_first_round_trip(acc: Column, precision: Column) -> Column:
        scientific = printf(concat(lit("%."), precision, lit("e")), magnitude)
        return coalesce(
            acc, when(scientific.try_cast("double") == magnitude, scientific)
        )

    # Start at 15 digits, since shorter forms only gain trailing zeros. Subnormals are an exception.
    min_precision = when(magnitude < sys.float_info.min, 0).otherwise(14)
    initial = lit(None).cast("string")
    expanded = aggregate(
        sequence(min_precision, lit(16)),
        initial,
        keep_first_round_trip,
        _expand_scientific_notation,
    )
    text = magnitude.cast("string")
    return when(text.contains("E"), expanded).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    decimal_text = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return regexp_replace(decimal_text, r"(?<=[0-9])0++\z", "")
