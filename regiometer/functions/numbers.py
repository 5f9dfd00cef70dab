"""Parse numbers from text. Missing values are always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, replace, when

from regiometer.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which also accepts `1d`, `NaN` and hexadecimal.
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_number(
    text: ColumnOrName, data_type: str = "double", strict: bool = False
) -> Column:
    """Parse text as a `double`, or as an `int` or `bigint` truncated toward zero.

    Non-numeric or out-of-range input returns null, or fails the job if `strict` is set. Null input
    returns null in both modes.
    """
    text = as_column(text)
    number = text.try_cast("double")
    if data_type == "double":
        value = finite_or_null(number)
    else:
        # Cast integer literals directly, since a double has only 53 bits of precision.
        is_integer_literal = ~(
            text.contains(".") | text.contains("e") | text.contains("E")
        )
        truncated = when(F.abs(number) < 2.0**63, number).try_cast(data_type)
        value = when(is_integer_literal, text.try_cast(data_type)).otherwise(truncated)
    parsed = when(text.rlike(NUMBER_PATTERN), value)
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a number: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def parse_int_or_default(text: ColumnOrName, default: int | None = 0) -> Column:
    """Parse text as a truncated `bigint`, returning `default` for invalid or null input."""
    return coalesce(parse_number(text, "bigint"), lit(default).cast("bigint"))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse text as a `double`, accepting either a decimal comma or a decimal point."""
    return parse_number(replace(text, lit(","), lit(".")))
