"""Helpers for dates and the period labels used by the statistics office and the portal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    when,
)

from regiometer.functions.columns import ColumnOrName, as_column
from regiometer.functions.text import empty_to_null

# Dutch month names, in calendar order.
MONTH_NAMES = (
    "januari februari maart april mei juni juli augustus september oktober november december"
).split()

_ANY_MONTH = "|".join(MONTH_NAMES)
_DAY_MONTH_YEAR = r"^([0-9]{1,2})-([0-9]{1,2})-([1-9][0-9]{3})\z"
_WHOLE_YEAR = r"^[0-9]{4}(?:JJ00)?\z"
_STATISTICS_PERIOD = (
    rf"(?i)^[0-9]{{4}}(?:JJ00|MM(?:0[1-9]|1[0-2])| (?:{_ANY_MONTH}))?\z"
)
_NUMBERED_MONTH = r"(?i)^[0-9]{4}MM(0[1-9]|1[0-2])\z"
_PORTAL_PERIOD = r"^(?:m([1-9]|1[0-2])y)?([0-9]{4})\z"
_DATE_IN_WORDS = (
    rf"(?i)(?<![0-9])[0-9]{{1,2}} (?:{_ANY_MONTH}) [1-9][0-9]{{3}}(?![0-9])"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a day-month-year date such as `2-6-2025` or `02-06-2025`; return null if invalid."""
    iso_text = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return when(as_column(text).rlike(_DAY_MONTH_YEAR), iso_text.try_cast("date"))


def effective_date_text(
    override_date: ColumnOrName, entry_date: ColumnOrName
) -> Column:
    """Return the override date if set, otherwise the entry date, or null if both are empty."""
    return coalesce(empty_to_null(override_date), empty_to_null(entry_date))


def effective_date(override_date: ColumnOrName, entry_date: ColumnOrName) -> Column:
    """Parse an entry's effective date, preferring the override date to the entry date.

    A malformed override returns null. Its author intended a date other than the entry date, so
    falling back would publish the value under the wrong month.
    """
    return parse_date(effective_date_text(override_date, entry_date))


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a portal month label such as `m6y2025`, or null if either input is null."""
    return concat(lit("m"), month, lit("y"), year)


def month_period(date: ColumnOrName) -> Column:
    """Return the portal month label for a date."""
    return month_label(F.year(date), F.month(date))


def month_number(name: ColumnOrName) -> Column:
    """Convert a Dutch month name (case-insensitive) to 1-12, or null if it is invalid."""
    position = find_in_set(lower(name), lit(",".join(MONTH_NAMES)))
    return when(position > 0, position)


def extract_first_date_text(text: ColumnOrName) -> Column:
    """Extract the first date string like `4 maart 2025`, or an empty string if there is none."""
    return regexp_extract(text, _DATE_IN_WORDS, 0)


def parse_long_date(date_text: ColumnOrName) -> Column:
    """Parse the output of `extract_first_date_text`, returning null for an invalid date."""
    parts = split(date_text, " ")
    month = month_number(get(parts, 1))
    return concat(get(parts, 2), lit("-"), month, lit("-"), parts[0]).try_cast("date")


def is_whole_year(period: ColumnOrName) -> Column:
    """Return whether a statistics period exactly matches the annual format `2023` or `2023JJ00`."""
    return as_column(period).rlike(_WHOLE_YEAR)


def statistics_year(period: ColumnOrName) -> Column:
    """Extract the year from a statistics period, or null if the format is invalid.

    Accepts `2023`, `2023JJ00`, `2025MM03` and `2025 maart`, ignoring case.
    """
    is_valid = as_column(period).rlike(_STATISTICS_PERIOD)
    return when(is_valid, substring(period, 1, 4)).try_cast("int")


def statistics_month(period: ColumnOrName) -> Column:
    """Extract the month from `2025MM03` or `2025 maart`, ignoring case; otherwise return null."""
    period = as_column(period)
    from_code = _parse_digits(regexp_extract(period, _NUMBERED_MONTH, 1))
    from_name = when(
        period.rlike(_STATISTICS_PERIOD), month_number(substr(period, lit(6)))
    )
    return when(period.contains(" "), from_name).otherwise(from_code)


def portal_year(period: ColumnOrName) -> Column:
    """Extract the year from a portal period like `2024` or `m6y2025`; otherwise return null."""
    return _parse_digits(regexp_extract(period, _PORTAL_PERIOD, 2))


def portal_month(period: ColumnOrName) -> Column:
    """Extract the month from a portal period like `m6y2025`; otherwise return null."""
    is_month = as_column(period).startswith("m")
    return when(is_month, _parse_digits(regexp_extract(period, _PORTAL_PERIOD, 1)))


def _parse_digits(digits: Column) -> Column:
    """Cast to int, nulling empty matches to avoid the exception overhead of a failed `try_cast`."""
    return empty_to_null(digits).try_cast("int")
