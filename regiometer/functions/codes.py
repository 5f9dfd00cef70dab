"""Recode values using small, static mappings. Use a lookup table if they grow with the data."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from regiometer.functions.columns import ColumnOrName, as_column

# The country name used in source data, and its area code and level label in the portal.
NATIONAL_NAME = "Nederland"
NATIONAL_CODE = "nl00"
NATIONAL_LEVEL = "nederland"


def recode_strict(value: ColumnOrName, mapping: Mapping) -> Column:
    """Recode `value` using `mapping`, returning null for unmapped values."""
    value = as_column(value)
    return coalesce(
        *(when(value == old, new) for old, new in mapping.items()), lit(None)
    )


def recode_or_keep(value: ColumnOrName, mapping: Mapping) -> Column:
    """Recode `value` using `mapping`, leaving unmapped values unchanged."""
    return coalesce(recode_strict(value, mapping), value)


def flag_membership(value: ColumnOrName, members: Collection) -> Column:
    """Return whether `value` is in `members`. Null input returns false."""
    return coalesce(as_column(value).isin(list(members)), lit(False))


def classify_geolevel(
    area: ColumnOrName, national: str = NATIONAL_CODE, default: str = "corop_id"
) -> Column:
    """Return the national level label if `area` equals `national`, otherwise `default`."""
    return when(as_column(area) == national, NATIONAL_LEVEL).otherwise(default)
