"""Enrich facts from manually maintained lookup sheets.

These sheets are updated by appending rows, so the last row for a duplicate code takes precedence.
None of these operators duplicates fact rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.joins import lookup
from regiometer.operators.quality import require_columns


def deduplicate_keep_last(
    sheet: DataFrame, key: str, value_cols: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Deduplicate by non-null `key`, keeping the last row's `value_cols` even if they are null."""
    rows = require_columns(sheet, [key, *value_cols, order_by], "the lookup sheet")
    rows = rows.select(key, *value_cols, order_by).filter(col(key).isNotNull())
    return get_latest_per_key(rows, [key], [order_by]).drop(order_by)


def build_correction_links(corrections: DataFrame) -> DataFrame:
    """Return each correction as `row_id` with an upper-cased `code` and `target`."""
    required_cols = ["row_id", "buurt_code", "buurt_code_correctie"]
    return require_columns(corrections, required_cols, "the code corrections").select(
        "row_id",
        upper("buurt_code").alias("code"),
        upper("buurt_code_correctie").alias("target"),
    )


def correct_codes(df: DataFrame, column: str, corrections: DataFrame) -> DataFrame:
    """Upper-case the codes in `column` and replace outdated ones, without chaining corrections."""
    mapping = deduplicate_keep_last(
        build_correction_links(corrections), "code", ["target"]
    ).toDF(column, "_target")
    upper_cased = require_columns(df, [column]).withColumn(column, upper(column))
    corrected = lookup(upper_cased, mapping, column)
    return corrected.withColumn(column, coalesce("_target", column)).select(df.columns)


def filter_by_membership(
    df: DataFrame, column: str, members: DataFrame, key: str = "bu_code"
) -> DataFrame:
    """Keep rows whose code has an exact match in the `key` column of `members`."""
    codes = require_columns(members, [key], "the member list").select(
        col(key).alias(column)
    )
    return lookup(require_columns(df, [column]), codes.distinct(), column, "left_semi")


def attach_parent_region(
    df: DataFrame,
    column: str,
    crosswalk: DataFrame,
    parent_cols: Sequence[str] = ("corop_naam",),
    key: str = "bu_code",
) -> DataFrame:
    """Add `parent_cols` from the crosswalk and an `is_member` flag marking the matched codes."""
    regions = deduplicate_keep_last(crosswalk, key, parent_cols).select(
        col(key).alias(column), lit(True).alias("is_member"), *parent_cols
    )
    return lookup(require_columns(df, [column]), regions, column).fillna(
        {"is_member": False}
    )


def attach_region_constant(df: DataFrame, key: str, constants: DataFrame) -> DataFrame:
    """Add per-region constants, such as surface area or stock, from a table unique on `key`."""
    return lookup(
        require_columns(df, [key]),
        require_columns(constants, [key], "the constants"),
        key,
    )
