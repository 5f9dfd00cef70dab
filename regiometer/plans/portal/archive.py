"""Parse and compare archived releases with mixed delimiters, decimal marks and column orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    struct,
    substring_index,
    transform,
    when,
)

from regiometer.functions.csv_text import get_field_by_name
from regiometer.functions.numbers import parse_decimal_comma
from regiometer.functions.periods import portal_month, portal_year
from regiometer.operators.filters import filter_in_list
from regiometer.sources.delimited import parse_csv_chunks, split_csv_chunks
from regiometer.sources.tables import read_table
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import resolve_output_folder

_KEY_FIELDS = ["geoitem", "geolevel", "period", "dim_leeftijd_1"]


def parse_portal_records(files: DataFrame) -> DataFrame:
    """Parse each record's key fields and `value_text` using its file's header and delimiter.

    The value comes from the column matching the file's `indicator_code` (case-insensitive).
    """
    has_semicolon = substring_index("csv_text", "\n", 1).contains(";")
    records = _split_records(files.filter(has_semicolon), ";").union(
        _split_records(files.filter(~has_semicolon), ",")
    )
    return records.filter(col("record_no") > 0).select(
        "file_path",
        "record_no",
        "province",
        "release_no",
        "indicator_code",
        *(
            get_field_by_name(name, "header", "fields").alias(name)
            for name in _KEY_FIELDS
        ),
        get_field_by_name(lower("indicator_code"), "lowered", "fields").alias(
            "value_text"
        ),
    )


def consolidate_portal_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate archived files into a `figures` table partitioned by release and indicator."""
    records = parse_portal_records(read_table(spark, input_dir, "portal_files"))
    figures = records.select(
        *records.drop("province", "value_text").columns,
        portal_year("period").alias("period_year"),
        portal_month("period").alias("period_month"),
        "value_text",
        parse_decimal_comma("value_text").alias("value"),
    )
    folder = resolve_output_folder(spark, output_dir) / "figures"
    stored = save_table(figures, folder, partition_by=["release_no", "indicator_code"])
    # A partition value cannot be empty, so an empty code is read back as null.
    return stored.fillna({"indicator_code": ""}).select(figures.columns)


def portal_release_diff(
    spark: SparkSession, input_dir: str, old: int = 1, new: int = 2
) -> DataFrame:
    """Return the figures that were added, removed or changed between two releases.

    Numbers are compared by value, and differences in decimal mark, delimiter or column order are
    ignored. If a file has duplicate records for a figure, the last one is used.
    """
    files = filter_in_list(
        read_table(spark, input_dir, "portal_files"), "release_no", [old, new]
    )
    keys = ["province", "indicator_code", "geoitem", "period", "dim_leeftijd_1"]
    record = struct("file_path", "record_no", "value_text")
    pivoted = (
        parse_portal_records(files)
        .groupBy(keys)
        .agg(
            F.max(when(col("release_no") == old, record)).alias("old"),
            F.max(when(col("release_no") == new, record)).alias("new"),
        )
    )
    old_text = col("old.value_text")
    new_text = col("new.value_text")
    is_same_number = coalesce(
        parse_decimal_comma(old_text) == parse_decimal_comma(new_text), lit(False)
    )
    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~old_text.eqNullSafe(new_text) & ~is_same_number, "changed")
    )
    return pivoted.select(
        *keys,
        change.alias("change_type"),
        old_text.alias("old_value"),
        new_text.alias("new_value"),
    ).dropna(subset="change_type")


def _split_records(files: DataFrame, delimiter: str) -> DataFrame:
    lowercase_header = transform("header", lambda name: lower(name))
    return parse_csv_chunks(
        split_csv_chunks(files, delimiter).withColumn("lowered", lowercase_header),
        delimiter,
    )
