"""Parse survey cross-tabs, which have one row per area and encode other dimensions in headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from regiometer.functions.codes import NATIONAL_LEVEL, NATIONAL_NAME
from regiometer.functions.columns import prevent_pushdown
from regiometer.functions.csv_text import parse_csv_header, get_field_by_name
from regiometer.operators.quality import require_columns
from regiometer.sources.delimited import parse_csv_chunks, split_csv_chunks

# The parts of a pipe-delimited header in each of the two export layouts.
ANSWER_LAYOUT = ("topic", "answer", "period")
TENURE_LAYOUT = ("topic", "period", "tenure", "answer")

# The area name column in subnational exports, and the two missing-value sentinels.
REGIONAL_ID = "Provincies"
SUPPRESSED = "."
NOT_APPLICABLE = "-"


def is_national_export() -> Column:
    return col("geolevel") == NATIONAL_LEVEL


def find_exports_without_id(exports: DataFrame) -> DataFrame:
    """Return `file_path` and `reason` for exports that are missing the area id column."""
    reason = concat(lit("missing columns "), _id_header()).alias("reason")
    with_header_df = exports.withColumn("header", parse_csv_header("csv_text", ";"))
    return with_header_df.filter(~_has_id_column()).select("file_path", reason)


def parse_crosstab_rows(
    exports: DataFrame,
    layouts: Sequence[Sequence[str]] = (ANSWER_LAYOUT, TENURE_LAYOUT),
    topic: str | None = None,
    need_id: bool = True,
) -> DataFrame:
    """Return one row per data record, with its `area_label`, `fields` and the file's `columns`.

    `columns` holds the parsed headers that match `topic` and one of the `layouts`. Files with no
    matching header are skipped, as are files without an id column if `need_id` is set. Look up
    areas before exploding the result, since there are far fewer rows than cells.
    """
    required_columns = ["file_path", "geolevel", "csv_text"]
    files = require_columns(exports, required_columns, "survey_exports").select(
        required_columns
    )
    if topic:
        # Pre-filter to skip parsing most files. CSV escapes quotes, so match up to the first one.
        files = files.filter(col("csv_text").contains(topic.partition('"')[0]))
    chunks = split_csv_chunks(files).filter(_has_id_column() | lit(not need_id))
    annotated_chunks = chunks.withColumn(
        "columns", prevent_pushdown(_parse_headers(layouts, topic))
    )
    return (
        parse_csv_chunks(annotated_chunks.filter(size("columns") > 0))
        .filter(col("record_no") > 0)
        .withColumn("area_label", get_field_by_name(_id_header(), "header", "fields"))
        .drop("header", "is_unclosed")
    )


def explode_crosstab_cells(df: DataFrame) -> DataFrame:
    """Explode `parse_crosstab_rows` output to a row per cell: `col_no`, header parts and `cell`."""
    cells = df.select("*", inline("columns")).withColumn(
        "cell", get("fields", "col_no")
    )
    return cells.drop("columns", "fields")


def _has_id_column() -> Column:
    return coalesce(array_contains("header", _id_header()), lit(False))


def _id_header() -> Column:
    return when(is_national_export(), NATIONAL_NAME).otherwise(REGIONAL_ID)


def _parse_headers(layouts: Sequence[Sequence[str]], topic: str | None) -> Column:
    """Parse matching headers into `col_no` and named parts, inferring the layout by part count."""
    part_names = dict.fromkeys(name for layout in layouts for name in layout)

    def extract_part(parts: Column, name: str) -> Column:
        matching_layouts = (layout for layout in layouts if name in layout)
        candidates = (
            when(size(parts) == len(layout), get(parts, layout.index(name)))
            for layout in matching_layouts
        )
        return coalesce(*candidates).alias(name)

    def build_header_struct(parts: Column, col_no: Column) -> Column:
        return struct(
            col_no.alias("col_no"), *(extract_part(parts, name) for name in part_names)
        )

    def matches_topic(column: Column) -> Column:
        return column["topic"] == topic if topic else column["topic"].isNotNull()

    header_parts = transform("header", lambda text: split(text, r"\|"))
    return F.filter(transform(header_parts, build_header_struct), matches_topic)
