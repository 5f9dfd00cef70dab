"""Parse many small CSV files with differing layouts, and cast string columns to a schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from regiometer.functions.columns import named, prevent_pushdown
from regiometer.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from regiometer.functions.numbers import parse_number
from regiometer.functions.periods import parse_date
from regiometer.operators.balance import spread
from regiometer.sources.files import utf8_text

RECORDS_PER_CHUNK = 2000


def apply_schema(
    df: DataFrame,
    schema: str,
    headers: Mapping[str, str] | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Cast the string columns listed in `schema`; invalid values and missing columns become null.

    `headers` maps column names to source headers where they differ. With `decimal_comma`, both a
    comma and a point are accepted as the decimal separator.
    """
    columns = []
    for field in StructType.fromDDL(schema):
        header = (headers or {}).get(field.name, field.name)
        source_col = named(header) if header in df.columns else lit(None)
        typed_col = _cast_text(
            source_col.cast("string"), field.dataType.simpleString(), decimal_comma
        )
        columns.append(typed_col.alias(field.name))
    return df.select(columns)


def split_csv_chunks(files: DataFrame, separator: str = ";") -> DataFrame:
    """Split each file's `csv_text` into chunks of records, each with the file's `header`.

    Most files fit in one chunk, but a large one can be distributed across tasks. A file without
    records yields one chunk with a null header. Add header-derived columns to the chunks before
    calling `parse_csv_chunks`.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    last_index = greatest(size("records") - 1, lit(0))

    def build_chunk(start: Column) -> Column:
        records = F.slice("records", start + 1, RECORDS_PER_CHUNK)
        return struct(start.alias("_start"), records.alias("_chunk"))

    chunks = transform(
        sequence(lit(0), last_index, lit(RECORDS_PER_CHUNK)), build_chunk
    )
    with_records = files.select(
        *passthrough_cols,
        prevent_pushdown(split_csv_records("csv_text", separator)).alias("records"),
    )
    with_header = with_records.withColumn("header", get("records", 0))
    chunked = with_header.select(*passthrough_cols, "header", inline(chunks))
    return spread(chunked).withColumn(
        "header", prevent_pushdown(parse_csv_fields("header", separator))
    )


def parse_csv_chunks(chunks: DataFrame, separator: str = ";") -> DataFrame:
    """Explode `split_csv_chunks` output into records with a 1-based `record_no` and `fields`.

    Every file also has exactly one row with `record_no` 0 and null `fields`, which represents the
    file itself. `is_unclosed` flags a record whose unclosed quote extends it to the end of the file.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("_start", "_chunk")
    ]
    record_no = col("_start") + coalesce("place", lit(0))
    fields = when(record_no > 0, parse_csv_fields("raw", separator))
    records = chunks.select("*", posexplode_outer("_chunk").alias("place", "raw"))
    return records.select(
        *passthrough_cols,
        record_no.alias("record_no"),
        prevent_pushdown(fields).alias("fields"),
        has_unclosed_quote("raw", separator).alias("is_unclosed"),
    )


def parse_csv_files(
    files: DataFrame, separator: str = ";", carry: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse UTF-8 `file_bytes` into `parse_csv_chunks` rows, each with the file's `header`.

    `problem` is set if the file is not valid UTF-8 or has no header row.
    """
    decoded = files.select(*carry, utf8_text().alias("csv_text"))
    chunks = split_csv_chunks(
        decoded.withColumn("is_text", col("csv_text").isNotNull()), separator
    )
    problem = when(~col("is_text"), "not valid UTF-8")
    problem = problem.when(col("header").isNull(), "no header row")
    return (
        parse_csv_chunks(chunks, separator)
        .withColumn("problem", problem)
        .drop("is_text")
    )


def _cast_text(text: Column, data_type: str, decimal_comma: bool) -> Column:
    if data_type in ("int", "bigint", "double"):
        normalized = replace(text, lit(","), lit(".")) if decimal_comma else text
        return parse_number(normalized, data_type)
    if data_type == "date":
        return coalesce(parse_date(text), text.try_cast("date"))
    return text.try_cast(data_type)
