"""Parse CSV text stored in a column.

Spark's CSV reader applies one header to all files in a scan, and `from_csv` parses one record with
a known schema, so neither can handle thousands of exports with different columns.

Lines end in LF or CRLF. A field that starts with a double quote may contain separators, line breaks
and doubled quotes, and extends to the end of the text if it is never closed. All other quotes, and
backslashes, are treated as literal characters.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from regiometer.functions.columns import ColumnOrName, as_column, evaluate_once
from regiometer.functions.text import empty_to_null

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def split_csv_records(text: ColumnOrName, separator: str) -> Column:
    """Split CSV text into an array of raw records, skipping the BOM and blank lines."""
    return regexp_extract_all(text, lit(_record_pattern(separator)), 1)


def parse_csv_header(text: ColumnOrName, separator: str) -> Column:
    """Return the fields of the first record, or null if there are no records."""
    header = regexp_extract(text, _record_pattern(separator), 1)
    return evaluate_once(
        header, lambda record: parse_csv_fields(empty_to_null(record), separator)
    )


def parse_csv_fields(record: ColumnOrName, separator: str) -> Column:
    """Parse a record into unquoted fields, using the cheapest method its quoting allows."""
    record = as_column(record)
    sep_re = re.escape(separator)
    prefixed = concat(lit(separator), record)
    has_simple_quotes = record.rlike(
        rf'^(?:(?:"[^"]*+"|[^"{sep_re}]*+)(?:{sep_re}|\z))++\z'
    )
    unquoted = regexp_extract_all(
        prefixed, lit(f'{sep_re}"?+((?<=")[^"]*+|[^{sep_re}]*+)'), 1
    )
    raw_fields = regexp_extract_all(
        prefixed, lit(f"{sep_re}({_field_pattern(separator)})"), 1
    )
    return (
        when(~record.contains('"'), split(record, sep_re))
        .when(has_simple_quotes, unquoted)
        .otherwise(transform(raw_fields, _unquote))
    )


def get_field_by_name(
    name: Column | str, header: ColumnOrName, fields: ColumnOrName
) -> Column:
    """Return the field for the first header equal to `name`, or null if it is missing or empty."""
    return empty_to_null(_get_raw_field(name, header, fields))


def get_fields_by_name(
    names: Sequence[str], header: ColumnOrName, fields: ColumnOrName
) -> Column:
    """Return an array of the fields for `names`. Missing fields are null; empty ones stay empty.

    Uses a single loop, because calling `get_field_by_name` for each name generates a method too
    large for the JVM to compile.
    """
    field_names = lit(list(names)).cast("array<string>")
    return transform(field_names, lambda name: _get_raw_field(name, header, fields))


def has_unclosed_quote(record: ColumnOrName, separator: str) -> Column:
    """Return whether the last field of a record or line opens a quote without closing it."""
    closed_field = (
        rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{re.escape(separator)}]*+{re.escape(separator)}'
    )
    return as_column(record).rlike(rf'^(?:{closed_field})*+"{_QUOTED_TEXT}\z')


def has_malformed_quotes(record: ColumnOrName, separator: str) -> Column:
    """Return whether any quoted field is unclosed or has text after its closing quote."""
    record = as_column(record)
    sep_re = re.escape(separator)
    field = rf'(?:"{_QUOTED_TEXT}"|(?!")[^{sep_re}]*+)'
    return record.contains('"') & ~record.rlike(rf"^{field}(?:{sep_re}{field})*+\z")


def _get_raw_field(
    name: Column | str, header: ColumnOrName, fields: ColumnOrName
) -> Column:
    return get(fields, array_position(header, name).cast("int") - 1)


def _record_pattern(separator: str) -> str:
    field = _field_pattern(separator)
    return rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({field}(?:{re.escape(separator)}{field})*+)"


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def _unquote(field: Column) -> Column:
    pattern = f'(?s)^"({_QUOTED_TEXT})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    decoded = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), decoded).otherwise(field)
