"""Parse the lines of CSV file splits within a task, one Arrow batch at a time.

Whether a line is inside a quoted field depends on the preceding lines. A task already reads them
in order, whereas a window function would require a full shuffle and sort.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Row

SPLIT_TRACE_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "split": pa.int64(),
        "first_line": pa.string(),
        "open_outside": pa.bool_(),
        "open_inside": pa.bool_(),
    }
)

# Same quoting rules as `functions.csv_text`, written in Arrow's more limited regex syntax.
_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'


def trace_splits(
    batches: Iterable[pa.RecordBatch], sep: str
) -> Iterator[pa.RecordBatch]:
    """Yield each split's first non-empty line and whether it ends inside a quoted field.

    The final quote state is computed for both initial states: outside and inside a quoted field.
    """
    for key, line_batches in _group_lines_by_split(batches):
        first_line, states = None, [False, True]
        for lines in line_batches:
            if first_line is None and (index := _find_first_non_empty_line(lines)) >= 0:
                first_line = lines[index].as_py().lstrip("\ufeff").rstrip("\r\n")
            states = [
                bool(line_states[-1])
                for line_states in _compute_quote_states(lines, sep, states)
            ]
        yield pa.record_batch(
            [[value] for value in (*key, first_line, *states)],
            schema=SPLIT_TRACE_SCHEMA,
        )


def build_record_schema(columns: Sequence[str]) -> pa.Schema:
    """Build the output schema of `split_records`."""
    base_fields = {
        "file": pa.int64(),
        "split": pa.int64(),
        "begins": pa.bool_(),
        "text": pa.string(),
    }
    return pa.schema(base_fields | dict.fromkeys(columns, pa.string()))


def split_records(
    batches: Iterable[pa.RecordBatch],
    sep: str,
    columns: Sequence[str],
    starts: Mapping[tuple[int, int], Row],
) -> Iterator[pa.RecordBatch]:
    """Parse each split's records into `columns`, falling back to raw `text` where Arrow cannot.

    Fragments of a record that crosses a split boundary are also returned as `text`. Only those rows
    set `split` and `begins`, which marks the first fragment of a record.
    """
    schema = build_record_schema(columns)
    for (file, split), line_batches in _group_lines_by_split(batches):
        start_state = starts[file, split]
        line_batches = (
            line_batches if start_state.below_header else _skip_header(line_batches)
        )
        for texts, begins_record in _iter_record_texts(
            line_batches, sep, start_state.starts_inside
        ):
            column_data = {"text": texts}
            if begins_record is not None:
                column_data |= {"split": [split], "begins": [begins_record]}
            elif fields := _parse_fields(texts, sep, start_state.width):
                column_data = {
                    name: fields[index]
                    for name, index in zip(columns, start_state.places)
                    if index >= 0
                }
                column_data["text"] = pa.nulls(len(fields[0]), pa.string())
            n_rows = len(column_data["text"])
            column_data["file"] = np.full(n_rows, file)
            arrays = [
                column_data.get(field.name, pa.nulls(n_rows, field.type))
                for field in schema
            ]
            yield pa.record_batch(arrays, schema=schema)


def _iter_record_texts(
    line_batches: Iterable[pa.Array], sep: str, in_quotes: bool
) -> Iterator[tuple[pa.Array, bool | None]]:
    """Yield (complete records, None), or (fragment, whether it begins a record) at a boundary."""
    is_continuation, buffered = in_quotes, []
    for lines in line_batches:
        (is_open,) = _compute_quote_states(lines, sep, [in_quotes])
        in_quotes = is_open[-1]
        end_offsets = np.flatnonzero(~is_open) + 1 + sum(map(len, buffered))
        buffered.append(lines)
        if len(end_offsets):
            lines = pa.concat_arrays(buffered)
            records = _concat_lines(lines, end_offsets)
            buffered = [lines[end_offsets[-1] :]]
            if is_continuation:
                yield records[:1], False
                records, is_continuation = records[1:], False
            if len(records):
                yield records, None
    if in_quotes:
        lines = pa.concat_arrays(buffered)
        yield _concat_lines(lines, [len(lines)]), not is_continuation


def _parse_fields(records: pa.Array, sep: str, n_columns: int) -> list[pa.Array] | None:
    """Parse records into `n_columns` arrays; None if any is malformed or Arrow rejects `sep`."""
    escaped_sep = _escape_separator(sep)
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^"{escaped_sep}][^{escaped_sep}]*)?'
    is_valid = pc.match_substring_regex(
        records, rf"^{field_pattern}(?:{escaped_sep}{field_pattern})*\r?\n?$"
    )
    if len(sep.encode()) > 1 or is_valid.false_count:
        return None
    # Prepend a blank line so that Arrow preserves a BOM at the start of the first record.
    content = b"\n" + _lines_to_bytes(records)
    names = [str(index) for index in range(n_columns)]
    column_types = dict.fromkeys(names, pa.string())
    try:
        table = csv.read_csv(
            pa.BufferReader(content),
            csv.ReadOptions(
                column_names=names, block_size=len(content), use_threads=False
            ),
            csv.ParseOptions(delimiter=sep, newlines_in_values=True),
            csv.ConvertOptions(
                column_types=column_types, null_values=[""], strings_can_be_null=True
            ),
        )
    except ValueError:
        return None
    return [column.combine_chunks() for column in table.columns]


def _compute_quote_states(
    lines: pa.Array, sep: str, starts: Sequence[bool]
) -> list[np.ndarray]:
    """Compute whether a quote is open after each line, for each initial state in `starts`.

    A line preserves, toggles or resets the state, so only the last reset and later toggles matter.
    """
    if b'"' not in _lines_to_bytes(lines):
        return [np.full(len(lines), start) for start in starts]
    escaped_sep = _escape_separator(sep)
    field_end_pattern = f'(?:[^"{escaped_sep}][^{escaped_sep}]*)?{escaped_sep}'
    open_quote_pattern = (
        f'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{field_end_pattern})*"{_QUOTED_TEXT_PATTERN}'
    )
    open_outside, open_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (
            f"^{open_quote_pattern}$",
            f'^{_QUOTED_TEXT_PATTERN}(?:"{field_end_pattern}{open_quote_pattern})?$',
        )
    )
    toggle_parity = np.logical_xor.accumulate(open_outside & ~open_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(open_outside == open_inside, np.arange(len(lines)), -1)
    )
    base_states = (open_outside != toggle_parity)[last_reset_index]
    return [
        np.where(last_reset_index >= 0, base_states, start) != toggle_parity
        for start in starts
    ]


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Yield each (`file`, `split`) key with its lines, in arrays that span at most one batch."""

    def iter_batch_slices() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["split"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch["value"][start:end]

    for key, group in groupby(iter_batch_slices(), lambda item: item[0]):
        yield key, (_restore_line_endings(lines) for _, lines in group)


def _restore_line_endings(lines: pa.Array) -> pa.Array:
    """Restore each line's trailing LF. A bare CR is also treated as a line ending."""
    terminated_lines = pc.binary_join_element_wise(lines, "", "\n")
    if re.search(rb"\r(?!\n)", content := _lines_to_bytes(terminated_lines)):
        return pa.array(content.splitlines(keepends=True), pa.string())
    return terminated_lines


def _skip_header(line_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lines in line_batches:
        if (index := _find_first_non_empty_line(lines)) >= 0:
            yield from filter(len, [lines[index + 1 :]])
            yield from line_batches


def _find_first_non_empty_line(lines: pa.Array) -> int:
    return pc.index(pc.match_substring_regex(lines, "[^\ufeff\r\n]"), True).as_py()


def _concat_lines(lines: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    offsets = pa.array(np.append(0, end_offsets), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "")


def _lines_to_bytes(lines: pa.Array) -> bytes:
    return _concat_lines(lines, [len(lines)])[0].as_buffer().to_pybytes()


def _escape_separator(sep: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in sep)
