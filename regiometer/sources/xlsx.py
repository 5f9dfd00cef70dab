"""Parse `.xlsx` files inside Spark tasks, since Spark has no built-in reader for them."""

import datetime
import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections import namedtuple
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

CELL_SCHEMA = pa.schema(
    [
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("kind", pa.string()),
        ("text_value", pa.string()),
        ("number_value", pa.float64()),
        ("date_value", pa.date32()),
        ("cell", pa.string()),
        ("problem", pa.string()),
    ]
)
RECORD_SCHEMA = pa.schema(
    [
        ("record_no", pa.int32()),
        ("header", pa.list_(pa.string())),
        ("fields", pa.list_(pa.string())),
        ("problem", pa.string()),
    ]
)

# IDs of the built-in Office Open XML number formats that display a date.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}

_ROWS_PER_BATCH = 50_000

_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})([0-9]{1,7})")

_Cell = namedtuple("_Cell", CELL_SCHEMA.names, defaults=[None] * len(CELL_SCHEMA))


class _SheetNotFoundError(Exception):
    pass


def decode_files(
    batches: Iterator[pa.RecordBatch], as_records: bool
) -> Iterator[pa.RecordBatch]:
    """Decode batches of workbooks into `CELL_SCHEMA` or `RECORD_SCHEMA` rows.

    The input must have the columns `file_bytes`, `wanted_no` and `wanted_name`. Any other columns
    are passed through and prepended to every output row of their file.
    """
    schema = RECORD_SCHEMA if as_records else CELL_SCHEMA
    for batch in batches:
        passthrough = batch.drop_columns(["file_bytes", "wanted_no", "wanted_name"])
        files = zip(batch["file_bytes"], batch["wanted_no"], batch["wanted_name"])
        rows = (
            (index, *row)
            for index, file in enumerate(files)
            for row in _decode_file(*(value.as_py() for value in file), as_records)
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            indices, *columns = zip(*chunk)
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, schema)
            ]
            names = passthrough.schema.names + schema.names
            yield pa.record_batch(
                passthrough.take(list(indices)).columns + arrays, names=names
            )


def _decode_file(
    content: bytes, sheet_no: int | None, sheet_name: str | None, as_records: bool
) -> list:
    """Return all rows of a workbook or a single error row, never a partial result."""
    try:
        cells = list(_iter_workbook_cells(content, sheet_no, sheet_name))
    except _SheetNotFoundError:
        problem = "the sheet is missing"
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, decompression or XML layer.
        problem = f"damaged workbook ({type(error).__name__})"
    else:
        if not as_records:
            return cells
        if cells:
            return list(_records(cells))
        problem = "no header row"
    return [(0, None, None, problem) if as_records else _Cell(problem=problem)]


def _records(cells: list[_Cell]) -> Iterator[tuple]:
    rows: dict[int, dict[int, str]] = {}
    for cell in cells:
        rows.setdefault(cell.row_no, {})[cell.col_no] = cell.cell
    header_row, *data_rows = (rows[row_no] for row_no in sorted(rows))
    header = [header_row.get(col_no, "") for col_no in range(max(header_row) + 1)]
    yield 0, header, None, None
    for record_no, row in enumerate(data_rows, 1):
        yield record_no, header, [
            row.get(col_no) for col_no in range(len(header))
        ], None


def _iter_workbook_cells(
    content: bytes, sheet_no: int | None, sheet_name: str | None
) -> Iterator[_Cell]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        parts = _resolve_part_paths(archive)
        strings, styles = (
            ElementTree.fromstring(
                archive.read(parts[kind]) if kind in parts else "<absent/>"
            )
            for kind in ("sharedStrings", "styles")
        )
        shared_strings = [_parse_rich_text(item) for item in strings.iterfind("{*}si")]
        date_styles = _find_date_styles(styles)
        uses_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        epoch = datetime.date(1904, 1, 1) if uses_1904 else datetime.date(1899, 12, 30)

        sheets = [
            (index, {key.rpartition("}")[2]: value for key, value in sheet.items()})
            for index, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet"))
            if sheet_no in (None, index) and sheet_name in (None, sheet.get("name"))
        ]
        if not sheets:
            raise _SheetNotFoundError
        for index, sheet in sheets:
            with archive.open(parts[sheet["id"]]) as stream:
                for row_no, col_no, cell in _iter_cells_with_positions(stream):
                    is_date = int(cell.get("s", 0)) in date_styles
                    if value := _parse_cell_value(
                        cell, shared_strings, epoch if is_date else None
                    ):
                        yield _Cell(index, sheet["name"], row_no, col_no, *value)


def _resolve_part_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map relationship IDs (for sheets) and types (for strings and styles) to archive paths."""
    paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_cells_with_positions(
    stream: io.IOBase,
) -> Iterator[tuple[int, int, ElementTree.Element]]:
    """Yield `(row_no, col_no, cell)`. A row or cell without an address follows the previous one."""
    row_no = -1
    for _, row in ElementTree.iterparse(stream):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in _find_children(row, "c"):
            col_no += 1
            if address := _CELL_ADDRESS_PATTERN.fullmatch(cell.get("r", "")):
                row_no, col_no = int(address[2]) - 1, -1
                for letter in address[1]:
                    col_no = 26 * (col_no + 1) + ord(letter) - 65
            if not 0 <= row_no < 2**31:
                raise ValueError("row number out of range")
            yield row_no, col_no, cell
        row.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list, epoch: datetime.date | None
) -> tuple | None:
    """Return `(kind, text, number, date, CSV-formatted value)`, or `None` for an empty cell."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr" and (inline_strings := _find_children(cell, "is")):
        return _make_text_value("text", _parse_rich_text(inline_strings[0]))
    raw_value = values[0].text if (values := _find_children(cell, "v")) else None
    if not raw_value:
        return None
    if cell_type == "s":
        return _make_text_value("text", shared_strings[int(raw_value)])
    if cell_type == "b":
        return _make_text_value(
            "boolean", "true" if raw_value in ("1", "true") else "false"
        )
    if cell_type in ("str", "e"):
        return _make_text_value("error" if cell_type == "e" else "text", raw_value)
    if cell_type == "d":
        return _make_date_value(datetime.datetime.fromisoformat(raw_value).date())
    number = float(raw_value)
    if (
        epoch
        and (datetime.date.min - epoch).days
        <= number
        <= (datetime.date.max - epoch).days
    ):
        return _make_date_value(epoch + datetime.timedelta(days=number // 1))
    return (
        "number",
        None,
        number,
        None,
        str(int(number)) if number.is_integer() else repr(number),
    )


def _make_text_value(kind: str, text: str) -> tuple:
    return kind, text, None, None, text


def _make_date_value(date: datetime.date) -> tuple:
    return "date", None, None, date, f"{date.day}-{date.month}-{date.year}"


def _parse_rich_text(item: ElementTree.Element) -> str:
    text_nodes = _find_children(item, "t")
    if len(text_nodes) < len(item):
        text_nodes += [
            node
            for run in _find_children(item, "r")
            for node in _find_children(run, "t")
        ]
    text = "".join([node.text or "" for node in text_nodes])
    if "_x" not in text:
        return text
    # XML cannot hold control characters, so workbooks escape them (carriage return is `_x000D_`).
    return re.sub(
        r"_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
    )


def _find_children(parent: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Find children by tag in any namespace. A `{*}` path is too slow to evaluate per cell."""
    return [child for child in parent if child.tag.rpartition("}")[2] == tag]


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """Return indices of styles with a built-in date format or a custom one with a day or year."""
    format_ids = set(DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", symbols, re.IGNORECASE):
            format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
