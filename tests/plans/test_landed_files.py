"""Test workbook ingestion jobs against a naive reference parser on the generated files."""

import csv
import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from string import ascii_uppercase

import pytest
from regiometer.plans.landing.scans import scan_workbook_cells
from regiometer.plans.shortage.indicators import ingest_shortage_workbooks
from tests.support import assert_same_rows, get_data_folder, rows, read_source_rows

DATE_OVERRIDE_HEADER = "Peildatum (indien afwijkend van datum van invoer)"
COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]


@pytest.fixture(scope="module")
def inputs():
    return get_data_folder("sf0.1")


def find_landed_files(input_dir, pattern):
    return [
        row
        for row in read_source_rows(input_dir, "landed_files")
        if re.search(pattern, row["file_path"])
    ]


def parse_sheets(content):
    """Parse a workbook into `{sheet: {(row, column): (kind, value)}}` using regular expressions.

    Return an empty dict if the content is not a valid ZIP archive.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
    )
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]* Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    return {
        html.unescape(name): {
            (int(row) - 1, COLUMN_LETTERS.index(letter)): parse_cell_value(
                attributes, body, shared_strings
            )
            for letter, row, attributes, body in re.findall(
                cell_pattern, parts[targets[rel_id]]
            )
        }
        for name, rel_id in re.findall(
            r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"]
        )
    }


def parse_cell_value(attributes, body, shared_strings):
    raw_value = "".join(re.findall("<v>(.*)</v>", body))
    if 't="s"' in attributes or "<is>" in body:
        text_runs = re.findall(
            "(?s)<t[^>]*>(.*?)</t>",
            shared_strings[int(raw_value)] if raw_value else body,
        )
        return "text", html.unescape("".join(text_runs))
    if 't="b"' in attributes:
        return "boolean", str(raw_value == "1").lower()
    if 't="e"' in attributes:
        return "error", raw_value
    if 's="1"' in attributes:
        return "date", date(1899, 12, 30) + timedelta(int(raw_value))
    return "number", float(raw_value)


def parse_export(file):
    """Return an export's header and data records, or an empty list if it is unreadable."""
    if file["file_path"].endswith(".csv"):
        try:
            text = io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
        except UnicodeDecodeError:
            return []
        return [record for record in csv.reader(text, delimiter=";") if record]
    cells = next(iter(parse_sheets(file["file_bytes"]).values()), {})
    non_empty_rows = sorted({row for row, _ in cells})
    return [
        [cells.get((row, col), ("", ""))[1] for col in range(len(COLUMN_LETTERS))]
        for row in non_empty_rows
    ]


def find_missing_headers(header):
    names = {*header, *(["Datum van invoer"] if "period" in header else [])}
    return ";".join(
        n for n in ("Datum van invoer", "Indicator_nr", "Invoerveld") if n not in names
    )


def as_date(value):
    if isinstance(value, str) and re.fullmatch(r"\d\d?-\d\d?-[1-9]\d{3}", value):
        try:
            return datetime.strptime(value, "%d-%m-%Y")
        except ValueError:
            return None
    return value if isinstance(value, date) else None


def test_workbook_cells_match_reference_parser(spark, inputs):
    expected = [
        (file["file_path"], sheet_no, name, *position, kind)
        + tuple(
            value if isinstance(value, value_type) else None
            for value_type in (str, float, date)
        )
        for file in find_landed_files(inputs, r"\.xlsx$")
        for sheet_no, (name, cells) in enumerate(
            parse_sheets(file["file_bytes"]).items()
        )
        for position, (kind, value) in cells.items()
    ]
    assert len({row[5] for row in expected}) == 5
    assert_same_rows(rows(scan_workbook_cells(spark, inputs)), expected)


def test_shortage_rates_match_reference_parser(spark, inputs):
    areas = read_source_rows(inputs, "geo_areas")
    regions = {
        area["area_name"]: area["geoitem"]
        for area in areas
        if area["area_level"] == "cr"
    }
    expected = []
    for file in find_landed_files(inputs, "^shortage/"):
        year = file["file_path"][-9:-5]
        sheets = parse_sheets(file["file_bytes"])
        cells = sheets.get(
            "Actueel woningtekort" if year == "2021" else next(iter(sheets), ""), {}
        )
        for row in (1, 2, 3) if year < "2024" else (2, 3, 4):
            positions = [(row, 0), (row, 2 if year < "2024" else 1)]
            name, value = (
                cells.get(position, (None, None))[1] for position in positions
            )
            number_match = re.fullmatch(r" *-?(\d[\d.e-]*) *(%?)", str(value))
            percent = number_match and float(number_match[1]) * (
                1 if number_match[2] else 100
            )
            if (name, value) != (None, None):
                expected.append(
                    (file["file_path"], row, name, regions.get(name), year, percent)
                )
    assert len(expected) > 800
    assert_same_rows(rows(ingest_shortage_workbooks(spark, inputs)), expected)
