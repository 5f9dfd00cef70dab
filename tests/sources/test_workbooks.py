from datetime import date

import pytest
from pyspark.sql.functions import collect_list, concat_ws, count, sort_array

from regiometer.sources.literals import create_literal_table
from regiometer.sources.problems import BadFilesError
from regiometer.sources.workbooks import (
    scan_workbooks,
    parse_workbook_cells,
    parse_workbook_records,
)
from tests.support import build_workbook_from_xml, rows, workbook, write_file

VALUE_COLUMNS = ["col_no", "kind", "text_value", "number_value", "date_value", "cell"]


def files(spark, **contents):
    return create_literal_table(
        spark, list(contents.items()), "file_path string, file_bytes binary"
    )


def test_parses_all_cell_types(spark):
    sheet_xml = """<row r="1">
        <c r="A1" t="s"><v>1</v></c>
        <c r="B1" t="inlineStr"><is><r><t>a </t></r><r><t>&amp; b_x000D_</t></r></is></c>
        <c r="C1"><f>1+2</f><v>3</v></c>
        <c r="D1" s="1"><v>45810.75</v></c>
        <c r="E1" t="b"><v>0</v></c>
        <c r="F1" t="e"><v>#DIV/0!</v></c>
        <c r="G1" t="str"><f>A1</f><v>uitkomst</v></c>
        <c r="H1" s="1"/><c r="I1"><f>A1</f></c>
        <c r="AB1"><v>-4.4E-2</v></c></row>"""
    shared_strings = "<si><t>x</t></si><si><r><t> Zé</t></r><r><t>ér</t></r><rPh><t>hint</t></rPh></si>"
    assert rows(
        parse_workbook_cells(
            files(spark, a=build_workbook_from_xml({"S": sheet_xml}, shared_strings))
        ),
        *VALUE_COLUMNS,
    ) == [
        (0, "text", " Zéér", None, None, " Zéér"),
        (1, "text", "a & b\r", None, None, "a & b\r"),
        (2, "number", None, 3.0, None, "3"),
        (3, "date", None, None, date(2025, 6, 2), "2-6-2025"),
        (4, "boolean", "false", None, None, "false"),
        (5, "error", "#DIV/0!", None, None, "#DIV/0!"),
        (6, "text", "uitkomst", None, None, "uitkomst"),
        (27, "number", None, -0.044, None, "-0.044"),
    ]


def test_handles_custom_number_formats_and_1904_date_system(spark):
    def make_workbook(format_code, properties=""):
        formats = f"<numFmt numFmtId='164' formatCode='{format_code}'/>"
        return build_workbook_from_xml(
            {"S": '<row><c s="2"><v>2</v></c></row>'}, "", formats, properties
        )

    files_df = files(
        spark,
        a=make_workbook("d-m-yyyy"),
        b=make_workbook('[Red]0.0 "dagen"'),
        c=make_workbook("yyyy", '<workbookPr date1904="1"/>'),
    )
    expected = [("a", "1-1-1900"), ("b", "2"), ("c", "3-1-1904")]
    assert rows(parse_workbook_cells(files_df), "file_path", "cell") == expected


def test_cell_positions_follow_workbook_order_and_preserve_gaps(spark):
    sparse_xml = '<row r="3"><c r="C3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    xlsx = build_workbook_from_xml(
        {"Eerste": sparse_xml, "Tweede": "<row><c><v>4</v></c></row>"}
    )
    cells_df = parse_workbook_cells(files(spark, a=xlsx))
    assert rows(cells_df, "sheet_no", "sheet_name", "row_no", "col_no", "cell") == [
        (0, "Eerste", 2, 2, "1"),
        (0, "Eerste", 2, 3, "2"),
        (0, "Eerste", 3, 0, "3"),
        (1, "Tweede", 0, 0, "4"),
    ]


def test_parses_cells_in_any_namespace_up_to_max_column(spark):
    sheet_xml = """<x:row xmlns:x="urn:other">
        <x:c r="Z1"><x:v>1</x:v></x:c>
        <c xmlns="" r="ZZ1" t="inlineStr"><is><t>a</t><r><t>b</t></r></is></c>
        <c r="XFD1"><v>2</v></c></x:row>"""
    cells_df = parse_workbook_cells(
        files(spark, a=build_workbook_from_xml({"S": sheet_xml}))
    )
    assert rows(cells_df, "col_no", "cell") == [(25, "1"), (701, "ab"), (16383, "2")]


def test_corrupt_workbook_yields_one_error_and_no_cells(spark):
    valid_xlsx = workbook(S=[[1]])
    # The corruption is synthetic.
    corrupt_files = {
        "cut": valid_xlsx[:200],
        "empty": b"",
        "flipped": valid_xlsx[:60] + bytes(8) + valid_xlsx[68:],
        "second_sheet": build_workbook_from_xml(
            {"A": "<row><c><v>1</v></c></row>", "B": "<row><c>"}
        ),
        "unknown_string": build_workbook_from_xml(
            {"A": '<row><c t="s"><v>5</v></c></row>'}
        ),
    }
    actual = rows(
        parse_workbook_cells(files(spark, good=valid_xlsx, **corrupt_files)),
        "file_path",
        "cell",
        "problem",
    )
    assert [(path, cell) for path, cell, problem in actual if not problem] == [
        ("good", "1")
    ]
    assert [path for path, _, problem in actual if problem] == sorted(corrupt_files)


def test_single_byte_corruption_never_fails_job_or_changes_values(spark):
    valid_xlsx = workbook(S=[["a", 1]])
    # The corruption is synthetic.
    corrupt_files = {
        f"{offset} {mask}": valid_xlsx[:offset]
        + bytes([valid_xlsx[offset] ^ mask])
        + valid_xlsx[offset + 1 :]
        for offset in range(len(valid_xlsx))
        for mask in (1, 6, 255)
    }
    cells_by_file = parse_workbook_cells(files(spark, **corrupt_files)).groupBy(
        "file_path"
    )
    summary_df = cells_by_file.agg(
        concat_ws(" ", sort_array(collect_list("cell"))), count("problem")
    )
    assert {row[1:] for row in rows(summary_df)} == {("1 a", 0), ("", 1)}
    assert summary_df.count() == len(corrupt_files)


def test_records_skip_blank_rows_and_columns_beyond_header(spark):
    xlsx = workbook(
        S=[["a", None, "c"], [], [1, 2.5, date(2025, 6, 2), "surplus"]], T=[["other"]]
    )
    header = ["a", "", "c"]
    assert rows(parse_workbook_records(files(spark, x=xlsx, y=workbook(S=[])))) == [
        ("x", 0, header, None, None),
        ("x", 1, header, ["1", "2.5", "2-6-2025"], None),
        ("y", 0, None, None, "no header row"),
    ]


def test_scan_workbooks_reads_first_or_named_sheet_and_skips_title_rows(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "a b+c.xlsx", workbook(Uitleg=[["x"]], Cijfers=[["titel"], [7]])
    )
    assert rows(scan_workbooks(spark, path), "file_path", "cell") == [(str(path), "x")]
    actual = rows(
        scan_workbooks(spark, [path], "Cijfers", skip_rows=1), "row_no", "cell"
    )
    assert actual == [(0, "7")]
    with pytest.raises(BadFilesError, match="the sheet is missing"):
        scan_workbooks(spark, path, "Anders")
