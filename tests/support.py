"""Shared test helpers."""

import io
import math
import os
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from regiometer.session import build_session
from regiometer.sources.literals import create_literal_table
from regiometer.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# Force small test tables to use the execution plans that large tables get on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FIXED_TIMESTAMP = datetime(2025, 7, 1, 12)

# Defaults for non-nullable columns that a test does not set.
_COLUMN_DEFAULTS = {
    "batch_no": 1,
    "source_file": "export.csv",
    "province": "pv1",
    "sheet_no": 0,
    "sheet_name": "Blad1",
    **dict.fromkeys(
        ["fetched_at", "reported_at", "exported_at", "landed_at"], FIXED_TIMESTAMP
    ),
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Rendering query plans and recompiling generated code dominate the runtime of small tests.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    stages = []
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long sessions evict skipped stages first. These did no work, so they are safe to ignore.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo, {n for job in jobs for n in job.stageIds}
    )
    stages += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def get_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])


def read_source_rows(folder: object, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def append_source_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each named source table.

    Omitted IDs are sequential. Other omitted columns use `_COLUMN_DEFAULTS` or are null.
    """
    for table, input_rows in tables.items():
        records = [
            {"row_id": n, "record_id": n, "row_no": n, **_COLUMN_DEFAULTS, **record}
            for n, record in enumerate(input_rows, 1)
        ]
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(records, get_arrow_schema(table))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def records(columns: str, *values: Sequence) -> list[dict]:
    """Build rows for `append_source_tables` from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def sheet(
    workbook_name: str,
    grid: Sequence[Sequence],
    sheet_no: int = 0,
    sheet_name: str = "Blad1",
) -> list[dict]:
    """Build the `sheet_cells` rows for one worksheet, omitting `None` cells."""
    sheet_metadata = {
        "workbook": workbook_name,
        "sheet_no": sheet_no,
        "sheet_name": sheet_name,
    }
    return [
        {**sheet_metadata, "row_no": row_no, "col_no": col_no, "cell": str(value)}
        for row_no, row in enumerate(grid)
        for col_no, value in enumerate(row)
        if value is not None
    ]


def write_file(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input row, in order. Scalars become single-column rows."""
    data = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return (
        create_literal_table(spark, data, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, folder: object) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(str(folder)).glob("*.parquet"):
            files = f"{path}/*" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, query: str, folder: object) -> int:
    """Assert that the result's schema and rows match the DuckDB query, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""

    def floats_last_key(row: tuple) -> list:
        exact_key = [
            (False, None) if isinstance(v, float | None) else (True, v) for v in row
        ]
        return [
            exact_key,
            [(True, v) if isinstance(v, float) else (False, 0) for v in row],
        ]

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual = sorted(actual, key=floats_last_key)
    expected = sorted(expected, key=floats_last_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def workbook(**sheets: Sequence[Sequence]) -> bytes:
    """Build an `.xlsx` file from rows of Python values per sheet, omitting `None` cells."""
    xml_by_sheet = {
        name: "".join(
            f'<row r="{r}">'
            + "".join(
                _build_cell_xml(f"{chr(65 + c)}{r}", v)
                for c, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for r, row in enumerate(grid, 1)
        )
        for name, grid in sheets.items()
    }
    return build_workbook_from_xml(xml_by_sheet)


def build_workbook_from_xml(
    sheets: Mapping[str, str],
    shared_strings: str = "",
    formats: str = "",
    properties: str = "",
) -> bytes:
    """Build an `.xlsx` file from row XML. Style 1 is a date, and style 2 uses number format 164.

    Worksheet files are numbered in reverse, so readers cannot rely on file names for sheet order.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    file_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_list_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for name, n in file_numbers.items()
    )
    relationships = {
        f"s{n}": ("worksheet", f"worksheets/sheet{n}.xml")
        for n in file_numbers.values()
    }
    relationships |= {
        "a": ("styles", "styles.xml"),
        "b": ("sharedStrings", "/xl/sharedStrings.xml"),
    }
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{properties}<sheets>{sheet_list_xml}</sheets>'
        "</workbook>",
        "_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        + "</Relationships>",
        "styles.xml": f"<styleSheet {main_xmlns}><numFmts>{formats}</numFmts><cellXfs>"
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    for name, rows_xml in sheets.items():
        sheet_xml = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"worksheets/sheet{file_numbers[name]}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def _build_cell_xml(address: str, value: object) -> str:
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value!r}</v></c>'


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
