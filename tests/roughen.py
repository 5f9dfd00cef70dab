"""Inject synthetic data quality issues into generated source tables for testing."""

import math
import random
from pathlib import Path

import pyarrow as pa

from regiometer.sources.schemas import SCHEMAS
from tests.support import get_arrow_schema, append_source_tables, read_source_rows

# Columns that are always populated. Tables where they form a unique key get no duplicate rows.
PROTECTED_COLUMNS = {
    "geo_areas": ["geoitem", "area_name", "area_level"],
    "code_corrections": ["row_id"],
    "neighbourhood_crosswalk": ["row_id"],
    "population_stats": ["record_id", "fetched_at"],
    "building_records": ["batch_no", "reported_at"],
    "form_entries": ["source_file", "row_no", "province", "exported_at"],
    "neighbourhood_scores": [],
    "construction_history": [],
}
TABLES_ALLOWING_DUPLICATES = {
    "building_records",
    "neighbourhood_scores",
    "construction_history",
}

# To simulate skew, a third of each table's rows get the same values in these columns.
HOT_KEY_COLUMNS = {
    "geo_areas": ["parent_geoitem"],
    "code_corrections": ["buurt_code_correctie"],
    "neighbourhood_crosswalk": ["corop_naam"],
    "population_stats": ["regios", "perioden"],
    "building_records": ["corop", "gemeente"],
    "form_entries": ["province", "indicator_nr"],
    "neighbourhood_scores": ["bu_code"],
    "construction_history": ["geoitemcode"],
}

EDGE_CASE_CELLS = [
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    " 2.5 ",
    "2,9",
    ".5",
    "-4.4%",
    "%",
    "0",
    "3e9",
    "",
]
EDGE_CASE_TEXT = {
    "perioden": [
        "2024jj00",
        "2025MM13",
        "2025MM00",
        "2025 MAART",
        "2024**",
        "2024 *",
        "24",
        "2024\n",
    ],
    "datum_van_invoer": [
        "31-2-2025",
        "1-1-0999",
        "5-10-1582",
        "1-1-2019",
        "2-6-2031",
        "2-6-2025\n",
    ],
    "verversingsfrequentie": [
        '["mei",1]',
        '["mei"] x',
        "['mei']",
        '[ "MEI" ]',
        "null",
        '"mei"',
    ],
    "toelichting": [
        "31 juni 2025, 1 mei 2025",
        "op\n4 MAART 2024",
        "104 mei 2025 of 2 mei 20255",
    ],
    "regios": ["NEDERLAND", " Nederland", "Nederland (NL)", "(CR)", "cr301 (CR)"],
}


def write_dirty_copy(source: str, target: Path, seed: int = 1) -> str:
    """Copy each table into several files, adding nulls, invalid values, duplicates and key skew."""
    rng = random.Random(seed)
    for table in SCHEMAS:
        rows = read_source_rows(source, table)
        if table in PROTECTED_COLUMNS:
            rows = _corrupt_rows(rows, table, rng)
        if table == "sheet_cells":
            for row in rng.sample(rows, len(rows) // 8):
                row["cell"] = rng.choice(EDGE_CASE_CELLS)
        rng.shuffle(rows)
        for offset in range(3):
            append_source_tables(target, **{table: rows[offset::3]})
    return str(target)


def _corrupt_rows(rows: list[dict], table: str, rng: random.Random) -> list[dict]:
    hot_key_row = next(
        dict(row)
        for row in rows[2:]
        if all(row[name] for name in HOT_KEY_COLUMNS[table])
    )
    for row in rng.sample(rows, len(rows) // 3):
        row.update({name: hot_key_row[name] for name in HOT_KEY_COLUMNS[table]})
    for field in get_arrow_schema(table):
        if field.name not in PROTECTED_COLUMNS[table]:
            for row in rng.sample(rows, len(rows) // 12):
                sampled_value = rng.choice(rows)[field.name]
                row[field.name] = rng.choice(
                    [
                        None,
                        sampled_value,
                        *_get_edge_case_values(field, row[field.name]),
                    ]
                )
    return (
        rows + rng.choices(rows, k=len(rows) // 5)
        if table in TABLES_ALLOWING_DUPLICATES
        else rows
    )


def _get_edge_case_values(field: pa.Field, value: object) -> list:
    if field.type == pa.float64():
        return [math.nan, math.inf, -math.inf, 0.0, -0.0]
    if pa.types.is_integer(field.type):
        return [0, -3] if field.name not in ("jaar", "periodcode") else [1990, 2031]
    if field.type == pa.string() and value:
        variants = [
            f" {value}",
            f"{value}\t",
            f"\xa0{value}",
            value.upper(),
            f"Oud-{value}",
        ]
        return ["", *variants, *EDGE_CASE_TEXT.get(field.name, [])]
    return []
