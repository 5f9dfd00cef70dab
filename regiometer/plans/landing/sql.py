"""DuckDB SQL equivalents of the jobs that parse landed text files."""

from regiometer.plans.sql import csv_rows_query

_CSV_FILES = """(SELECT file_path, TRY(decode(file_bytes)) AS csv_text
                 FROM landed_files WHERE ends_with(file_path, '.csv'))"""

SCAN_CSV_FIELDS = f"""
SELECT file_path, record_no, col_no, header[col_no + 1] AS column_name,
       nullif(fields[col_no + 1], '') AS value
FROM (SELECT *, unnest(range(len(header)))::INT AS col_no FROM ({csv_rows_query(_CSV_FILES)}))
WHERE column_name <> 'Operationeel databewaker'
"""


def _json_integer(field: str) -> str:
    is_integer = f"json_type(item -> '{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(item ->> '{field}' AS BIGINT) END"


INGEST_STATISTICS_PAGES = f"""
WITH pages AS (
    SELECT file_path, TRY_CAST(TRY(decode(file_bytes)) AS JSON) -> '$.value[*]' AS items
    FROM landed_files WHERE file_path LIKE 'statistics/37230NED/%.json')
SELECT file_path, record_no, {_json_integer("ID")} AS source_id, item ->> 'RegioS' AS regios,
       item ->> 'Perioden' AS perioden,
       {_json_integer("BevolkingAanHetEindeVanDePeriode_15")} AS bevolking_eind
FROM (SELECT file_path, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
      FROM pages)
"""
