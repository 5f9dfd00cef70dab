"""DuckDB SQL equivalents of the survey cross-tab and grid jobs."""

from regiometer.plans.sql import REGIONS, csv_rows_query, number, slug, whole_number

CROSSTAB_CELLS = f"""all_cells AS (
    SELECT *, list_position(header, if(geolevel = 'nederland', 'Nederland', 'Provincies')) AS id_at,
           nullif(fields[id_at], '') AS area_label, coalesce(fields[col_no + 1], '') AS cell,
           string_split(header[col_no + 1], '|') AS parts
    FROM (SELECT *, unnest(range(len(header)))::INT AS col_no FROM ({csv_rows_query("survey_exports")}))),
cells AS (FROM all_cells WHERE id_at IS NOT NULL AND cell <> '-' AND len(parts) IN (3, 4))"""

_AREAS = "(SELECT area_level, area_name, min(geoitem) AS geoitem FROM geo_areas GROUP BY ALL)"

HOUSING_SATISFACTION_INDICATOR = f"""
WITH {CROSSTAB_CELLS}
SELECT file_path, geoitem, geolevel, parts[3] AS period, {slug("parts[2]")} AS dim_tevredenheid_1,
       coalesce({whole_number("cell")}, 0) AS mo_11b
FROM cells LEFT JOIN {_AREAS}
  ON area_name = area_label AND area_level = if(geolevel = 'nederland', 'nl', 'pv')
WHERE len(parts) = 3 AND parts[1] = 'Oordeel woning'
"""

SURVEY_TENURE_INDICATOR = f"""
WITH {CROSSTAB_CELLS}
SELECT file_path, geoitem, geolevel, parts[2] AS period,
       CASE parts[3] WHEN 'Eigenaar-bewoner' THEN '2' WHEN 'Corporatiehuur' THEN '11'
                     WHEN 'Private huur' THEN '12' END AS dim_eigendom_1,
       {slug("parts[4]")} AS dim_tevredenheid_1, coalesce({whole_number("cell")}, 0) AS mo_11b
FROM cells LEFT JOIN {_AREAS}
  ON area_name = string_split(area_label, ': ')[-1]
 AND area_level = if(geolevel = 'nederland', 'nl', 'cr')
WHERE len(parts) = 4 AND parts[1] = 'Oordeel woning'
"""

SURVEY_SHARE_CHECK = f"""
WITH {CROSSTAB_CELLS}
SELECT file_path, record_no, parts[1] AS topic, if(len(parts) = 3, parts[3], parts[2]) AS period,
       count(*) AS n_cells, count(*) FILTER (cell = '.') AS n_suppressed, count(share) AS n_numbers,
       coalesce(sum(share), 0)::BIGINT AS total, abs(total - 100) <= n_cells AS plausible
FROM (SELECT *, {whole_number("cell")} AS share FROM all_cells WHERE len(parts) IN (3, 4))
GROUP BY 1, 2, 3, 4
"""

GRID_CROSSINGS = f"""
WITH grids AS (FROM sheet_cells WHERE starts_with(workbook, 'grid_')),
labels AS (
    SELECT province, workbook, sheet_no, row_no, sheet_name, cell AS label
    FROM grids WHERE col_no = 0 AND row_no BETWEEN 2 AND 6),
years AS (
    SELECT province, workbook, sheet_no, col_no, {whole_number("cell", "INT")} AS year
    FROM grids WHERE row_no = 1 AND col_no BETWEEN 1 AND 5 AND year IS NOT NULL)
SELECT labels.*, col_no, year, cell
FROM labels JOIN years USING (province, workbook, sheet_no)
LEFT JOIN grids USING (province, workbook, sheet_no, row_no, col_no)
"""

_GRID = f"""grid AS (
    SELECT *, {number("cell")} AS fraction FROM ({GRID_CROSSINGS})
    WHERE NOT coalesce({number("label")} = fraction, false))"""

SURVEY_YEAR_GRID = f"""
WITH {_GRID}
SELECT province, workbook, sheet_no, row_no, col_no, sheet_name AS regio, year AS jaartal,
       label AS categorie, fraction * 100 AS waarde
FROM grid
"""

SURVEY_GRID_STANDARDIZED = f"""
WITH {_GRID}, {REGIONS}
SELECT province, workbook, if(sheet_name = 'Nederland', 'nl00', geoitem) AS geoitem,
       if(sheet_name = 'Nederland', 'nederland', 'corop_id') AS geolevel, year::VARCHAR AS period,
       {slug("label")} AS dim_categorie, fraction AS value
FROM grid LEFT JOIN regions ON area_name = sheet_name
"""
