"""The shortage jobs in DuckDB SQL."""

from regiometer.plans.construction.sql import NET
from regiometer.plans.sql import REGIONS, number

SHORTAGE_COUNTS = f"""counts AS (
    SELECT *, {number("cell")} AS balance
    FROM sheet_cells JOIN geo_areas ON parent_geoitem = province AND sort_no = col_no
    WHERE workbook = 'shortage_2023' AND sheet_no = 0 AND row_no = 3 AND col_no BETWEEN 1 AND 3)"""

HOUSING_SHORTAGE_INDICATOR = f"""
WITH {REGIONS}, {SHORTAGE_COUNTS},
sheets AS (
    FROM sheet_cells
    WHERE if(workbook = 'shortage_2021', sheet_name = 'Actueel woningtekort', sheet_no = 0)),
rates AS (
    FROM sheets
    WHERE workbook IN ('shortage_2021', 'shortage_2022') AND row_no BETWEEN 1 AND 3 AND col_no = 2
       OR workbook IN ('shortage_2024', 'shortage_2025') AND row_no BETWEEN 2 AND 4 AND col_no = 1),
labels AS (
    SELECT province, workbook, sheet_no, row_no, geoitem
    FROM sheets JOIN regions ON area_name = cell WHERE col_no = 0),
gaps AS (
    SELECT province, n, {number("s.cell")} AS stock, {number("d.cell")} AS demand
    FROM sheets s JOIN sheets d USING (province, row_no), range(1, 5) AS places(n)
    WHERE row_no = 4 AND s.workbook = 'stock_2019' AND s.col_no = 4 * n - 3
      AND d.workbook = 'demand_2019' AND d.col_no = 5 * n),
figures(province, geoitem, period, mo_11a) AS (
    SELECT province, geoitem, workbook[-4:],
           if(ends_with(rtrim(cell, ' '), '%'), abs({number("rtrim(cell, ' ')[:-2]")}),
              abs({number("cell")}) * 100)
    FROM rates LEFT JOIN labels USING (province, workbook, sheet_no, row_no)
    UNION ALL
    SELECT province, geoitem, '2023', abs(balance / nullif(housing_stock, 0) * 100) FROM counts
    UNION ALL
    SELECT province, if(n = 4, 'nl00', geoitem), '2019', (demand - stock) / nullif(stock, 0) * 100
    FROM gaps LEFT JOIN geo_areas ON parent_geoitem = province AND sort_no = n AND n < 4
    WHERE n = 4 OR geoitem IS NOT NULL
    UNION ALL
    SELECT NULL, 'nl00', unnest(range(2020, 2026))::VARCHAR, unnest([4.2, 3.5, 3.9, 4.8, 4.9, 4.8]))
SELECT province, geoitem, if(geoitem = 'nl00', 'nederland', 'corop_id') AS geolevel, period, mo_11a
FROM figures
"""

SHORTAGE_VERSUS_CONSTRUCTION = f"""
WITH {SHORTAGE_COUNTS},
built AS (
    SELECT corop, 2023 + batch_no AS year, {NET} AS net,
           sum({NET}) OVER (PARTITION BY corop ORDER BY batch_no) AS so_far
    FROM building_records GROUP BY corop, batch_no)
SELECT geoitem, abs(balance) AS shortage, coalesce(sum(net), 0)::BIGINT AS net_built,
       net_built / nullif(abs(balance), 0) * 100 AS covered_pct,
       min(year) FILTER (so_far >= abs(balance)) AS covered_in
FROM counts LEFT JOIN built ON corop = area_name
WHERE area_level = 'cr' AND balance IS NOT NULL GROUP BY geoitem, balance
"""
