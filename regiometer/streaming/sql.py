"""DuckDB reference queries for each stream's output table after all input has been processed."""

from regiometer.plans.construction.sql import CONSTRUCTION_METRICS, GROSS
from regiometer.plans.forms.sql import ENTRIES
from regiometer.plans.liveability.sql import LOCATED, MEANS
from regiometer.plans.population.sql import FIGURES, NEWEST_FIRST
from regiometer.plans.satisfaction.sql import CROSSTAB_CELLS
from regiometer.plans.sql import month_period, number

STREAM_CONSTRUCTION_TOTALS = CONSTRUCTION_METRICS

STREAM_MONTHLY_COMPLETIONS = f"""
SELECT gemeente, {month_period("completed_on")} AS period, count(*) AS n_records,
       {GROSS} AS additions, count(*) FILTER (reported_at::DATE - completed_on > 60) AS n_late
FROM (SELECT DISTINCT * FROM building_records)
WHERE gemeente IS NOT NULL AND completed_on IS NOT NULL GROUP BY 1, 2
"""

STREAM_LIVEABILITY_MEANS = f"""
WITH {LOCATED}
SELECT corop_naam, jaar AS year, count(*) AS n_rows, {MEANS}
FROM located WHERE corop_naam IS NOT NULL AND jaar IS NOT NULL GROUP BY 1, 2
"""

STREAM_FORM_CURRENT_VALUES = f"""
WITH {ENTRIES}
SELECT province AS geoitem, indicator_nr AS indicator, period, invoerveld AS value,
       source_file, row_no
FROM usable
QUALIFY row_number() OVER (PARTITION BY province, indicator_nr, period
                           ORDER BY exported_at DESC, source_file DESC, row_no) = 1
"""

STREAM_POPULATION_UPSERT = f"""
WITH {FIGURES}
SELECT region_key, period, record_id, bevolking_eind, fetched_at, count(*) OVER w AS n_records
FROM figures WINDOW w AS (PARTITION BY region_key, period)
QUALIFY row_number() OVER (w {NEWEST_FIRST}) = 1
"""

STREAM_SURVEY_EXPORTS = f"""
WITH {CROSSTAB_CELLS}
SELECT file_path, record_no, col_no, area_label, parts[1] AS topic,
       if(len(parts) = 3, parts[3], parts[2]) AS period,
       CASE WHEN len(parts) = 4 THEN parts[3] END AS tenure,
       if(len(parts) = 3, parts[2], parts[4]) AS answer,
       {number("cell")} AS value, cell = '.' AS suppressed
FROM cells
"""
