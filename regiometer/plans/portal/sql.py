"""DuckDB SQL equivalents of the portal jobs."""

from regiometer.plans.construction.sql import (
    CONSTRUCTION_INDICATORS,
    CONSTRUCTION_METRICS,
    HISTORY_INDICATORS,
    SHARE,
)
from regiometer.plans.forms.sql import FORM_INDICATORS
from regiometer.plans.liveability.sql import LIVEABILITY_INDICATORS
from regiometer.plans.population.sql import AREA_PER_RESIDENT_RECORDS, NEWEST_FIRST
from regiometer.plans.satisfaction.sql import HOUSING_SATISFACTION_INDICATOR
from regiometer.plans.shortage.sql import HOUSING_SHORTAGE_INDICATOR
from regiometer.plans.sql import csv_rows_query, finite, number

PUBLISH_ALL_INDICATORS = f"""
WITH sizes(indicator, n_rows) AS (
    SELECT unnest(['MO_10a', 'D_39a', 'D_39aa']), count(*) FROM ({LIVEABILITY_INDICATORS})
    UNION ALL SELECT 'MO_11b', count(*) FROM ({HOUSING_SATISFACTION_INDICATOR})
    UNION ALL SELECT 'MO_11a', count(*) FROM ({HOUSING_SHORTAGE_INDICATOR})
    UNION ALL SELECT 'MO_12d', count(*) FROM ({AREA_PER_RESIDENT_RECORDS})
    UNION ALL SELECT code, count(indicator) FROM unnest(['D_40a', 'D_40b', 'D_41a']) AS codes(code)
              LEFT JOIN ({CONSTRUCTION_INDICATORS}) ON indicator = lower(code) GROUP BY 1
    UNION ALL SELECT indicator, count(*) FROM ({FORM_INDICATORS}) GROUP BY 1)
SELECT indicator, n_rows, if(indicator = 'MO_11b', 5, 4) AS n_columns,
       CASE indicator WHEN 'MO_11a' THEN 'geoitem;geolevel;mo_11a;period'
                      WHEN 'MO_11b' THEN 'geoitem;MO_11b;dim_tevredenheid_1;period;geolevel'
                      WHEN 'MO_12d' THEN 'geoitem;period;mo_12d;geolevel'
                      ELSE 'geoitem;geolevel;period;' || replace(indicator, 'D_4', 'd_4')
       END AS header
FROM sizes
"""

PUBLISH_RESUME_AFTER_STOP = f"""
SELECT * REPLACE (nullif(geoitem, '') AS geoitem, nullif(geolevel, '') AS geolevel)
FROM ({HISTORY_INDICATORS})
"""

REPUBLISH_ONE_INDICATOR = f"""
SELECT indicator, period, count(*) AS n_rows, coalesce(sum(value), 0) AS total
FROM (FROM ({HISTORY_INDICATORS}) WHERE indicator <> 'd_40a'
      UNION ALL FROM ({CONSTRUCTION_INDICATORS}) WHERE indicator = 'd_40a')
GROUP BY 1, 2
"""

# The string with the fewest decimal places that round-trips to `value`.
SHORTEST_TEXT = """replace(list_filter(
    [printf('%.' || places || 'f', value + 0) FOR places IN range(1, 30)],
    lambda text: text::DOUBLE = value)[1], '.', ',')"""

EXPORT_HISTORY = f"""
SELECT nullif(variablecode, '') AS indicator, nullif(geoitemcode, '') AS geoitem,
       nullif(geolevelcode, '') AS geolevel, periodcode::VARCHAR AS period,
       {SHORTEST_TEXT} AS value_text, value
FROM (SELECT *, {finite("waarde")} AS value FROM construction_history)
"""

AFFORDABLE_SHARE_PORTAL_LINES = rf"""
WITH shares AS (
    SELECT geoitem, 2023 + batch_no AS year, printf('%.1f', {SHARE}) AS share
    FROM building_records
    JOIN (SELECT area_name, min(geoitem) AS geoitem FROM geo_areas WHERE area_level = 'gm'
          GROUP BY 1) ON area_name = gemeente
    GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY geoitem, year) AS line_no,
       concat(geoitem, ';gemeente_code;', year, ';',
              replace(if(share = '-0.0', '0.0', share), '.', ',')) AS line
FROM shares
"""

_SEPARATOR = "if(contains(split_part(csv_text, chr(10), 1), ';'), ';', ',')"
_KEY_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in ("geoitem", "geolevel", "period", "dim_leeftijd_1")
)
_RECORDS = f"""records AS (
    SELECT file_path, record_no, release_no, province, indicator_code, {_KEY_FIELDS},
           nullif(fields[list_position([lower(h) FOR h IN header], lower(indicator_code))], '')
               AS value_text,
           {number("replace(value_text, ',', '.')")} AS value
    FROM ({csv_rows_query("portal_files", _SEPARATOR)}))"""

CONSOLIDATE_PORTAL_FILES = rf"""
WITH {_RECORDS}
SELECT * EXCLUDE (province, value_text, value),
       CASE WHEN regexp_full_match(period, '(m([1-9]|1[0-2])y)?\d{{4}}') THEN period[-4:]::INT
       END AS period_year,
       CASE WHEN regexp_full_match(period, 'm([1-9]|1[0-2])y\d{{4}}') THEN period[2:-6]::INT
       END AS period_month,
       value_text, value
FROM records
"""

PORTAL_RELEASE_DIFF = f"""
WITH {_RECORDS},
figures AS (
    SELECT struct_pack(province, indicator_code, geoitem, period, dim_leeftijd_1) AS figure,
           release_no, value_text, value
    FROM records
    QUALIFY row_number() OVER (PARTITION BY figure, release_no
                               ORDER BY file_path DESC, record_no DESC) = 1)
SELECT unnest(coalesce(a.figure, b.figure)),
       CASE WHEN a.figure IS NULL THEN 'added' WHEN b.figure IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.value_text AS old_value, b.value_text AS new_value
FROM (FROM figures WHERE release_no = 1) a
FULL JOIN (FROM figures WHERE release_no = 2) b ON a.figure IS NOT DISTINCT FROM b.figure
WHERE a.figure IS NULL OR b.figure IS NULL
   OR coalesce(a.value <> b.value, a.value_text IS DISTINCT FROM b.value_text)
"""

REGIONAL_PROFILE = f"""
SELECT geoitem, area_name, parent_geoitem AS province,
       mo_10a, d_39a, d_39aa, mo_11a, mo_12d, d_40a, d_40b, d_41a
FROM geo_areas
LEFT JOIN (FROM ({LIVEABILITY_INDICATORS}) WHERE period = '2024') USING (geoitem)
LEFT JOIN (SELECT geoitem, max(mo_11a) AS mo_11a
           FROM ({HOUSING_SHORTAGE_INDICATOR}) WHERE period = '2024' GROUP BY 1) USING (geoitem)
LEFT JOIN (SELECT geoitem, first(mo_12d {NEWEST_FIRST}) AS mo_12d FROM ({AREA_PER_RESIDENT_RECORDS})
           WHERE period IN ('2024', '2024JJ00') GROUP BY 1) USING (geoitem)
LEFT JOIN (FROM ({CONSTRUCTION_METRICS}) WHERE year = 2024) USING (geoitem)
WHERE area_level = 'cr'
"""

RELEASE_COVERAGE = f"""
WITH figures AS (
    SELECT indicator, geoitem, period, value FROM ({CONSTRUCTION_INDICATORS})
    UNION ALL SELECT unnest(['mo_10a', 'd_39a', 'd_39aa']), geoitem, period,
                     unnest([mo_10a, d_39a, d_39aa]) FROM ({LIVEABILITY_INDICATORS})
    UNION ALL SELECT 'mo_11a', geoitem, period, mo_11a FROM ({HOUSING_SHORTAGE_INDICATOR})
    UNION ALL SELECT 'mo_12d', geoitem, period[:4], mo_12d FROM ({AREA_PER_RESIDENT_RECORDS})),
listed AS (SELECT geoitem FROM geo_areas WHERE area_level = 'cr'),
due(codes, years) AS (
    SELECT ['mo_10a', 'd_39a', 'd_39aa'], [2014, 2018, 2020, 2022, 2024]
    UNION ALL SELECT ['mo_11a'], [2019, 2021, 2022, 2023, 2024, 2025]
    UNION ALL SELECT codes, generate_series(min(period::INT), max(period::INT))
    FROM (VALUES (['d_40a', 'd_40b', 'd_41a']), (['mo_12d'])) AS yearly(codes)
    JOIN figures ON list_contains(codes, indicator)
    WHERE geoitem IS NOT NULL AND period::INT BETWEEN 1000 AND 9999 GROUP BY codes)
SELECT indicator, year, count(*) FILTER (n > 0) AS n_covered,
       (SELECT count(*) FROM listed) - n_covered AS n_missing,
       count(*) FILTER (n > 1) AS n_ambiguous
FROM (SELECT indicator, period::INT AS year, geoitem, count(DISTINCT value) AS n
      FROM figures JOIN listed USING (geoitem) WHERE period IS NOT NULL GROUP BY ALL
      UNION ALL SELECT code, unnest(years)::INT, NULL, 0 FROM due, unnest(codes) AS one(code))
GROUP BY 1, 2
"""
