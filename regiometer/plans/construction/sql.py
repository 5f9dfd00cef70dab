"""The construction jobs in DuckDB SQL."""

from regiometer.plans.population.sql import RESIDENTS
from regiometer.plans.sql import REGIONS, finite, name_key, slug, total

IS_AFFORDABLE = """prijsklasse IN ('Goedkope sociale huur', 'Betaalbare sociale huur',
    'Dure sociale huur', 'Middeldure huur', 'Betaalbaar laag koop', 'Betaalbaar midden koop',
    'Betaalbaar hoog koop')"""

GROSS = total("aantal_toevoegingen")
NET = f"({GROSS} - {total('aantal_onttrekkingen')})"
SHARE = f"{total(f'if({IS_AFFORDABLE}, aantal_toevoegingen, 0)')} / nullif({GROSS}, 0) * 100"

CONSTRUCTION_METRICS = f"""
WITH {REGIONS}
SELECT geoitem, 2023 + batch_no AS year, count(*) AS n_records,
       {GROSS} AS d_40a, {NET} AS d_40b, {SHARE} AS d_41a
FROM building_records JOIN regions ON area_name = corop GROUP BY 1, 2
"""

HISTORY_INDICATORS = f"""
SELECT variablecode AS indicator, geoitemcode AS geoitem, geolevelcode AS geolevel,
       periodcode::VARCHAR AS period, {finite("waarde")} AS value
FROM construction_history WHERE variablecode IN ('d_40a', 'd_40b', 'd_41a')
"""

CONSTRUCTION_INDICATORS = f"""
{HISTORY_INDICATORS}
UNION ALL
SELECT unnest(['d_40a', 'd_40b', 'd_41a']), geoitem, 'corop_code', year::VARCHAR,
       unnest([d_40a, d_40b, d_41a])
FROM ({CONSTRUCTION_METRICS})
"""


def _series_cte(condition: str = "true") -> str:
    return f"""series AS (
    SELECT geoitemcode AS geoitem, variablecode AS indicator, periodcode AS year,
           max(waarde) AS value
    FROM construction_history
    WHERE geoitemcode IS NOT NULL AND variablecode IS NOT NULL AND periodcode IS NOT NULL
      AND isfinite(waarde) AND {condition}
    GROUP BY ALL)"""


CONSTRUCTION_STORE_UPSERT = f"""
WITH {_series_cte("geolevelcode = 'corop_code' AND variablecode IN ('d_40a', 'd_40b')")},
batches AS (
    SELECT unnest(['d_40a', 'd_40b']) AS indicator, geoitem, year,
           unnest([d_40a, d_40b])::DOUBLE AS value, 'batch' AS origin
    FROM ({CONSTRUCTION_METRICS}))
FROM batches
UNION ALL
SELECT indicator, geoitem, year, value, 'history'
FROM series ANTI JOIN batches USING (indicator, geoitem, year)
"""

CONSTRUCTION_TRENDS = f"""
WITH nets AS (
    SELECT geoitem, year, value AS net FROM ({CONSTRUCTION_STORE_UPSERT}) WHERE indicator = 'd_40b')
SELECT geoitem, a.year, a.net, a.net - max(b.net) FILTER (b.year = a.year - 1) AS net_change,
       avg(b.net) FILTER (b.year >= a.year - 2) AS mean_3y, sum(b.net) AS running_total
FROM nets a JOIN nets b USING (geoitem) WHERE b.year <= a.year GROUP BY 1, 2, 3
"""

CONSTRUCTION_BREAKDOWN = f"""
WITH {REGIONS}
SELECT geoitem, year, dim_huur_koop, dim_woningtype, dim_locatie,
       {GROSS} AS gross, {NET} AS net, {SHARE} AS affordable_pct
FROM (SELECT *, 2023 + batch_no AS year,
             coalesce({slug("huur_koop")}, 'onbekend') AS dim_huur_koop,
             coalesce({slug("woningtype")}, 'onbekend') AS dim_woningtype,
             coalesce({slug("locatie")}, 'onbekend') AS dim_locatie
      FROM building_records JOIN regions ON area_name = corop)
GROUP BY geoitem, year, CUBE (dim_huur_koop, dim_woningtype, dim_locatie)
"""

CONSTRUCTION_PER_THOUSAND_RESIDENTS = f"""
WITH {RESIDENTS},
built AS (
    SELECT gemeente AS area_name, 2023 + batch_no AS year, {NET} AS added
    FROM building_records GROUP BY 1, 2)
SELECT geoitem, year, coalesce(added, 0) AS net, population,
       net / population * 1000 AS net_per_1000
FROM geo_areas CROSS JOIN (SELECT DISTINCT year FROM built)
LEFT JOIN built USING (area_name, year) LEFT JOIN residents USING (geoitem, year)
WHERE area_level = 'gm'
"""

BUILDING_DOUBLE_COUNTS = f"""
WITH marked AS (
    SELECT *, CASE WHEN plan_id IS NULL OR completed_on IS NULL OR row_number() OVER w = 1
                   THEN 'original' WHEN rank() OVER w = 1 THEN 'repeat' ELSE 'carried' END AS kind
    FROM building_records
    WINDOW w AS (PARTITION BY plan_id, gemeente, corop, soort, aantal_toevoegingen,
                              aantal_onttrekkingen, huur_koop, prijsklasse, woningtype, locatie,
                              completed_on
                 ORDER BY batch_no))
SELECT corop, 2023 + batch_no AS year, count(*) AS n_records,
       count(*) FILTER (kind = 'repeat') AS n_repeats,
       count(*) FILTER (kind = 'carried') AS n_carried_over, {GROSS} AS additions,
       {total("if(kind = 'original', aantal_toevoegingen, 0)")} AS additions_once
FROM marked GROUP BY 1, 2
"""

BUILDING_AUDIT_SAMPLE = f"""
WITH plans AS (
    SELECT corop, 2023 + batch_no AS year, plan_id, {GROSS} AS additions
    FROM building_records WHERE plan_id IS NOT NULL AND corop IS NOT NULL GROUP BY 1, 2, 3)
SELECT corop, year, plan_id,
       (row_number() OVER (w ORDER BY sha256(year || '|' || plan_id)))::INT AS draw_no, additions,
       count(*) OVER w / least(count(*) OVER w, 10) AS weight
FROM plans WINDOW w AS (PARTITION BY corop, year) QUALIFY draw_no <= 10
"""

HISTORY_GAP_FILL = f"""
WITH {_series_cte()},
years AS (
    SELECT geoitem, indicator, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM series GROUP BY 1, 2)
SELECT geoitem, indicator, years.year,
       if(a.year = b.year, a.value,
          a.value + (b.value - a.value) * (years.year - a.year) / (b.year - a.year)) AS value,
       a.year <> b.year AS is_estimated
FROM years JOIN series a USING (geoitem, indicator) JOIN series b USING (geoitem, indicator)
WHERE years.year BETWEEN a.year AND b.year
QUALIFY row_number() OVER (PARTITION BY geoitem, indicator, years.year ORDER BY b.year - a.year) = 1
"""

HISTORY_COPIED_YEARS = f"""
WITH {_series_cte()}
SELECT geoitem, b.year, count(*) AS n_indicators
FROM series a JOIN series b USING (geoitem, indicator) WHERE b.year = a.year + 1
GROUP BY 1, 2 HAVING count(*) >= 2 AND bool_and(a.value = b.value) AND bool_or(b.value <> 0)
"""

HISTORY_OUTLIERS = f"""
WITH {_series_cte("variablecode IN ('d_40a', 'd_40b')")},
centred AS (
    SELECT *, median(value) OVER w AS series_median
    FROM series WINDOW w AS (PARTITION BY geoitem, indicator) QUALIFY count(*) OVER w >= 5)
SELECT *, median(abs(value - series_median)) OVER (PARTITION BY geoitem, indicator) AS series_mad
FROM centred QUALIFY series_mad > 0 AND abs(value - series_median) > 8 * series_mad
"""

VALIDATE_INDICATOR_SERIES = f"""
WITH marked AS (
    SELECT *, geoitemcode || geolevelcode || periodcode IS NOT NULL AS keyed,
           row_number() OVER w AS copy_no, count(DISTINCT {finite("waarde")}) OVER w AS n_values
    FROM construction_history LEFT JOIN geo_areas ON geoitem = geoitemcode
    WINDOW w AS (PARTITION BY variablecode, geoitemcode, geolevelcode, periodcode))
SELECT variablecode AS indicator, count(*) AS n_rows, count(*) FILTER (NOT keyed) AS n_missing_key,
       count(geoitemcode) - count(geoitem) AS n_unknown_area,
       count(*) - count({finite("waarde")}) AS n_missing_value,
       count(*) FILTER (keyed AND copy_no = 2) AS n_repeated_keys,
       count(*) FILTER (keyed AND copy_no = 2 AND n_values > 1) AS n_conflicting_keys
FROM marked GROUP BY 1
"""

CONSTRUCTION_REGION_REPAIR = f"""
WITH {REGIONS},
keyed AS (
    SELECT area_level, {name_key("area_name")} AS key, min(geoitem) AS geoitem,
           first(parent_geoitem ORDER BY geoitem) AS parent FROM geo_areas GROUP BY 1, 2),
placed AS (
    SELECT coalesce(exact.geoitem, respelt.geoitem, above.geoitem) AS geoitem,
           2023 + batch_no AS year, exact.geoitem IS NOT NULL AS kept,
           coalesce(aantal_toevoegingen, 0) AS gross,
           gross - coalesce(aantal_onttrekkingen, 0) AS net
    FROM building_records
    LEFT JOIN regions exact ON exact.area_name = corop
    LEFT JOIN keyed respelt ON respelt.area_level = 'cr' AND respelt.key = {name_key("corop")}
    LEFT JOIN keyed town ON town.area_level = 'gm' AND town.key = {name_key("gemeente")}
    LEFT JOIN geo_areas above ON above.area_level = 'cr' AND above.geoitem = town.parent)
SELECT geoitem, year, count(*) AS n_records, count(*) FILTER (NOT kept) AS n_dropped,
       {total("gross * kept::INT")} AS d_40a, {total("net * kept::INT")} AS d_40b,
       {total("gross")} AS d_40a_repaired, {total("net")} AS d_40b_repaired
FROM placed GROUP BY 1, 2
"""
