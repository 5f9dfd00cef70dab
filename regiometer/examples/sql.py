"""Equivalent DuckDB SQL queries for the examples."""

from regiometer.plans.construction.sql import (
    CONSTRUCTION_METRICS,
    GROSS,
    IS_AFFORDABLE,
    NET,
    SHARE,
)
from regiometer.plans.forms.sql import ENTRIES
from regiometer.plans.liveability.sql import CORRECTED, LIVEABILITY_INDICATORS, MEANS
from regiometer.plans.population.sql import WHOLE_YEAR, name_lookup_ctes
from regiometer.plans.portal.sql import SHORTEST_TEXT
from regiometer.plans.satisfaction.sql import GRID_CROSSINGS, SURVEY_GRID_STANDARDIZED
from regiometer.plans.shortage.sql import HOUSING_SHORTAGE_INDICATOR
from regiometer.plans.sql import (
    csv_records_query,
    finite,
    month_period,
    normalized,
    number,
    slug,
    whole_number,
)

_POPULATIONS = (
    "SELECT record_id, regios, perioden, bevolking_eind FROM population_stats"
)
_PIVOT_BY_CODE = (
    "ON indicator_nr USING first(invoerveld ORDER BY exported_at, source_file, row_no)"
)

# Reshaping

DELIVERED_COUNTS = """
SELECT corop, batch_no, aantal_toevoegingen, aantal_onttrekkingen FROM building_records"""

CORRECTIONS_REVERSED = (
    "FROM code_corrections AS t(row_id, buurt_code_correctie, buurt_code)"
)

CROSSWALK_IN_ENGLISH = """
FROM neighbourhood_crosswalk AS t(line, neighbourhood, name, district, municipality, region)"""

ENTRIES_WITH_LEVEL = (
    "SELECT source_file, row_no, province, 'prov_id' AS geolevel FROM form_entries"
)

LABELS_AND_SECOND_VALUES = (
    "FROM sheet_cells WHERE row_no BETWEEN 1 AND 3 AND col_no IN (0, 2)"
)

SHEET_HEADINGS = "FROM sheet_cells WHERE row_no IN (0, 1)"

GRID_CELLS_BY_YEAR = GRID_CROSSINGS

SCORES_IN_LONG_FORM = f"""
SELECT bu_code, jaar, measure, {finite("score")} AS score
FROM neighbourhood_scores
UNPIVOT INCLUDE NULLS (score FOR measure IN (lbm, fys, onv, soc, vrz, won))
"""

FIRST_ANSWERS_PER_FILE = """
PIVOT (FROM form_entries WHERE indicator_nr <> '' AND invoerveld IS NOT NULL)
ON indicator_nr USING arg_min(invoerveld, row_no) GROUP BY source_file
"""

SCORE_TABLES = " UNION ALL ".join(
    f"SELECT bu_code, jaar, {finite(name)} AS value, '{name}' AS indicator "
    "FROM neighbourhood_scores"
    for name in ("lbm", "fys", "onv", "soc", "vrz", "won")
)

HISTORY_IN_ORDER = f"""
SELECT variablecode AS indicator, geoitemcode AS geoitem, geolevelcode AS geolevel,
       periodcode::VARCHAR AS period, {finite("waarde")} AS value
FROM construction_history ORDER BY variablecode, geoitemcode, periodcode"""

HISTORY_TABLES = f"""
SELECT geoitem, geolevel, period, value, indicator
FROM ({HISTORY_IN_ORDER}) WHERE indicator IS NOT NULL
"""

DWELLING_DIMENSIONS = f"""
SELECT plan_id, soort, {slug("huur_koop")} AS dim_huur_koop, {slug("woningtype")} AS dim_type
FROM building_records"""

CROSSTAB_QUESTIONS = f"""
SELECT file_path, parts[2] AS answer, parts[3] AS period
FROM (SELECT file_path, string_split(unnest(records[1]), '|') AS parts
      FROM ({csv_records_query("survey_exports")}))
WHERE len(parts) = 3"""

ALL_SHEET_LINES = """
FROM neighbourhood_crosswalk
UNION ALL BY NAME SELECT row_id, buurt_code AS bu_code, buurt_code_correctie FROM code_corrections
"""

CONSTRUCTION_BY_YEAR = f"""
SELECT indicator, geoitem, period::INT AS year, value FROM ({HISTORY_IN_ORDER})
UNION ALL
SELECT unnest(['d_40a', 'd_40b', 'd_41a']), geoitem, year, unnest([d_40a, d_40b, d_41a])
FROM ({CONSTRUCTION_METRICS})"""

# Filtering

NATIONAL_RECORDS = f"{_POPULATIONS} WHERE regios ILIKE 'Nederland'"

SCORES_OF_PUBLISHED_YEARS = f"""
SELECT bu_code, jaar, {finite("lbm")} AS lbm
FROM neighbourhood_scores WHERE jaar IN (2014, 2018, 2020, 2022, 2024)"""

APPLICABLE_CELLS = "FROM sheet_cells WHERE cell IS DISTINCT FROM '-'"

COMPLETE_HISTORY_ROWS = """
FROM construction_history WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(waarde)"""

PROVINCIAL_RECORDS = f"""
WITH {name_lookup_ctes("pv")}
SELECT record_id, name AS regios, perioden, bevolking_eind FROM named WHERE name IS NOT NULL"""

NORTHERN_AND_SOUTHERN_RECORDS = (
    f"{_POPULATIONS} WHERE regexp_matches(regios, 'Noord|Zuid')"
)

YEARLY_POPULATIONS = f"{_POPULATIONS} WHERE {WHOLE_YEAR}"

LABELLED_GRID_CELLS = f"""
FROM (SELECT * REPLACE ({number("cell")} AS cell) FROM ({GRID_CROSSINGS}))
WHERE NOT coalesce({number("label")} = cell, false)"""

REGIONAL_AND_NATIONAL_RECORDS = f"""
{_POPULATIONS} WHERE regios ILIKE 'Nederland' OR regios ILIKE '%(CR)%'"""

# Combining

CURRENT_SCORE_CODES = f"WITH {CORRECTED} SELECT code AS bu_code, jaar FROM corrected"

LISTED_SCORE_CODES = """
SELECT bu_code, jaar FROM neighbourhood_scores SEMI JOIN neighbourhood_crosswalk USING (bu_code)"""

SCORE_CODES_WITH_REGION = """
SELECT bu_code, jaar, row_id IS NOT NULL AS is_member, corop_naam
FROM neighbourhood_scores
LEFT JOIN (FROM neighbourhood_crosswalk QUALIFY row_id = max(row_id) OVER (PARTITION BY bu_code))
USING (bu_code)"""

GROSS_BESIDE_NET = """
SELECT geoitemcode AS geoitem, periodcode AS year, max(a.waarde) AS d_40a, max(b.waarde) AS d_40b
FROM construction_history a JOIN construction_history b USING (geoitemcode, periodcode)
WHERE a.variablecode = 'd_40a' AND b.variablecode = 'd_40b'
  AND isfinite(a.waarde) AND isfinite(b.waarde)
GROUP BY ALL"""

HISTORY_WITH_SURFACE = f"""
SELECT geoitemcode AS geoitem, variablecode, periodcode, {finite("area_km2")} AS area_km2
FROM construction_history LEFT JOIN geo_areas ON geo_areas.geoitem = geoitemcode"""

SHORTAGE_BESIDE_NATIONAL = f"""
WITH shortage AS ({HOUSING_SHORTAGE_INDICATOR})
SELECT period, own.geoitem, own.mo_11a, country.mo_11a AS national
FROM shortage own LEFT JOIN (FROM shortage WHERE province IS NULL) country USING (period)
WHERE own.province IS NOT NULL"""

NATIONAL_MEANS = f"""
SELECT jaar, count(*) AS n_rows, {MEANS} FROM neighbourhood_scores WHERE jaar IS NOT NULL GROUP BY 1
"""

ADDITIONS_BY_KIND_OF_WORK = f"""
SELECT corop, soort, {GROSS} AS total
FROM building_records WHERE corop || soort IS NOT NULL GROUP BY 1, 2"""

NET_ADDITIONS_BY_TENURE = f"""
SELECT gemeente, huur_koop, {NET} AS net
FROM building_records WHERE gemeente || huur_koop IS NOT NULL GROUP BY 1, 2"""

AFFORDABLE_SHARE_BY_TYPE = f"""
SELECT corop, woningtype, {SHARE} AS share
FROM building_records WHERE corop || woningtype IS NOT NULL GROUP BY 1, 2"""

# Expressions

NORMALIZED_REGION_NAMES = f"""
SELECT record_id, regios, {normalized("regios")} AS name FROM population_stats"""

TENURE_IN_ENGLISH = """
SELECT plan_id, huur_koop, CASE huur_koop WHEN 'Huur' THEN 'rent' WHEN 'Koop' THEN 'sale' END tenure
FROM building_records"""

UNIFIED_LEVEL_LABELS = """
SELECT geoitemcode, geolevelcode, if(geolevelcode = 'corop_code', 'corop_id', geolevelcode) geolevel
FROM construction_history"""

SHEET_LEVELS = """
SELECT *, if(sheet_name = 'Nederland', 'nederland', 'corop_id') AS geolevel FROM sheet_cells"""

AFFORDABLE_FLAGS = f"""
SELECT plan_id, prijsklasse, coalesce({IS_AFFORDABLE}, false) AS is_affordable FROM building_records
"""

CELL_NUMBERS = f"SELECT *, {number('cell')} AS number FROM sheet_cells"

ENTERED_COUNTS = f"""
SELECT source_file, row_no, invoerveld, coalesce({whole_number("invoerveld")}, 0) AS n
FROM form_entries"""

CELL_PERCENTAGES = (
    f"SELECT *, abs({number('cell')}) * 100 AS percentage FROM sheet_cells"
)

REPLACEMENT_RATES = """
SELECT plan_id, abs(aantal_onttrekkingen / nullif(aantal_toevoegingen, 0) * 100) AS rate
FROM building_records"""

POPULATION_CHANGES = """
SELECT record_id, (bevolking_eind - bevolking_begin) / nullif(bevolking_begin, 0) * 100 change_pct
FROM population_stats"""

BIRTH_RATES = """
SELECT record_id, geboorten / nullif(bevolking_eind, 0) * 1000 AS rate FROM population_stats"""

ENTRY_DATES = f"WITH {ENTRIES} SELECT source_file, row_no, entry_date FROM dated"

COMPLETION_MONTHS = f"""
SELECT plan_id, {month_period("completed_on")} AS period FROM building_records"""

FORMATTED_HISTORY = f"""
SELECT value, {SHORTEST_TEXT} AS in_full,
       replace(regexp_replace(printf('%.1f', value), '^-0.0$', '0.0'), '.', ',') AS one_place
FROM ({HISTORY_IN_ORDER})"""

# Publishing

REGIONAL_BUILDING_TOTALS = CONSTRUCTION_METRICS

STANDARDIZED_GRID_PERCENTAGES = f"""
SELECT dim_categorie AS dim_answer, value * 100 AS share, geoitem, geolevel, period
FROM ({SURVEY_GRID_STANDARDIZED})"""

ANSWERS_PER_FILE = f"""
PIVOT (WITH {ENTRIES} SELECT *, province AS geoitem, 'prov_id' AS geolevel FROM usable)
{_PIVOT_BY_CODE} GROUP BY source_file, geoitem, geolevel, period"""

ANSWERS_PER_PROVINCE = f"""
PIVOT (WITH {ENTRIES} SELECT *, province AS geoitem, 'prov_id' AS geolevel FROM usable)
{_PIVOT_BY_CODE} GROUP BY geoitem, geolevel, period"""

CHECKED_CROSSWALK = "FROM neighbourhood_crosswalk"

CHECKED_LIVEABILITY = LIVEABILITY_INDICATORS

ENTRIES_WITHOUT_STEWARD = (
    "SELECT * EXCLUDE (databewaker, toelichting) FROM form_entries"
)

HISTORY_SHAPES = """
SELECT code AS indicator, count(variablecode) AS n_rows, 4 AS n_columns,
       'geoitem;geolevel;period;' || code AS header
FROM unnest(['d_40a', 'd_40b', 'd_41a']) AS codes(code)
LEFT JOIN construction_history ON variablecode = code GROUP BY code"""

PUBLISHED_ANSWERS = f"""
WITH {ENTRIES}
SELECT indicator_nr AS indicator, count(*) AS n_rows, 4 AS n_columns,
       'geoitem;geolevel;period;' || indicator_nr AS header
FROM topmost GROUP BY 1"""
