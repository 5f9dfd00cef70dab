"""The population jobs in DuckDB SQL."""

from regiometer.plans.sql import MONTHS, name_key, normalized, strip_whitespace, total

WHOLE_YEAR = r"regexp_full_match(perioden, '\d{4}(JJ00)?')"
NEWEST_FIRST = "ORDER BY fetched_at DESC, record_id DESC"
AREA_LABEL = name_key("area_name || ' (' || area_level || ')'")

FIGURES = f"""figures AS (
    SELECT *, {name_key("regios")} AS region_key,
           regexp_replace(trim(perioden, ' '), 'JJ00$', '') AS period
    FROM population_stats WHERE regios IS NOT NULL AND perioden IS NOT NULL)"""

RESIDENTS = f"""residents AS (
    SELECT geoitem, TRY_CAST(perioden[:4] AS INT) AS year,
           first(bevolking_eind {NEWEST_FIRST}) AS population
    FROM population_stats JOIN geo_areas ON {name_key("regios")} = {AREA_LABEL}
    WHERE area_level = 'gm' AND bevolking_eind > 0 AND {WHOLE_YEAR} GROUP BY ALL)"""

_CODED = f"""coded AS (
    SELECT population_stats.*, TRY_CAST(perioden[:4] AS INT) AS year,
           CASE WHEN {name_key("regios")} = 'nederland' THEN 'nl00' ELSE code END AS geoitem
    FROM population_stats
    LEFT JOIN (SELECT {AREA_LABEL} AS label, min(geoitem) AS code FROM geo_areas GROUP BY 1)
           ON label = {name_key("regios")})"""


def name_lookup_ctes(level: str) -> str:
    """Build the CTEs `listed` (a level's name-to-code lookup) and `named` (records joined to it)."""
    stripped_name = strip_whitespace(
        f"replace({normalized('regios')}, '({level})', '')"
    )
    return f"""listed AS (
    SELECT {normalized("area_name")} AS name, min(geoitem) AS code
    FROM geo_areas WHERE area_level = '{level}' GROUP BY 1),
named AS (
    SELECT * FROM (
        SELECT *, lower(regios) = 'nederland' AS is_country,
               CASE WHEN ends_with({normalized("regios")}, '({level})') THEN {stripped_name} END AS name
        FROM population_stats)
    LEFT JOIN listed USING (name))"""


AREA_PER_RESIDENT_RECORDS = f"""
WITH {name_lookup_ctes("cr")}
SELECT record_id, fetched_at, geoitem, if(is_country, 'nederland', 'corop_id') AS geolevel,
       perioden AS period, area_km2 / bevolking_eind * 1000 AS mo_12d
FROM named JOIN geo_areas ON geoitem = if(is_country, 'nl00', code)
WHERE {WHOLE_YEAR} AND bevolking_eind <> 0 AND isfinite(area_km2)
"""

AREA_PER_RESIDENT_INDICATOR = f"""
SELECT geoitem, geolevel, period, mo_12d FROM ({AREA_PER_RESIDENT_RECORDS})
"""

AREA_PER_RESIDENT_ALL_PERIODS = f"""
WITH {name_lookup_ctes("gm")}
SELECT record_id, geoitem, 'gemeente_code' AS geolevel, perioden AS period,
       area_km2 / bevolking_eind * 1000 AS mo_12d
FROM named JOIN geo_areas ON geoitem = code
WHERE perioden IS NOT NULL AND bevolking_eind <> 0 AND isfinite(area_km2)
"""

SELECT_STATISTICS_REGIONS = f"""
WITH {name_lookup_ctes("cr")}
SELECT record_id, if(is_country, 'nl00', coalesce(code, name)) AS region, perioden, bevolking_eind
FROM named
WHERE is_country OR EXISTS (SELECT 1 FROM listed WHERE contains(named.name, listed.name))
"""

STATISTICS_FILTER_COUNTS = f"""
WITH {name_lookup_ctes("cr")}
SELECT 1 AS step_no, 'read' AS step, count(*) AS n_rows FROM named
UNION ALL SELECT 2, 'national', count(*) FROM named WHERE is_country
UNION ALL SELECT 3, 'level', count(name) FROM named
UNION ALL SELECT 4, 'coded', count(code) FROM named
UNION ALL SELECT 5, 'with_national', count(*) FROM named WHERE is_country OR code IS NOT NULL
UNION ALL SELECT 6, 'whole_years', count(*) FROM named
          WHERE (is_country OR code IS NOT NULL) AND {WHOLE_YEAR}
"""


def _parse_periods(source: str, label: str) -> str:
    return rf"""
    SELECT *, CASE WHEN regexp_full_match(label, '\d{{4}}mm(0[1-9]|1[0-2])') THEN label[7:]::INT
                   WHEN regexp_full_match(label, '\d{{4}} .*')
                   THEN list_position({MONTHS}, label[6:]) END AS period_month,
           CASE WHEN period_month IS NOT NULL OR regexp_full_match(label, '\d{{4}}(jj00)?')
                THEN label[:4]::INT END AS period_year
    FROM (SELECT *, lower({label}) AS label FROM {source})"""


_CLEANED_PERIOD = r"regexp_replace(trim(perioden, ' '), '\*$', '')"

HARMONISE_STATISTICS_KEYS = f"""
WITH {_CODED}
SELECT record_id, geoitem,
       coalesce('m' || period_month || 'y', '') || period_year AS period, period_year, period_month,
       coalesce(ends_with(trim(perioden, ' '), '*'), false) AS provisional
FROM ({_parse_periods("coded", _CLEANED_PERIOD)})
"""

POPULATION_ROLLUP_CHECK = f"""
WITH {_CODED},
counts AS (
    SELECT geoitem, year, first(bevolking_eind {NEWEST_FIRST}) AS population
    FROM coded WHERE {WHOLE_YEAR} AND bevolking_eind IS NOT NULL GROUP BY ALL)
SELECT own.geoitem, own.year, own.population AS reported, count(*) AS n_children,
       count(below.population) AS n_reporting, {total("below.population")} AS children_sum,
       reported - children_sum AS difference
FROM counts own JOIN geo_areas child ON child.parent_geoitem = own.geoitem
LEFT JOIN counts below ON below.geoitem = child.geoitem AND below.year = own.year
GROUP BY own.geoitem, own.year, own.population
"""

POPULATION_GROWTH_BENCHMARK = f"""
WITH {_CODED},
growth AS (
    SELECT geoitem, year,
           first((bevolking_eind - bevolking_begin) / bevolking_begin * 100 {NEWEST_FIRST}) AS pct
    FROM coded
    WHERE geoitem IS NOT NULL AND {WHOLE_YEAR} AND bevolking_begin > 0 AND bevolking_eind > 0
    GROUP BY ALL)
SELECT own.geoitem, own.year, own.pct AS growth_pct, above.pct AS parent_growth_pct,
       country.pct AS national_growth_pct,
       CASE WHEN parent_geoitem IS NOT NULL THEN
           rank() OVER (PARTITION BY parent_geoitem, own.year ORDER BY own.pct DESC)::INT
       END AS sibling_rank
FROM growth own LEFT JOIN geo_areas ON geo_areas.geoitem = own.geoitem
LEFT JOIN growth above ON above.geoitem = parent_geoitem AND above.year = own.year
LEFT JOIN growth country ON country.geoitem = 'nl00' AND country.year = own.year
"""

POPULATION_YEAR_FROM_MONTHS = f"""
WITH latest AS (
    SELECT {name_key("regios")} AS region_key, period_year AS year, period_month,
           geboorten - sterfte AS born, vestiging - vertrek AS moved
    FROM ({_parse_periods("population_stats", "perioden")})
    WHERE regios IS NOT NULL AND year IS NOT NULL AND born + moved IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_key, year, period_month {NEWEST_FIRST}) = 1),
months AS (
    SELECT region_key, year, count(*) AS n_months, {total("born")} AS natural_change,
           {total("moved")} AS net_migration
    FROM latest WHERE period_month IS NOT NULL GROUP BY ALL)
SELECT months.*,
       CASE WHEN n_months = 12 THEN born + moved - natural_change - net_migration END AS difference
FROM months LEFT JOIN (FROM latest WHERE period_month IS NULL) USING (region_key, year)
"""

POPULATION_REVISION_HISTORY = f"""
WITH {FIGURES},
downloads AS (
    SELECT region_key, period, fetched_at, first(bevolking_eind {NEWEST_FIRST}) AS bevolking_eind
    FROM figures GROUP BY ALL),
openings AS (
    FROM downloads WINDOW w AS (PARTITION BY region_key, period ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR lag(bevolking_eind) OVER w IS DISTINCT FROM bevolking_eind)
SELECT region_key, period, (row_number() OVER w)::INT AS version_no, bevolking_eind,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY region_key, period ORDER BY fetched_at)
"""

POPULATION_BALANCE_CHECK = f"""
WITH winners AS (
    SELECT *, {name_key("regios")} AS region_key, period_year * 12 + period_month AS month_no
    FROM population_stats JOIN ({HARMONISE_STATISTICS_KEYS}) USING (record_id)
    WHERE regios IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_key, period ORDER BY fetched_at DESC, record_id DESC) = 1),
years AS (FROM winners WHERE period_month IS NULL)
SELECT w.region_key, w.period, w.record_id, w.bevolking_eind,
       w.bevolking_eind - (w.bevolking_begin + w.geboorten - w.sterfte + w.vestiging - w.vertrek)
           AS balance_gap,
       w.bevolking_begin - if(w.period_month IS NULL, y.bevolking_eind, m.bevolking_eind)
           AS opening_gap,
       if(w.period_month IS NULL, w.bevolking_eind - d.bevolking_eind, NULL) AS closing_gap
FROM winners w
LEFT JOIN years y ON y.region_key = w.region_key AND y.period_year = w.period_year - 1
LEFT JOIN winners m ON m.region_key = w.region_key AND m.month_no = w.month_no - 1
LEFT JOIN winners d ON d.region_key = w.region_key AND d.month_no = w.period_year * 12 + 12
WHERE balance_gap <> 0 OR opening_gap <> 0 OR closing_gap <> 0
"""
