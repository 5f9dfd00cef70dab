"""DuckDB SQL equivalents of the liveability jobs."""

from regiometer.plans.geography.sql import RESOLVE_CORRECTION_CHAINS
from regiometer.plans.population.sql import RESIDENTS
from regiometer.plans.sql import REGIONS, finite

CORRECTED = """corrected AS (
    SELECT bu_code AS source_code, coalesce(target, upper(bu_code)) AS code,
           jaar, lbm, fys, onv, soc, vrz, won
    FROM neighbourhood_scores
    LEFT JOIN (SELECT upper(buurt_code) AS outdated,
                      first(upper(buurt_code_correctie) ORDER BY row_id DESC) AS target
               FROM code_corrections GROUP BY 1) ON outdated = upper(bu_code))"""

LOCATED = f"""{CORRECTED},
located AS (
    FROM corrected
    LEFT JOIN (FROM neighbourhood_crosswalk
               QUALIFY row_id = max(row_id) OVER (PARTITION BY upper(bu_code)))
           ON upper(bu_code) = code)"""

MEANS = ", ".join(f"avg({finite(name)}) AS {name}" for name in ("lbm", "fys", "vrz"))

# If all scores are equal, return that value directly to avoid floating-point error in avg().
_SCORE = "if(min(lbm) = max(lbm), min(lbm), avg(lbm))"

LIVEABILITY_INDICATORS = f"""
WITH {LOCATED}, {REGIONS}
SELECT geoitem, 'corop_id' AS geolevel, jaar::VARCHAR AS period, avg({finite("lbm")}) AS mo_10a,
       avg({finite("fys")}) AS d_39a, avg({finite("vrz")}) AS d_39aa
FROM located JOIN regions ON area_name = corop_naam
WHERE jaar IN (2014, 2018, 2020, 2022, 2024) GROUP BY geoitem, jaar
"""

NEIGHBOURHOOD_SCORES_ENRICHED = f"""
WITH {CORRECTED}
SELECT source_code, code AS bu_code, jaar, {finite("lbm")} AS lbm,
       row_id IS NOT NULL AS is_member, corop_naam
FROM corrected
LEFT JOIN (FROM neighbourhood_crosswalk QUALIFY row_id = max(row_id) OVER (PARTITION BY bu_code))
       AS places ON places.bu_code = code
"""

UNMATCHED_NEIGHBOURHOOD_CODES = f"""
WITH {LOCATED}, {REGIONS}
SELECT code AS bu_code,
       CASE WHEN code IS NULL THEN 'null_code' WHEN row_id IS NULL THEN 'not_in_crosswalk'
            WHEN corop_naam IS NULL THEN 'no_region' ELSE 'unknown_region' END AS reason,
       count(*) AS n_rows, count(*) FILTER (upper(source_code) <> code) AS n_corrected,
       min(jaar) AS first_year, max(jaar) AS last_year
FROM located ANTI JOIN regions ON area_name = corop_naam GROUP BY 1, 2
"""

CORRECTION_CHAIN_IMPACT = f"""
WITH {LOCATED}, {REGIONS},
either AS (
    SELECT false AS resolved, corop_naam, jaar, {finite("lbm")} AS score FROM located
    UNION ALL
    SELECT true, places.corop_naam, jaar, {finite("lbm")}
    FROM neighbourhood_scores scores
    LEFT JOIN ({RESOLVE_CORRECTION_CHAINS}) ON buurt_code = upper(scores.bu_code)
    JOIN (FROM neighbourhood_crosswalk
          QUALIFY row_id = max(row_id) OVER (PARTITION BY upper(bu_code))) AS places
      ON upper(places.bu_code) = coalesce(final_code, upper(scores.bu_code)))
SELECT geoitem, jaar AS year,
       count(*) FILTER (NOT resolved) AS n_published, count(*) FILTER (resolved) AS n_resolved,
       avg(score) FILTER (NOT resolved) AS lbm_published,
       avg(score) FILTER (resolved) AS lbm_resolved
FROM either JOIN regions ON area_name = corop_naam
WHERE jaar IN (2014, 2018, 2020, 2022, 2024) GROUP BY 1, 2
"""

LIVEABILITY_ALL_LEVELS = f"""
WITH {LOCATED}
SELECT geolevel, area, jaar AS year, count(*) AS n_rows, {MEANS}
FROM (SELECT *, unnest(['wijk', 'gemeente', 'corop']) AS geolevel,
             unnest([wk_code, gm_code, corop_naam]) AS area FROM located)
WHERE area IS NOT NULL AND jaar IS NOT NULL GROUP BY 1, 2, 3
"""

LIVEABILITY_POPULATION_WEIGHTED = f"""
WITH {LOCATED}, {RESIDENTS},
municipal AS (
    SELECT lower(gm_code) AS geoitem, jaar AS year, avg(lbm) AS score, count(*) AS n
    FROM located WHERE isfinite(lbm) GROUP BY ALL)
SELECT parent_geoitem AS geoitem, year, count(*) AS n_municipalities,
       sum(residents.population)::BIGINT AS population,
       sum(score * residents.population) / sum(residents.population) AS weighted_lbm,
       sum(score * n) / sum(n) AS unweighted_lbm
FROM municipal JOIN residents USING (geoitem, year) JOIN geo_areas USING (geoitem)
WHERE parent_geoitem IS NOT NULL GROUP BY 1, 2
"""

LIVEABILITY_LARGEST_DECLINES = f"""
WITH {LOCATED},
yearly AS (
    SELECT corop_naam, code, bu_naam, jaar, {_SCORE} AS score
    FROM located WHERE isfinite(lbm) AND corop_naam IS NOT NULL GROUP BY ALL)
SELECT a.corop_naam,
       (row_number() OVER (PARTITION BY a.corop_naam ORDER BY a.score - b.score DESC, code))::INT
           AS place,
       code AS bu_code, a.bu_naam, a.score AS lbm_2014, b.score AS lbm_2024,
       a.score - b.score AS decline
FROM yearly a JOIN yearly b USING (code)
WHERE a.jaar = 2014 AND b.jaar = 2024 AND a.score > b.score QUALIFY place <= 5
"""

LIVEABILITY_QUINTILE_MOVES = f"""
WITH {CORRECTED},
yearly AS (
    SELECT code, jaar, {_SCORE} AS score
    FROM corrected WHERE isfinite(lbm) AND code IS NOT NULL GROUP BY ALL),
fifths AS (
    SELECT code, jaar, (5 * (rank() OVER (PARTITION BY jaar ORDER BY score) - 1)
                        // count(*) OVER (PARTITION BY jaar) + 1)::INT AS quintile
    FROM yearly)
SELECT a.jaar AS from_year, b.jaar AS to_year, a.quintile AS from_quintile,
       b.quintile AS to_quintile, count(*) AS n_neighbourhoods
FROM fifths a JOIN fifths b USING (code)
WHERE (a.jaar, b.jaar) IN ((2014, 2018), (2018, 2020), (2020, 2022), (2022, 2024)) GROUP BY ALL
"""

COMPARABLE_AREA_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT upper(buurt_code) AS a, upper(buurt_code_correctie) AS b FROM code_corrections
    WHERE a IS NOT NULL AND b IS NOT NULL),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(code, other) AS (
    SELECT a, a FROM links UNION SELECT code, b FROM reach JOIN links ON a = other),
areas AS (SELECT code, min(other) AS smallest, count(*) AS size FROM reach GROUP BY code)
SELECT coalesce(smallest, upper(bu_code)) AS group_code, jaar AS year, coalesce(size, 1) AS n_codes,
       count(*) AS n_rows, avg({finite("lbm")}) AS lbm
FROM neighbourhood_scores LEFT JOIN areas ON code = upper(bu_code)
WHERE bu_code IS NOT NULL AND jaar IS NOT NULL GROUP BY 1, 2, 3
"""

LIVEABILITY_CORRELATIONS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM neighbourhood_scores),
cells AS (
    SELECT id, jaar, measure, {finite("score")} AS v
    FROM (SELECT id, jaar, unnest(['fys', 'lbm', 'onv', 'soc', 'vrz', 'won']) AS measure,
                 unnest([fys, lbm, onv, soc, vrz, won]) AS score FROM numbered))
SELECT jaar AS year, a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS n_rows,
       {finite("corr(a.v, b.v)")} AS correlation
FROM cells a JOIN cells b USING (id, jaar) WHERE a.measure < b.measure GROUP BY 1, 2, 3
"""
