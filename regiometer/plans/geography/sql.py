"""The geography jobs in DuckDB SQL."""

from regiometer.plans.sql import name_key

LOOKUP_KEY_CONFLICTS = """
WITH lines AS (
    SELECT 'corrections' AS lookup, row_id, upper(buurt_code) AS code,
           upper(buurt_code_correctie) AS target
    FROM code_corrections
    UNION ALL
    SELECT 'crosswalk', row_id, upper(bu_code), corop_naam FROM neighbourhood_crosswalk)
SELECT lookup, code, count(*) AS n_rows,
       count(DISTINCT target) + bool_or(target IS NULL)::BIGINT AS n_targets,
       max(row_id) AS winning_row_id, first(target ORDER BY row_id DESC) AS winning_target
FROM lines WHERE code IS NOT NULL GROUP BY lookup, code HAVING n_targets > 1
"""

RESOLVE_CORRECTION_CHAINS = """
WITH RECURSIVE links AS (
    SELECT upper(buurt_code) AS code,
           first(upper(buurt_code_correctie) ORDER BY row_id DESC) AS target
    FROM code_corrections WHERE buurt_code IS NOT NULL GROUP BY 1),
moves AS (SELECT * FROM links WHERE target <> code),
walks(origin, reached, path) AS (
    SELECT code, code, [code] FROM links
    UNION ALL
    SELECT origin, target, list_append(path, target)
    FROM walks JOIN moves ON code = reached WHERE NOT list_contains(path, target)),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT code FROM moves))
SELECT code AS buurt_code, reached AS final_code, (len(path) - 1)::INT AS hops,
       reached IS NULL AS never_ends
FROM links LEFT JOIN ends ON origin = code
"""

GEO_ANCESTORS = """
WITH RECURSIVE places AS (
    SELECT * FROM neighbourhood_crosswalk WHERE bu_code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY lower(bu_code))),
links(child, parent) AS (
    SELECT lower(geoitem), lower(parent_geoitem) FROM geo_areas
    UNION SELECT lower(bu_code), lower(wk_code) FROM places
    UNION SELECT lower(wk_code), lower(gm_code) FROM places),
walks(code, ancestor, path) AS (
    SELECT child, parent, [child, parent] FROM links WHERE child <> parent
    UNION ALL
    SELECT code, parent, list_append(path, parent)
    FROM walks JOIN links ON child = ancestor WHERE NOT list_contains(path, parent))
SELECT code, ancestor, (min(len(path)) - 1)::INT AS distance FROM walks GROUP BY ALL
"""

# DuckDB computes edit distance on bytes, so first map each accented letter to a unique single byte.
MUNICIPALITY_NAME_SUGGESTIONS = f"""
WITH listed AS (
    SELECT geoitem, area_name, {name_key("area_name")} AS name
    FROM geo_areas WHERE area_level = 'gm'),
unknown AS (
    SELECT gemeente, {name_key("gemeente")} AS name, count(*) AS n_records
    FROM building_records ANTI JOIN listed ON gemeente = area_name
    WHERE gemeente IS NOT NULL GROUP BY gemeente),
accents AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS stand_ins
    FROM (SELECT unnest(string_split(name, '')) AS letter
          FROM (SELECT name FROM listed UNION SELECT name FROM unknown))
    WHERE unicode(letter) > 127),
near AS (
    SELECT gemeente, geoitem, levenshtein(translate(unknown.name, letters, stand_ins),
                                          translate(listed.name, letters, stand_ins)) AS distance
    FROM unknown, listed, accents WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY gemeente ORDER BY distance, geoitem) = 1)
SELECT gemeente, n_records, geoitem AS suggested_geoitem, distance::INT AS distance
FROM unknown LEFT JOIN near USING (gemeente)
"""
