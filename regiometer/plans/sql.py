"""DuckDB SQL fragments shared by queries across subject areas."""

MONTHS = (
    "['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', "
    "'oktober', 'november', 'december']"
)

REGIONS = """regions AS (
    SELECT area_name, min(geoitem) AS geoitem FROM geo_areas WHERE area_level = 'cr' GROUP BY 1)"""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    value = finite(f"TRY_CAST({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN {value} END"


def whole_number(text: str, data_type: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({number(text)}) AS {data_type})"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def normalized(name: str) -> str:
    return strip_whitespace(f"replace(lower({name}), '-', ' ')")


def name_key(name: str) -> str:
    return f"trim(replace(lower({name}), '-', ' '), ' ')"


def slug(label: str) -> str:
    return f"replace(replace(lower({label}), ' ', '_'), ',', '')"


def date(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d\d?-\d\d?-[1-9]\d\d\d')"
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%d-%m-%Y')::DATE END"


def month_period(date_expr: str) -> str:
    return f"'m' || month({date_expr}) || 'y' || year({date_expr})"


def csv_records_query(files: str, separator: str = "';'") -> str:
    """Build a query that parses correctly quoted `csv_text` into `records`, each a list of fields."""
    field_pattern = f"""{separator} || '((?:"[^"]*")+|[^' || {separator} || ']*)'"""
    return rf"""
    SELECT *, [[CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all({separator} || r, {field_pattern}, 1)]
               FOR r IN regexp_extract_all(
                   ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')] AS records
    FROM {files}"""


def csv_rows_query(files: str, separator: str = "';'") -> str:
    """Build a query that returns the `header`, `record_no` and `fields` of each data record."""
    return f"""
    SELECT * EXCLUDE (csv_text, records), records[1] AS header,
           unnest(range(1, len(records)))::INT AS record_no, unnest(records[2:]) AS fields
    FROM ({csv_records_query(files, separator)})"""
