"""The form entry jobs in DuckDB SQL."""

from regiometer.plans.sql import MONTHS, date, month_period

ENTRIES = f"""dated AS (
    SELECT *, coalesce(nullif(peildatum, ''), nullif(datum_van_invoer, '')) AS date_text,
           {date("date_text")} AS entry_date, {month_period("entry_date")} AS period
    FROM form_entries),
usable AS (FROM dated WHERE entry_date IS NOT NULL AND indicator_nr <> '' AND invoerveld <> ''),
topmost AS (
    FROM usable
    QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, province, indicator_nr, period))"""

_CALENDAR = """calendar AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE
           AS month_start)"""

FORM_INDICATORS = f"""
WITH {ENTRIES}
SELECT source_file, indicator_nr AS indicator, province AS geoitem, 'prov_id' AS geolevel, period,
       invoerveld AS value
FROM topmost WHERE indicator_nr IN ('R_118a', 'R_119a', 'R_120a', 'R_122a')
"""

_WIDE_CODES = ("R_118a", "R_119a", "R_120a", "R_122a", "R_131a", "R_134a")
_WIDE_COLUMNS = ", ".join(
    f"max(invoerveld) FILTER (indicator_nr = '{code}') AS {code.lower()}"
    for code in _WIDE_CODES
)

FORM_ENTRIES_WIDE = f"""
WITH {ENTRIES}
SELECT source_file, province AS geoitem, 'prov_id' AS geolevel, period, {_WIDE_COLUMNS}
FROM topmost WHERE indicator_nr IN {_WIDE_CODES} GROUP BY 1, 2, 4
"""

FORM_ENTRIES_PUBLIC = """
SELECT source_file, row_no, province, indicator_nr, invoerveld, datum_van_invoer, peildatum,
       if(steward = '', toelichting, replace(toelichting, steward, '[verwijderd]')) AS toelichting,
       steward <> '' AS had_steward
FROM (SELECT *, coalesce(trim(databewaker, ' '), '') AS steward FROM form_entries)
"""

FORM_ENTRY_REJECTS = f"""
WITH {ENTRIES}
SELECT source_file, row_no, indicator_nr, date_text,
       CASE WHEN date_text IS NULL THEN 'no_date' WHEN entry_date IS NULL THEN 'bad_date'
            WHEN coalesce(indicator_nr, '') = '' THEN 'no_code'
            WHEN coalesce(invoerveld, '') = '' THEN 'no_value' ELSE 'shadowed' END AS reason
FROM dated ANTI JOIN topmost USING (source_file, row_no)
"""

FORM_VALUE_CONFLICTS = f"""
WITH {ENTRIES}
SELECT province, indicator_nr, period, count(*) AS n_files, count(DISTINCT invoerveld) AS n_values,
       last(source_file ORDER BY exported_at, source_file) AS latest_file,
       last(invoerveld ORDER BY exported_at, source_file) AS latest_value
FROM topmost GROUP BY 1, 2, 3 HAVING n_values > 1
"""

FORM_NOTE_DATE_MISMATCHES = rf"""
WITH {ENTRIES},
mentions AS (
    SELECT *, string_split(regexp_extract(lower(toelichting),
        '(?:^|\D)(\d\d? (?:' || array_to_string({MONTHS}, '|') || ') [1-9]\d\d\d)(?:\D|$)', 1), ' ')
        AS words,
        words[1] || '-' || list_position({MONTHS}, words[2]) || '-' || words[3] AS note_text
    FROM dated)
SELECT source_file, row_no, indicator_nr, entry_date, {date("note_text")} AS note_date,
       (entry_date - note_date)::INT AS days_off
FROM mentions WHERE {month_period("note_date")} <> period
"""

FORM_MISSED_REFRESHES = f"""
WITH {ENTRIES}, {_CALENDAR},
schedules AS (
    SELECT province, indicator_nr,
           last(lower(schedule)::JSON::VARCHAR[] ORDER BY entry_date, source_file, row_no) AS due
    FROM (SELECT *, TRY_CAST(verversingsfrequentie AS JSON) AS schedule FROM usable)
    WHERE json_type(schedule) = 'ARRAY'
      AND len([kind FOR kind IN json_type(schedule, '$[*]') IF kind <> 'VARCHAR']) = 0
    GROUP BY 1, 2)
SELECT province, indicator_nr, {month_period("month_start")} AS period,
       max(entry_date) FILTER (entry_date < month_start) AS last_entry_on
FROM schedules JOIN usable USING (province, indicator_nr), calendar
WHERE list_has_any(due, ['maandelijks', {MONTHS}[month(month_start)]])
GROUP BY province, indicator_nr, month_start
HAVING NOT bool_or(date_trunc('month', entry_date) = month_start)
"""

FORM_MONTHLY_CARRY_FORWARD = f"""
WITH {ENTRIES}, {_CALENDAR}
SELECT province, indicator_nr, {month_period("month_start")} AS period, month_start,
       invoerveld AS value, date_diff('month', entry_date, month_start)::INT AS age_months
FROM usable JOIN calendar ON entry_date <= last_day(month_start)
QUALIFY row_number() OVER (PARTITION BY province, indicator_nr, month_start
                           ORDER BY entry_date DESC, exported_at DESC, source_file DESC, row_no) = 1
"""
