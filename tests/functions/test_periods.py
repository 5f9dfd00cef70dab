from datetime import date

from pyspark.sql.functions import array

from regiometer.functions import periods
from tests.support import evaluate


def test_parse_date_accepts_optional_zero_padding(spark):
    cases = {"2-6-2025": date(2025, 6, 2), "02-06-2025": date(2025, 6, 2)}
    cases |= {"29-2-2024": date(2024, 2, 29), "10-10-1582": date(1582, 10, 10)}
    assert evaluate(spark, periods.parse_date("t"), "t string", cases) == list(
        cases.values()
    )


def test_parse_date_returns_null_for_invalid_dates_and_unsupported_formats(spark):
    texts = [
        "31-2-2025",
        "0-1-2025",
        "1-13-2025",
        "1-1-25",
        "1-1-0999",
        "2025-06-02",
        "2/6/2025",
    ]
    texts += [" 2-6-2025", "2-6-2025\n", "", None]
    assert evaluate(spark, periods.parse_date("t"), "t string", texts) == [None] * len(
        texts
    )


def test_invalid_override_does_not_fall_back_to_entry_date(spark):
    overrides = [
        (text, "2-6-2025") for text in ("1-1-2025", None, "", " ", "volgt nog")
    ]
    dates = evaluate(
        spark, periods.effective_date("a", "b"), "a string, b string", overrides
    )
    assert dates == [date(2025, 1, 1), date(2025, 6, 2), date(2025, 6, 2), None, None]


def test_month_labels_are_unpadded(spark):
    labels = evaluate(
        spark, periods.month_period("d"), "d date", [date(2025, 6, 30), None]
    )
    assert labels == ["m6y2025", None]


def test_parses_statistics_periods(spark):
    cases = {"2023": [2023, None], "2023jj00": [2023, None], "2025MM03": [2025, 3]}
    cases |= {"2025 Maart": [2025, 3], "2025 december": [2025, 12]}
    cases |= dict.fromkeys(
        ["2025MM13", "2025MM00", "2025 mrt", "2023 ", "2023KW01"], [None, None]
    )
    year_month = array(periods.statistics_year("t"), periods.statistics_month("t"))
    assert evaluate(spark, year_month, "t string", cases) == list(cases.values())


def test_is_whole_year_requires_exact_match(spark):
    labels = ["2023", "2023JJ00", "2023jj00", "2023*", "2023\n", "20234"]
    actual = evaluate(spark, periods.is_whole_year("t"), "t string", labels)
    assert actual == [True] * 2 + [False] * 4


def test_parses_portal_periods(spark):
    cases = {"2024": [2024, None], "m12y2025": [2025, 12]}
    cases |= dict.fromkeys(["m06y2025", "m13y2025", "2024JJ00"], [None, None])
    year_month = array(periods.portal_year("t"), periods.portal_month("t"))
    assert evaluate(spark, year_month, "t string", cases) == list(cases.values())


def test_extracts_only_first_date_in_note_at_any_offset(spark):
    cases = {
        "tekst\n" * 5000 + "op 4 MAART 2025, niet 5 mei 2025": date(2025, 3, 4),
        "104 mei 2025, 2 mei 20255 en 03 juni 2026": date(2026, 6, 3),
        "31 juni 2025 of 1 mei 2025": None,
        "geen datum": None,
    }
    first_date = periods.parse_long_date(periods.extract_first_date_text("t"))
    assert evaluate(spark, first_date, "t string", cases) == list(cases.values())
