from regiometer.functions import codes, text
from tests.support import evaluate


def test_normalize_name_lowercases_replaces_hyphens_and_trims_whitespace(spark):
    names = ["-Noord-Ëms\t", "\xa0OOST  (CR)\u2003", None]
    expected = ["noord ëms", "oost  (cr)", None]
    assert evaluate(spark, text.normalize_name("t"), "t string", names) == expected


def test_name_key_trims_only_spaces(spark):
    assert evaluate(spark, text.name_key("t"), "t string", [" A-b\t"]) == ["a b\t"]


def test_strip_level_suffix_requires_suffix_and_removes_all_occurrences(spark):
    cases = {
        "oost (cr)": "oost",
        "(cr)a (o.) (cr)": "a (o.)",
        "oost (cr) x": None,
        "cr": None,
    }
    assert evaluate(
        spark, text.strip_level_suffix("t", "cr"), "t string", cases
    ) == list(cases.values())


def test_slugify_preserves_hyphens_and_accents(spark):
    assert evaluate(spark, text.slugify("t"), "t string", ["Zéér, half-af"]) == [
        "zéér_half-af"
    ]


def test_recoding_nulls_or_keeps_unmapped_values(spark):
    values = ["a", "A", None]
    mapping = {"a": "b", "b": "c"}
    actual = evaluate(spark, codes.recode_strict("t", mapping), "t string", values)
    assert actual == ["b", None, None]
    actual = evaluate(spark, codes.recode_or_keep("t", mapping), "t string", values)
    assert actual == ["b", "A", None]
    assert evaluate(spark, codes.recode_or_keep("t", {}), "t string", values) == values


def test_null_is_not_flagged_as_member_or_classified_as_national(spark):
    values = ["nl00", "cr1", None]
    flags = evaluate(spark, codes.flag_membership("t", ["cr1"]), "t string", values)
    assert flags == [False, True, False]
    levels = evaluate(spark, codes.classify_geolevel("t"), "t string", values)
    assert levels == ["nederland", "corop_id", "corop_id"]
