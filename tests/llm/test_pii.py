"""All names, addresses and numbers in this module are synthetic test data."""

import math
import random
import re

import pytest

from regiometer.llm.identifiers import IDENTIFIER_RULES, find_identifiers
from regiometer.llm.pii import MaskingPolicy, find_disclosing_terms, sanitise
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_edge_case_documents
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FILLER_TEXTS = [f"ask or write to us about item{n} today" for n in range(200)]


def get_pii_matches(text):
    matches = (
        match for rule in IDENTIFIER_RULES for match in find_identifiers(text, rule)
    )
    return [(span.kind, text[span.start : span.end]) for span, _ in matches]


@pytest.mark.parametrize("identifier", IDENTIFIER_RULES, ids=REFERENCE_PATTERNS)
def test_linear_time_patterns_match_reference_patterns(identifier):
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices([*"1.1.a_@+- (é", "1.", "@a.b"], k=40))
        expected = [
            match.span()
            for match in re.finditer(REFERENCE_PATTERNS[identifier.kind], text)
        ]
        assert [match.span() for match in identifier.pattern.finditer(text)] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111-1111 1111.", [("card", "4111 1111-1111 1111")]),
        ("4111111111111112, 378282246310005, 4111111111111111 0000", []),
        ("192.0.2.0255 192.0.2.256 999.192.0.2.1", [("ip", "192.0.2.0255")]),
        ("+1 (555) 010-0199, +1 555 01", [("phone", "+1 (555) 010-0199")]),
        ("a@b.c_d@e.f me@host", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ],
)
def test_drops_entire_match_when_validation_fails(text, expected):
    assert get_pii_matches(text) == expected


def test_long_character_runs_take_linear_time():
    assert (
        get_pii_matches("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1 +1" + "(" * 10**6)
        == []
    )


def test_masks_disclosing_terms_in_all_documents(spark, either_size):
    texts = [
        "😀 ask “Quendolyn” or Zarvik: qz@example.org",
        "write to QUENDOLYN Zarvik qz@example.org today",
        "Zarvik wrote about item1",
        "ask Onlyonce about 192.0.2.1",
        "ask Onlyonce about 192.0.2.1",
    ]
    sanitised_df = sanitise(
        documents(spark, texts + FILLER_TEXTS), MaskingPolicy(generalise_from=0.9)
    )
    actual = rows(sanitised_df, "doc_id", "text", "spans")
    assert [text for _, text, _ in actual] == [
        "😀 ask “[REMOVED]” or [NAME]: [EMAIL]",
        "write to [REMOVED] [NAME] [EMAIL] today",
        "[NAME] wrote about item1",
        *["ask Onlyonce about [IP]"] * 2,
        *FILLER_TEXTS,
    ]
    spans = [tuple(span.values()) for span in actual[0][2]]
    assert spans == [("email", 29, 43), ("name", 21, 27), ("removed", 7, 16)]


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    texts = [
        "Zarvik qz@example.org",
        "Zarvik, QZ@example.org",
        "Zarvik",
        *["other"] * 97,
    ]
    terms_df = find_disclosing_terms(
        documents(spark, texts), MaskingPolicy(generalise_from=0)
    )
    pmi = math.log((2 / 3) / (2 / 100))
    information_content = -math.log(2 / 100)
    assert rows(terms_df, "disclosure") == [(pytest.approx(pmi / information_content),)]


def test_masks_name_regardless_of_distance_from_email(spark, either_size):
    body = " ".join(FILLER_TEXTS[:1] * 5)
    messages = [
        ("Quendolyn", f"{body} qz@example.org"),
        ("Quendolyn", f"{body} today qz@example.org"),
        ("Zarvik", "zv@example.org"),
        ("Zarvik", "or zv@example.org"),
        ("Zarvik", f"{body} zv@example.org"),
    ]
    texts = [f"{name} {suffix}" for name, suffix in messages]
    actual = rows(
        sanitise(documents(spark, texts + FILLER_TEXTS[:1] * 200)), "doc_id", "text"
    )
    masked = [
        "[REMOVED] " + re.sub(r"\S+@\S+", "[EMAIL]", suffix) for _, suffix in messages
    ]
    assert [text for _, text in actual] == masked + FILLER_TEXTS[:1] * 200


def test_name_inside_email_counts_as_cooccurrence(spark):
    texts = [
        "Zarvik zarvik@example.org",
        "ask zarvik@example.org",
        "or zarvik@example.org",
    ]
    actual = rows(sanitise(documents(spark, texts + FILLER_TEXTS)), "doc_id", "text")
    assert [text for _, text in actual[:3]] == [
        "[REMOVED] [EMAIL]",
        "ask [EMAIL]",
        "or [EMAIL]",
    ]


def test_overlapping_spans_get_one_placeholder_at_large_offsets(spark):
    prefix = "word " * 600_000
    row = sanitise(documents(spark, [f"{prefix}+192.168.100.200 end"])).first()
    assert row.text == f"{prefix}[PHONE] end"
    assert [span.kind for span in row.spans] == ["ip", "phone"]


def test_handles_edge_case_rows(spark):
    sanitised_df = sanitise(make_edge_case_documents(spark))
    expected = [(1, None, []), (2, "", []), (3, "a b", []), (4, "y z", [])]
    assert rows(sanitised_df, "doc_id", "text", "spans") == expected
    assert set(CONFLICTING_COLUMNS) < set(sanitised_df.columns)
