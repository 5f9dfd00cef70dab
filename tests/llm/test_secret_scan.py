"""All credentials in this module are synthetic test data."""

import random
import re

import pytest

from regiometer.llm.secret_scan import BASE_RULES, Ledger, Rule, scan_versions
from regiometer.sources.literals import create_literal_table
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import sort_rows, rows, write_file

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, tmp_path / "ledger")


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(table, ledger, keys=("path", "version"), **options):
    result_rows = rows(scan_versions(table, ledger, keys, **options), *keys, "findings")
    return [[tuple(finding.values()) for finding in row[-1]] for row in result_rows]


def history(spark, *versions):
    return create_literal_table(
        spark, versions, "path string, version int, text string"
    )


def test_spans_match_brute_force(spark, either_size, ledger):
    rng = random.Random(8)
    fragments = [
        "Token",
        "API_key",
        " = ",
        ":",
        '"',
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        *" 😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token: token :abcdefgh",
        "é" * 10**6 + "f" * 10**6,
        "secret=abcdef " * 5000,
    ]
    actual = findings(documents(spark, texts), ledger, ["doc_id"], rules=BASE_RULES)
    assert actual == list(map(brute_force, texts))


def test_blob_is_scanned_once_and_reported_for_every_path(spark, ledger):
    initial_versions = [
        ("a.cfg", 1, "token=abcdef"),
        ("a.cfg", 2, "clean"),
        ("b.cfg", 1, "token=abcdef"),
    ]
    leak = [("assign", 0, 12)]
    assert findings(history(spark, *initial_versions), ledger) == [leak, [], leak]
    assert ledger.read().count() == 2

    updated_df = history(
        spark, *initial_versions, ("c.cfg", 1, "token=abcdef"), ("c.cfg", 2, "fixed")
    )
    for _ in range(2):
        assert findings(updated_df, ledger) == [leak, [], leak, leak, []]
        assert (ledger.read().count(), len(ledger.folder.names())) == (3, 2)
    assert "abcdef" not in str(ledger.read().collect())


def test_reruns_only_changed_rules(spark, ledger):
    versions_df = history(spark, ("a", 1, "pin 1234 and 123456"))
    word_rule = Rule("word", "pin")
    pin_rule = Rule("pin", r"\d+")
    long_pin_rule = Rule("pin", r"\d+", min_length=6)
    assert len(findings(versions_df, ledger, rules=[word_rule, pin_rule])[0]) == 3
    assert findings(versions_df, ledger, rules=[word_rule, long_pin_rule]) == [
        [("word", 0, 3), ("pin", 13, 19)]
    ]
    expected_scans = [
        ([word_rule.version, pin_rule.version],),
        ([long_pin_rule.version],),
    ]
    assert rows(ledger.read(), "scanned") == sorted(expected_scans)


def test_ignores_interrupted_scan(spark, ledger, tmp_path):
    write_file(tmp_path / "ledger/scan-stopped/part-0.parquet", "cut off")
    assert findings(history(spark, ("a", 1, "token=abcdef")), ledger) == [
        [("assign", 0, 12)]
    ]


def test_detects_url_credentials_of_any_length(spark, ledger):
    credentials = [
        "user:" + "x" * 1000,
        "u" * 1000 + ":not-real",
        "user:" + "x" * 10**6,
    ]
    incomplete_urls = ["://u:" * 200_000, "://" + "x:" * 500_000]
    texts = [
        f"https://{userinfo}@example.org" for userinfo in credentials
    ] + incomplete_urls
    expected = [
        [("url_password", 5, len(userinfo) + 9)] for userinfo in credentials
    ] + [[], []]
    assert findings(documents(spark, texts), ledger, ["doc_id"]) == expected


def test_detects_known_credential_formats(spark, ledger):
    texts = {
        "private_key": "-----BEGIN " + "PRIVATE KEY-----\nbm90IGEga2V5\n",
        "service_token": "ghp_" + "x" * 36,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "url_password": "db://user:not-real@example.org",
    }
    actual = findings(documents(spark, texts.values()), ledger, ["doc_id"])
    assert [[kind for kind, _, _ in spans] for spans in actual] == [
        [kind] for kind in texts
    ]


def test_handles_edge_case_rows(spark, ledger):
    result_df = scan_versions(make_edge_case_documents(spark), ledger, ["doc_id"])
    assert rows(result_df, "doc_id", "findings") == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
