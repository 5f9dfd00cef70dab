import random

import pytest

from regiometer.llm.license_templates import TEMPLATES
from regiometer.llm.licenses import STRIDE, choose_lsh_params, scan_licenses
from tests.llm.support import documents, make_edge_case_documents, generate_random_text
from tests.support import rows


def get_license_matches(spark, texts, **options):
    scan_results = rows(scan_licenses(documents(spark, texts), **options))
    return [
        [(match["license"], match["containment"]) for match in matches]
        for _, matches in scan_results
    ]


@pytest.mark.parametrize("similarity", [1 / (2 * STRIDE), 0.3, 0.8, 1])
def test_lsh_params_satisfy_miss_rate_bound(similarity):
    rows_per_band, bands = choose_lsh_params(similarity, miss_rate=1e-3)
    assert (1 - similarity**rows_per_band) ** bands <= 1e-3


def test_detects_every_template_at_any_offset_without_false_matches(spark, as_if_large):
    rng = random.Random(6)
    cases = [
        (spdx, text, offset) for spdx, text in TEMPLATES for offset in range(STRIDE + 1)
    ]
    texts = [
        f"{generate_random_text(rng, offset)} {text} {generate_random_text(rng, 9)}"
        for _, text, offset in cases
    ]
    assert get_license_matches(spark, texts) == [[(spdx, 1.0)] for spdx, _, _ in cases]


def test_matching_ignores_formatting_but_not_wording(spark):
    texts = [
        "filler " * 300_000
        + "\n * LICENSED under the\n * “Apache” License -- version 2.0",
        "Released under the MIT License. All rights reserved.",
        "All human rights are reserved for the license holder under the Apache helicopter.",
    ]
    assert get_license_matches(spark, texts) == [
        [("Apache-2.0", 1.0)],
        [("LicenseRef-All-Rights-Reserved", 1.0), ("MIT", 1.0)],
        [],
    ]


def test_identifies_license_by_clauses_not_preamble(spark):
    preamble = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    )
    source_clause = (
        "1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    )
    binary_clause = (
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution."
    )
    texts = {
        "LicenseRef-BSD-Style": preamble,
        "BSD-1-Clause": f"{preamble} {source_clause}",
        "BSD-2-Clause": f"{source_clause} {binary_clause}",
        "MIT": "The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    }
    assert get_license_matches(spark, texts.values()) == [
        [(spdx, 1.0)] for spdx in texts
    ]


def test_containment_is_exact(spark):
    words = generate_random_text(random.Random(7), 22).split()
    texts = [" ".join(words[:length]) for length in (22, 19, 18, 17)]
    actual = get_license_matches(spark, texts, templates=[("Own", " ".join(words))])
    assert actual == [[("Own", 1.0)], [("Own", 0.85)], [("Own", 0.8)], []]


def test_handles_edge_case_rows(spark):
    assert rows(scan_licenses(make_edge_case_documents(spark))) == [
        (doc_id, []) for doc_id in (1, 2, 3, 4)
    ]
