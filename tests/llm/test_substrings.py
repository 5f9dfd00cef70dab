import random

import pytest

from regiometer.llm.substrings import remove_repeats
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_random_text,
    words_of,
)
from tests.support import rows


def brute_force_deduplicate(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        results.append((len(words), len(duplicate_positions), remaining_words))
    return results


def make_corpus():
    rng = random.Random(2)
    passage = generate_random_text(rng, 70)
    phrase = generate_random_text(rng, 14)
    long_text = generate_random_text(rng, 40_000)
    texts = [
        f"{generate_random_text(rng, 9)} {apply_random_edits(rng, passage, n % 4)} {n}"
        for n in range(60)
    ]
    texts += [
        f"{generate_random_text(rng, 7, 2)} {phrase}\n{generate_random_text(rng, 7, 2)}"
        for _ in range(120)
    ]
    texts += [generate_random_text(rng, rng.randrange(300), 2) for _ in range(30)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 900),
        "la " * 500,
        "tra la la " * 40,
        None,
        "",
        "\t",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "sizes", [(20, 10, 50_000), (20, 10, 400), (9, 2, 2000), (5, 4, 9000)]
)
def test_deduplication_matches_brute_force(spark, as_if_large, sizes):
    result_df = remove_repeats(documents(spark, make_corpus()), *sizes)
    actual = rows(result_df, "doc_id", "n_words", "n_removed", "text")
    expected = brute_force_deduplicate(make_corpus(), window=sizes[0])
    assert [(*counts, words_of(text)) for _, *counts, text in actual] == expected


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e f g", " x\n\nb c  d e f y\tz d e f g\n", "a b c x"]
    result_df = remove_repeats(documents(spark, texts), window_words=4, anchor_words=2)
    repeats = [{"start": 1, "end": 6}, {"start": 8, "end": 12}]
    assert rows(result_df, "doc_id", "text", "repeats") == [
        (0, texts[0], []),
        (1, " x\n\ny\tz ", repeats),
        (2, texts[2], []),
    ]


def test_handles_edge_case_rows(spark):
    result_df = remove_repeats(make_edge_case_documents(spark))
    expected = [(1, None, 0), (2, "", 0), (3, "a b", 2), (4, "y z", 2)]
    assert rows(result_df, "doc_id", "text", "n_words") == expected
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
