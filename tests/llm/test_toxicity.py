"""The abusive sentences in this module are synthetic test data."""

import random

import pytest

from regiometer.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from regiometer.llm.toxicity_grammar import ToxicityGrammar, tokenise
from regiometer.llm.transducers import Arc, Transducer
from regiometer.sources.literals import create_literal_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_composition_chains_outputs_and_multiplies_weights():
    delay = Transducer("-", lambda previous, symbol: Arc(symbol, previous, 2.0))
    alternate_case = Transducer(
        False,
        lambda is_upper, char: Arc(
            not is_upper, char.upper() if is_upper else char, 3.0
        ),
    )
    transitions = delay.compose(alternate_case).tabulate("ab")
    state = 0
    outputs = []
    for symbol in "abba":
        state, *output = transitions[state][symbol]
        outputs.append(tuple(output))
    assert outputs == [("-", 6), ("A", 6), ("b", 6), ("B", 6)]


@pytest.mark.parametrize(
    ("text", "tags", "weight"),
    [
        ("What an idiot", ["insult"], 1),
        ("You are a total idiot!", ["insult intensified targeted"], 2.5),
        ("You're not an idiot.", ["insult negated targeted"], 0.2),
        ("Not stupid, but a moron", ["insult negated", "insult"], 1.1),
        ("Do not shout, idiot", ["insult"], 1),
        ("Thank you. Stupid rain.", ["insult"], 1),
        ("I will kill you", ["threat targeted"], 1.2),
        ("I will never hurt you", ["threat negated targeted"], 0.12),
        ("You can kill the process", [], 0),
        (
            'They said "Go. You idiot." Moron!',
            ["insult reported targeted", "insult"],
            1.4,
        ),
        ("They called it stupid\nidiot", ["insult reported", "insult"], 1.2),
    ],
)
def test_clause_weight_depends_on_matched_pattern(text, tags, weight):
    model = ToxicityModel()
    clauses = list(
        ToxicityGrammar(model.word_weights, model.tag_weights).clauses(tokenise(text))
    )
    assert [
        " ".join(match_tags) for clause in clauses for _, match_tags in clause.matches
    ] == tags
    assert sum(clause.weight for clause in clauses) == pytest.approx(weight)


def test_learns_new_insults_from_labels_but_not_from_duplicates(spark):
    rng = random.Random(4)
    clean = [generate_random_text(rng, 30, 500) for _ in range(300)]
    toxic = [f"{generate_random_text(rng, 30, 500)} grumblewort" for _ in range(30)]
    duplicates = ["lavender meadow idiot"] * 200
    labels = [(n, int(n >= len(clean))) for n in range(530)] + [
        (0, None),
        (None, 1),
        (300, 0),
    ]
    docs_df = documents(spark, clean + toxic + duplicates)
    model = fit_toxicity(docs_df, create_literal_table(spark, labels, LABELS_SCHEMA))

    unseen = [
        "a grumblewort",
        "not a grumblewort",
        "lavender meadow",
        generate_random_text(rng, 5000, 500),
    ]
    scores = rows(score_toxicity(documents(spark, unseen), model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False, False, False]


def fit_model(spark, clean, toxic):
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    return fit_toxicity(
        documents(spark, clean + toxic),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    rng = random.Random(7)
    clean = [generate_random_text(rng, 30, 500) for _ in range(900)]
    toxic = [f"{generate_random_text(rng, 30, 500)} grumblewort" for _ in range(30)]
    long_text = generate_random_text(rng, 6000)
    near_duplicates = [
        f"{apply_random_edits(rng, long_text, 5)} idiot" for _ in range(150)
    ]
    model = fit_model(spark, clean, toxic + near_duplicates)

    unseen = ["a grumblewort", " ".join(long_text.split()[:20])]
    scores = rows(score_toxicity(documents(spark, unseen), model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False]
    assert model.word_weights.keys().isdisjoint(long_text.split())


def test_learned_vocabulary_has_no_size_limit(spark):
    insults = [f"x{n:03x}" for n in range(2600)] + [f"y{n:03x}" for n in range(2600)]
    rng, toxic = random.Random(8), []
    for _ in range(12):
        rng.shuffle(insults)
        toxic += [" ".join(insults[n : n + 20]) for n in range(0, len(insults), 20)]
    model = fit_model(
        spark, [generate_random_text(rng, 8, 500) for _ in range(8000)], toxic
    )
    assert len(model.word_weights.keys() & set(insults)) == len(insults)


def test_learns_stem_from_rare_insult_variants(spark):
    rng = random.Random(5)
    clean = [f"{generate_random_text(rng, 30, 500)} grumpy" for _ in range(300)]
    suffixes = [vowel + consonant for vowel in "aeio" for consonant in "lnrs"]
    toxic = [
        f"{generate_random_text(rng, 30, 500)} grumblewort{suffix}"
        for suffix in suffixes
    ]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    model = fit_toxicity(
        documents(spark, clean + toxic),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )

    unseen = [
        "grumbleworts",
        "no grumbleworts",
        "grumpy grumble",
        "grumblewortgardening",
    ]
    scores = rows(score_toxicity(documents(spark, unseen), model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False, False, False]


def test_labels_determine_whether_single_match_is_toxic(spark):
    rng = random.Random(6)
    clean = [
        f"{generate_random_text(rng, 30, 500)} {'idiot' * (n < 20)}" for n in range(200)
    ]
    toxic = [f"idiot {generate_random_text(rng, 30, 500)} idiot" for _ in range(40)]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    model = fit_toxicity(
        documents(spark, clean + toxic),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )

    scored_df = score_toxicity(documents(spark, ["idiot", "idiot, idiot"]), model)
    assert [score >= 0.5 for _, score in rows(scored_df, "doc_id", "score")] == [
        False,
        True,
    ]


def test_exact_word_match_takes_precedence_over_stem():
    grammar = ToxicityGrammar(
        {"total-": 2.0, "totally": 0.5}, ToxicityModel().tag_weights
    )
    clauses = grammar.clauses(tokenise("Totals. Totally. Total."))
    assert [(clause.matches[0][0], clause.weight) for clause in clauses] == [
        ("total-", 2.0),
        ("totally", 0.5),
    ]


def test_scores_clause_at_end_of_long_text(spark):
    row = score_toxicity(
        documents(spark, ["All is well. " * 300_000 + "You moron"])
    ).first()
    assert row.score > 0.8
    assert [tuple(clause) for clause in row.clauses] == [
        ("you moron", ["insult", "targeted"], 2)
    ]


@pytest.mark.parametrize("labels", [[], [(3, 1)], [(1, 1), (2, 1), (3, 1), (4, 0)]])
def test_handles_edge_case_rows_and_labels(spark, labels):
    model = fit_toxicity(
        make_edge_case_documents(spark),
        create_literal_table(spark, labels, LABELS_SCHEMA),
    )
    scored_df = score_toxicity(make_edge_case_documents(spark), model)
    assert [0 < score < 0.5 for (score,) in rows(scored_df, "score")] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert set(CONFLICTING_COLUMNS) < set(scored_df.columns)
