"""Score document toxicity from the clauses matched by a weighted grammar.

Each matched clause is an independent chance that the document is toxic (noisy-OR), so the score is
`1 - exp(-(background + sum of clause weights))`. Labelled data is used to learn additional insults
and their stems, and to fit the word and pattern weights.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    sequence,
    substring,
    when,
    xxhash64,
)

from regiometer.llm.arrays import explode_indices, flatten
from regiometer.llm.frames import (
    bounded_sample,
    clears_working_tables,
    rows_to_columns,
    deduplicate_by_key,
    passing_table,
    get_texts,
    with_columns,
    materialize,
)
from regiometer.llm.jaccard import jaccard_components
from regiometer.llm.toxicity_grammar import (
    COMMON_INSULTS,
    LONGEST_ENDING,
    SHORTEST_STEM,
    TAG_WEIGHTS,
    WORD_CLASSES,
    ToxicityGrammar,
    find_stem,
    tokenise,
)

# An insult scores as toxic on its own; a threat does so when it targets someone.
_WORD_WEIGHTS = {
    **dict.fromkeys(COMMON_INSULTS.split(), 1.0),
    **dict.fromkeys(WORD_CLASSES["harm"].split(), 0.6),
}

# Prior strengths: the number of matches needed to outweigh a word's or pattern's initial weight.
_WORD_PRIOR, _TAG_PRIOR = 0.25, 1.0
_EM_ITERATIONS = 300

_CLAUSES_SCHEMA = (
    "clauses array<struct<text: string, tags: array<string>, weight: double>>"
)
_MATCHES_SCHEMA = "matches array<struct<word: string, tags: string, count: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the toxicity grammar. The defaults work without labelled data."""

    word_weights: Mapping[str, float] = field(default_factory=_WORD_WEIGHTS.copy)
    tag_weights: Mapping[str, float] = field(default_factory=TAG_WEIGHTS.copy)
    background: float = 0.01


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on `text`, and the matched `clauses`.

    Null, empty or unmatched text gets the background score, which is below 0.5. Rows are scored
    independently, so duplicate rows and null ids are retained. Other columns are preserved unless
    their name collides with an added column.
    """
    grammar = ToxicityGrammar(model.word_weights, model.tag_weights)
    score_batch = partial(_score_texts, grammar, model)
    return with_columns(docs, score_batch, f"score double, {_CLAUSES_SCHEMA}")


@clears_working_tables
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as `toxic` (1) or non-toxic (0).

    Words and stems are counted over all labelled texts, and those strongly associated with toxic
    texts become candidate insults. The weights are then fitted on at most `sample_size` texts.

    Near-duplicates with the same label, as grouped by `jaccard_components`, count once, so that a
    heavily duplicated text cannot turn all its words into insults: a word in any member counts once
    for the group, and one member represents the group in the sample. Null labels are ignored, and
    conflicting labels resolve to toxic. Returns the default model unless both classes are present.
    """
    doc_labels = deduplicate_by_key(
        labels.select("doc_id", "toxic").dropna(), value="toxic"
    )
    # Labels grow with the corpus, so never broadcast them; a hash join avoids sorting the texts.
    joined = docs.select("doc_id", "text").join(
        doc_labels.hint("shuffle_hash"), "doc_id"
    )
    with passing_table(joined.drop("doc_id")) as labelled:
        unique_texts = (
            labelled.fillna("").groupBy("text").agg((F.max("toxic") > 0).alias("toxic"))
        )
        examples = materialize(unique_texts.withColumn("doc_id", xxhash64("text")))
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    representatives, duplicates = _deduplicate_examples(examples)
    n_toxic, n_texts = representatives.agg(count_if("toxic"), F.count("*")).first()
    candidates = _find_candidate_toxic_words(
        _count_words(examples, duplicates), n_toxic, n_texts
    )
    sampled_ids = materialize(
        bounded_sample(representatives, sample_size, xxhash64("doc_id"))
    )
    sample = examples.join(broadcast(sampled_ids), "doc_id", "left_semi")
    initial_weights = (
        dict.fromkeys(_collect_candidates_by_prefix(sample, candidates), 0.0)
        | _WORD_WEIGHTS
    )
    count_matches = partial(
        _count_matches, ToxicityGrammar(initial_weights, TAG_WEIGHTS)
    )
    match_counts = with_columns(sample, count_matches, _MATCHES_SCHEMA, drop=["text"])
    return _fit_weights(match_counts.toArrow().sort_by("doc_id"), initial_weights)


def _score_texts(
    grammar: ToxicityGrammar, model: ToxicityModel, batch: pa.RecordBatch
) -> list:
    rows = []
    for tokens in map(tokenise, get_texts(batch)):
        matched_clauses = list(grammar.clauses(tokens))
        total_weight = sum(clause.weight for clause in matched_clauses)
        if sum(len(clause.matches) for clause in matched_clauses) == 1:
            total_weight *= model.tag_weights["lone"]
        clauses = [
            (
                " ".join(tokens[start:end]),
                sorted({t for _, tags in matches for t in tags}),
                weight,
            )
            for start, end, matches, weight in matched_clauses
        ]
        rows.append((-math.expm1(-model.background - total_weight), clauses))
    return rows_to_columns(rows, 2)


def _list_words(batch: pa.RecordBatch) -> list:
    return [[list(set(tokenise(text))) for text in get_texts(batch)]]


def _explode_words(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct `word` in each text."""
    with_words = with_columns(texts, _list_words, "words array<string>", drop=["text"])
    return with_words.select(*keys, explode("words").alias("word"))


def _deduplicate_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one example per group and label, and the `component_id` of all near-duplicates."""
    members = examples.select("doc_id", "toxic").join(
        jaccard_components(examples), "doc_id"
    )
    groups = members.groupBy("component_id", "toxic")
    representatives = materialize(
        groups.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    )
    duplicates = members.join(representatives.filter("n = 1"), "doc_id", "left_anti")
    return representatives.select("doc_id", "toxic"), duplicates.select(
        "doc_id", "component_id"
    )


def _count_words(examples: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count all `texts` and `toxic` texts per `word`, counting each group of `duplicates` once."""
    joined = examples.join(duplicates.hint("shuffle_hash"), "doc_id", "left")
    counts = (
        _explode_words(joined, "component_id", "toxic")
        .groupBy("word", "component_id", "toxic")
        .count()
    )
    text_count = when(col("component_id").isNull(), col("count")).otherwise(1)
    toxic_count = when(col("toxic"), text_count).otherwise(0)
    totals = F.sum(toxic_count).alias("toxic"), F.sum(text_count).alias("texts")
    return materialize(counts.groupBy("word").agg(*totals))


def _find_candidate_toxic_words(
    word_counts: DataFrame, n_toxic: int, n_texts: int
) -> DataFrame:
    """Return words and stems seen mostly in toxic texts, more often than any would be by chance."""
    counts = materialize(
        word_counts.filter("texts > 1").unionByName(
            _aggregate_counts_by_stem(word_counts)
        )
    )

    def compute_llr_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (col("texts") * rate))).otherwise(0)

    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    toxic_rate = n_toxic / n_texts
    log_likelihood_ratio = compute_llr_term(toxic, toxic_rate) + compute_llr_term(
        clean, 1 - toxic_rate
    )
    threshold = math.log1p(counts.count())
    is_candidate = (toxic / col("texts") > (1 + toxic_rate) / 2) & (
        log_likelihood_ratio > threshold
    )
    return counts.filter(is_candidate).select("word")


def _collect_candidates_by_prefix(
    sample: DataFrame, candidates: DataFrame
) -> list[str]:
    """Collect candidates sharing a prefix with a word in `sample`, as words with one stem do.

    Any other candidate would get zero weight in the fit, so it need not be collected to the driver.
    """
    prefix = substring("word", 1, SHORTEST_STEM).alias("opening")
    sample_prefixes = _explode_words(sample).select(prefix).distinct()
    matched = candidates.select("word", prefix).join(
        sample_prefixes, "opening", "left_semi"
    )
    return sorted(matched.toArrow()["word"].to_pylist())


def _aggregate_counts_by_stem(word_counts: DataFrame) -> DataFrame:
    """Sum `word_counts` for each stem shared by more than one word."""
    suffix_length = explode(sequence(lit(0), lit(LONGEST_ENDING)))
    stems = word_counts.withColumn("ending", suffix_length).withColumn(
        "stem", left("word", length("word") - col("ending"))
    )
    return (
        stems.filter(length("stem") >= SHORTEST_STEM)
        .groupBy(concat("stem", lit("-")).alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("texts").alias("texts"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )


def _count_matches(grammar: ToxicityGrammar, batch: pa.RecordBatch) -> list:
    match_counts = (
        Counter(
            match
            for clause in grammar.clauses(tokenise(text))
            for match in clause.matches
        )
        for text in get_texts(batch)
    )
    return [
        [
            [(word, " ".join(tags), n) for (word, tags), n in c.items()]
            for c in match_counts
        ]
    ]


def _fit_weights(
    sample: pa.Table, initial_weights: Mapping[str, float]
) -> ToxicityModel:
    """Fit the model weights by expectation maximisation.

    Responsibility for a toxic text is split among its matches in proportion to their weights. A
    word that only co-occurs with real insults therefore gets no weight, unless the other words with
    its stem are insults too.
    """
    is_toxic = sample["toxic"].to_numpy()
    matches, lengths = flatten(sample["matches"].combine_chunks())
    text_idx, _ = explode_indices(lengths)
    vocab = {word: i for i, word in enumerate(initial_weights)}
    word_idx = np.array(
        [vocab[word] for word in matches.field("word").to_pylist()], np.int64
    )
    match_tags = [tags.split() for tags in matches.field("tags").to_pylist()]
    tag_masks = {
        tag: np.array([tag in tags for tags in match_tags], bool) for tag in TAG_WEIGHTS
    }
    prior = np.array(list(initial_weights.values()))
    stems = [
        find_stem(entry.removesuffix("-"), initial_weights) or entry for entry in vocab
    ]
    _, stem_idx = np.unique(stems, return_inverse=True)

    def sum_other_variants(values: np.ndarray) -> np.ndarray:
        return np.bincount(stem_idx, values)[stem_idx] - values

    word_weights, tag_weights, background = np.ones(len(prior)), dict(TAG_WEIGHTS), 0.01
    exposure = matches.field("count").to_numpy().astype(float)
    tag_masks["lone"] = np.bincount(text_idx, exposure)[text_idx] == 1
    for tag, mask in tag_masks.items():
        exposure[mask] *= tag_weights[tag]
    for _ in range(_EM_ITERATIONS):
        weight = exposure * word_weights[word_idx]
        scale = is_toxic / -np.expm1(
            -background - np.bincount(text_idx, weight, len(is_toxic))
        )
        responsibility = weight * scale[text_idx]
        background = np.clip(background * scale.mean(), 1e-4, 0.5)
        total_resp, total_exposure = (
            np.bincount(word_idx, values, len(prior))
            for values in (responsibility, exposure)
        )
        prior_mean = np.maximum(
            prior,
            sum_other_variants(total_resp)
            / (sum_other_variants(total_exposure) + _WORD_PRIOR),
        )
        word_weights = (total_resp + _WORD_PRIOR * prior_mean) / (
            total_exposure + _WORD_PRIOR
        )
        for tag in ("intensified", "negated", "reported", "targeted", "lone"):
            mask = tag_masks[tag]
            exposure[mask] /= tag_weights[tag]
            total_exposure = exposure[mask] @ word_weights[word_idx[mask]] + _TAG_PRIOR
            tag_weights[tag] = (
                float(responsibility[mask].sum() + _TAG_PRIOR * TAG_WEIGHTS[tag])
                / total_exposure
            )
            exposure[mask] *= tag_weights[tag]
    fitted_weights = {
        w: float(weight) for w, weight in zip(vocab, word_weights) if weight > 0.01
    }
    return ToxicityModel(fitted_weights, tag_weights, float(background))
