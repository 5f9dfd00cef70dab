"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet (2016).

Masking an identifier is not enough when it can be inferred from other terms. An entity `c` has
information content `IC(c) = -log p(c)`, of which a term `t` reveals
`PMI(c, t) = log(p(c | t) / p(c))`. The ratio `PMI / IC` is the term's disclosure: 0 if the term is
independent of `c`, and 1 if it only occurs with `c`. Probabilities are relative document
frequencies over the whole corpus.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count_distinct,
    explode,
    least,
    log,
    struct,
    try_divide,
    xxhash64,
)

from regiometer.llm.arrays import explode_indices, to_list_array, find_runs
from regiometer.llm.frames import (
    rows_to_columns,
    map_batches,
    deduplicate_by_key,
    with_columns,
    materialize,
)
from regiometer.llm.identifiers import IDENTIFIER_RULES, Span, find_identifiers
from regiometer.llm.words import NON_PUNCTUATION_TABLE, WordSpans, split_words
from regiometer.operators.joins import lookup


class MaskingPolicy(NamedTuple):
    """Thresholds that determine which terms are masked and how.

    A term and an entity co-occur when they appear in the same document, at any distance. Rare words
    co-occur by chance, so at least `min_texts` distinct texts are required. A term is replaced by
    its class once its disclosure reaches `generalise_from`. At `remove_from`, the class is redacted
    too.
    """

    min_texts: int = 2
    generalise_from: float = 0.95
    remove_from: float = 1.0


def sanitise(docs: DataFrame, policy: MaskingPolicy = MaskingPolicy()) -> DataFrame:
    """Mask all identifiers in `text`, and mask terms that disclose one in every document.

    Adds `spans` with each masked span's `kind` and its `start` and `end` in the original text,
    ordered by kind and then start. The kinds are `email`, `ip`, `card` and `phone`; `name`,
    `number` and `word` for generalised terms; and `removed`. Each span is replaced by its kind in
    brackets, and overlapping spans share a single replacement.

    Texts without spans, including nulls, are unchanged. Drops rows with a null `doc_id` and
    deduplicates by `doc_id`, keeping the greatest text. Columns other than `spans` are kept.
    """
    docs = deduplicate_by_key(docs).drop("spans")
    disclosing_terms = materialize(find_disclosing_terms(docs, policy))
    matches = lookup(_explode_document_terms(docs), disclosing_terms, "term", "inner")
    terms_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct("term", "disclosure"))
    )
    annotated_docs = docs.join(
        materialize(terms_by_doc.toDF("doc_id", "spans")), "doc_id", "left"
    )
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return with_columns(annotated_docs, partial(_mask_texts, policy), schema)


def find_disclosing_terms(
    docs: DataFrame, policy: MaskingPolicy = MaskingPolicy()
) -> DataFrame:
    """Return each hashed `term` the policy masks, with its maximum `disclosure` over all entities.

    `docs` must have one row per `doc_id`. Entities and terms are only ever stored as hashes. Terms
    that only occur inside identifiers are omitted, since masking the identifiers covers them.
    """
    schema = (
        "doc_id long, text_hash binary, entities array<binary>, terms array<long>, "
        "enclosed array<long>"
    )
    entity_docs = materialize(
        map_batches(docs.select("doc_id", "text"), _list_mentions, schema)
    )
    mentions = _find_frequent_entity_mentions(entity_docs, policy.min_texts)
    doc_terms = entity_docs.select("doc_id", explode("terms").alias("term"))
    doc_terms = lookup(
        doc_terms,
        _count_document_frequencies(docs, entity_docs, policy.min_texts),
        "term",
        "inner",
    )
    information_content = log(docs.count() / col("n_entity"))

    def compute_disclosure(n_both: Column) -> Column:
        # An entity present in every document has zero information content, so this returns null.
        return 1 - try_divide(log(col("n_term") / n_both), information_content)

    # The co-occurrence count cannot exceed the smaller document frequency, which prunes most pairs.
    may_disclose = (
        compute_disclosure(least("n_entity", "n_term")) >= policy.generalise_from
    )
    cooccurrences = (
        doc_terms.join(mentions, "doc_id")
        .filter(may_disclose)
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_both"), count_distinct("text_hash").alias("n_texts"))
        .filter(col("n_texts") >= policy.min_texts)
    )
    terms = cooccurrences.groupBy("term").agg(
        F.max(compute_disclosure(col("n_both"))).alias("disclosure")
    )
    return terms.filter(col("disclosure") >= policy.generalise_from)


def _find_frequent_entity_mentions(entity_docs: DataFrame, min_texts: int) -> DataFrame:
    """Return mentions of entities that occur in at least `min_texts` distinct texts.

    `n_entity` is the document frequency. Entities with identical document sets, as in a copied
    address list, are disclosed by the same terms, so only one representative is kept.
    """
    mentions = entity_docs.select(
        "doc_id", "text_hash", explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        count_distinct("text_hash").alias("n_texts"),
        bit_xor(xxhash64("doc_id")).alias("documents"),
    )
    by_doc_set = entity_stats.filter(col("n_texts") >= min_texts).groupBy(
        "documents", "n_entity"
    )
    representatives = materialize(
        by_doc_set.agg(F.min("entity").alias("entity")).drop("documents")
    )
    return materialize(lookup(mentions, representatives, "entity", "inner"))


def _count_document_frequencies(
    docs: DataFrame, entity_docs: DataFrame, min_texts: int
) -> DataFrame:
    """Count documents per `term` as `n_term`, excluding rare and identifier-only terms."""
    counts = (
        _explode_document_terms(docs).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    identifier_terms = entity_docs.select(explode("enclosed").alias("term"))
    identifier_terms = identifier_terms.groupBy("term").agg(
        F.count("*").alias("n_term")
    )
    frequent_terms = counts.filter(col("n_term") >= min_texts)
    return materialize(
        frequent_terms.join(identifier_terms, ["term", "n_term"], "left_anti")
    )


def _explode_document_terms(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `term` in each document."""
    schema = "doc_id long, terms array<long>"
    terms_by_doc = map_batches(docs.select("doc_id", "text"), _list_terms, schema)
    return terms_by_doc.select("doc_id", explode("terms").alias("term"))


def _split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric terms, preserving code point offsets."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), NON_PUNCTUATION_TABLE)


def _list_terms(batch: pa.RecordBatch) -> list:
    terms = _split_terms(batch["text"])
    hashes = terms.hashes().view(np.int64)
    for start, count in zip(terms.first, terms.counts):
        hashes[start : start + count].sort()
    row_idx, _ = explode_indices(terms.counts)
    distinct_idx, _ = find_runs(row_idx, hashes)
    counts = np.bincount(row_idx[distinct_idx], minlength=batch.num_rows)
    return [batch["doc_id"], to_list_array(hashes[distinct_idx], counts)]


def _locate_terms(texts: pa.Array, rows: list[int]) -> dict[int, np.ndarray]:
    """Map each of `rows` to an array of `(term hash, start, end)`, with offsets in code points."""
    terms = _split_terms(texts.take(pa.array(rows, pa.int64())))
    continuations = np.flatnonzero(np.frombuffer(terms.data, np.uint8) >> 6 == 0b10)
    bounds, starts, ends = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (terms.bounds, terms.starts, terms.ends)
    )
    text_starts = np.repeat(bounds[:-1], terms.counts)
    table = np.stack(
        [terms.hashes().view(np.int64), starts - text_starts, ends - text_starts],
        axis=1,
    )
    return dict(zip(rows, np.split(table, terms.first[1:])))


def _find_identifiers_by_row(texts: pa.Array) -> dict[int, list[tuple[Span, str]]]:
    """Map each row containing identifiers to their spans and values, ordered by kind and start."""
    matches: dict[int, list] = {}
    for rule in IDENTIFIER_RULES:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            for match in find_identifiers(texts[row].as_py(), rule):
                matches.setdefault(row, []).append(match)
    return matches


def _list_mentions(batch: pa.RecordBatch) -> list:
    """List the entities, terms and identifier-only terms of each document that has entities."""
    matches = _find_identifiers_by_row(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    entity_docs = []
    for row, terms in _locate_terms(batch["text"], list(matches)).items():
        hashes, starts, ends = np.ascontiguousarray(terms.T)
        is_standalone = np.ones(len(hashes), bool)
        for span, _ in matches[row]:
            is_standalone[
                starts.searchsorted(span.start) : ends.searchsorted(span.end, "right")
            ] = False
        entities = sorted({xxhash.xxh3_128_digest(value) for _, value in matches[row]})
        text_hash = xxhash.xxh3_64_digest(batch["text"][row].as_buffer())
        identifier_terms = np.setdiff1d(hashes[~is_standalone], hashes[is_standalone])
        entity_docs.append(
            (doc_ids[row], text_hash, entities, np.unique(hashes), identifier_terms)
        )
    return rows_to_columns(entity_docs, 5)


def _mask_texts(policy: MaskingPolicy, batch: pa.RecordBatch) -> list:
    """Return masked texts and their spans. On input, `spans` holds the disclosing terms."""
    texts = batch["text"].to_pylist()
    disclosing_terms = batch["spans"].to_pylist()
    matches = _find_identifiers_by_row(batch["text"])
    spans = [
        [span for span, _ in matches.get(row, [])] for row in range(batch.num_rows)
    ]
    rows = [row for row, terms in enumerate(disclosing_terms) if terms]
    for row, terms in _locate_terms(batch["text"], rows).items():
        disclosure = {
            entry["term"]: entry["disclosure"] for entry in disclosing_terms[row]
        }
        spans[row] += sorted(
            Span(
                _choose_mask(texts[row][start:end], disclosure[term], policy),
                start,
                end,
            )
            for term, start, end in terms[
                np.isin(terms[:, 0], list(disclosure))
            ].tolist()
        )
    return [
        [
            _apply_masks(text, row_spans) if row_spans else text
            for text, row_spans in zip(texts, spans)
        ],
        spans,
    ]


def _choose_mask(term: str, disclosure: float, policy: MaskingPolicy) -> str:
    if disclosure >= policy.remove_from:
        return "removed"
    if term.isdigit():
        return "number"
    return "name" if term.istitle() else "word"


def _apply_masks(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
