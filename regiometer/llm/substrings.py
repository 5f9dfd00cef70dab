"""Substring deduplication using seed-and-extend matching.

Winnowing assigns each window of words an anchor: its n-gram with the minimum hash. Equal windows
have the same anchor, so every repeat contains an anchor that occurs more than once. Each such seed
is joined to its anchor's first occurrence, and the match is extended word by word on both sides.

A window that differs from the first occurrence may still duplicate a later one. These few windows
are compared with each other, so no repeat is missed and no all-pairs comparison is needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from regiometer.llm.arrays import (
    explode_indices,
    flatten,
    to_list_array,
    lengths_to_offsets,
    find_runs,
)
from regiometer.llm.frames import (
    map_batches,
    map_groups,
    deduplicate_by_key,
    passing_table,
    with_columns,
    materialize,
)
from regiometer.llm.words import hash_ngrams, split_words
from regiometer.operators.joins import lookup


class _Seeds(NamedTuple):
    """Text `t` has `counts[t]` seeds, each anchoring `n_windows` windows from `first_window`.

    `position` and `first_window` are word offsets in the text; `index` is an offset into `hashes`.
    """

    hashes: np.ndarray
    counts: np.ndarray
    anchor: np.ndarray
    index: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def remove_repeats(
    docs: DataFrame,
    window_words: int = 20,
    anchor_words: int = 10,
    bucket_seeds: int = 8192,
) -> DataFrame:
    """Remove from `text` every span of at least `window_words` words that also starts earlier.

    Words are split on ASCII whitespace and compared by 64-bit hash without normalisation. Earlier
    means in a document with a smaller `doc_id`, or at a lower offset in the same one, and always
    refers to the input. Adds `n_words`, `n_removed` and `repeats`, the maximal removed spans with
    `start` and `end` word offsets. Neither the anchor length (`anchor_words`) nor the number of
    seeds extended at a time (`bucket_seeds`) affects the result.

    Text without repeats, including null text, is returned unchanged. Rows with a null `doc_id` are
    dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are
    preserved unless their name collides with an added column.
    """
    if not 0 < anchor_words < window_words:
        raise ValueError("an anchor needs a word, and must be shorter than a window")
    docs = deduplicate_by_key(docs).drop("repeats")
    texts = docs.select("doc_id", "text")
    sizes = (window_words, anchor_words)

    doc_anchors = map_batches(
        texts, partial(_list_anchors, *sizes), "doc_id long, anchors array<long>"
    )
    with passing_table(doc_anchors) as anchors:
        seeds = materialize(_find_shared_seeds(anchors, bucket_seeds))
    n_seeds = seeds.agg(F.sum(size("seeds"))).first()[0] or 0
    seed_contexts = map_batches(
        texts.join(seeds, "doc_id"),
        partial(_extract_seed_contexts, *sizes),
        "anchor long, parts int, is_first boolean, doc_id long, position int, first_window int, "
        "n_windows int, context binary",
    )
    extended = materialize(
        map_groups(
            [_salt_seeds(seed_contexts, n_buckets=n_seeds // bucket_seeds + 1)],
            ["bucket"],
            partial(_extend_seeds, *sizes),
            "doc_id long, start int, end int, anchor long, rest long",
        )
    )

    spans = extended.filter("anchor IS NULL").unionByName(
        _find_repeats_among_unmatched(extended)
    )
    repeats = spans.groupBy("doc_id").agg(collect_list(struct("start", "end")))
    docs_with_repeats = docs.join(repeats.toDF("doc_id", "repeats"), "doc_id", "left")
    return with_columns(
        docs_with_repeats,
        _remove_repeated_spans,
        "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>",
    )


def _winnow(texts: pa.Array, window: int, anchor: int) -> _Seeds:
    """Select each window's minimum-hash n-gram of `anchor` words, taking the leftmost on ties."""
    words = split_words(texts)
    hashes, text_offsets = words.spaced_hashes(window)
    ngrams = hash_ngrams(hashes, anchor)
    index_mask = np.uint64(2**32 - 1)
    sort_keys = ngrams & ~index_mask | np.arange(len(ngrams), dtype=np.uint64)
    window_min = sort_keys.copy()
    for shift in range(1, window - anchor + 1):
        np.minimum(window_min[:-shift], sort_keys[shift:], out=window_min[:-shift])

    text_idx, start = explode_indices(np.maximum(words.counts - window + 1, 0))
    selected_idx = (window_min[text_offsets[text_idx] + start] & index_mask).astype(
        np.int64
    )
    run_starts, n_windows = find_runs(selected_idx)
    index = selected_idx[run_starts]
    text_idx = text_idx[run_starts]
    counts = np.bincount(text_idx, minlength=len(texts))
    anchors = ngrams[index].view(np.int64)
    return _Seeds(
        hashes,
        counts,
        anchors,
        index,
        index - text_offsets[text_idx],
        start[run_starts],
        n_windows,
    )


def _list_anchors(window: int, anchor: int, batch: pa.RecordBatch) -> list:
    seeds = _winnow(batch["text"], window, anchor)
    return [batch["doc_id"], to_list_array(seeds.anchor, seeds.counts)]


def _find_shared_seeds(anchors: DataFrame, bucket_seeds: int) -> DataFrame:
    """Return each document's `seeds` whose anchor occurs more than once in the corpus.

    `leads` flags whether this is the first document with that anchor, and `parts` is the number of
    salt values to spread the anchor's occurrences over.
    """
    seeds = anchors.select("doc_id", posexplode("anchors").alias("seed", "anchor"))
    counts = seeds.groupBy("anchor").agg(
        count("*").alias("n"), F.min("doc_id").alias("leader")
    )
    shared_seeds = lookup(seeds, materialize(counts.filter("n > 1")), "anchor", "inner")
    seed = struct(
        "seed",
        (col("doc_id") == col("leader")).alias("leads"),
        ceil(4 * col("n") / bucket_seeds).cast("int").alias("parts"),
    )
    return shared_seeds.groupBy("doc_id").agg(collect_list(seed).alias("seeds"))


def _extract_seed_contexts(window: int, anchor: int, batch: pa.RecordBatch) -> list:
    """Return each shared seed with its context word hashes and a first-occurrence flag."""
    seeds = _winnow(batch["text"], window, anchor)
    shared_seeds, counts = flatten(batch["seeds"])
    text_idx, _ = explode_indices(counts)
    seed_idx = (
        lengths_to_offsets(seeds.counts)[text_idx]
        + shared_seeds.field("seed").to_numpy()
    )
    shared_seeds, seed_idx = shared_seeds.take(np.argsort(seed_idx)), np.sort(seed_idx)

    candidates = np.flatnonzero(
        shared_seeds.field("leads").to_numpy(zero_copy_only=False)
    )
    is_first = np.zeros(len(seed_idx), bool)
    is_first[
        candidates[np.unique(seeds.anchor[seed_idx[candidates]], return_index=True)[1]]
    ] = True

    radius = window - anchor
    context_offsets = np.r_[-radius:0, anchor : anchor + radius]
    context = seeds.hashes[seeds.index[seed_idx][:, None] + context_offsets]
    return [
        seeds.anchor[seed_idx],
        shared_seeds.field("parts"),
        is_first,
        batch["doc_id"].take(text_idx),
        *(
            values[seed_idx]
            for values in (seeds.position, seeds.first_window, seeds.n_windows)
        ),
        pa.Array.from_buffers(
            pa.binary(16 * radius), len(seed_idx), [None, pa.py_buffer(context)]
        ),
    ]


def _salt_seeds(seeds: DataFrame, n_buckets: int) -> DataFrame:
    """Add a salt (`part`) and a `bucket`, replicating each anchor's first seed to every salt."""
    all_salts = sequence(lit(0), col("parts") - 1)
    row_salt = array(pmod(F.hash("doc_id", "position"), "parts"))
    salt = explode(when(col("is_first"), all_salts).otherwise(row_salt))
    salted = seeds.withColumn("part", salt).drop("parts", "is_first")
    return salted.withColumn("bucket", pmod(xxhash64("anchor", "part"), n_buckets))


def _extend_seeds(window: int, anchor: int, bucket: pa.RecordBatch) -> list:
    """Extend each seed's match against its anchor's first occurrence, within the seed's windows.

    Returns the repeated spans, followed by the unmatched windows, each with its `anchor` and a hash
    of its remaining words (`rest`).
    """
    keys = ["anchor", "part", "doc_id", "position"]
    bucket = bucket.sort_by([(key, "ascending") for key in keys])
    anchors, salts, doc_ids, position, first_window, n_windows = (
        bucket[name].to_numpy() for name in [*keys, "first_window", "n_windows"]
    )
    radius = window - anchor
    context = np.frombuffer(b"".join(bucket["context"].to_pylist()), np.uint64)
    context = context.reshape(-1, 2 * radius)
    first_idx = np.repeat(*find_runs(anchors, salts))
    is_later = first_idx != np.arange(len(first_idx))

    is_match = context == context[first_idx]
    left = np.logical_and.accumulate(is_match[:, radius - 1 :: -1], axis=1).sum(axis=1)
    right = np.logical_and.accumulate(is_match[:, radius:], axis=1).sum(axis=1)
    start = np.maximum(position - left, first_window)
    end = np.minimum(position + anchor + right, first_window + n_windows - 1 + window)
    matched = pa.table({"doc_id": doc_ids, "start": start, "end": end})

    seed_idx, window_idx = explode_indices(n_windows * is_later)
    window_starts = first_window[seed_idx] + window_idx
    is_unmatched = (window_starts < start[seed_idx]) | (
        window_starts + window > end[seed_idx]
    )
    seed_idx = seed_idx[is_unmatched]
    window_starts = window_starts[is_unmatched]
    offsets = radius - (position[seed_idx] - window_starts)
    rest_hashes = hash_ngrams(
        context[seed_idx[:, None], offsets[:, None] + np.arange(radius)], radius
    )[:, 0]
    unmatched = pa.table(
        {
            "doc_id": doc_ids[seed_idx],
            "start": window_starts,
            "anchor": anchors[seed_idx],
            "rest": rest_hashes.view(np.int64) ^ offsets,
        }
    )
    tables = [matched.filter(is_later & (end - start >= window)), unmatched]
    combined = pa.concat_tables(tables, promote_options="default")
    ends = np.concatenate([tables[0]["end"].to_numpy(), window_starts + window])
    return [
        combined["doc_id"],
        combined["start"],
        ends,
        combined["anchor"],
        combined["rest"],
    ]


def _find_repeats_among_unmatched(extended: DataFrame) -> DataFrame:
    """Return windows that differ from their anchor's first occurrence but match an earlier one."""
    windows = extended.filter("anchor IS NOT NULL")
    join_keys = ["anchor", "rest"]
    position = struct("doc_id", "start")
    counts = windows.groupBy(join_keys).agg(
        count("*").alias("n"), F.min(position).alias("first")
    )
    duplicates = lookup(
        windows, materialize(counts.filter("n > 1")), join_keys, "inner"
    )
    return duplicates.filter(position != col("first")).drop("n", "first")


def _remove_repeated_spans(batch: pa.RecordBatch) -> list:
    """Merge overlapping or adjacent spans, and remove each along with its trailing whitespace."""
    words = split_words(batch["text"])
    spans, counts = flatten(batch["repeats"])
    text_idx, _ = explode_indices(counts)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    text_offsets = lengths_to_offsets(words.counts + 1)
    start_counts, end_counts = (
        np.bincount(
            text_offsets[text_idx] + spans.field(name).to_numpy(),
            minlength=text_offsets[-1],
        )
        for name in ("start", "end")
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    text_idx = np.searchsorted(text_offsets, edges[::2], side="right") - 1
    start = edges[::2] - text_offsets[text_idx]
    end = edges[1::2] - text_offsets[text_idx]

    next_word_starts = np.append(words.starts, len(words.data))[
        words.first[text_idx] + end
    ]
    byte_ends = np.minimum(next_word_starts, words.bounds[text_idx + 1] - 1)
    byte_starts = words.starts[words.first[text_idx] + start]
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for run_start, run_length in zip(*find_runs(text_idx)):
        row_idx = text_idx[run_start]
        span_slice = slice(run_start, run_start + run_length)
        keep_starts = [words.bounds[row_idx], *byte_ends[span_slice]]
        keep_ends = [*byte_starts[span_slice], words.bounds[row_idx + 1] - 1]
        texts[row_idx] = b"".join(
            words.data[a:b] for a, b in zip(keep_starts, keep_ends)
        )

    repeats = pa.StructArray.from_arrays([start, end], ["start", "end"])
    n_removed = np.bincount(text_idx, end - start, batch.num_rows).astype(np.int64)
    return [
        texts,
        words.counts,
        n_removed,
        to_list_array(repeats, np.bincount(text_idx, None, batch.num_rows)),
    ]
