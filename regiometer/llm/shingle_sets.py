"""Build each document's set of word shingles, globally ordered from rare to common.

Shingles that occur in exactly the same documents are merged into one token, weighted by the number
of shingles. A shingle unique to one document cannot overlap and only contributes to the set size.
The result is far smaller than the text and preserves all overlaps.

A set of documents is identified by a fingerprint (`holders`): the sum of their id hashes. Sums can
be pre-aggregated, so even a shingle that occurs in every document is shuffled only once per batch.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    octet_length,
    size,
    sort_array,
    struct,
)

from regiometer.llm.arrays import explode_indices, mix64, to_list_array, find_runs
from regiometer.llm.frames import map_batches, map_groups, materialize
from regiometer.llm.words import hash_ngrams, split_words

# Shingles are counted in one bucket per this many bytes of text, which bounds task memory.
TEXT_BYTES_PER_BUCKET = 8 << 20

_POSTINGS = (
    "bucket long, shingles array<long>, holders array<long>, counts array<int>, "
    "members array<struct<holders: long, doc_id: long, size: long>>"
)
_COUNTED = "holders long, token long, weight long, doc_id long, size long"


def build_ordered_sets(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set `size`, and `tokens` and `weights` for those sharing shingles."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes // TEXT_BYTES_PER_BUCKET + 1
    # Fingerprints depend on batch boundaries, so a retried task must produce the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    postings = map_batches(
        sorted_texts,
        partial(_build_shingle_postings, shingle_words, n_buckets),
        _POSTINGS,
    )
    shingle_counts = materialize(
        map_groups([postings], ["bucket"], _count_shingles, _COUNTED)
    )

    members = shingle_counts.filter("doc_id IS NOT NULL").select(
        "holders", "doc_id", "size"
    )
    tokens_by_fingerprint = (
        shingle_counts.filter("token IS NOT NULL")
        .repartition("holders")
        .groupBy("holders", "token")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("holders")
        .agg(collect_list(struct("token", "weight")).alias("tokens"))
    )
    doc_tokens = (
        members.join(tokens_by_fingerprint, "holders", "left")
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"), flatten(collect_list("tokens")).alias("tokens")
        )
        .withColumn("tokens", sort_array("tokens"))
        .select("doc_id", "size", "tokens.token", "tokens.weight")
        .toDF("doc_id", "size", "tokens", "weights")
    )
    return members.filter("size IS NOT NULL").drop("holders"), doc_tokens.filter(
        size("tokens") > 0
    )


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle, text index) pairs. A too-short text is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes, text_offsets = words.spaced_hashes(shingle_words)
    text_idx, pos = explode_indices(
        np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    )
    shingles = hash_ngrams(hashes, shingle_words)[text_offsets[text_idx] + pos]
    unique_shingles, shingle_idx = np.unique(shingles, return_inverse=True)
    pairs = np.sort(shingle_idx * len(texts) + text_idx)
    shingle_idx, text_idx = np.divmod(pairs[find_runs(pairs)[0]], len(texts))
    return unique_shingles[shingle_idx], text_idx


def _build_shingle_postings(
    shingle_words: int, n_buckets: int, batch: pa.RecordBatch
) -> list:
    """Return the batch's shingles, their document-set fingerprints and the set members, by bucket.

    Each document is also emitted as a singleton set, along with its shingle count (`size`).
    """
    doc_ids = batch["doc_id"].to_numpy()
    id_hashes = mix64(doc_ids).view(np.int64)
    shingles, text_idx = _distinct_shingles(batch["text"], shingle_words)
    starts, counts = find_runs(shingles)
    shingles, fingerprints = shingles[starts].view(np.int64), np.add.reduceat(
        id_hashes[text_idx], starts
    )

    shared_idx = np.flatnonzero(counts > 1)
    representatives = shared_idx[
        np.unique(fingerprints[shared_idx], return_index=True)[1]
    ]
    set_idx, pos = explode_indices(counts[representatives])
    sizes = pa.array(np.bincount(text_idx, minlength=len(doc_ids)))
    member_fingerprints = np.concatenate(
        [id_hashes, fingerprints[representatives][set_idx]]
    )
    members = pa.StructArray.from_arrays(
        [
            member_fingerprints,
            np.concatenate(
                [doc_ids, doc_ids[text_idx[starts[representatives][set_idx] + pos]]]
            ),
            pa.concat_arrays([sizes, pa.nulls(len(pos), pa.int64())]),
        ],
        ["holders", "doc_id", "size"],
    )

    # For better shuffle compression, keep equal fingerprints adjacent and send singletons as ids.
    fingerprints = np.where(counts == 1, doc_ids[text_idx[starts]], fingerprints)
    bucket = shingles % n_buckets
    member_bucket = member_fingerprints % n_buckets
    order = np.argsort(bucket << 32 | fingerprints & 0xFFFFFFFF)
    buckets = np.union1d(bucket, member_bucket)

    def count_per_bucket(bucket_ids: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.sort(bucket_ids), buckets), append=len(bucket_ids)
        )

    bucket_sizes = count_per_bucket(bucket)
    columns = [
        to_list_array(values[order], bucket_sizes)
        for values in (shingles, fingerprints, counts)
    ]
    return [
        buckets,
        *columns,
        to_list_array(
            members.take(member_bucket.argsort()), count_per_bucket(member_bucket)
        ),
    ]


def _count_shingles(bucket: pa.RecordBatch) -> list:
    """Compute token weights for each per-batch fingerprint, passing member rows through."""
    shingles, fingerprints, counts = (
        bucket[name].flatten().to_numpy() for name in ("shingles", "holders", "counts")
    )
    order = np.argsort(shingles)
    fingerprints = np.where(
        counts == 1, mix64(fingerprints).view(np.int64), fingerprints
    )[order]
    starts, lengths = find_runs(shingles[order])
    doc_freq = np.add.reduceat(counts[order], starts, dtype=np.int64)
    shared_idx = np.flatnonzero(doc_freq > 1)

    # The top byte holds the log-scaled document frequency, so tokens sort from rare to common.
    freq_bin = (3 * np.log2(doc_freq[shared_idx])).astype(np.int64)
    tokens = freq_bin << 56 | np.add.reduceat(fingerprints, starts)[shared_idx] & (
        2**56 - 1
    )
    token_idx, pos = explode_indices(lengths[shared_idx])
    pairs = pa.table(
        {
            "holders": fingerprints[starts[shared_idx][token_idx] + pos],
            "token": tokens[token_idx],
        }
    )
    weights = pairs.group_by(["holders", "token"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    members = pa.Table.from_struct_array(bucket["members"].flatten())
    combined = pa.concat_tables([weights, members], promote_options="default")
    return combined.select(["holders", "token", "count_all", "doc_id", "size"]).columns
