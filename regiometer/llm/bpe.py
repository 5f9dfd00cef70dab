"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

Long texts are split at fixed offsets into overlapping chunks, which are pre-tokenized in parallel.
A chunk may start inside a pre-token, so its first boundaries are unreliable. However, the split
pattern has no lookbehind, so once adjacent chunks share a boundary, later boundaries also match.
The first shared boundary is the stitch point, and the segments between stitch points are encoded
in parallel.
"""

from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    collect_list,
    lag,
    length,
    lit,
    sort_array,
    struct,
)

from regiometer.llm.arrays import to_list_array
from regiometer.llm.frames import (
    rows_to_columns,
    map_batches,
    deduplicate_by_key,
    get_texts,
    with_columns,
    materialize,
)
from regiometer.llm.vocabulary import ID_TYPE, SPLIT_PATTERN, Encoder, Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, packed as little-endian uint32 values.

    The ids do not depend on the chunk or overlap size. Adjacent chunks with no shared boundary in
    their overlap, such as within a very long word, are encoded as one segment. Texts that fit in a
    single chunk skip stitching and are not shuffled.

    Null or empty text produces no ids. Rows with a null `doc_id` are dropped, and duplicate
    `doc_id`s are resolved by keeping the greatest text. Other columns are ignored.
    """
    if not 0 < overlap_chars < chunk_chars or chunk_chars < 4:
        raise ValueError("a chunk needs four characters, and more than its overlap")
    texts = deduplicate_by_key(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    encode_batch = partial(_encode_texts, Encoder(docs.sparkSession, vocabulary))
    is_long = length("text") > chunk_chars

    stitch_points = materialize(
        _find_stitch_points(texts.filter(is_long), chunk_chars, overlap_chars)
    )
    segments = map_batches(
        texts.filter(is_long).join(stitch_points, "doc_id"),
        _split_at_stitch_points,
        "doc_id long, start long, text string",
    ).repartition("doc_id", "start")
    ordered_ids = sort_array(collect_list(struct("start", "ids")))["ids"]
    encoded = with_columns(segments, encode_batch, "ids binary", drop=["text"])
    encoded_long_docs = with_columns(
        encoded.groupBy("doc_id").agg(ordered_ids.alias("ids")),
        _join_ids,
        "ids binary",
        sized_by=None,
    )
    return with_columns(
        texts.filter(~is_long), encode_batch, "ids binary", drop=["text"]
    ).union(encoded_long_docs)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column containing the concatenated bytes of the tokens in `ids`.

    The result is binary because a token may end mid-character. Null `ids` decode to empty bytes.
    The result is null if any id is missing from the vocabulary.
    """
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens |= {rank: text.encode() for text, rank in vocabulary.special.items()}
    lookup_table = pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
    )
    tokens_bc = encoded.sparkSession.sparkContext.broadcast(lookup_table)
    return with_columns(
        encoded, partial(_decode_ids, tokens_bc), "decoded binary", sized_by="ids"
    )


def _find_stitch_points(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Return, per document, the first pre-token boundary shared by each pair of adjacent chunks."""
    chunks = map_batches(
        texts,
        partial(_split_into_chunks, size, overlap),
        "doc_id long, start long, text string",
    )
    boundaries = with_columns(
        chunks.repartition("doc_id", "start"),
        partial(_find_overlap_boundaries, size, overlap),
        "head array<long>, tail array<long>",
        drop=["text"],
    )
    previous_tail = lag("tail").over(Window.partitionBy("doc_id").orderBy("start"))
    stitch_points = boundaries.withColumn(
        "stitch", array_min(array_intersect(previous_tail, "head"))
    )
    return stitch_points.groupBy("doc_id").agg(
        sort_array(collect_list("stitch")).alias("stitches")
    )


def _split_into_chunks(size: int, overlap: int, batch: pa.RecordBatch) -> list:
    chunks = [
        (doc_id, start, text[start : start + size + overlap])
        for doc_id, text in zip(batch["doc_id"].to_pylist(), get_texts(batch))
        for start in range(0, len(text), size)
    ]
    return rows_to_columns(chunks, 3)


def _find_overlap_boundaries(size: int, overlap: int, batch: pa.RecordBatch) -> list:
    """Return the pre-token boundaries in each chunk's leading and trailing overlaps."""
    boundaries = []
    for start, text in zip(batch["start"].to_pylist(), get_texts(batch)):
        # The last two pre-tokens may be truncated, and whitespace splitting depends on the text
        # that follows, so a stitch point cannot be placed after either.
        pretokens = regex.findall(SPLIT_PATTERN, text)[:-2]
        ends = [
            e
            for e, tok in zip(accumulate(map(len, pretokens)), pretokens)
            if not tok.isspace()
        ]
        head = [start + end for end in ends if end < overlap]
        boundaries.append((head, [start + end for end in ends if end > size]))
    return rows_to_columns(boundaries, 2)


def _split_at_stitch_points(batch: pa.RecordBatch) -> list:
    segments = [
        (doc["doc_id"], start, doc["text"][start:end])
        for doc in batch.to_pylist()
        for start, end in pairwise([0, *doc["stitches"], len(doc["text"])])
    ]
    return rows_to_columns(segments, 3)


def _encode_texts(encoder: Encoder, batch: pa.RecordBatch) -> list:
    return [[encoder(text) for text in get_texts(batch)]]


def _join_ids(batch: pa.RecordBatch) -> list:
    return [pc.binary_join(batch["ids"], b"")]


def _decode_ids(tokens: Broadcast, batch: pa.RecordBatch) -> list:
    packed = batch["ids"].fill_null(b"")
    ids = np.frombuffer(b"".join(packed.to_pylist()), ID_TYPE)
    counts = pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
    unknown_id = len(tokens.value) - 1
    return [
        pc.binary_join(
            to_list_array(tokens.value.take(np.minimum(ids, unknown_id)), counts), b""
        )
    ]
