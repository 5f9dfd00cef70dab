"""Pack tokenised documents into as few training sequences as possible.

Run `split_into_pieces`, `pack_pieces` and `assemble_sequences` in that order. Packing is planned
for the whole corpus from a histogram of lengths, and a join assigns each piece to its slot.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from regiometer.functions.columns import named
from regiometer.llm.frames import (
    rows_to_columns,
    map_batches,
    deduplicate_by_key,
    get_texts,
    materialize,
)
from regiometer.llm.packing_plan import Layout, plan_layouts
from regiometer.llm.vocabulary import ID_TYPE, Encoder, Vocabulary
from regiometer.session import SHUFFLE_PARTITIONS
from regiometer.sources.literals import create_literal_table

CAPACITY = 2048

# Pairs of (group count, fraction of capacity above which a piece is large). Rounding few pieces
# minimises waste for smooth length distributions, but a very common length needs to be included
# in the configuration LP too.
SCHEMES = ((256, 1 / 3), (128, 1 / 12))

_SLOTS_SCHEMA = (
    "length long, first long, count long, repeats long, sequence_id long, offset long"
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the packed `ids`. The first piece
    of a split document holds the remainder, and the others are full.

    A null or empty text yields one piece containing `end_id`. Drops rows with a null `doc_id` and
    deduplicates by `doc_id`, keeping the greatest text. Other columns are ignored.
    """
    return map_batches(
        deduplicate_by_key(docs.select("doc_id", "text")),
        partial(
            _tokenise_and_split,
            Encoder(docs.sparkSession, vocabulary),
            capacity,
            end_id,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    schemes: Sequence[tuple[int, float]] = SCHEMES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are kept.
    Builds a plan for each of the grouping `schemes` and uses the one with the fewest sequences.
    Pieces of equal length are assigned in an order that depends only on `doc_id` and `piece`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = struct(*map(named, pieces.columns)).alias("row")
    hashed = materialize(
        pieces.select("length", xxhash64("doc_id", "piece").alias("lot"), row)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plans = (plan_layouts(histogram, capacity, *scheme) for scheme in schemes)
    layouts = min(plans, key=lambda plan: sum(layout.count for layout in plan))
    # Safe to broadcast: the layout count is bounded by the number of lengths and groups, not pieces.
    slots = broadcast(
        create_literal_table(
            pieces.sparkSession, list(_iter_slots(layouts)), _SLOTS_SCHEMA
        )
    )
    slot_idx = col("rank") - col("first")
    assigned = (
        _rank_within_length(hashed)
        .join(slots, "length")
        .filter((slot_idx >= 0) & (slot_idx < col("count")))
    )
    return assigned.select(
        "row.*",
        (col("sequence_id") + call_function("div", slot_idx, col("repeats"))).alias(
            "sequence_id"
        ),
        (col("offset") + slot_idx % col("repeats") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _tokenise_and_split(
    encoder: Encoder, capacity: int, end_id: int, batch: pa.RecordBatch
) -> list:
    end_token = np.array([end_id], ID_TYPE).tobytes()
    pieces = []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), get_texts(batch)):
        ids = np.frombuffer(encoder(text) + end_token, ID_TYPE)
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return rows_to_columns(pieces, 5)


def _iter_slots(layouts: Sequence[Layout]) -> Iterator[tuple]:
    """Yield `_SLOTS_SCHEMA` rows, each assigning `count` pieces of one length from rank `first`."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.contents:
            first_rank = next_rank.get(length, 0)
            yield length, first_rank, layout.count * repeats, repeats, sequence_id, offset
            next_rank[length] = first_rank + layout.count * repeats
            offset += length * repeats
        sequence_id += layout.count


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` per length, using hash buckets to avoid skew on common lengths."""
    bucket_bits = int(pieces.sparkSession.conf.get(SHUFFLE_PARTITIONS)).bit_length() + 2
    bucketed = pieces.withColumn("slice", shiftright("lot", 64 - bucket_bits))
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    bucket_sizes = bucketed.groupBy("length", "slice").count()
    bucket_offsets = bucket_sizes.select(
        "length", "slice", rows_before.alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "slice").orderBy(
        "lot", "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "slice"]).withColumn("rank", rank)
