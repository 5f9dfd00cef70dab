"""An exact Jaccard self-join of documents on word shingles, using sharded prefix trees.

Sets that are equal, or differ only in shingles that no other document has, are deduplicated.
Each remaining set is indexed in the prefix tree of one size-bounded shard, co-located with similar
sets. A set then probes only the shards with a candidate that passes the prefix filter. Each pair is
thus compared at most once, and instead of all matching pairs a task returns only link counts and
one link per document that keeps its component connected.

Counting links requires comparing every candidate pair. Finding the components does not: once most
of a large near-duplicate cluster is known to be connected, its members skip each other's shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from regiometer.llm.arrays import explode_indices, mix64, lengths_to_offsets, find_runs
from regiometer.llm.frames import (
    clears_working_tables,
    map_groups,
    deduplicate_by_key,
    passing_table,
    with_columns,
    materialize,
)
from regiometer.llm.prefix_tree import SetBatch, find_similar_sets
from regiometer.llm.shingle_sets import build_ordered_sets
from regiometer.operators.graphs import connected_components
from regiometer.operators.joins import lookup
from regiometer.operators.local_components import label_components

# Fixed storage overhead per set, in tokens. This bounds the number of sets in a shard.
_ROOM_PER_SET = 64

# A token is hot when its sets would fill more shards than this; fewer do not justify an extra pass.
_CROWDED_SHARDS = 32

_BY_SIMILARITY = ["home", "second_home", "doc_id"]


@clears_working_tables
def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    shard_tokens: int = 1 << 17,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its
    distinct shingles of `shingle_words` words, or all its words as one shingle if it has fewer. Two
    documents are linked when their Jaccard similarity is at least `percent`%, and `component_id` is
    the smallest `doc_id` in the connected component. Shingles are compared by 64-bit hashes.
    `shard_tokens` bounds a task's memory and does not affect the result.

    A text that is null or has no words has an empty set and no links. Rows with a null `doc_id` are
    dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    sizes, digests, sets = _build_distinct_sets(
        docs, shingle_words, percent, shard_tokens
    )
    routes = _route_to_shards(sets, _build_prefix_index(sets), percent)
    links = _probe_shards(sets, routes, percent, shard_tokens)
    return _build_document_results(
        sizes, digests, _summarize_links_by_digest(sets, links, percent)
    )


@clears_working_tables
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    shard_tokens: int = 1 << 17,
) -> DataFrame:
    """Return the same result as `jaccard_groups`, including edge cases, but without `n_links`.

    Use it to remove near duplicates: runtime for a large cluster scales with its size, not with
    its number of links. If such clusters exist, a first pass connects them with one probe per
    member. A second pass runs the full join, skipping pairs that are already in the same cluster.
    """
    sizes, digests, sets = _build_distinct_sets(
        docs, shingle_words, percent, shard_tokens
    )
    index = _build_prefix_index(sets)
    hot_token_shards = _find_hot_token_shards(index, shard_tokens)
    if hot_token_shards.isEmpty():
        links = _probe_shards(
            sets, _route_to_shards(sets, index, percent), percent, shard_tokens
        )
    else:
        links = _find_spanning_links(sets, hot_token_shards, percent, shard_tokens)
    return _build_document_results(
        sizes, digests, _summarize_links_by_digest(sets, links, percent)
    ).drop("n_links")


def _build_distinct_sets(
    docs: DataFrame, shingle_words: int, percent: int, shard_tokens: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's `size`, each candidate's `digest`, and one sharded set per digest."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity is a percentage above 0"
        )
    sizes, shared_sets = build_ordered_sets(
        deduplicate_by_key(docs.select("doc_id", "text")), shingle_words
    )
    candidates = materialize(_select_candidates(shared_sets, percent))
    representatives = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    annotated_sets = with_columns(
        candidates.join(representatives, ["doc_id", "digest"]),
        partial(_compute_prefixes_and_minhashes, percent),
        "probe_prefix int, index_prefix int, home long, second_home long",
        sized_by=None,
    )
    return (
        sizes,
        candidates.select("doc_id", "digest"),
        _assign_shards(annotated_sets, shard_tokens),
    )


def _build_document_results(
    sizes: DataFrame, digests: DataFrame, groups: DataFrame
) -> DataFrame:
    return sizes.join(lookup(digests, groups, "digest"), "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _set_storage_cost() -> Column:
    return size("tokens") + _ROOM_PER_SET


def _explode_prefix(length_col: str) -> Column:
    return explode(F.slice("tokens", 1, col(length_col))).alias("token")


def _shared_size() -> Column:
    return aggregate("weights", lit(0).cast("long"), lambda acc, weight: acc + weight)


def _select_candidates(shared_sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets with enough shared shingles to reach the threshold, and add their `digest`.

    Sets with the same digest, such as mail-merge letters, are equally similar to any other set.
    """
    digest = unhex(sha2(struct("size", "tokens").cast("string"), 256))
    candidates = shared_sets.filter(100 * _shared_size() >= percent * col("size"))
    return candidates.withColumn("digest", digest)


def _assign_shards(
    sets: DataFrame, shard_tokens: int, *leading_sort_keys: str
) -> DataFrame:
    """Assign each set a `shard`, range-partitioning and sorting to co-locate similar sets."""
    sort_keys = [*leading_sort_keys, *_BY_SIMILARITY]
    split_batch = partial(_split_into_shards, shard_tokens)
    with passing_table(sets) as table:
        sorted_sets = table.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return materialize(
            with_columns(sorted_sets, split_batch, "shard long", sized_by=None)
        )


def _compute_prefixes_and_minhashes(percent: int, batch: pa.RecordBatch) -> list:
    """Compute each set's prefix lengths and its two smallest weighted MinHashes past the prefixes.

    For two linked sets, the probe prefix of the larger overlaps the index prefix of the smaller.
    """
    sets = SetBatch(batch)
    set_idx, _ = explode_indices(sets.lengths)
    remaining = sets.remaining(set_idx, np.arange(len(set_idx)))
    sizes = sets.sizes[set_idx]
    in_probe = 100 * remaining >= percent * sizes
    in_index = (100 + percent) * remaining >= 2 * percent * sizes
    starts = sets.offsets[:-1]

    weighted_hashes = -np.log((mix64(sets.tokens) + 1.0) / 2.0**64) / sets.weights
    ends_in_prefix = 100 * (remaining - sets.weights) >= percent * sizes
    ranked_tokens = sets.tokens[np.lexsort((weighted_hashes, ends_in_prefix, set_idx))]
    prefix_lengths = [
        np.add.reduceat(mask, starts, dtype=np.int32) for mask in (in_probe, in_index)
    ]
    return [
        *prefix_lengths,
        ranked_tokens[starts],
        ranked_tokens[starts + (sets.lengths > 1)],
    ]


def _split_into_shards(shard_tokens: int, batch: pa.RecordBatch) -> list:
    """Split consecutive sets into shards by storage cost. A shard's id is its first `doc_id`."""
    costs = batch["tokens"].value_lengths().to_numpy() + _ROOM_PER_SET
    starts, lengths = find_runs(lengths_to_offsets(costs)[:-1] // shard_tokens)
    return [np.repeat(batch["doc_id"].to_numpy()[starts], lengths)]


def _build_prefix_index(sets: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the smallest set, maximum size and total storage cost per `token` and `shard`."""
    return materialize(
        sets.withColumn("room", _set_storage_cost())
        .select(
            "shard",
            "size",
            "doc_id",
            "room",
            *extra_keys,
            _explode_prefix("index_prefix")
        )
        .groupBy("token", "shard", *extra_keys)
        .agg(
            F.min(struct("size", "doc_id")).alias("least"),
            F.max("size").alias("largest"),
            F.sum("room").alias("load"),
        )
    )


def _route_to_shards(
    sets: DataFrame, index: DataFrame, percent: int, *extra_keys: str
) -> DataFrame:
    """Route each set to the shards with a smaller set that passes the prefix and size filters."""
    probes = sets.select(
        "doc_id",
        "size",
        _set_storage_cost().alias("room"),
        *extra_keys,
        _explode_prefix("probe_prefix")
    )
    matches = lookup(probes, index, ["token", *extra_keys], "inner")
    has_smaller = col("least") < struct("size", "doc_id")
    candidates = matches.filter(
        has_smaller & (100 * col("largest") >= percent * col("size"))
    )
    return candidates.select("doc_id", "room", "shard").distinct()


def _find_hot_token_shards(index: DataFrame, shard_tokens: int) -> DataFrame:
    """Return the hot tokens in `index`, each with only the shard of its smallest set."""
    token_stats = index.groupBy("token").agg(
        F.min(struct("least", "largest", "shard")).alias("place"),
        F.sum("load").alias("load"),
    )
    hot_tokens = token_stats.filter(col("load") > _CROWDED_SHARDS * shard_tokens)
    return materialize(hot_tokens.select("token", "place.*"))


def _find_spanning_links(
    sets: DataFrame, places: DataFrame, percent: int, shard_tokens: int
) -> DataFrame:
    """Find links that span every component, in two passes.

    The first connects clusters via the hot-token shards in `places`; the second finds the rest.
    """
    routes = _route_to_shards(sets, places, percent)
    first_routes = routes.groupBy("doc_id", "room").agg(F.min("shard").alias("shard"))
    cluster_links = _probe_shards(sets, first_routes, percent, shard_tokens)
    sets = _assign_shards(
        _with_large_components(sets, cluster_links, shard_tokens), shard_tokens, "crowd"
    )
    remaining_links = _probe_shards(
        sets, _route_across_components(sets, percent), percent, shard_tokens
    )
    return cluster_links.union(remaining_links)


def _with_large_components(
    sets: DataFrame, links: DataFrame, shard_tokens: int
) -> DataFrame:
    """Add each set's component in `links` as `crowd`, or null if it would not fill a shard."""
    members = _find_components(links).toDF("doc_id", "crowd")
    costs = (
        sets.join(members, "doc_id")
        .groupBy("crowd")
        .agg(F.sum(_set_storage_cost()).alias("room"))
    )
    large_components = materialize(
        costs.filter(col("room") >= shard_tokens).select("crowd")
    )
    return sets.join(
        lookup(members, large_components, "crowd", "left_semi"), "doc_id", "left"
    )


def _route_across_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return all routes except those within a large component, pruning per component, not set."""
    index = _build_prefix_index(sets, "crowd").withColumnRenamed("crowd", "owner")
    unassigned = sets.filter("crowd IS NULL")
    members = sets.filter("crowd IS NOT NULL")
    probe_tokens = materialize(
        members.select("crowd", _explode_prefix("probe_prefix")).distinct()
    )
    cross_index = materialize(
        lookup(index, probe_tokens, "token", "inner").filter("NOT crowd <=> owner")
    )
    return _route_to_shards(unassigned, index, percent).union(
        _route_to_shards(members, cross_index, percent, "crowd")
    )


def _probe_shards(
    sets: DataFrame, routes: DataFrame, percent: int, shard_tokens: int
) -> DataFrame:
    """Probe each shard's prefix tree with its routed sets, in blocks no larger than a shard."""
    routes = materialize(routes)
    block_counts = materialize(
        routes.groupBy("shard").agg(
            ceil(F.sum("room") / shard_tokens).alias("n_blocks")
        )
    )
    set_cols = ["doc_id", "size", "copies", "tokens", "weights"]
    indexed = sets.join(block_counts, "shard").select(
        "shard",
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("block"),
        *set_cols
    )
    probes = lookup(
        routes.join(sets.select(set_cols), "doc_id"), block_counts, "shard"
    ).select("shard", pmod(xxhash64("doc_id"), "n_blocks").alias("block"), *set_cols)
    schema = "doc_id long, linked_to long, n_links long"
    link_sets = partial(_link_sets, percent)
    return materialize(
        map_groups([indexed, probes], ["shard", "block"], link_sets, schema)
    )


def _link_sets(percent: int, shard: pa.RecordBatch, block: pa.RecordBatch) -> list:
    """Return each linked set's id, component root and link count within this shard and block."""
    indexed, probes = SetBatch(shard), SetBatch(block)
    linked = np.zeros((shard.num_rows, block.num_rows), bool)
    for set_idx, matching_probes in find_similar_sets(indexed, probes, percent):
        linked[set_idx, matching_probes] = True
    sizes = indexed.sizes[:, None]
    ids = indexed.ids[:, None]
    linked &= (sizes < probes.sizes) | (sizes == probes.sizes) & (ids < probes.ids)

    doc_ids, nodes = np.unique(
        np.concatenate([indexed.ids, probes.ids]), return_inverse=True
    )
    set_idx, probe_idx = np.nonzero(linked)
    left = nodes[set_idx]
    right = nodes[shard.num_rows + probe_idx]
    n_links = np.zeros_like(doc_ids)
    np.add.at(n_links, left, block["copies"].to_numpy()[probe_idx])
    np.add.at(n_links, right, shard["copies"].to_numpy()[set_idx])
    roots = doc_ids[label_components(left, right, len(doc_ids))]
    return [column[n_links > 0] for column in (doc_ids, roots, n_links)]


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "linked_to").toDF("a", "b"))


def _summarize_links_by_digest(
    sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return the `component_id` and per-document `n_links` for each `digest` that has links."""
    leaders = _find_components(links)
    component_ids = materialize(
        leaders.groupBy("leader").agg(F.min("code").alias("component_id"))
    )
    components = lookup(leaders, component_ids, "leader").withColumnRenamed(
        "code", "doc_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    duplicates_are_linked = (100 + percent) * _shared_size() >= 2 * percent * col(
        "size"
    )
    n_duplicate_links = when(duplicates_are_linked, col("copies") - 1).otherwise(0)
    return materialize(
        sets.select("doc_id", "digest", n_duplicate_links.alias("among_copies"))
        .join(components, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            coalesce("component_id", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("among_copies")).alias("n_links"),
        )
        .filter("n_links > 0")
    )
