"""Approximate nearest neighbour search by inner product, using learned partitions.

The k-NN graph of a sample is split into balanced partitions, and a small classifier is trained to
predict them. It assigns each vector to its most probable partition and routes each query to its
top few partitions, where all vectors are scored exactly.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    exists,
    explode,
    lit,
    xxhash64,
)

from regiometer.llm.arrays import to_list_array
from regiometer.llm.frames import bounded_sample, with_columns, materialize
from regiometer.llm.learned_partitions import Router, fit_router, partition_graph
from regiometer.llm.vectors import (
    as_matrix,
    find_exact_neighbours,
    filter_finite_vectors,
    nearest_in_block,
    blockwise_top_k,
)

_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class PartitionIndex:
    """Valid vectors labelled by `part`, the partition sizes, and the number of probes per query."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    parts: int = 128,
    sample_size: int = 8192,
    n_tuning_queries: int = 512,
) -> PartitionIndex:
    """Index all vectors using a router fitted on at most `sample_size` of them.

    The probe count is the smallest at which `n_tuning_queries` sampled vectors achieve a recall@k
    of `target_recall` against the full table. It is low for clustered data and increases
    automatically for data with little structure. Small samples get fewer than `parts` partitions.

    Drops null or zero vectors, vectors with a null or non-finite component, and rows with a null
    `vec_id`. Deduplicates by `vec_id`, keeping the greatest vector. Shorter vectors are
    zero-padded, and other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    router = _fit_router_on_sample(_sample_vectors(vectors, sample_size, seed=0), parts)
    rows = materialize(
        with_columns(vectors, partial(_file, router), "part int", sized_by=None)
    )
    counts = dict(rows.groupBy("part").count().collect())
    sizes = np.array([counts.get(part, 0) for part in range(len(router.output_bias))])
    index = PartitionIndex(rows, router, sizes, probes=len(sizes))
    tuning_queries = _sample_vectors(vectors, n_tuning_queries, seed=1)
    return replace(
        index, probes=_estimate_probe_count(index, tuning_queries, k, target_recall)
    )


def search_index(index: PartitionIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return `k` approximate nearest neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

    Queries are preprocessed as in `build_index`, and self-matches by id are excluded. The score is
    the double-precision inner product, with ties broken by the smaller `vec_id`. A query probes
    additional partitions if its initial ones contain too few vectors.
    """
    routed = materialize(_route_queries(index, _filter_valid_vectors(queries), k))
    probes = routed.withColumn("part", explode("part"))
    return blockwise_top_k(
        index.rows, probes, partial(nearest_in_block, k), "double", k
    )


def measure_recall(index: PartitionIndex, queries: DataFrame, k: int = 20) -> float:
    """Return the index's recall@k for `queries`, or 1 if they have no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    ground_truth = find_exact_neighbours(
        index.rows, _filter_valid_vectors(queries), k
    ).select(join_keys)
    joined = ground_truth.join(search_index(index, queries, k), join_keys, "left")
    n_found, n_true = joined.agg(count("rank"), count("*")).first()
    return n_found / n_true if n_true else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors.filter(exists("embedding", lambda x: x != 0)))


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    return materialize(bounded_sample(vectors, size, xxhash64("vec_id", lit(seed))))


def _fit_router_on_sample(sample: DataFrame, parts: int) -> Router:
    nodes = sample.toArrow().sort_by("vec_id")
    vectors = (
        as_matrix(nodes["embedding"].combine_chunks()) if nodes else np.ones((1, 1))
    )
    graph = (
        find_exact_neighbours(sample, sample, _GRAPH_DEGREE)
        .select("query_id", "vec_id")
        .toArrow()
    )
    edges = np.searchsorted(nodes["vec_id"].to_numpy(), np.stack(graph.columns, axis=1))
    n_parts = min(parts, len(vectors) // _MIN_SAMPLES_PER_PARTITION + 1)
    return fit_router(vectors, edges, partition_graph(vectors, edges, n_parts), n_parts)


def _file(router: Router, batch: pa.RecordBatch) -> list:
    return [router.ranked_parts(as_matrix(batch["embedding"], router.width))[:, 0]]


def _route_queries(index: PartitionIndex, queries: DataFrame, k: int) -> DataFrame:
    """Add a `part` array column with each query's most probable partitions."""
    route = partial(_route_batch, index.router, index.sizes, index.probes, k)
    return with_columns(queries, route, "part array<int>", sized_by=None)


def _route_batch(
    router: Router, sizes: np.ndarray, probes: int, k: int, batch: pa.RecordBatch
) -> list:
    parts = router.ranked_parts(as_matrix(batch["embedding"], router.width))
    rows_before = sizes[parts].cumsum(axis=1) - sizes[parts]
    probe_mask = (np.arange(len(sizes)) < probes) | (rows_before <= k)
    return [to_list_array(parts[probe_mask], probe_mask.sum(axis=1))]


def _estimate_probe_count(
    index: PartitionIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Estimate how many partitions `queries` must probe to reach `target_recall`."""
    rankings = (
        _route_queries(index, queries, k)
        .select("vec_id", "part")
        .toDF("query_id", "ranking")
    )
    ground_truth = find_exact_neighbours(index.rows, queries, k).join(
        rankings, "query_id"
    )
    neighbours = index.rows.join(broadcast(ground_truth), "vec_id")
    depths = (
        neighbours.select(array_position("ranking", col("part"))).toArrow().column(0)
    )
    return (
        int(np.quantile(depths, target_recall, method="higher")) if len(depths) else 1
    )
