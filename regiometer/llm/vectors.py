"""Blockwise vector search that bounds the number of rows and queries each task holds in memory."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from regiometer.llm.arrays import explode_indices, flatten, find_runs
from regiometer.llm.frames import map_groups, deduplicate_by_key
from regiometer.sources.literals import create_literal_table

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for vectors with only finite values, deduplicated by id."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return deduplicate_by_key(
        vectors.select("vec_id", "embedding").filter(is_finite), "vec_id", "embedding"
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as float64 rows, truncated or zero-padded to `width` (default: the longest)."""
    values, lengths = flatten(vectors)
    matrix = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)))
    matrix[explode_indices(lengths)] = values.to_numpy()
    return matrix[:, :width]


def blockwise_top_k(
    rows: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence],
    score_type: str,
    k: int,
    block_sizes: tuple[int, int] = (ROWS_PER_BLOCK, QUERIES_PER_BLOCK),
) -> DataFrame:
    """Return the top `k` rows per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and a low-cardinality `part` column; queries only match rows with
    the same `part`. Within each part, both inputs are hashed into blocks by id, and `search_fn`
    returns the top rows for each pair of blocks. Results are merged by descending score, with ties
    broken by ascending `vec_id`.
    """
    counts = [dict(df.groupBy("part").count().collect()) for df in (rows, queries)]
    block_counts = [
        (part, *(-(-count[part] // size) for count, size in zip(counts, block_sizes)))
        for part in counts[0].keys() & counts[1].keys()
    ]
    blocks_df = create_literal_table(
        rows.sparkSession, block_counts, "part int, row_block long, query_block long"
    )

    def assign_blocks(df: DataFrame, hash_col: str, copy_col: str) -> DataFrame:
        blocked = df.join(broadcast(blocks_df), "part")
        blocked = blocked.withColumn(hash_col, pmod(xxhash64("vec_id"), hash_col))
        return blocked.withColumn(
            copy_col, explode(sequence(lit(0), col(copy_col) - 1))
        )

    candidates = map_groups(
        [
            assign_blocks(rows, "row_block", "query_block"),
            assign_blocks(queries, "query_block", "row_block"),
        ],
        ["part", "row_block", "query_block"],
        search_fn,
        f"query_id long, vec_id long, score {score_type}",
    )
    ranked = candidates.select("query_id", _rank().alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force k-nearest-neighbour search by inner product, excluding self-matches."""
    inputs = [df.withColumn("part", lit(0)) for df in (vectors, queries)]
    return blockwise_top_k(*inputs, partial(nearest_in_block, k), "double", k)


def nearest_in_block(k: int, rows: pa.RecordBatch, queries: pa.RecordBatch) -> list:
    """Return the top `k` rows by inner product for each query, excluding self-matches.

    Matrix multiplication may round identical rows differently, so it is only used to select
    candidates. These are then rescored by summing the dimensions in order.
    """
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_matrix = as_matrix(rows["embedding"])
    query_matrix = as_matrix(queries["embedding"], row_matrix.shape[1])
    not_self = query_ids[:, None] != row_ids
    approx_scores = np.where(not_self, query_matrix @ row_matrix.T, -np.inf)
    kth_score = np.partition(approx_scores, -min(k, len(row_ids)), axis=1)[
        :, -min(k, len(row_ids))
    ]
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max(initial=0)
    )
    query_idx, row_idx = np.nonzero(
        not_self & (approx_scores >= (kth_score - tolerance)[:, None])
    )

    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(query_matrix.T, row_matrix.T):
        scores += query_values[query_idx] * row_values[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[explode_indices(find_runs(query_idx)[1])[1] < k]
    return [query_ids[query_idx[top_k]], row_ids[row_idx[top_k]], scores[top_k]]


def _rank() -> Column:
    return row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
