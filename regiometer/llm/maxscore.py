"""Exact top-k search over weighted terms with MaxScore (Turtle and Flood, 1995).

Rows are split into shards. Each shard has an inverted index that stores the minimum and maximum
weight of every term, which bound that term's contribution to a score. Query terms whose combined
upper bounds are well below the k-th best score are non-essential: they alone cannot put a row in
the top k. Only the postings of essential terms are traversed, for a batch of queries at a time.
Non-essential terms are then looked up for each candidate as long as it can still reach the top k.
Weights may be negative.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, struct, transform

from regiometer.llm.arrays import (
    explode_indices,
    flatten,
    lengths_to_offsets,
    find_runs,
)
from regiometer.llm.frames import rows_to_columns
from regiometer.llm.vectors import (
    ROWS_PER_BLOCK,
    filter_finite_vectors,
    blockwise_top_k,
)

# Queries are searched in small batches, so many can share one copy of a shard.
_QUERIES_PER_TASK = 2048
_QUERIES_PER_PASS = 64
_TERMS_PER_PRODUCT = 128

_TOP_CANDIDATES_PER_RESULT = 4

# A weight lookup costs far more than a sequential read. If non-essential terms could contribute
# nearly all of the k-th best score, few rows would be pruned, so cap them at this fraction of it.
_NON_ESSENTIAL_FRACTION = 1 / 4
_TERMS_PER_LOOKUP = 16


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise vectors to `vec_id` and `terms`, with `weight = floor(scale * x)` per index `term`.

    Drops null vectors, vectors with a null or non-finite component, and rows with a null `vec_id`.
    Deduplicates by `vec_id`, keeping the greatest vector. Other columns are ignored.
    A zero or empty vector has no terms and scores 0 against every vector.
    """
    terms = transform(
        "embedding",
        lambda x, index: struct(
            index.cast("long").alias("term"),
            floor(scale * x.cast("double")).alias("weight"),
        ),
    )
    nonzero_terms = F.filter(terms, lambda term: term["weight"] != 0)
    return filter_finite_vectors(vectors).select("vec_id", nonzero_terms.alias("terms"))


def search_top_k(
    rows: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the top `k` integer inner products per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs must have unique `vec_id`s and `terms` as produced by `quantise`. Self-matches by id
    are excluded, and ties are broken by the smaller `vec_id`. The job fails if weights are large
    enough that a score could overflow a long.
    """
    inputs = [
        df.select("vec_id", "terms", lit(0).alias("part")) for df in (rows, queries)
    ]
    block_sizes = (shard_rows, _QUERIES_PER_TASK)
    return blockwise_top_k(*inputs, partial(_search_shard, k), "long", k, block_sizes)


class Postings:
    """Posting weights for all terms, which are indexed from 0.

    Terms that occur in at least half of the rows are stored in a dense matrix, without row
    indices. Every other term has a sparse posting list of row indices and weights.
    """

    def __init__(
        self, rows: np.ndarray, weights: np.ndarray, counts: np.ndarray, n_rows: int
    ):
        is_dense = 2 * counts >= n_rows
        offsets = lengths_to_offsets(counts)
        self.lengths = np.where(is_dense, n_rows, counts)
        self._lines = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        weight_type = _choose_exact_dtype(
            max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        )
        self._common = np.zeros((is_dense.sum(), n_rows), weight_type)
        self._lists = {}
        for term, (dense_idx, start, stop) in enumerate(
            zip(self._lines, offsets, offsets[1:])
        ):
            if dense_idx >= 0:
                self._common[dense_idx, rows[start:stop]] = weights[start:stop]
            else:
                self._lists[term] = rows[start:stop], weights[start:stop].astype(
                    weight_type
                )

    def add_to(
        self, scores: np.ndarray, queries: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Add each query's weighted term contributions to its row of `scores`, in place."""
        dense_queries = np.zeros((len(queries), len(self._common)), scores.dtype)
        for query_scores, dense_query, (terms, query_weights) in zip(
            scores, dense_queries, queries
        ):
            dense_idx = self._lines[terms]
            query_weights = query_weights.astype(scores.dtype)
            np.add.at(
                dense_query, dense_idx[dense_idx >= 0], query_weights[dense_idx >= 0]
            )
            for term, query_weight in zip(
                terms[dense_idx < 0].tolist(), query_weights[dense_idx < 0]
            ):
                rows, weights = self._lists[term]
                query_scores[rows] += query_weight * weights.astype(
                    scores.dtype, copy=False
                )
        (active_idx,) = dense_queries.any(axis=0).nonzero()
        for start in range(0, len(active_idx), _TERMS_PER_PRODUCT):
            dense_idx = active_idx[start : start + _TERMS_PER_PRODUCT]
            scores += dense_queries[:, dense_idx] @ self._common[dense_idx].astype(
                scores.dtype, copy=False
            )

    def weights_of(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the weights of `terms` in `rows` as a `(len(terms), len(rows))` matrix."""
        dense_idx = self._lines[terms]
        result = np.zeros((len(terms), len(rows)), np.int64)
        dense_offsets = dense_idx[dense_idx >= 0, None] * self._common.shape[1]
        result[dense_idx >= 0] = self._common.take(dense_offsets + rows)
        for term_idx in (dense_idx < 0).nonzero()[0]:
            posting_rows, weights = self._lists[terms[term_idx]]
            positions = posting_rows[:-1].searchsorted(rows)
            result[term_idx] = np.where(
                posting_rows[positions] == rows, weights[positions], 0
            )
        return result


class QueryPlan(NamedTuple):
    """A query's terms and weights by descending upper bound, with suffix sums of those bounds."""

    terms: np.ndarray
    weights: np.ndarray
    bound_from: np.ndarray
    largest_score: float
    without: int

    @property
    def opening(self) -> int:
        return len(self.terms) // 2

    def part(
        self, start: int, stop: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.terms[start:stop], self.weights[start:stop]


class Shard:
    """An inverted index over rows sorted by id."""

    def __init__(self, batch: pa.RecordBatch):
        batch = batch.sort_by("vec_id")
        self.ids = batch["vec_id"].to_numpy()
        entries, lengths = flatten(batch["terms"])
        terms = entries.field("term").to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = explode_indices(lengths)[0][order]
        weights = entries.field("weight").to_numpy()[order]
        starts, counts = find_runs(terms[order])
        self._terms = terms[order[starts]]
        del order
        self._postings = Postings(rows, weights, counts, len(self.ids))
        self._least = np.minimum.reduceat(weights, starts).clip(max=0)
        self._greatest = np.maximum.reduceat(weights, starts).clip(min=0)
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int
    ) -> tuple:
        """Return the ids and scores of the top `k` rows, excluding the id `without`."""
        return self.search_together([(terms, weights, without)], k)[0]

    def search_together(self, queries: Sequence[tuple], k: int) -> list[tuple]:
        """Run `search` for a batch of `(terms, weights, without)` queries, sharing index scans."""
        plans = [self._plan(*query) for query in queries]
        score_type = _choose_exact_dtype(max(plan.largest_score for plan in plans))
        scores = np.zeros((len(plans), len(self.ids)), score_type)
        self._traverse(scores, [plan.part(0, plan.opening) for plan in plans])
        thresholds = [
            self._threshold(plan, query_scores, k)
            for plan, query_scores in zip(plans, scores)
        ]
        n_essential = [
            max(
                plan.opening,
                np.count_nonzero(
                    plan.bound_from[:-1] >= _NON_ESSENTIAL_FRACTION * threshold
                ),
            )
            for plan, threshold in zip(plans, thresholds)
        ]
        self._traverse(
            scores, [plan.part(plan.opening, n) for plan, n in zip(plans, n_essential)]
        )
        return [
            self._best(*args, k) for args in zip(plans, scores, thresholds, n_essential)
        ]

    def _plan(self, terms: np.ndarray, weights: np.ndarray, without: int) -> QueryPlan:
        positions = self._terms.searchsorted(terms)
        is_indexed = self._terms.searchsorted(terms, "right") > positions
        terms = positions[is_indexed]
        weights = weights[is_indexed]
        min_weights = self._least[terms]
        max_weights = self._greatest[terms]
        max_abs_score = np.abs(weights * 1.0) @ (max_weights * 1.0 - min_weights)
        if max_abs_score >= 2.0**63:
            raise OverflowError("the scores of a query may not fit a long")
        bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = (-bounds).argsort(kind="stable")
        prefix_sums = lengths_to_offsets(bounds[order])
        return QueryPlan(
            terms[order],
            weights[order],
            prefix_sums[-1] - prefix_sums,
            max_abs_score,
            without,
        )

    def _threshold(self, plan: QueryPlan, scores: np.ndarray, k: int) -> float:
        """Lower-bound the k-th best score by fully scoring the top first-pass candidates."""
        count = min(_TOP_CANDIDATES_PER_RESULT * k, len(scores))
        candidates = scores.argpartition(-count)[-count:]
        candidates = candidates[self.ids[candidates] != plan.without]
        if len(candidates) < k:
            return -math.inf
        full_scores = scores[candidates].astype(np.int64) + self._probe(
            candidates, *plan.part(plan.opening)
        )
        return int(np.sort(full_scores)[-k])

    def _best(
        self,
        plan: QueryPlan,
        scores: np.ndarray,
        threshold: float,
        n_scored: int,
        k: int,
    ) -> tuple:
        """Add the terms after the first `n_scored` to the partial scores and return the top `k`."""
        (rows,) = (scores >= threshold - int(plan.bound_from[n_scored])).nonzero()
        rows = rows[self.ids[rows] != plan.without]
        scores = scores[rows].astype(np.int64)
        for start in range(n_scored, len(plan.terms), _TERMS_PER_LOOKUP):
            stop = min(start + _TERMS_PER_LOOKUP, len(plan.terms))
            scores += self._probe(rows, *plan.part(start, stop))
            competitive = scores >= threshold - int(plan.bound_from[stop])
            rows = rows[competitive]
            scores = scores[competitive]
        top_k = (-scores).argsort(kind="stable")[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def _traverse(
        self, scores: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._postings.add_to(scores, queries)
        traversed_terms = np.concatenate([terms for terms, _ in queries])
        self.postings_read += self._postings.lengths[traversed_terms].sum()

    def _probe(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        self.postings_read += len(rows) * len(terms)
        return weights @ self._postings.weights_of(rows, terms)


def _choose_exact_dtype(magnitude: float) -> type:
    """Choose a dtype exact for integers up to `magnitude`, preferring floats for fast matmul."""
    return (
        np.float32
        if magnitude < 2**24
        else np.float64 if magnitude < 2**53 else np.int64
    )


def _search_shard(k: int, rows: pa.RecordBatch, queries: pa.RecordBatch) -> list:
    shard, results = Shard(rows), []
    entries, lengths = flatten(queries["terms"])
    splits = lengths_to_offsets(lengths)[1:-1]
    terms, weights = (
        np.split(entries.field(name).to_numpy(), splits) for name in ("term", "weight")
    )
    for query_batch in batched(
        zip(terms, weights, queries["vec_id"].to_pylist()), _QUERIES_PER_PASS
    ):
        for (*_, query_id), (ids, scores) in zip(
            query_batch, shard.search_together(query_batch, k)
        ):
            results.append((np.full(len(ids), query_id), ids, scores))
    return [np.concatenate(column) for column in rows_to_columns(results, 3)]
