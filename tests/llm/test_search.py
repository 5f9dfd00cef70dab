import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from regiometer.llm.learned_partitions import MAX_IMBALANCE, partition_graph
from regiometer.llm.maxscore import (
    Postings,
    Shard,
    _search_shard,
    quantise,
    search_top_k,
)
from regiometer.llm.neighbours import build_index, measure_recall, search_index
from regiometer.llm.vectors import find_exact_neighbours
from regiometer.sources.literals import create_literal_table
from tests.llm.support import make_embeddings_df
from tests.support import assert_same_rows, rows

EDGE_CASE_VECTORS = [
    *[(0, [1.0, 0.5])] * 2,
    (1, [0.5, 0.0]),
    (2, [0.5]),
    (3, [0.0, 0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [math.nan, 1.0]),
    (7, [math.inf, 1.0]),
    (8, [-1.0, 0.0, 9.0]),
    (None, [1.0, 1.0]),
]


def make_edge_case_vectors(spark):
    df = create_literal_table(
        spark, EDGE_CASE_VECTORS, "vec_id long, embedding array<float>"
    )
    return df.withColumns(
        dict.fromkeys(["part", "terms", "score", "rank"], lit("extra"))
    )


def generate_clustered_vectors(n_vectors, spread):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 16))
    points = centroids[rng.integers(20, size=n_vectors)]
    return (points + spread * rng.normal(size=points.shape)).astype(np.float32)


def brute_force_top_k(matrix, k):
    results = []
    for query in range(0, len(matrix), 20):
        scores = (matrix * matrix[query]).sum(axis=1).tolist()
        candidates = sorted(
            set(range(len(matrix))) - {query}, key=lambda row: (-scores[row], row)
        )
        results += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(candidates[:k], 1)
        ]
    return results


def test_exact_neighbours_break_ties_among_duplicates_by_id(spark):
    matrix = generate_clustered_vectors(600, 0.5)
    matrix[::3] = matrix[0]
    df = make_embeddings_df(spark, matrix.tolist())
    result_df = find_exact_neighbours(df, df.filter("vec_id % 20 = 0"), 20)
    assert_same_rows(rows(result_df), brute_force_top_k(matrix.astype(float), 20))


@pytest.mark.parametrize(("spread", "most_probes"), [(0.3, 12), (30, 40)])
def test_index_meets_recall_target_within_probe_limit(spark, spread, most_probes):
    matrix = generate_clustered_vectors(4000, spread)
    df = make_embeddings_df(spark, matrix.tolist())
    index = build_index(df, parts=64, sample_size=2048)
    queries_df = df.filter("vec_id % 20 = 0")
    actual = {
        (query, row): score
        for query, _, row, score in rows(search_index(index, queries_df))
    }
    expected = {
        (query, row): score
        for query, _, row, score in brute_force_top_k(matrix.astype(float), 20)
    }
    hits = expected.keys() & actual.keys()
    assert measure_recall(index, queries_df) == len(hits) / len(expected) >= 0.9
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in hits
    )
    assert (index.rows.count(), len(actual)) == (4000, len(expected))
    assert index.probes <= most_probes


def test_search_returns_k_neighbours_with_small_partitions(spark):
    df = make_embeddings_df(spark, generate_clustered_vectors(300, 0.05).tolist())
    result_df = search_index(build_index(df, k=1), df, k=100)
    assert rows(result_df.groupBy("query_id").count(), "count") == [(100,)] * 300


def test_partitions_are_balanced_and_colocate_neighbours():
    matrix = generate_clustered_vectors(1000, 0.2)
    matrix[::3] = matrix[0]
    neighbours = np.argsort(((matrix[:, None] - matrix) ** 2).sum(axis=2), axis=1)[
        :, 1:6
    ]
    edges = np.stack([np.repeat(np.arange(1000), 5), neighbours.ravel()], axis=1)
    partition_ids = partition_graph(matrix, edges, 10)
    assert np.bincount(partition_ids).max() <= MAX_IMBALANCE * 100
    source, target = edges[edges[:, 0] % 3 > 0].T
    assert np.mean(partition_ids[source] == partition_ids[target]) > 0.8


def test_index_handles_edge_case_vectors(spark):
    df = make_edge_case_vectors(spark)
    result_df = search_index(build_index(df), df.filter("vec_id % 3 = 0"))
    assert rows(result_df) == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 8, -1.0)]


@pytest.mark.parametrize(
    ("scale", "shard_rows"), [(64, 8192), (64, 100), (1, 150), (1, 10)]
)
def test_maxscore_matches_brute_force(spark, scale, shard_rows):
    matrix = generate_clustered_vectors(600, 1.0)
    matrix[::3] = matrix[0]
    df = quantise(make_embeddings_df(spark, matrix.tolist()), scale)
    result_df = search_top_k(df, df.filter("vec_id % 20 = 0"), 20, shard_rows)
    assert rows(result_df) == brute_force_top_k(
        np.floor(scale * matrix.astype(float)).astype(int), 20
    )


def make_shard(*sparse_vectors):
    entries = [
        [{"term": t, "weight": w} for t, w in terms.items()] for terms in sparse_vectors
    ]
    return Shard(pa.record_batch({"vec_id": range(len(entries)), "terms": entries}))


def test_maxscore_skips_postings_of_non_essential_terms():
    shard = make_shard(*({0: 1, 1: 100 + n} if n < 5 else {0: 1} for n in range(5000)))
    ids, scores = shard.search(np.array([0, 1]), np.array([1, 1]), k=2, without=4)
    assert (list(ids), list(scores)) == ([3, 2], [104, 103])
    assert shard.postings_read < 20


@pytest.mark.parametrize("largest", [3, 2**29])
def test_maxscore_handles_sparse_and_dense_terms_with_signed_weights(largest):
    rng = np.random.default_rng(largest)
    mask = rng.random((400, 30)) < np.linspace(0.01, 1, 30)
    matrix = rng.integers(-largest, largest, mask.shape) * mask
    shard = make_shard(
        *({term: w for term, w in enumerate(row) if w} for row in matrix.tolist())
    )
    for query in matrix[:40]:
        ids, scores = shard.search(
            query.nonzero()[0], query[query != 0], k=5, without=-1
        )
        assert list(ids) == list(np.argsort(-(matrix @ query), kind="stable")[:5])
        assert list(scores) == list(matrix[ids] @ query)


def run_search_and_brute_force(matrix, ids, k):
    """Return the shard search and brute-force results, using every row as a query."""
    entries = [
        [{"term": t, "weight": w} for t, w in enumerate(r) if w]
        for r in matrix.tolist()
    ]
    batch = pa.record_batch({"vec_id": ids, "terms": entries})
    expected = []
    for query, scores in zip(ids, (matrix @ matrix.T).tolist()):
        candidates = sorted(
            (-score, row) for row, score in zip(ids, scores) if row != query
        )
        expected += [(query, row, -score) for score, row in candidates[:k]]
    return list(zip(*_search_shard(k, batch, batch))), expected


def test_maxscore_shares_index_scans_across_queries(monkeypatch):
    calls, original_add_to = [], Postings.add_to
    monkeypatch.setattr(
        Postings, "add_to", lambda *args: calls.append(original_add_to(*args))
    )
    matrix = np.random.default_rng(1).integers(-30, 30, (200, 300))
    actual, expected = run_search_and_brute_force(matrix, list(range(200)), k=5)
    assert actual == expected
    assert len(calls) < 20


@pytest.mark.parametrize("largest", [5, 2**13, 2**28])
def test_maxscore_is_exact_with_duplicate_vectors_empty_rows_and_duplicate_ids(largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-3, 3, (150, 20)) * (
        rng.random((150, 20)) < np.linspace(0, 1, 20)
    )
    # Produce scores whose differences are below floating-point precision at their magnitude.
    matrix[::2, -1] += largest
    matrix[::7], matrix[::11] = matrix[1], 0
    actual, expected = run_search_and_brute_force(
        matrix, [n - (n % 22 == 11) * 11 for n in range(150)], k=4
    )
    assert actual == expected


def test_maxscore_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        make_shard({0: 2**40}).search(np.array([0]), np.array([2**40]), k=1, without=-1)


def test_maxscore_handles_edge_case_vectors(spark):
    df = quantise(make_edge_case_vectors(spark), scale=2)
    assert rows(search_top_k(df, df.filter("vec_id % 3 = 0"), k=3)) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, 0),
        (3, 1, 0, 0),
        (3, 2, 1, 0),
        (3, 3, 2, 0),
    ]
