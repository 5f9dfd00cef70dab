import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit

from regiometer.llm import jaccard, shingle_sets
from regiometer.llm.jaccard import jaccard_components, jaccard_groups
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_random_text,
    words_of,
)
from tests.support import rows


def brute_force_jaccard_groups(texts, shingle_size, threshold_percent):
    tokenized = [words_of((text or "").encode().lower().decode()) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    component_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            n_links[a] += 1
            n_links[b] += 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(range(len(texts)), map(len, shingles), component_ids, n_links))


def make_corpus():
    rng = random.Random(1)
    footer = generate_random_text(rng, 12)
    base_text = generate_random_text(rng, 150)
    long_text = generate_random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(90)]
    texts += [
        f"{generate_random_text(rng, rng.randrange(4), 3)} {footer}" for _ in range(40)
    ]
    for template in (footer, generate_random_text(rng, 12)):
        texts += [f"{template} {generate_random_text(rng, 2)}" for _ in range(3)]
    texts += [generate_random_text(rng, rng.randrange(25), 2) for _ in range(60)]
    for length in (20, 60, 200):
        texts.append(generate_random_text(rng, length))
        for _ in range(12):
            texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        None,
        "",
        " \n",
        "Één A",
        "ÉéN\ta",
        "één a",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 50)])
def test_groups_and_links_match_brute_force(spark, size, percent):
    actual = jaccard_groups(documents(spark, make_corpus()), size, percent)
    assert rows(actual) == brute_force_jaccard_groups(make_corpus(), size, percent)


def test_finds_all_links_across_shards_and_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(shingle_sets, "TEXT_BYTES_PER_BUCKET", 50_000)
    actual = jaccard_groups(documents(spark, make_corpus()), 5, 80, shard_tokens=1500)
    assert rows(actual) == brute_force_jaccard_groups(make_corpus(), 5, 80)


def test_pruning_pairs_within_dense_clusters_preserves_components(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_CROWDED_SHARDS", 4)
    rng = random.Random(2)
    texts, base_text = make_corpus(), generate_random_text(rng, 150)
    # Build gradually diverging clusters, with some members connected by only one or two links
    # and others disconnected.
    for _ in range(4):
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(70)
        ]
        base_text = apply_random_edits(rng, base_text, 5)
    actual = jaccard_components(documents(spark, texts), 5, 80, shard_tokens=800)
    assert rows(actual) == [row[:3] for row in brute_force_jaccard_groups(texts, 5, 80)]


def test_connects_near_duplicate_cluster_with_few_probes_per_document(
    spark, monkeypatch
):
    rng = random.Random(3)
    probe_counts = []
    original_probe_shards = jaccard._probe_shards
    base_text = generate_random_text(rng, 300)
    texts = [apply_random_edits(rng, base_text, 3) for _ in range(2000)]

    def spy_probe_shards(sets, routes, *args):
        probe_counts.append(routes.count())
        assert sets.select("shard").distinct().count() > 30
        return original_probe_shards(sets, routes, *args)

    monkeypatch.setattr(jaccard, "_probe_shards", spy_probe_shards)
    actual = jaccard_components(documents(spark, texts), shard_tokens=16_000)
    assert rows(actual.groupBy("component_id").count()) == [(0, len(texts))]
    assert sum(probe_counts) < 4 * len(texts)


def test_counts_links_in_large_templated_group_without_pairwise_comparison(spark):
    template = generate_random_text(random.Random(12), 60)
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), concat(lit(f"{template} no"), "id").alias("text")
    )
    assert rows(jaccard_groups(docs).drop("doc_id").distinct()) == [(57, 0, 29_999)]


def test_similarity_threshold_is_inclusive(spark):
    text_specs = [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in text_specs
    ]
    actual = jaccard_groups(documents(spark, texts), shingle_words=1, percent=85)
    assert rows(actual, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_handles_edge_case_rows(spark):
    expected = [(1, 0, 1, 0), (2, 0, 2, 0), (3, 1, 3, 0), (4, 1, 4, 0)]
    assert rows(jaccard_groups(make_edge_case_documents(spark))) == expected
    assert rows(jaccard_components(make_edge_case_documents(spark))) == [
        row[:3] for row in expected
    ]
