import random

import pyarrow as pa
import pytest

from regiometer.llm.prefix_tree import SetBatch, build_tree, find_similar_sets


def make_weighted_sets(token_sets, n_unique=0):
    """Build a batch where token `t` has weight `1 + t % 3`.

    Each set's size also includes `n_unique` elements that have no token.
    """
    records = [
        {"tokens": sorted(tokens), "weights": [1 + t % 3 for t in sorted(tokens)]}
        for tokens in token_sets
    ]
    sized_records = [
        {"doc_id": n, "size": sum(d["weights"]) + n_unique, **d}
        for n, d in enumerate(records)
    ]
    return SetBatch(pa.RecordBatch.from_pylist(sized_records))


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
@pytest.mark.parametrize("own", [0, 2])
def test_pruned_search_matches_brute_force(percent, own):
    def sum_weights(tokens):
        return sum(1 + token % 3 for token in tokens)

    rng = random.Random(percent)
    token_sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(150)]
    expected = {
        (a, b)
        for a, left in enumerate(token_sets)
        for b, right in enumerate(token_sets)
        if 100 * sum_weights(left & right)
        >= percent * (sum_weights(left | right) + 2 * own)
    }
    sets = make_weighted_sets(token_sets, own)
    assert {
        (a, b) for a, matches in find_similar_sets(sets, sets, percent) for b in matches
    } == expected


def test_common_prefix_is_stored_once():
    sets = make_weighted_sets([{1, 2, 3, 4}, {1, 2, 3, 5}, {1, 2, 3}])
    (root,) = build_tree(sets)
    assert (list(sets.tokens[root.edge]), list(root.ending), len(root.children)) == (
        [1, 2, 3],
        [2],
        2,
    )


def test_probe_below_similarity_threshold_is_pruned():
    indexed_sets = make_weighted_sets([set(range(40))])
    probes = make_weighted_sets([set(range(20, 60))])
    assert list(find_similar_sets(indexed_sets, probes, 80)) == []
