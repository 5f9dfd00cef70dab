import random

from regiometer.operators.matching import (
    LONG_NAME_THRESHOLD,
    generate_candidate_pairs,
    find_substring_matches,
    fuzzy_match_names,
)
from regiometer.sources.literals import create_literal_table
from regiometer.storage.workspace import materialize
from tests.support import get_physical_plan, rows, session_settings

LETTERS = "abé \U0001d51e"


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def add_typos(name, rng):
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", *LETTERS])
            + name[position + rng.randrange(2) :]
        )
    return name


def make_names_df(spark, names):
    return create_literal_table(spark, list(enumerate(names)), "id int, name string")


def test_fuzzy_matching_matches_brute_force(spark, either_size):
    rng = random.Random(9)
    lengths = [
        *range(9),
        *range(LONG_NAME_THRESHOLD - 3, LONG_NAME_THRESHOLD + 4),
        70,
    ] * 3
    reference_names = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    query_names = {add_typos(name, rng) for name in reference_names for _ in range(8)}
    expected = []
    for name in query_names:
        candidates = (
            pair
            for pair in enumerate(reference_names)
            if abs(len(pair[1]) - len(name)) <= 3
        )
        distance, nearest_id = min(
            (edit_distance(name, candidate), n) for n, candidate in candidates
        )
        if distance <= 2:
            expected.append((name, nearest_id, distance))
    matches_df = fuzzy_match_names(
        make_names_df(spark, [*query_names, None]),
        make_names_df(spark, reference_names),
    )
    assert rows(matches_df) == sorted(expected)


def test_substring_search_matches_brute_force(spark, either_size):
    rng = random.Random(10)
    reference_names = [
        "".join(rng.choices(LETTERS, k=rng.randint(3, 6))) for _ in range(40)
    ]
    names = [
        "".join(rng.choices(LETTERS, k=rng.randrange(14))) for _ in range(300)
    ] + reference_names
    expected = {
        (name,)
        for name in names
        if any(substring in name for substring in reference_names)
    }
    matches_df = find_substring_matches(
        make_names_df(spark, [*names, None]), make_names_df(spark, reference_names)
    )
    assert rows(matches_df) == sorted(expected)


def test_empty_substring_matches_all_names_and_empty_list_matches_none(spark):
    names_df = make_names_df(spark, ["", "a"])
    assert rows(find_substring_matches(names_df, make_names_df(spark, [""]))) == [
        ("",),
        ("a",),
    ]
    assert find_substring_matches(names_df, make_names_df(spark, [])).isEmpty()


def test_long_common_prefix_does_not_cause_cartesian_product(spark):
    rng = random.Random(10)
    prefix = "gemeenschappelijke regeling van de samenwerkende dorpen "
    suffixes = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(200)]
    reference_names = [prefix + suffix for suffix in suffixes]
    reference_by_query = {add_typos(name, rng): name for name in reference_names[:40]}
    reference_by_query |= {
        prefix + add_typos(suffix, rng): prefix + suffix for suffix in suffixes[:40]
    }
    dfs = make_names_df(spark, list(reference_by_query)), make_names_df(
        spark, reference_names
    )
    assert generate_candidate_pairs(*dfs, 2).count() < 5 * len(reference_by_query)
    distances = {
        name: edit_distance(name, reference)
        for name, reference in reference_by_query.items()
    }
    expected = [
        (name, distance) for name, distance in distances.items() if distance <= 2
    ]
    assert rows(fuzzy_match_names(*dfs), "name", "distance") == sorted(expected)


def test_exploded_signatures_are_not_broadcast_even_if_names_fit_threshold(spark):
    rng = random.Random(11)
    reference_names = ["".join(rng.choices("abcdefghij", k=30)) for _ in range(200)]
    query_names = [name[1:] for name in reference_names]
    dfs = [
        materialize(make_names_df(spark, names))
        for names in (query_names, reference_names)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        pairs_df = generate_candidate_pairs(*dfs, 2)
        assert "Broadcast" not in get_physical_plan(pairs_df)
        assert rows(pairs_df, "name", "listed_name") == sorted(
            zip(query_names, reference_names)
        )
