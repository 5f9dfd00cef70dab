import random
from collections import defaultdict

from regiometer.operators.graphs import (
    connected_components,
    resolve_chains,
    find_ancestors,
)
from regiometer.sources.literals import create_literal_table
from tests.support import sort_rows, rows


def compute_shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_resolved_chains_match_sequential_traversal(spark, either_size):
    rng = random.Random(4)
    edges = {f"r{n}": f"r{rng.randrange(130)}" for n in range(120)}
    edges |= {f"c{n}": f"c{n + 1}" for n in range(70)}
    edges |= {f"o{n}": f"o{(n + 1) % 8}" for n in range(8)}
    edges |= {
        "into": "o3",
        "self": "self",
        "to_self": "self",
        "void": None,
        "to_void": "void",
    }

    def follow_chain(code):
        for hops in range(len(edges) + 1):
            if edges.get(code) in (None, code):
                return code, hops
            code = edges[code]
        return None, None

    edges_df = create_literal_table(
        spark, list(edges.items()), "code string, target string"
    )
    assert rows(resolve_chains(edges_df)) == sort_rows(
        (code, *follow_chain(code)) for code in edges
    )


def test_ancestors_match_breadth_first_search(spark, either_size):
    rng = random.Random(6)
    edges = [(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(60)]
    edges += [(f"c{n}", f"c{n + 1}") for n in range(20)] + [
        ("c3", "c9"),
        ("x", "x"),
    ] * 2
    parents = defaultdict(set)
    for code, parent in edges:
        parents[code].add(parent)
    expected = [
        (code, ancestor, distance)
        for code in list(parents)
        for ancestor, distance in compute_shortest_distances(code, parents).items()
        if distance
    ]
    edges_df = create_literal_table(
        spark, [*edges, ("r1", None), (None, "r1")], "code string, ancestor string"
    )
    assert rows(find_ancestors(edges_df)) == sorted(expected)


def test_connected_components_match_breadth_first_search(spark, either_size):
    rng = random.Random(8)
    edges = [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(220)]
    edges += [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)]
    edges += [(f"leaf{n}", "hub") for n in range(300)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    edges_df = create_literal_table(
        spark, [*edges, ("alone", "alone"), ("hub", None)], "a string, b string"
    )
    components = defaultdict(list)
    for code, representative in rows(connected_components(edges_df)):
        components[representative].append(code)
    assert all(
        representative in members for representative, members in components.items()
    )
    expected = {
        tuple(sorted(compute_shortest_distances(code, neighbours)))
        for code in list(neighbours)
    }
    assert set(map(tuple, components.values())) == expected
