"""Graph traversal over links between codes, to any depth.

The number of iterations is logarithmic in the length of the longest path. Each iteration is
materialized to a working table, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from regiometer.operators.joins import lookup
from regiometer.operators.local_components import local_leaders
from regiometer.storage.workspace import materialize, materialize_with_count


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each code to the end of its chain, returning `code`, `final_code` and `hops`.

    Each `code` must have a single `target`. A chain ends at a code that has no link, or whose
    target is null or itself. Codes in or leading into a cycle get nulls.

    Pointer jumping doubles the distance covered in each iteration. The unresolved chain closest to
    its end always resolves, so an iteration that resolves nothing means only cycles remain.
    """
    is_terminal = coalesce(col("target") == col("code"), lit(True))
    unresolved_count = count_if(~col("ended"))
    current, n_unresolved = materialize_with_count(
        links.select(
            "code",
            coalesce("target", "code").alias("reached"),
            (~is_terminal).cast("bigint").alias("hops"),
            is_terminal.alias("ended"),
        ),
        unresolved_count,
    )
    resolved: list[DataFrame] = []
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        pointers = reduce(DataFrame.union, resolved, current).toDF(
            "reached", "next", "more", "ends"
        )
        advanced = lookup(current.where(~col("ended")), pointers, "reached").select(
            "code",
            coalesce("next", "reached").alias("reached"),
            (col("hops") + coalesce("more", lit(0))).alias("hops"),
            coalesce("ends", lit(True)).alias("ended"),
        )
        resolved.append(current.where("ended"))
        prev_n_unresolved = n_unresolved
        current, n_unresolved = materialize_with_count(advanced, unresolved_count)
    return reduce(DataFrame.union, resolved, current).select(
        "code",
        when(col("ended"), col("reached")).alias("final_code"),
        when(col("ended"), col("hops")).alias("hops"),
    )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Compute the transitive closure as `code`, `ancestor` and shortest `distance`.

    Self-pairs are excluded. Any shortest path longer than `depth` has a prefix of exactly that
    length, so each iteration only extends those prefixes, joining them to all known paths.
    """
    not_self = col("code") != col("ancestor")
    depth = 1
    paths, n_frontier = materialize_with_count(
        links.where(not_self)
        .select("code", "ancestor", lit(1).alias("distance"))
        .distinct(),
        count("*"),
    )
    while n_frontier:
        frontier = paths.where(col("distance") == depth).toDF("code", "via", "so_far")
        extended = lookup(
            frontier, paths.toDF("via", "ancestor", "rest"), "via", "inner"
        ).select("code", "ancestor", (col("so_far") + col("rest")).alias("distance"))
        pairs = paths.union(extended.where(not_self)).groupBy("code", "ancestor")
        depth *= 2
        paths, n_frontier = materialize_with_count(
            pairs.agg(F.min("distance").alias("distance")),
            count_if(col("distance") == depth),
        )
    return paths


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `code` linked to another via columns `a` and `b` with its component's `leader`.

    The leader is an arbitrary member of the component. Each iteration merges linked codes into the
    one with the lowest hash, as in randomised contraction (Bögeholz, Brand and Todor, 2020), which
    shrinks the graph by a constant factor. Each task first computes its local components, so a
    high-degree node collapses immediately and reaches the shuffle as one row per task.
    """
    code_type = links.schema["a"].dataType.simpleString()
    leader_mappings: list[DataFrame] = []
    edges = materialize(_distinct_edges(links))
    n_edges = None
    while n_edges != 0:
        seed = lit(len(leader_mappings))
        priorities = {
            f"priority_{endpoint}": xxhash64(seed, endpoint) for endpoint in "ab"
        }
        leaders = materialize(
            edges.withColumns(priorities)
            .mapInPandas(local_leaders, f"code {code_type}, leader {code_type}")
            .groupBy("code")
            .agg(min_by("leader", xxhash64(seed, "leader")).alias("leader"))
        )
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
        edges, n_edges = materialize_with_count(_distinct_edges(contracted), count("*"))

    # Compose the mappings in reverse order so that the largest table is joined only once.
    components = leader_mappings.pop()
    while leader_mappings:
        components = materialize(_relabel(leader_mappings.pop(), "leader", components))
    return components


def _distinct_edges(links: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return links.where(col("a") != col("b")).select(endpoints).distinct()


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup(df, leaders.toDF(column, "_leader"), column)
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)
