"""Name matching with equi-joins, avoiding a cross join between two growing tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    xxhash64,
)

from regiometer.functions.columns import prevent_pushdown
from regiometer.operators.balance import estimate_num_partitions
from regiometer.operators.joins import lookup
from regiometer.operators.unions import union_sources
from regiometer.storage.workspace import materialize

# Names up to this length are blocked on deletion variants; longer names are blocked on segments.
LONG_NAME_THRESHOLD = 40

# Blocks with more reference names are not selective enough and are split on the remaining text.
LARGE_BLOCK_THRESHOLD = 16


def find_substring_matches(names: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the distinct `name` values in `names` that contain any `name` in `reference`.

    Each name is exploded into substrings of the lengths found in `reference`, which serve as join
    keys. The cost per name depends on its length, not on the size of the reference table.
    """
    lengths = reference.agg(collect_set(F.length("name"))).scalar()
    substring_pattern = concat(lit("(?s)(?=(.{"), "length", lit("})).?"))
    substrings = array_distinct(regexp_extract_all("name", substring_pattern, 1))
    candidates = (
        names.select("name")
        .distinct()
        .withColumn("lengths", lengths)
        .select("name", explode("lengths").alias("length"))
        .filter(col("length") <= F.length("name"))
        .select("name", explode(substrings).alias("piece"))
    )
    search_terms = reference.select(col("name").alias("piece"))
    return (
        lookup(candidates, search_terms, "piece", "left_semi").select("name").distinct()
    )


def fuzzy_match_names(
    names: DataFrame, reference: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each `name` with the `id` and edit `distance` of its closest match in `reference`.

    Ties are broken by the smallest id, and names with no match within `max_distance` are dropped.
    The result is exact: names within that distance always share a signature, and the Levenshtein
    distance is checked for every candidate pair.
    """
    queries = materialize(names.select("name").distinct())
    targets = materialize(reference.groupBy("name").agg(F.min("id").alias("id")))
    exact_matches = queries.join(targets, "name").withColumn("distance", lit(0))
    fuzzy_matches = (
        generate_candidate_pairs(
            queries.join(targets, "name", "left_anti"), targets, max_distance
        )
        .withColumn(
            "distance",
            prevent_pushdown(levenshtein("name", "listed_name", max_distance)),
        )
        .filter(col("distance") >= 0)
        .groupBy("name")
        .agg(F.min(struct("distance", "id")).alias("nearest"))
    )
    return exact_matches.union(
        fuzzy_matches.select("name", "nearest.id", "nearest.distance")
    )


def generate_candidate_pairs(
    names: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct (`name`, `listed_name`, `id`) candidates that may be within `max_edits`.

    Segments shared by many reference names, such as a long common prefix, are not joined on
    directly. The segment is removed from both sides, which keeps matches within the edit distance,
    and blocking is repeated on the remaining text in `rest`.
    """
    initial_cols = [col("name").alias("rest"), lit(0).cast("long").alias("signature")]
    queries = names.select("name", *initial_cols)
    targets = reference.select(col("name").alias("listed_name"), "id", *initial_cols)
    length, pairs = F.length("rest"), []

    def join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
        # Each name explodes into many signatures, so size estimates are wrong until materialized.
        probes, index = (materialize(side.drop("rest")) for side in (probes, index))
        # Without the hint, Spark may broadcast the probes when the index is too large to broadcast.
        return lookup(probes.hint("merge"), index, "signature", "inner")

    while True:
        short_names = [
            queries.filter(length <= LONG_NAME_THRESHOLD + max_edits),
            targets.filter(length <= LONG_NAME_THRESHOLD),
        ]
        pairs.append(
            join_on_signature(
                *(_deletion_variants(side, max_edits) for side in short_names)
            )
        )
        if targets.filter(length > LONG_NAME_THRESHOLD).isEmpty():
            return union_sources(pairs).drop("signature").distinct()
        targets = materialize(
            _split_into_segments(
                targets.filter(length > LONG_NAME_THRESHOLD), max_edits, slack=0
            )
        )
        queries = materialize(
            _split_into_segments(
                queries.filter(length > LONG_NAME_THRESHOLD - max_edits),
                max_edits,
                slack=max_edits,
            )
        )
        block_sizes = targets.groupBy("signature").count()
        large_blocks = materialize(
            block_sizes.filter(col("count") > LARGE_BLOCK_THRESHOLD).drop("count")
        )
        pairs.append(
            join_on_signature(
                queries, lookup(targets, large_blocks, "signature", "left_anti")
            )
        )
        queries, targets = (
            lookup(side, large_blocks, "signature", "left_semi")
            for side in (queries, targets)
        )


def _deletion_variants(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each variant of `rest` with up to `max_edits` characters deleted.

    Strings within `max_edits` of each other always share a variant (symmetric delete algorithm).
    """
    (n_variants,) = names.agg(F.sum((F.length("rest") + 1) ** max_edits)).first()
    n_partitions = estimate_num_partitions(
        names.sparkSession, (n_variants or 0) / math.factorial(max_edits)
    )
    variants = names.repartition(n_partitions, names.columns[0]).withColumn(
        "at", lit(1)
    )
    for _ in range(max_edits):
        # Deleting one position past the end is a no-op, which keeps variants with fewer deletions.
        variants = variants.withColumn(
            "at", _explode_range(col("at"), F.length("rest") + 1)
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    hashed = variants.withColumn("signature", xxhash64("signature", "rest"))
    return hashed.drop("at", "rest").distinct()


def _split_into_segments(names: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Split `rest` into `max_edits + 1` segments, emitting a signature and remainder for each.

    Any match contains at least one reference segment unchanged, shifted by at most `max_edits`
    positions. `slack` adds segments for every length difference and shift up to that amount.
    """
    target_length = col("size")
    segment_index = col("piece")
    length = F.length("rest")
    start, end = (
        floor(target_length * i / (max_edits + 1)) + col("move")
        for i in (segment_index, segment_index + 1)
    )
    segment = substr("rest", start + 1, end - start)
    segment_cols = {
        "signature": xxhash64("signature", target_length, segment_index, segment),
        "rest": overlay("rest", lit(""), start + 1, end - start),
    }
    return (
        names.withColumn("size", _explode_range(length - slack, length + slack))
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("move", _explode_range(-slack, slack))
        .filter((start >= 0) & (end <= length))
        .withColumns(segment_cols)
        .select(names.columns)
        .distinct()
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))
