"""License detection: retrieve candidate templates with MinHash LSH, verify by exact containment.

Templates are split into passages of at most `STRIDE` shingles. Documents are split into sliding
windows of twice that length with 50% overlap, so a quoted passage lies entirely in one window.
Shingles that appear in no template are dropped from a window: they could only lower its similarity
to a passage, and most windows are then empty. Everything here runs as Spark SQL functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    get,
    greatest,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from regiometer.llm.frames import deduplicate_by_key, materialize
from regiometer.llm.license_templates import TEMPLATES
from regiometer.sources.literals import create_literal_table

SHINGLE_WORDS = 3
STRIDE = 8

# Maximum total template length in characters, limited because templates are broadcast.
TEMPLATE_CHARS = 2_000_000

_MAX_HASHES = 256


def choose_lsh_params(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return (rows per band, bands) for a false negative rate within `miss_rate` at `similarity`.

    Longer bands yield fewer false positives, so they are as long as `_MAX_HASHES` allows.
    """

    def count_bands(rows_per_band: int) -> int:
        return math.ceil(
            math.log(miss_rate) / math.log1p(-min(similarity**rows_per_band, 0.99))
        )

    rows_per_band = max(
        (r for r in range(2, 9) if r * count_bands(r) <= _MAX_HASHES), default=1
    )
    return rows_per_band, count_bands(rows_per_band)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return each document's `doc_id` and its `matches` among the `(license, text)` templates.

    Words are lowercased runs of letters and digits. A template matches when the document contains
    at least the fraction `min_containment` of its shingles. A match holds the `license`, its
    `containment` and the starting `word` offset of the first window that retrieved it. It is
    dropped if a better match covers the same shingles, such as the correct version of the license.
    A quoted template is missed with probability at most `miss_rate`, a bound reached only when it
    is a single shingle in a window full of others.

    A text that is null or under three words has no matches. Rows with a null `doc_id` are dropped,
    duplicate ids keep the greatest text, and other columns are ignored.
    """
    if sum(len(text) for _, text in templates) > TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {TEMPLATE_CHARS} characters of templates at a time"
        )
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text"))
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    schema = "template int, license string, text string"
    templates_df = create_literal_table(docs.sparkSession, template_rows, schema)
    template_shingles = materialize(_hash_shingles(templates_df, "template", "license"))

    known_shingles = broadcast(template_shingles.select("shingle").distinct())
    hits = materialize(
        _hash_shingles(unique_docs, "doc_id").join(
            known_shingles, "shingle", "left_semi"
        )
    )
    candidates = _retrieve_candidates(
        hits, template_shingles, *choose_lsh_params(1 / (2 * STRIDE), miss_rate)
    )
    matches = _verify_candidates(candidates, hits, template_shingles, min_containment)
    doc_matches = unique_docs.select("doc_id").join(matches, "doc_id", "left")
    return doc_matches.withColumn("matches", coalesce("matches", array()))


def _hash_shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the hash and `position` of every shingle."""
    # Padding with spaces yields exactly one empty word at each end.
    words = split(concat(lit(" "), lower("text"), lit(" ")), r"[^\p{L}\p{N}]+")
    tokenized = texts.select(*keys, explode(array(words)).alias("words"))
    last_start = size("words") - 2 - SHINGLE_WORDS
    position = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "position"
    )
    shingle = xxhash64(
        *(get("words", col("position") + n + 1) for n in range(SHINGLE_WORDS))
    )
    return tokenized.select("*", position).select(
        *keys, "position", shingle.alias("shingle")
    )


def _retrieve_candidates(
    hits: DataFrame, template_shingles: DataFrame, rows_per_band: int, n_bands: int
) -> DataFrame:
    """Return the (document, template) pairs where a window and a passage collide in an LSH band."""

    def hash_band(band_id: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            return array_min(
                transform("shingles", lambda s: xxhash64(s, band_id, lit(row)))
            )

        return xxhash64(band_id, *map(compute_minhash, range(rows_per_band)))

    def explode_bands(shingles: DataFrame, key: str, segment_id: Column) -> DataFrame:
        grouped = shingles.withColumn("stretch", segment_id).groupBy(key, "stretch")
        signature = transform(sequence(lit(1), lit(n_bands)), hash_band)
        sets = grouped.agg(collect_set("shingle").alias("shingles"))
        return sets.select(key, "stretch", explode(signature).alias("band"))

    stride_idx = floor(col("position") / STRIDE)
    passages = (
        explode_bands(template_shingles, "template", stride_idx)
        .select("template", "band")
        .distinct()
    )
    window_ids = sequence(greatest(stride_idx - 1, lit(0)), stride_idx)
    windows = explode_bands(hits, "doc_id", explode(window_ids))
    collisions = windows.join(broadcast(passages), "band").groupBy("doc_id", "template")
    return collisions.agg((F.min("stretch") * STRIDE).alias("word"))


def _verify_candidates(
    candidates: DataFrame,
    hits: DataFrame,
    template_shingles: DataFrame,
    min_containment: float,
) -> DataFrame:
    template_sets = template_shingles.groupBy("template", "license").agg(
        collect_set("shingle").alias("wanted")
    )
    doc_sets = hits.groupBy("doc_id").agg(collect_set("shingle").alias("present"))
    verified = (
        candidates.join(broadcast(template_sets), "template")
        .join(doc_sets, "doc_id")
        .withColumn("found", array_intersect("wanted", "present"))
        .withColumn("containment", size("found") / size("wanted"))
        .filter(col("containment") >= min_containment)
        .groupBy("doc_id")
        .agg(
            collect_list(struct("license", "containment", "word", "found")).alias(
                "matches"
            )
        )
    )

    def score_match(match: Column) -> Column:
        return struct(
            size(match["found"]).alias("size"), match["containment"].alias("share")
        )

    def is_maximal(match: Column) -> Column:
        def dominates_match(other: Column) -> Column:
            is_superset = size(array_except(match["found"], other["found"])) == 0
            return is_superset & (score_match(other) > score_match(match))

        return ~exists("matches", dominates_match)

    best_matches = transform(
        F.filter("matches", is_maximal), lambda match: match.dropFields("found")
    )
    return verified.select("doc_id", sort_array(best_matches).alias("matches"))
