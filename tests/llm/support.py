"""Helpers for building small test corpora. All texts in this package's tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from regiometer.sources.literals import create_literal_table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "size",
    "shard",
    "seeds",
    "term",
    "ids",
    "start",
    "blob",
    "row",
    "count",
    "a.b",
]

# Covers null text, empty text, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a b"),
    (3, "a b"),
    (4, "x"),
    (4, "y z"),
    (None, "a b"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of `texts` with sequential ids starting at 0."""
    return create_literal_table(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    df = create_literal_table(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_embeddings_df(spark: SparkSession, embeddings: Iterable) -> DataFrame:
    df = create_literal_table(
        spark, list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    return df.repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 10**6
) -> str:
    return " ".join(f"wörd{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word deletions, insertions or substitutions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2), 5
        ).split()
    return " ".join(words)
