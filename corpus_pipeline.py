"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null or empty text passes through and is packed as an empty document. From the second stage
on, rows with a null `doc_id` are dropped and the rest are deduplicated by it, keeping `max(text)`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from regiometer.functions.columns import named
from regiometer.llm.frames import deduplicate_by_key, materialize
from regiometer.llm.jaccard import jaccard_components
from regiometer.llm.jobs import PACKING_VOCABULARY, TOXICITY_THRESHOLD
from regiometer.llm.packing import split_into_pieces, pack_pieces
from regiometer.llm.pii import sanitise
from regiometer.llm.substrings import remove_repeats
from regiometer.llm.toxicity import fit_toxicity, score_toxicity
from regiometer.llm.vocabulary import read_vocabulary
from regiometer.sources.tables import read_table, read_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar model fitted on the labelled documents in `sf_dir`."""
    model = fit_toxicity(*read_tables(spark, sf_dir, "documents", "labels"))
    return _unpack_metadata(
        score_toxicity(_pack_metadata(docs), model).filter(
            col("score") < TOXICITY_THRESHOLD
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    components = jaccard_components(docs, shingle_words=5, percent=80)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    # Duplicates grow with the corpus, so never broadcast them. A hash join avoids sorting the text.
    deduplicated = deduplicate_by_key(_pack_metadata(docs)).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return _unpack_metadata(deduplicated, docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 20 or more words, keeping the first occurrence."""
    return _unpack_metadata(
        remove_repeats(_pack_metadata(docs), window_words=20), docs, recount=True
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, covering both identifiers and the terms that reveal them."""
    return _unpack_metadata(sanitise(_pack_metadata(docs)), docs, recount=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, each assigned to a 2,048-token sequence."""
    chunks = split_into_pieces(docs, read_vocabulary(PACKING_VOCABULARY))
    packed = pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct to avoid name collisions with operator columns."""
    metadata = struct(*map(named, docs.drop("text").columns))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unpack_metadata(
    packed: DataFrame, docs: DataFrame, recount: bool = False
) -> DataFrame:
    """Restore the columns of `docs`. If `recount` is set, recompute `n_chars` when present."""
    unpacked = packed.select("others.*", "text")
    if recount and "n_chars" in docs.columns:
        unpacked = unpacked.withColumn("n_chars", length("text").cast("long"))
    return unpacked.select(*map(named, docs.columns))
