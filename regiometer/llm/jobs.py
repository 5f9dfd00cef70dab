"""Jobs that run each operator with its production settings on the tables of an input directory.

Reports contain counts and digests instead of texts and token ids, so that runs are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from regiometer.llm import bpe, identifiers
from regiometer.llm.jaccard import jaccard_groups
from regiometer.llm.licenses import scan_licenses
from regiometer.llm.maxscore import quantise, search_top_k
from regiometer.llm.neighbours import build_index, search_index
from regiometer.llm.packing import split_into_pieces, pack_pieces
from regiometer.llm.pii import sanitise
from regiometer.llm.secret_scan import BASE_RULES, Ledger, scan_versions
from regiometer.llm.substrings import remove_repeats
from regiometer.llm.toxicity import fit_toxicity, score_toxicity
from regiometer.llm.vocabulary import ID_TYPE, read_vocabulary
from regiometer.sources.tables import read_table
from regiometer.storage.workspace import resolve_output_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 85% on 4-word shingles."""
    return jaccard_groups(
        read_table(spark, input_dir, "documents"), shingle_words=4, percent=85
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans: identifiers, and terms that disclose one."""
    sanitised = sanitise(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return sanitised.select("doc_id", *_span_report_columns("spans", identifiers.KINDS))


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every twentieth vector."""
    vectors = read_table(spark, input_dir, "embeddings")
    return search_index(build_index(vectors, k=20), vectors.filter(_is_query()), k=20)


def top_quantised_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth vector, quantised in steps of 1/64."""
    quantised = quantise(read_table(spark, input_dir, "embeddings"), scale=64)
    return search_top_k(quantised, quantised.filter(_is_query()), k=20)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the containment of its best match."""
    licenses = array_distinct("matches.license")
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        size(licenses).cast("long").alias("n_licenses"),
        array_join(licenses, ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


def secret_report(
    spark: SparkSession, input_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans. Runs that share a `ledger_dir` scan only new texts."""
    ledger = Ledger(spark, resolve_output_folder(spark, ledger_dir))
    scanned = scan_versions(
        read_table(spark, input_dir, "documents"), ledger, keys=["doc_id"]
    )
    return scanned.select(
        "doc_id", *_span_report_columns("findings", [rule.kind for rule in BASE_RULES])
    )


def packing_report(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the placement of each document piece when packed into 2,048-token sequences."""
    vocabulary = read_vocabulary(PACKING_VOCABULARY, tokenizer_dir)
    pieces = split_into_pieces(read_table(spark, input_dir, "documents"), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and the decoded text."""
    vocabulary = read_vocabulary(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(read_table(spark, input_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document remains after deduplicating repeated 20-word windows."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    single_spaced = regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " ")
    return remove_repeats(docs, window_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with 20% of them held out."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, input_dir, "labels")
    model = fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_groups,
        personal_data_report,
        approximate_neighbours,
        top_quantised_scores,
        license_report,
        secret_report,
        packing_report,
        token_round_trip,
        repeated_passage_report,
        toxicity_report,
    )
}


def _is_query() -> Column:
    return col("vec_id") % 20 == 0


def _span_report_columns(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of `kinds`, a digest of those spans, and all spans as text."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
