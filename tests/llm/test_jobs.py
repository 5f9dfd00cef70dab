"""End-to-end tests of the jobs and the pipeline on complete input folders."""

import hashlib
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from regiometer.llm import jobs, sql
from regiometer.llm.__main__ import main
from regiometer.llm.frames import materialize
from regiometer.llm.vectors import find_exact_neighbours
from regiometer.sources.tables import read_table
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_documents,
    generate_random_text,
)
from tests.support import rows, read_source_rows

TABLES = ("documents", "embeddings", "labels")


@pytest.fixture
def folder_with(tables, tmp_path):
    """Return a factory that writes rows to an input folder. Omitted tables are written empty."""

    def write_tables(**rows_by_table):
        for name in TABLES:
            schema = pq.read_schema(f"{tables}/{name}.parquet")
            table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.top_quantised_scores,
        jobs.repeated_passage_report,
    ],
)
def test_job_matches_reference_sql(spark, tables, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(sql, job.__name__.upper())).fetchall()
    assert rows(job(spark, tables)) == sorted(expected)


@pytest.mark.parametrize("job", jobs.JOBS.values())
def test_job_returns_no_rows_for_empty_tables(spark, folder_with, job):
    assert job(spark, folder_with()).collect() == []


def test_job_runs_from_cli(spark, folder_with, tmp_path):
    input_dir = folder_with(
        documents=[{"doc_id": 7, "text": "Licensed under CC BY-NC 4.0."}]
    )
    main(["license_report", input_dir, f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(7, 1, "CC-BY-NC-4.0", 1.0)]


def test_reports_pii_and_secret_spans(spark, folder_with):
    # The email address, phone number and credentials are synthetic test data.
    text = f"é +1 555 010 0199, a@example.org token={'ab' * 12} x://me:unreal@host"
    input_dir = folder_with(documents=[{"doc_id": 7, "text": text}])
    pii_spans = "email:19:32,phone:2:17"
    secret_spans = "assign:33:63,hex:39:63"
    assert rows(jobs.personal_data_report(spark, input_dir)) == [
        (7, 1, 0, 0, 1, sha256(pii_spans), pii_spans)
    ]
    assert rows(jobs.secret_report(spark, input_dir)) == [
        (7, 1, 0, 1, sha256(secret_spans), f"{secret_spans},url_password:65:78")
    ]


def test_token_round_trip_preserves_all_texts(spark, tables):
    expected = [
        (row["doc_id"], sha256(row["text"]))
        for row in read_source_rows(tables, "documents")
    ]
    report = jobs.token_round_trip(spark, tables)
    assert rows(report, "doc_id", "decoded_sha256") == sorted(expected)


def test_approximate_neighbours_meet_recall_target(spark, tables):
    embeddings = read_table(spark, tables, "embeddings")
    pair_columns = ("query_id", "vec_id")
    ground_truth = set(
        rows(
            find_exact_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), 20),
            *pair_columns,
        )
    )
    actual = set(rows(jobs.approximate_neighbours(spark, tables), *pair_columns))
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )


def test_toxicity_meets_holdout_accuracy_without_label_leakage(
    spark, tables, folder_with
):
    labels = {row["doc_id"]: row["toxic"] for row in read_source_rows(tables, "labels")}
    holdout_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    report = rows(jobs.toxicity_report(spark, tables))
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, is_holdout, _, predicted in report
        if is_holdout and doc_id in labels
    ]
    assert len(is_correct) == len(holdout_ids) and sum(is_correct) >= 0.95 * len(
        is_correct
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in holdout_ids)}
        for doc_id, toxic in labels.items()
    ]
    input_dir = folder_with(
        documents=read_source_rows(tables, "documents"), labels=flipped_labels
    )
    assert rows(jobs.toxicity_report(spark, input_dir)) == report


def test_pipeline_stages_filter_deduplicate_and_redact(spark, folder_with):
    # The insult and the email address are synthetic test data.
    rng = random.Random(11)
    original = generate_random_text(rng, 300)
    passage = generate_random_text(rng, 60)
    unique_text = generate_random_text(rng, 80)
    texts = [
        original,
        f"{generate_random_text(rng, 50)}. You idiot.",
        original,
        apply_random_edits(rng, original, 3),
        passage,
        f"{passage} {unique_text}",
        "write to a@example.org",
        None,
    ]
    input_rows = [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(texts)
    ]
    input_dir = folder_with(documents=input_rows)
    docs = source = read_table(spark, input_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == source.dtypes
    expected_texts = {
        0: original,
        4: passage,
        5: unique_text,
        6: "write to [EMAIL]",
        7: None,
    }
    expected = [
        (doc_id, text, "web", text and len(text))
        for doc_id, text in expected_texts.items()
    ]
    assert rows(docs, "doc_id", "text", "source", "n_chars") == expected


def test_pipeline_packs_edge_case_rows(spark, folder_with, tmp_path):
    input_dir = tmp_path / "odd"
    extra_columns = dict.fromkeys(["score", "spans", "repeats", "others"], lit("extra"))
    make_edge_case_documents(spark).withColumns(extra_columns).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    read_table(spark, folder_with(), "labels").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(input_dir))
    assert rows(packed, "doc_id", "length") == [(1, 1), (2, 1), (3, 3), (4, 3)]
