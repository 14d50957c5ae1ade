"""Integration tests for the corpus jobs on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from signalframe.llm import jobs
from signalframe.llm.tokenizer import get_default_tokenizer_path
from tests.llm.corpus import plain_words
from tests.support.compare import assert_tables_equal


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    """Return the directory of the medium sample dataset (sf0.01), which has enough labels for training."""
    return sample_dir.replace("sf0.001", "sf0.01")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Return a function that runs a job, checks its output covers every document, and joins it to the corpus."""
    corpus_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")

    def run_and_join_documents(job):
        result_pdf = job(spark, data_dir).toPandas()
        assert set(result_pdf.doc_id) == set(corpus_pdf.doc_id)
        return result_pdf.merge(corpus_pdf, on="doc_id")

    return run_and_join_documents


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        assert_tables_equal(
            jobs.nearest_vectors(spark, data_dir),
            conn.sql(jobs.NEAREST_VECTORS_SQL).to_arrow_table(),
        )


def test_near_duplicates_are_clustered_without_overmerging(run):
    result_pdf = run(jobs.near_duplicates)
    assert result_pdf.groupby("text").class_id.nunique().max() == 1
    assert (
        0.85 * len(result_pdf)
        < result_pdf.class_id.nunique()
        < result_pdf.text.nunique()
    )


def test_packed_sequences_have_high_utilization_and_correct_token_ids(run):
    result_pdf = run(jobs.packed_sequences).sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for (_, text), chunks_pdf in result_pdf.groupby(["doc_id", "text"]):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert (
            set(chunks_pdf.doc_tokens) == {len(token_ids)} == {chunks_pdf.length.sum()}
        )
        assert all(
            zlib.crc32(token_ids[row.start : row.start + row.length]) == row.ids_crc32
            for row in chunks_pdf.itertuples()
        )
    end_offsets = result_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == result_pdf.offset + result_pdf.length
    ).all() and end_offsets.max() == 1024
    assert result_pdf.length.sum() > 0.98 * 1024 * result_pdf.sequence_id.nunique()


def test_document_licenses(run):
    result_pdf = run(jobs.document_licenses)
    assert result_pdf.licenses.str.contains("MIT").equals(
        result_pdf.text.str.contains("MIT License")
    )
    assert result_pdf.license.notna().equals(
        result_pdf.text.str.contains("(?i)licensed? |license\\.|rights reserved")
    )


def test_document_languages(run):
    result_pdf = run(jobs.document_languages)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[
        result_pdf.held_out
    ].mean() >= 0.98 and result_pdf.score.between(0, 1).all()


def test_document_secrets(run):
    result_pdf = run(jobs.document_secrets)
    assert (
        result_pdf.n_hex.tolist() == result_pdf.text.str.count("[0-9a-f]{16,}").tolist()
    )
    assert (
        result_pdf.n_assign.sum() > 0
        and not result_pdf.spans.str.contains("model").any()
    )
    assert result_pdf.base_sha256.tolist() == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in result_pdf.spans
    ]


def test_document_toxicity(run, data_dir):
    result_pdf = run(jobs.document_toxicity)
    assert (result_pdf.predicted == (result_pdf.score >= 0.3)).all()
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"), on="doc_id"
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.85 * held_out_pdf.toxic.sum()
        and true_positives >= 0.85 * held_out_pdf.predicted.sum()
    )


def test_benchmark_contamination(run, data_dir):
    result_pdf = run(jobs.benchmark_contamination)
    items = [
        " ".join(plain_words(text))
        for text in pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    ]
    has_exact_match = np.array(
        [
            any(item in text for item in items)
            for text in result_pdf.text.map(plain_words).str.join(" ")
        ]
    )
    assert (
        result_pdf.contaminated[has_exact_match].all()
        and 0 < result_pdf.contaminated.sum() <= 1.2 * has_exact_match.sum()
    )


@pytest.mark.parametrize(
    "job", [jobs.document_licenses, jobs.document_languages, jobs.document_toxicity]
)
def test_scoring_plan_prunes_columns_and_runs_one_udf_without_shuffle(
    spark, data_dir, job
):
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
