"""End-to-end tests on a synthetic corpus that exercises all five pipeline stages. The password is a dummy value."""

import pytest

import corpus_pipeline
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import collect_by_id, ids, make_text, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(workspace, documents, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in documents
    ]
    corpus_df = with_clashing_columns(
        create_small_table(workspace.spark, rows, DOCUMENT_SCHEMA)
    )
    workspace.save(
        create_small_table(workspace.spark, labels, "doc_id BIGINT, toxic INT"),
        "labels.parquet",
    )
    workspace.save(
        create_small_table(
            workspace.spark, benchmark_items, "item_id BIGINT, text STRING"
        ),
        "benchmark.parquet",
    )
    return workspace.save(corpus_df, "documents.parquet")


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, workspace):
    clean = [(doc_id, make_text(100, doc_id)) for doc_id in range(40)]
    toxic = [
        (doc_id, f"{make_text(60, doc_id)} quixwit quixwit") for doc_id in range(40, 50)
    ]
    duplicates = [
        (50, make_text(100, 1)),
        (51, f"{make_text(100, 2)} with more"),
        (3, make_text(100, 3)),
        (None, make_text(100, 99)),
    ]
    edge_cases = [(52, None), (53, ""), (54, make_text(100_000, 54))]
    leaks = [
        (55, f"{make_text(50, 55)} {make_text(20, 77)}"),
        (56, "my password=made-up-for-the-test ok"),
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(48)]
    corpus_df = write_corpus(
        workspace,
        clean + toxic + duplicates + edge_cases + leaks,
        labels,
        [(0, make_text(20, 77))],
    )

    packed_df = corpus_pipeline.run(spark, workspace.root, workspace.path("stages"))
    stage_dfs = [
        workspace.load(f"stages/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == corpus_df.dtypes for stage_df in stage_dfs)
    assert ids(stage_dfs[0]) == [*sorted([*range(40), 3]), *range(50, 57), None]
    assert ids(stage_dfs[1]) == [*range(40), 52, 54, 55, 56]
    assert (
        ids(stage_dfs[2])
        == ids(stage_dfs[3])
        == ids(packed_df.filter("start = 0"))
        == [*range(40), 52, 54, 56]
    )
    [redacted_row] = stage_dfs[3].exceptAll(stage_dfs[2]).collect()
    assert (redacted_row.text, redacted_row.n_chars) == (
        "my password=[REDACTED] ok",
        25,
    )
    assert collect_by_id(packed_df)[52].doc_tokens == 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, workspace, stage):
    assert stage(spark, write_corpus(workspace, [], [], []), workspace.root).isEmpty()
