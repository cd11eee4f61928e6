"""Tests for the corpus pipeline. The documents injected into the sample are synthetic."""

import corpus_pipeline
from fleetbeat.llm.support.tables import store
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

CLEAN = generate_prose(300, seed=1)
PASSAGE = generate_prose(60, seed=2)
OWN = generate_prose(80, seed=3)
INJECTED_DOCUMENTS = {
    5001: f"{CLEAN} {PASSAGE}",
    5002: "Too short.",
    5003: generate_prose(200, seed=4).replace(" ", "### "),
    5004: f"{generate_prose(80, seed=5)} you stupid pathetic idiot and loser.",
    5005: f"{replace_words(CLEAN, [100])} {PASSAGE}",
    5006: f"{PASSAGE} {OWN}",
    5007: PASSAGE,
}


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_docs):
    injected_rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    docs_df, retained_ids_by_stage = (
        sample_docs.union(create_df(spark, injected_rows, sample_docs.schema.toDDL())),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == sample_docs.dtypes
        retained_ids_by_stage.append(
            [
                doc_id - 5000
                for (doc_id,) in collect_sorted(docs_df, "doc_id")
                if doc_id > 5000
            ]
        )
    assert retained_ids_by_stage == [[1, 4, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6]]
    assert collect_sorted(
        docs_df.filter("doc_id > 5000"), "doc_id", "text", "n_chars"
    ) == [
        (5001, INJECTED_DOCUMENTS[5001], len(INJECTED_DOCUMENTS[5001])),
        (5006, OWN, len(OWN)),
    ]
    pieces_df = corpus_pipeline.packing(spark, docs_df, sample_dir)
    assert collect_sorted(pieces_df.select("doc_id").distinct()) == collect_sorted(
        docs_df, "doc_id"
    )


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    rows = [(None, CLEAN), *enumerate(EDGE_CASE_TEXTS, 5000), (6000, OWN), (6000, OWN)]
    column_names = "document removed_words kept toxicity"
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), column_names
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sample_dir)
        output_rows = [tuple(row) for row in result_df.collect()]
        assert result_df.columns == docs_df.columns
        assert set(output_rows) <= {(*row, *["own"] * 5) for row in rows}
        row_counts.append(len(output_rows))
    assert row_counts == [4, len(rows), len(rows) - 3, len(rows)]


def test_empty_corpus_produces_empty_output(
    spark, sample_docs, sample_labels, tmp_path
):
    sample_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    sample_labels.limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
