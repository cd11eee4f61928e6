import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbeat.llm import queries
from fleetbeat.llm.quality import keep_quality_documents, score_quality
from fleetbeat.llm.quality.label_model import fit_label_model
from fleetbeat.llm.quality.rules import BAD
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_sample_counts_match_brute_force_and_predictions_match_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    scored_df = queries.document_quality(spark, sample_dir).drop("quality")
    expected = [
        (doc_id, *brute_force.compute_base_counts(text))
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted(scored_df, "doc_id", *BASE_COLUMNS) == expected
    labelled_pdf = (
        scored_df.where("NOT base_failed").join(sample_labels, "doc_id").toPandas()
    )
    assert np.mean(labelled_pdf.kept == labelled_pdf.quality) > 0.99


def test_edge_case_counts_match_brute_force(spark):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "again"), (99, "again")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "n_words votes kept document"
    )
    expected = [
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in rows
    ]
    assert collect_sorted(score_quality(docs_df), "doc_id", *BASE_COLUMNS) == expected
    filtered_df = keep_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (len(EDGE_CASE_TEXTS) - 1, "own")
    ]
    assert score_quality(docs_df.limit(0)).isEmpty()
    assert keep_quality_documents(docs_df.limit(0)).isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(3)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = rng.choice([1, -1], (20_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = create_df(
        spark, [(row_votes,) for row_votes in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(
        votes_df, [F.col("votes")[rule_index] for rule_index in range(5)]
    )
    assert model.converged and model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_single_bad_vote_can_be_outvoted_but_multiple_reject_document(spark):
    all_caps_text = " ".join(
        f"{word.upper()}!!" for word in generate_prose(100, seed=1).split()
    )
    unterminated_text = generate_prose(100, seed=2).removesuffix(".")
    texts = [
        all_caps_text,
        unterminated_text,
        *(generate_prose(100, seed) for seed in range(3, 30)),
    ]
    scored_rows = collect_sorted(
        score_quality(create_documents_df(spark, texts)), "doc_id", "kept", "votes"
    )
    assert [is_kept for _, is_kept, _ in scored_rows] == [False] + [True] * 28
    assert BAD in scored_rows[1][2]
