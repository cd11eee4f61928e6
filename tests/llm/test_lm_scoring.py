import math
import zlib

import numpy as np
import pytest

from fleetbeat.llm import queries
from fleetbeat.llm.lm_scoring import fit_ngram_model, score_texts, scoring
from fleetbeat.llm.lm_scoring.bloom import LogFrequencyFilter, build_block
from fleetbeat.llm.support.arrays import random_table
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


def test_bloom_filter_never_underestimates_quantized_counts_and_rarely_overestimates():
    keys = random_table(100_000, seed=1)
    absent_keys = random_table(100_000, seed=2)
    counts = np.random.default_rng(9).zipf(2.0, len(keys))
    bits = np.frombuffer(build_block(keys, counts), np.uint8)
    block_ids = np.zeros(len(keys), int)
    bloom_filter = LogFrequencyFilter(bits, np.array([0, len(bits)]))
    bucket_midpoints = (3 * 2 ** np.floor(np.log2(counts)) - 1) / 2
    assert (bloom_filter.counts(block_ids, keys) >= bucket_midpoints).all()
    assert np.mean(bloom_filter.counts(block_ids, keys) > bucket_midpoints) < 0.015
    assert np.mean(bloom_filter.counts(block_ids, absent_keys) > 0) < 0.015


def test_sample_baseline_matches_brute_force_and_model_outperforms_it(
    spark, sample_dir, sample_texts
):
    scores_pdf = (
        queries.document_likelihood(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts]
    training_texts = [
        text
        for text, is_held_out in zip(sample_texts.values(), held_out)
        if not is_held_out
    ]
    expected = brute_force.compute_laplace_scores(
        training_texts, list(sample_texts.values())
    )
    assert scores_pdf.held_out.tolist() == held_out
    baseline = scores_pdf[["n_tokens", "n_known", "base_score"]].to_numpy()
    assert baseline == pytest.approx(np.array(expected))
    assert set(scores_pdf.train_tokens) == {
        scores_pdf[~scores_pdf.held_out].n_tokens.sum()
    }
    assert (
        scores_pdf[scores_pdf.held_out].score.sum()
        > scores_pdf[scores_pdf.held_out].base_score.sum()
    )


def test_scores_interpolate_quantized_counts(spark):
    model = fit_ngram_model(create_documents_df(spark, ["a b", "A c"]))
    ((score,),) = collect_sorted(
        score_texts(create_documents_df(spark, ["a b"]), model), "score"
    )
    quantized_two, smoothed_total = 2.5, 6 + 4 + 1
    token_stats = [
        (quantized_two / quantized_two, quantized_two),
        (1 / quantized_two, 1),
        (1, quantized_two),
    ]
    expected = sum(
        math.log10(0.3 * bigram_prob + 0.7 * (unigram_count + 1) / smoothed_total)
        for bigram_prob, unigram_count in token_stats
    )
    assert score == pytest.approx(expected)


def test_scores_match_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TEXT_BYTES_PER_SHARD", 30_000)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "two words"),
        (99, "two words"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "score shard bundle n"
    )
    model = fit_ngram_model(docs_df.where("doc_id < 99"), order=3)
    scores = collect_sorted(score_texts(docs_df, model))
    assert collect_sorted(score_texts(docs_df, model, max_broadcast_bytes=0)) == scores
    expected = brute_force.compute_laplace_scores(
        EDGE_CASE_TEXTS, [text for _, text in rows]
    )
    assert np.array([row[1:4] for row in scores]) == pytest.approx(np.array(expected))


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, ["word"])
    assert collect_sorted(score_texts(single_doc_df, fit_ngram_model(empty_df))) == [
        (0, 2, 0, 0, 0)
    ]
    model = fit_ngram_model(single_doc_df)
    assert score_texts(empty_df, model).isEmpty()
    assert score_texts(empty_df, model, max_broadcast_bytes=0).isEmpty()
