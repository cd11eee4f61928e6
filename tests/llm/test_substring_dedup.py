import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetbeat.llm import queries, substring_dedup
from fleetbeat.llm.substring_dedup import (
    ChunkingConfig,
    gear_hashes,
    remove_repeated_passages,
)
from fleetbeat.llm.support import tables
from fleetbeat.llm.support.arrays import random_table
from fleetbeat.llm.support.words import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

WORDS = st.sampled_from(["a", "b", "the", "of", "rare"])


def test_vectorized_gear_hash_matches_rolling_hash():
    fingerprints = random_table(30, seed=5)
    table_size = substring_dedup.GEAR_TABLE_SIZE
    gear_table = random_table(table_size, seed=2).tolist()
    rolling_hash = 0
    expected = []
    for fingerprint in fingerprints.tolist():
        rolling_hash = (
            (rolling_hash << substring_dedup.GEAR_SHIFT)
            + gear_table[fingerprint % table_size]
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(fingerprints, np.arange(30)).tolist() == expected


@given(st.lists(WORDS, min_size=50, max_size=50), st.lists(WORDS), st.lists(WORDS))
@settings(deadline=None, max_examples=300)
def test_passage_retains_common_chunks_with_any_prefix_and_suffix(
    passage, prefix, suffix
):
    config = ChunkingConfig(50)

    def get_chunk_spans(words: list[str], offset: int) -> set[tuple]:
        word_spans = Texts.of(pa.array([" ".join(words)])).words()
        boundaries = config.cuts(word_spans, word_spans.fingerprints()) - offset
        assert np.diff(boundaries).max() <= config.max_chunk_words
        return set(zip(boundaries, boundaries[1:]))

    common_chunks = get_chunk_spans(passage, 0) & get_chunk_spans(
        prefix + passage + suffix, len(prefix)
    )
    assert sum(end - start for start, end in common_chunks) >= config.common_words


@pytest.mark.parametrize("broadcast_values", [0, tables.MAX_BROADCAST_VALUES])
def test_removes_only_later_occurrences_of_long_passages(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", broadcast_values)
    passages = [
        generate_prose(length, seed=length) for length in (20, 49, 50, 51, 83, 400)
    ]
    texts = {
        doc_id: f"{generate_prose(doc_id + 2, 1000 + doc_id)} {doc_id}\n{passages[doc_id % 6]} x{doc_id}"
        for doc_id in range(240)
    }
    repeated_passage = generate_prose(70, seed=7)
    texts |= {
        300: f"{repeated_passage} and {repeated_passage}",
        301: passages[3].replace(" ", " \n"),
        302: "ha " * 99,
    }
    actual = dict(
        collect_sorted(
            remove_repeated_passages(create_documents_df(spark, texts)),
            "doc_id",
            "text",
        )
    )
    expected = brute_force.remove_repeated_spans(texts, 50)
    assert {
        doc_id: brute_force.words(text) for doc_id, text in actual.items()
    } == expected
    assert all(
        actual[doc_id] == texts[doc_id] for doc_id in range(240) if doc_id % 6 < 2
    )


def test_removes_all_long_duplicate_passages_from_sample(
    spark, sample_dir, sample_texts
):
    expected = brute_force.remove_repeated_spans(sample_texts, 50)
    extra_removed_words = 0
    result_df = queries.repeated_passages(spark, sample_dir)
    for doc_id, text, removed_words, spans in result_df.collect():
        original = sample_texts[doc_id]
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span),
            len(original),
        ]
        assert text == "".join(
            original[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        remaining_words = brute_force.words(text)
        assert len(brute_force.words(original)) - removed_words == len(remaining_words)
        assert len(remaining_words) <= len(expected[doc_id])
        extra_removed_words += len(expected[doc_id]) - len(remaining_words)
    assert (
        extra_removed_words < 50
    ), "only a run of chunks from several sources may go beyond single passages"


def test_edge_case_rows_are_preserved(spark):
    shared_text = generate_prose(60, seed=3)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, shared_text),
        (50, shared_text),
        (None, shared_text),
        (51, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "key spans region removed_words"
    )
    result_df = remove_repeated_passages(docs_df).selectExpr(
        "doc_id", "text", "removed_words", "key"
    )
    assert collect_sorted(result_df) == [
        (None, "", 60, "own"),
        *((doc_id, text, 0, "own") for doc_id, text in rows[:-2]),
        (51, "", 400_000, "own"),
    ]
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()
