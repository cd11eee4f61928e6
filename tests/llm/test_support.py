import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetbeat.llm.support import tables
from fleetbeat.llm.support.batches import slice_batches
from fleetbeat.llm.support.components import connected_components
from fleetbeat.llm.support.word_cache import WordCache
from fleetbeat.llm.support.words import Texts
from tests.llm import brute_force
from tests.support import create_df, get_physical_plan, collect_sorted

TEXTS = st.lists(st.none() | st.text(" \n\t\x00aé𠮷", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_fingerprints_match_only_for_identical_words(texts):
    words = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.strings(np.arange(len(words))) == expected
    assert words.counts().tolist() == [len(brute_force.words(text)) for text in texts]
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(zip(expected, fingerprints)))
        == len(set(expected))
        == len(set(fingerprints))
    )


@given(st.lists(TEXTS, max_size=5))
@settings(deadline=None)
def test_word_cache_returns_correct_ids_when_over_capacity(batches):
    def encode(words):
        return list(map(ord, "".join(words))), list(map(len, words))

    cache = WordCache(encode, slots=3, max_ids=40)
    for texts in batches:
        ids, offsets = cache.ids(Texts.of(pa.array(texts, pa.string())).words())
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [encode(brute_force.words(text))[0] for text in texts]


def test_batch_slices_fit_byte_limit_excluding_last_row():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 50, "d", "e"]})
    assert [
        len(batch_slice)
        for batch_slice in slice_batches([batch[:0], batch], max_bytes=8)
    ] == [3, 1, 2]


def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 0)
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 999)),
        (1000, 1000),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a long, b long"), tables.store
    )
    assert collect_sorted(components_df) == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in range(201, 1000)
    ]


def test_broadcasts_only_tables_within_threshold(spark, monkeypatch, no_auto_broadcast):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 10)
    for size in (10, 11):
        joined_df = spark.range(5).join(
            tables.broadcast_if_small(spark.range(size)), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == (size == 10)
