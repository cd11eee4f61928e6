from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetbeat.llm import queries
from fleetbeat.llm.inputs import tokenizer_file
from fleetbeat.llm.sentence_pieces import (
    PieceCodec,
    PieceModel,
    decode_ids,
    encode_texts,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(PieceModel.load(path))


@given(
    texts=st.lists(
        st.text() | st.text(" ▁\n\r=-.aelst", max_size=80), min_size=1, max_size=5
    )
)
@settings(deadline=None, max_examples=500)
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(texts), add_begin=True, add_end=True)
    assert encoded.to_pylist() == [
        library.encode(t, add_bos=True, add_eos=True) for t in texts
    ]


def test_tie_breaking_matches_sentencepiece_for_repeated_characters(codec, library):
    texts = [
        char * length + suffix
        for char in " =-*.a0\t"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert codec.encode(pa.array(texts), False, False).to_pylist() == library.encode(
        texts
    )


def test_decode_matches_sentencepiece_for_control_byte_and_space_ids(codec, library):
    pieces = (
        "<unk> <s> </s> <0x20> <0xC3> <0xA9> <0xE2> <0x96> <0x81> ▁ ▁▁ ▁the".split()
    )
    id_sequences = [
        list(ids) for ids in product(map(library.piece_to_id, pieces), repeat=4)
    ]
    assert codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))) == library.decode(
        id_sequences
    )


@given(
    ids=st.lists(
        st.integers(0, 2) | st.integers(0, 300) | st.integers(0, 31_999), max_size=8
    )
)
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, ids):
    assert (
        codec.decode(pa.array([ids, ids], pa.list_(pa.int32())))
        == [library.decode(ids)] * 2
    )


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_texts, library):
    encoded = library.encode(list(sample_texts.values()), add_eos=True)
    assert collect_sorted(queries.piece_round_trip(spark, sample_dir)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in zip(sample_texts, encoded)
    ]


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "again"), (99, "again")]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "ids decoded"
    )
    expected = [library.encode(text or "", add_eos=True) for _, text in rows]
    actual = collect_sorted(
        decode_ids(encode_texts(docs_df, path), path), "doc_id", "ids", "decoded"
    )
    assert [row[1:] for row in actual] == [
        (ids, library.decode(ids)) for ids in expected
    ]
    assert encode_texts(docs_df.limit(0), path).isEmpty()

    invalid_ids_df = create_df(
        spark, [(None,), ([None, -1, 32_000],)], "ids array<int>"
    )
    assert collect_sorted(decode_ids(invalid_ids_df, path), "decoded") == [
        ("",),
        (library.decode([0] * 3),),
    ]
