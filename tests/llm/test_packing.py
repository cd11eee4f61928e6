import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetbeat.llm import queries
from fleetbeat.llm.inputs import tokenizer_file
from fleetbeat.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from fleetbeat.llm.support.tokenizing import BatchTokenizer
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted

EXAMPLES_SCHEMA = "example long, input_ids array<int>, loss_mask array<boolean>"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(queries.PACKING_VOCABULARY))


def assert_fully_packed(pieces_df, texts: dict, tokenizer) -> None:
    """Assert that each token is in exactly one piece and sequences are contiguous from offset 0."""
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    ]
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    rows = pieces_df.collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : doc_offsets[row.doc_id]]
        )
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    underfilled_partition_ids = [
        sequence_id >> 32
        for sequence_id, size in sequence_lengths.items()
        if size != 2048
    ]
    assert max(sequence_lengths.values()) <= 2048 and len(
        underfilled_partition_ids
    ) == len(set(underfilled_partition_ids))


def test_sample_is_fully_packed_without_shuffle(
    spark, sample_dir, sample_texts, tokenizer
):
    pieces_df = queries.packed_documents(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(pieces_df)
    assert_fully_packed(pieces_df, sample_texts, tokenizer)


def test_packs_edge_case_documents(spark, tokenizer):
    texts = {None: "no id", **dict(enumerate(EDGE_CASE_TEXTS))}
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "start length offset pieces"
    )
    assert_fully_packed(queries.pack_and_index_documents(docs_df), texts, tokenizer)
    duplicate_pieces_df = queries.pack_and_index_documents(
        create_df(spark, [(1, "again")] * 2, DOCUMENTS_SCHEMA)
    )
    assert (
        collect_sorted(duplicate_pieces_df, "doc_id", "start", "length")
        == [(1, 0, 2)] * 2
    )
    assert queries.pack_and_index_documents(docs_df.limit(0)).isEmpty()


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.CHAT_VOCABULARY))
    texts = EDGE_CASE_TEXTS[1:-1]
    ids, offsets = BatchTokenizer(reference_tokenizer.to_str()).encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("cut_to_fill", [False, True])
def test_instruction_data_respects_token_segment_and_loss_limits(spark, cut_to_fill):
    rng = random.Random(10)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    examples = {}
    for example_id in range(300):
        size, loss_fraction = rng.choice([2, 9, 20, 40, 150]), rng.random()
        examples[example_id] = [
            (rng.randrange(2**31), rng.random() < loss_fraction) for _ in range(size)
        ]
    rows = [
        (example_id, *map(list, zip(*tokens)))
        for example_id, tokens in examples.items()
    ]
    rows += [(300, None, None), (301, [], []), (302, [7, None, 9], [True, None])]
    examples[302] = [(7, True), (0, False), (9, False)]

    pieces_by_example = defaultdict(list)
    sequences_df = pack_examples(
        create_df(spark, rows, EXAMPLES_SCHEMA), "example", limits, cut_to_fill
    )
    for row in sequences_df.collect():
        mask = np.unpackbits(np.frombuffer(row.loss_mask, np.uint8), bitorder="little")
        tokens = list(
            zip(
                np.frombuffer(row.token_ids, "<u4").tolist(), mask.tolist(), strict=True
            )
        )
        assert (
            len(tokens) == 64
            and len(row.pieces) <= 4
            and mask.sum() == row.n_loss_tokens <= 24
        )
        for piece in row.pieces:
            pieces_by_example[piece.example_id].append(
                (piece.start, tokens[piece.offset :][: piece.length])
            )
    assert pieces_by_example.keys() == examples.keys()
    for example_id, tokens in examples.items():
        assert [
            token
            for _, piece_tokens in sorted(pieces_by_example[example_id])
            for token in piece_tokens
        ] == tokens
        within_limits = (
            len(tokens) <= 64
            and sum(is_loss_token for _, is_loss_token in tokens) <= 24
        )
        assert (
            len(pieces_by_example[example_id]) == 1 or cut_to_fill or not within_limits
        )


def test_examples_with_complementary_token_and_loss_counts_are_packed_together():
    def make_example(num_tokens: int, num_loss_tokens: int) -> Piece:
        return Piece(
            0,
            num_tokens,
            0,
            np.zeros(num_tokens),
            np.arange(num_tokens) < num_loss_tokens,
        )

    prompt_heavy = [make_example(70, 10)] * 5
    answer_heavy = [make_example(30, 30)] * 5
    sequences = fill_sequences(
        prompt_heavy + answer_heavy, SequenceLimits(100, 8, 40), cut_to_fill=False
    )
    assert [sorted(len(piece.ids) for piece in sequence) for sequence in sequences] == [
        [30, 70]
    ] * 5
