"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. It is filled using the dot-product
heuristic (Panigrahy et al., 2011): of the pieces that still fit, select the one whose demand has
the largest weighted dot product with the remaining capacity.

Each task packs its own partition, a few megabytes at a time, and carries its least-filled sequence
over to the next batch. No shuffle is needed. A retried task produces the same sequences if its rows
arrive in the same order, as they do from a materialized or sorted table.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetbeat.llm.support.arrays import sizes_to_offsets, flatten_list_array
from fleetbeat.llm.support.batches import (
    arrow_schema,
    cache_per_worker,
    slice_batches,
    sanitize_text,
)
from fleetbeat.llm.support.tokenizing import BatchTokenizer

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, n_loss_tokens int, token_ids binary, loss_mask binary,"
    " pieces array<struct<example_id: long, example_tokens: long, start: long, length: long,"
    " offset: long>>"
)
ID_BYTES = 4


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if self.capacity().min() < 1:
            raise ValueError("every limit must be at least 1")

    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens])


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of an example's token IDs and loss mask, beginning at `start`."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.loss)

    def split(self, capacity: np.ndarray) -> tuple["Piece", "Piece"]:
        """Return the longest prefix within the token and loss token capacity, and the remainder."""
        max_tokens, _, max_loss_tokens = capacity
        size = int(
            np.searchsorted(
                np.cumsum(self.loss[:max_tokens]), max_loss_tokens, side="right"
            )
        )
        tail = replace(
            self, start=self.start + size, ids=self.ids[size:], loss=self.loss[size:]
        )
        return replace(self, ids=self.ids[:size], loss=self.loss[:size]), tail


def pack_examples(
    examples: DataFrame,
    id_column: str,
    limits: SequenceLimits = SequenceLimits(),
    cut_to_fill: bool = False,
    pad_id: int = 0,
) -> DataFrame:
    """Pack rows with `input_ids` and a `loss_mask`, such as formatted conversations.

    Output rows follow `SEQUENCE_SCHEMA`. `token_ids` holds `limits.tokens` little-endian 32-bit
    IDs including padding, `loss_mask` holds one bit per token, and `pieces` records each piece's
    source and position. An example is split only if it exceeds a limit on its own, or to use spare
    capacity when `cut_to_fill` is set. Either way, each token appears in exactly one piece.

    Examples with null or empty `input_ids` are skipped. Null token IDs become `pad_id`, and null or
    missing mask entries are treated as false. Null example IDs are preserved, duplicate rows are
    each packed, ties go to the earlier row, and other columns are ignored.
    """
    mask = F.transform("input_ids", lambda _, i: F.get("loss_mask", i).cast("boolean"))
    example_id = F.col(id_column).cast("long").alias("id")
    df = examples.select(example_id, "input_ids", mask.alias("loss"))

    def to_piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        for batch in slice_batches(batches, "input_ids", 1 << 19):
            ids, offsets = flatten_list_array(batch["input_ids"])
            loss_mask = (
                batch["loss"].flatten().fill_null(False).to_numpy(zero_copy_only=False)
            )
            yield _examples_to_pieces(
                batch["id"], ids.fill_null(pad_id).to_numpy(), loss_mask, offsets
            )

    return _pack(df, to_piece_batches, limits, cut_to_fill, pad_id)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and pack like `pack_examples` with `cut_to_fill`.

    Every token contributes to the loss. Null or empty text produces only `end_id`.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    get_tokenizer = cache_per_worker(
        docs.sparkSession, lambda: BatchTokenizer(tokenizer_json)
    )
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))

    def to_piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        for batch in slice_batches(batches):
            ids, offsets = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield _examples_to_pieces(
                batch["doc_id"], ids, np.ones(len(ids), bool), offsets
            )

    return _pack(df, to_piece_batches, limits, True, pad_id)


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its sequence_id and the CRC-32 of its stored token IDs."""
    first_byte = F.col("offset") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    checksum = F.crc32(
        F.substring("token_ids", first_byte.cast("int"), num_bytes.cast("int"))
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    return pieces.withColumn("ids_crc32", checksum).drop("token_ids")


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, cut_to_fill: bool
) -> list[list[Piece]]:
    """Greedily fill one sequence at a time, weighting dimensions by scarcity in this batch."""
    capacity = limits.capacity()
    pieces = [
        piece for example in examples for piece in _split_example(example, capacity)
    ]
    demands = (
        np.array([piece.demand() for piece in pieces], float).reshape(-1, 3).T.copy()
    )
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(pieces), bool)
    sequences = []
    while pending.any():
        free_capacity, sequence = capacity.copy(), []
        while free_capacity[0] and free_capacity[1] and pending.any():
            scores = np.where(pending, (weights * free_capacity) @ demands, 0)
            feasible_scores = scores * (demands <= free_capacity[:, None]).all(axis=0)
            if feasible_scores.any():
                best = feasible_scores.argmax()
                sequence.append(pieces[best])
                free_capacity -= pieces[best].demand()
                pending[best] = False
                continue
            if cut_to_fill:
                best = scores.argmax()
                head, pieces[best] = pieces[best].split(free_capacity)
                demands[:, best] = pieces[best].demand()
                sequence += [head] if len(head.ids) else []
            break
        sequences.append(sequence)
    return sequences


def _split_example(example: Piece, capacity: np.ndarray) -> Iterator[Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    while len(example.ids) > capacity[0] or example.demand()[2] > capacity[2]:
        head, example = example.split(capacity)
        yield head
    yield example


def _examples_to_pieces(
    example_ids: pa.Array,
    token_ids: np.ndarray,
    loss_mask: np.ndarray,
    offsets: np.ndarray,
) -> list[Piece]:
    return [
        Piece(example_id, end - start, 0, token_ids[start:end], loss_mask[start:end])
        for example_id, (start, end) in zip(
            example_ids.to_pylist(), pairwise(offsets.tolist())
        )
        if end > start
    ]


def _pack(
    df: DataFrame,
    to_piece_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[list[Piece]]],
    limits: SequenceLimits,
    cut_to_fill: bool,
    pad_id: int,
) -> DataFrame:
    schema = arrow_schema(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for sequences in _iter_packed_sequences(
            to_piece_batches(batches), limits, cut_to_fill
        ):
            rows = [
                {"sequence_id": sequence_id}
                | _serialize_sequence(sequence, limits, pad_id)
                for sequence_id, sequence in enumerate(sequences, next_id)
            ]
            next_id += len(rows)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def _iter_packed_sequences(
    piece_batches: Iterable[list[Piece]], limits: SequenceLimits, cut_to_fill: bool
) -> Iterator[list[list[Piece]]]:
    carryover: list[Piece] = []
    for pieces in filter(None, piece_batches):
        sequences = fill_sequences(carryover + pieces, limits, cut_to_fill)
        sizes = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
        carryover = sequences.pop(sizes.index(min(sizes)))
        yield sequences
    if carryover:
        yield [carryover]


def _serialize_sequence(
    sequence: list[Piece], limits: SequenceLimits, pad_id: int
) -> dict:
    offsets = sizes_to_offsets([len(piece.ids) for piece in sequence]).tolist()
    ids = np.full(limits.tokens, pad_id, f"<u{ID_BYTES}")
    loss_mask = np.zeros(limits.tokens, bool)
    metadata = []
    for piece, (start, end) in zip(sequence, pairwise(offsets)):
        ids[start:end], loss_mask[start:end] = piece.ids, piece.loss
        metadata.append(
            (piece.example_id, piece.example_tokens, piece.start, end - start, start)
        )
    return {
        "n_tokens": offsets[-1],
        "n_loss_tokens": np.count_nonzero(loss_mask),
        "token_ids": ids.tobytes(),
        "loss_mask": np.packbits(loss_mask, bitorder="little").tobytes(),
        "pieces": metadata,
    }
