"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A piece sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its
own text. Each prefix therefore has exactly one possible last piece: the Aho-Corasick match ending
there that is compatible with the last piece of the preceding prefix. Token ids are recovered by
backtracking from the end. This runs in linear time and needs no priority queue of merges.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetbeat.llm.support.arrays import flatten_list_array, to_list_array
from fleetbeat.llm.support.batches import (
    Columns,
    cache_per_worker,
    sanitize_text,
    with_text_columns,
)
from fleetbeat.llm.support.word_cache import WordCache
from fleetbeat.llm.support.words import Texts

SPACE_MARK = "▁"
MAX_CACHED_PAIRS = 600_000

_NO_PIECE = -1
# Detects unsupported models that normalize text, trim spaces, lack byte fallback or aren't BPE.
_PROBE_TEXT = (
    "  Unbelievably ﬁne   ＦＯＲＭＳ,\tstraightforwardly\nrepresenting 𝔸 12345 "
)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with space markers replaced by spaces. `surfaces` maps ids to decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback, a dummy prefix and no normalization."""
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ids, surfaces = {}, []
        for piece_id in range(len(processor)):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                ids[piece] = piece_id
                surfaces.append(piece.encode())
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        model = cls(
            ids,
            scores,
            byte_ids,
            surfaces,
            processor.bos_id(),
            processor.eos_id(),
            processor.unk_id(),
        )
        splits_on_spaces = all(" " not in piece.lstrip(" ") for piece in ids)
        if not splits_on_spaces or PrefixTable(model).encode(
            f" {_PROBE_TEXT}"
        ) != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps text as is"
            )
        return model


class PrefixTable:
    """BPE encoder that processes one string at a time."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        self._histories = {}
        self._compatible_pairs: dict[int, bool] = {}
        for piece, piece_id in model.ids.items():
            history = self._merge_history(piece)
            if history[-1][1] == piece:
                self._histories[piece_id] = history
                self._automaton.add_word(piece, (piece_id, len(piece)))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        last_piece, last_size = self._last_pieces(text)
        ids, end = [], len(text)
        while end:
            if last_piece[end] == _NO_PIECE:
                ids += [
                    self._model.byte_ids[byte]
                    for byte in reversed(text[end - 1].encode())
                ]
            else:
                ids.append(last_piece[end])
            end -= last_size[end]
        return ids[::-1]

    def _last_pieces(self, text: str) -> tuple[list[int], list[int]]:
        """Return each prefix's last piece id and length. Unknown characters get `_NO_PIECE`."""
        last_piece = [_NO_PIECE] * (len(text) + 1)
        last_size = [1] * (len(text) + 1)
        pair_cache = self._compatible_pairs
        for index, (piece_id, size) in self._automaton.iter(text):
            end = index + 1
            if last_piece[end] == _NO_PIECE:
                previous_id = last_piece[end - size]
                is_compatible = previous_id == _NO_PIECE or pair_cache.get(
                    previous_id << 32 | piece_id
                )
                if is_compatible or (
                    is_compatible is None and self._remember(previous_id, piece_id)
                ):
                    last_piece[end], last_size[end] = piece_id, size
        return last_piece, last_size

    def _remember(self, left: int, right: int) -> bool:
        if len(self._compatible_pairs) >= MAX_CACHED_PAIRS:
            self._compatible_pairs.clear()
        is_compatible = self._compatible_pairs[left << 32 | right] = self._compatible(
            left, right
        )
        return is_compatible

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        left_score, _, tail = next(left_steps)
        right_score, head, _ = next(right_steps)
        while True:
            boundary_score = self._model.scores.get(tail + head)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if right_score > left_score:
                right_score, head, _ = next(right_steps)
            elif left_score > -math.inf:
                left_score, _, tail = next(left_steps)
            else:
                return True

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step on `piece`."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._model.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class PieceCodec:
    """Batch encoder and decoder that caches token ids to avoid re-encoding repeated words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = PrefixTable(model)
        self._cache = WordCache(self._encode_words)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._starts_word = np.zeros(len(model.surfaces), bool)
        self._starts_word[
            [piece_id for piece, piece_id in model.ids.items() if piece[0] == " "]
        ] = True
        self._in_no_piece = "".join(set(map(chr, range(128))) - set("".join(model.ids)))

    def encode(self, strings: pa.Array, add_begin: bool, add_end: bool) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise("", strings.cast(pa.string()), " ")
        normalized = pc.replace_substring(prefixed, SPACE_MARK, " ")
        texts = Texts.of(pc.if_else(pc.equal(strings, ""), "", normalized))
        is_space = texts.data == ord(" ")
        is_oov = texts.among(self._in_no_piece)
        words = texts.cut(
            (is_space & ~texts.after(is_space)) | is_oov | texts.after(is_oov)
        )
        ids, offsets = self._cache.ids(words)
        offset_shifts = np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._model.begin_id)
            offsets = offsets + offset_shifts
        if add_end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets = offsets + offset_shifts
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        flat_ids, offsets = flatten_list_array(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        surfaces = Texts.of(self._surfaces.take(ids))
        starts = surfaces.bounds[offsets[:-1]]
        ends = surfaces.bounds[offsets[1:]]
        non_empty = starts < ends
        first_text_tokens = (
            np.searchsorted(surfaces.bounds, starts[non_empty], side="right") - 1
        )
        starts[non_empty] += self._starts_word[ids[first_text_tokens]]
        data = surfaces.data.tobytes()
        # A UTF-8 sequence must not span a token that decodes to nothing, such as EOS.
        breaks = surfaces.bounds[:-1][np.diff(surfaces.bounds) == 0]
        break_slices = map(
            slice,
            np.searchsorted(breaks, starts, "right"),
            np.searchsorted(breaks, ends),
        )
        return [
            "".join(
                _decode_utf8(data[a:b])
                for a, b in pairwise([start, *breaks[break_slice], end])
            )
            for start, end, break_slice in zip(starts, ends, break_slices)
        ]

    def _encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        encoded = list(map(self._table.encode, words))
        return list(chain.from_iterable(encoded)), list(map(len, encoded))


def encode_texts(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = False,
    add_end: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Add or replace `ids` with the untruncated encoding of `text`, matching sentencepiece.

    `decode_again` also adds `decoded` in the same pass, as `decode_ids` would. Null text is
    treated as empty and gets only the requested BOS and EOS ids. Rows, including duplicates, are
    encoded independently without a shuffle. Other columns are preserved.
    """
    get_codec = _get_codec_loader(docs.sparkSession, model_path)

    def encode_batch(strings: pa.Array) -> Columns:
        ids = get_codec().encode(strings, add_begin, add_end)
        return (
            {"ids": ids, "decoded": get_codec().decode(ids)}
            if decode_again
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return with_text_columns(docs, encode_batch, schema, sanitize_text())


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`, matching sentencepiece.

    Null lists are treated as empty. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    get_codec = _get_codec_loader(df.sparkSession, model_path)
    return with_text_columns(
        df,
        lambda ids: {"decoded": get_codec().decode(ids)},
        "decoded string",
        F.col("ids"),
    )


def _get_codec_loader(spark: SparkSession, model_path: str) -> Callable[[], PieceCodec]:
    model = PieceModel.load(model_path)
    return cache_per_worker(spark, lambda: PieceCodec(model))


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
