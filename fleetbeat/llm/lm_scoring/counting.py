"""Count a corpus's n-grams into a sharded Bloom filter and an exact vocabulary."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.lm_scoring.bloom import build_block
from fleetbeat.llm.support.arrays import GOLDEN_RATIO_64, combine
from fleetbeat.llm.support.batches import (
    Columns,
    arrow_schema,
    map_texts,
    sanitize_text,
)
from fleetbeat.llm.support.tables import store
from fleetbeat.llm.support.words import Texts

TEXT_BYTES_PER_SHARD = 16 << 20
MIN_SHARDS = 32
TEXT_BYTES_PER_BATCH = 4 << 20

_END_TOKEN_HASH = GOLDEN_RATIO_64
_PARTIAL_COUNT_SCHEMA = "shard int, n int, keys binary, counts binary"
_SHARD_SCHEMA = (
    "shard int, tokens long, types long, bits binary, words binary, word_counts binary"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model. `table` has one row per shard with its Bloom filter and word counts."""

    table: DataFrame
    order: int
    shards: int
    tokens: int
    types: int
    size_bytes: int


@dataclass(frozen=True)
class Tokens:
    """Fingerprints of each text's ASCII-lowercased words, followed by an end token."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Texts.of(pc.ascii_lower(texts)).words()
        keys = np.insert(words.fingerprints(), words.bounds[1:], _END_TOKEN_HASH)
        return cls(keys, words.bounds + np.arange(len(words.bounds)))

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, mask of tokens that end an n-gram, n-gram keys) for each n up to `order`.

        An end token also precedes every text, giving its first word a context.
        """
        positions = np.arange(len(self.keys)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        keys = self.keys
        for n in range(1, order + 1):
            keys = combine(np.roll(keys, 1), self.keys) if n > 1 else keys
            end_mask = positions >= n - 2
            yield n, end_mask, keys[end_mask]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID by partitioning the key space into equal ranges."""
    return (keys >> np.uint64(32)).view(np.int64) * num_shards >> 32


def iter_shard_slices(
    sorted_keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield (shard ID, slice of `sorted_keys`) for each shard with at least one key."""
    shard_ids = assign_shards(sorted_keys, num_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, end)


def key_dtype(n: int) -> type:
    """Return the storage dtype for n-gram keys of order `n`.

    Unigrams keep 64 bits for exact counts. Higher orders use 32 bits, since collisions within a
    shard are rarer than Bloom filter false positives.
    """
    return np.uint64 if n == 1 else np.uint32


def to_bloom_keys(stored_keys: np.ndarray, n: int) -> np.ndarray:
    return stored_keys + np.uint64(n << 32)


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams of up to `order` tokens in the `text` column, without pruning.

    Tasks pre-aggregate a few megabytes at a time and send one packed array to each shard, so
    frequent words cause no skew. The shard count grows with the corpus to keep shard size bounded.
    Null text is treated as empty, duplicate rows are each counted, and empty input produces an
    empty model.
    """
    texts = docs.select(sanitize_text().alias("text"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(MIN_SHARDS, math.ceil(text_bytes / TEXT_BYTES_PER_SHARD))
    schema = arrow_schema(_SHARD_SCHEMA)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return _partial_counts(Tokens.of(batch["text"]), order, num_shards)

    def merge_shard(partials: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_build_shard(partials, order)], schema)

    counts_df = map_texts(
        texts, count_batch, _PARTIAL_COUNT_SCHEMA, max_bytes=TEXT_BYTES_PER_BATCH
    )
    partitioned_df = counts_df.repartitionById(num_shards, "shard")
    shards_df = store(
        partitioned_df.groupBy("shard").applyInArrow(merge_shard, _SHARD_SCHEMA)
    )
    size_bytes = sum(map(F.octet_length, ("bits", "words", "word_counts")))
    totals = shards_df.agg(F.sum("tokens"), F.sum("types"), F.sum(size_bytes)).first()
    return NgramModel(shards_df, order, num_shards, *(total or 0 for total in totals))


def _partial_counts(tokens: Tokens, order: int, num_shards: int) -> Columns:
    rows = []
    for n, _, keys in tokens.ngrams(order):
        keys, counts = np.unique(keys, return_counts=True)
        stored_keys = keys.astype(key_dtype(n))
        counts = counts.astype(np.uint32)
        for shard, key_slice in iter_shard_slices(keys, num_shards):
            rows.append(
                (
                    shard,
                    n,
                    stored_keys[key_slice].tobytes(),
                    counts[key_slice].tobytes(),
                )
            )
    return dict(zip(("shard", "n", "keys", "counts"), zip(*rows)))


def _build_shard(partials: pa.Table, order: int) -> dict:
    merged = {
        n: _merge_counts(partials.filter(pc.field("n") == n), n)
        for n in range(1, order + 1)
    }
    keys = np.concatenate(
        [to_bloom_keys(stored_keys, n) for n, (stored_keys, _) in merged.items()]
    )
    counts = np.concatenate([counts for _, counts in merged.values()])
    words, word_counts = merged[1]
    return {
        "shard": partials["shard"][0].as_py(),
        "tokens": word_counts.sum(),
        "types": len(words),
        "bits": build_block(keys, counts),
        "words": words.tobytes(),
        "word_counts": word_counts.tobytes(),
    }


def _merge_counts(partials: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(partials["keys"].to_pylist()), key_dtype(n))
    counts = np.frombuffer(b"".join(partials["counts"].to_pylist()), np.uint32)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)
