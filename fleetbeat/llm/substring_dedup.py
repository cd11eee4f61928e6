"""Substring deduplication across a corpus using content-defined chunking.

1. Split each text into chunks at the local minima of a rolling gear hash over its words.
   Boundaries depend only on nearby words, so copies of a passage share chunks at any position.
2. Deduplicate chunks by digest, and remove long runs of chunks that all occurred earlier.
3. Passages rarely align with chunk boundaries, so find their exact extent by hashing sliding
   word windows around each run of duplicate chunks.

Only digests and positions are aggregated. Texts without duplicate passages are left unchanged.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.support import arrays
from fleetbeat.llm.support.batches import (
    Columns,
    map_texts,
    unique_column_name,
    sanitize_text,
    with_text_columns,
)
from fleetbeat.llm.support.tables import (
    Materializer,
    join_on_document_key,
    broadcast_if_small,
    document_key,
    store,
    working_tables,
)
from fleetbeat.llm.support.words import Spans, Texts

# The 32-bit gear state shifts by 8 bits per word, so it depends only on the last 4 words.
GEAR_SHIFT, GEAR_WORDS = 8, 4
GEAR_TABLE_SIZE = 1 << 16

_OCCURRENCE_SCHEMA = (
    "digest long, rank long, text_hash long, start int, end int, again boolean"
)
_DEDUPLICATED_SCHEMA = "text string, removed_words long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes that guarantee any two copies of a `min_words` passage share a run of chunks."""

    min_words: int

    def __post_init__(self):
        if self.min_words < 8:
            raise ValueError("passages must have at least 8 words")

    @property
    def max_chunk_words(self) -> int:
        return (self.min_words - 2) // 3

    @property
    def edge_words(self) -> int:
        """Maximum number of words at either end of a passage whose chunking depends on context."""
        return self.max_chunk_words + GEAR_WORDS - 1

    @property
    def common_words(self) -> int:
        """Minimum number of words in the chunks shared by all copies of a passage."""
        return self.min_words - self.edge_words - (self.max_chunk_words - 1)

    def cuts(self, words: Spans, fingerprints: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries as word offsets.

        A chunk ends at each word with the minimum gear hash in some window of `max_chunk_words`
        words. Unlike forcing a split at a maximum size, this limits chunk size without making
        any boundary depend on the previous one.
        """
        indices = np.arange(len(words), dtype=np.uint64)
        sort_keys = (
            gear_hashes(fingerprints, words.positions()).astype(np.uint64) << 32
            | indices
        )
        window_minima = arrays.sliding_reduce(
            sort_keys, self.max_chunk_words, np.minimum
        )
        last_word_indices = window_minima[
            words.window_starts(self.max_chunk_words)
        ].astype(np.uint32)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[last_word_indices + 1] = is_boundary[words.bounds] = True
        return np.flatnonzero(is_boundary)


def gear_hashes(fingerprints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute `state = (state << GEAR_SHIFT) + gear[word]` per word, starting each text at 0."""
    gear = arrays.random_table(GEAR_TABLE_SIZE, seed=2).astype(np.uint32)
    values = gear[fingerprints % np.uint64(GEAR_TABLE_SIZE)]
    return sum(
        (np.roll(values, lag) << np.uint32(GEAR_SHIFT * lag)) * (positions >= lag)
        for lag in range(GEAR_WORDS)
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least `min_words` words from `text`.

    The first occurrence is kept, ordered by doc_id and then by position in the text. Words are
    compared exactly, ignoring the whitespace between them. Adds or replaces `removed_words` and
    `removed_spans` (code point offsets into the original text).

    All rows and other columns are preserved. Null text stays null, and fully duplicated text
    becomes empty. Null doc_ids sort last. Rows with the same doc_id are never deduplicated
    against each other, so duplicate rows get the same result.
    """
    with working_tables(docs.sparkSession) as materialize:
        removals = store(
            _find_spans_to_remove(
                docs.select("doc_id", "text"), ChunkingConfig(min_words), materialize
            )
        )
    removals_col = unique_column_name(docs)
    joined = join_on_document_key(
        docs, broadcast_if_small(removals, 4 + 2 * F.size("spans")), removals_col
    )
    original_text_col = unique_column_name(joined)
    spans = F.col(removals_col)["spans"]
    affected_text = F.when(spans.isNotNull(), sanitize_text())
    deduplicated = with_text_columns(
        joined.withColumn(original_text_col, F.col("text")),
        _remove_spans,
        _DEDUPLICATED_SCHEMA,
        affected_text,
        spans,
    )
    return deduplicated.withColumn("text", F.coalesce("text", original_text_col)).drop(
        removals_col, original_text_col
    )


def _find_spans_to_remove(
    docs: DataFrame, config: ChunkingConfig, materialize: Materializer
) -> DataFrame:
    """Return (key, spans) with the word ranges to remove from each affected document."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    chunks = map_texts(
        texts, lambda batch: _hash_chunks(batch, config), _OCCURRENCE_SCHEMA
    )
    repeated_spans = F.filter("spans", lambda span: span["later"])
    regions = materialize(
        _collect_spans_by_document(
            _find_duplicate_occurrences(chunks, materialize), "later"
        )
        .select(
            "key",
            _merge_spans(F.col("spans"), config.common_words).alias("shared"),
            _merge_spans(
                repeated_spans, config.min_words, trim=config.max_chunk_words
            ).alias("cores"),
        )
        .where(F.size("shared") > 0)
    )
    values_per_row = 6 + 2 * (F.size("shared") + F.size("cores"))
    candidates = join_on_document_key(
        docs, broadcast_if_small(regions, values_per_row), "region", "inner"
    )
    windows = map_texts(
        candidates.select("region.*", sanitize_text().alias("text")),
        lambda batch: _hash_boundary_windows(batch, config),
        _OCCURRENCE_SCHEMA,
    )
    boundary_spans = _collect_spans_by_document(
        _find_duplicate_occurrences(windows, materialize).where("later")
    )
    removals = boundary_spans.select(
        "key", _merge_spans(F.col("spans"), config.min_words).alias("spans")
    )
    removals = removals.union(regions.where(F.size("cores") > 0).select("key", "cores"))
    return removals.groupBy("key").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return all occurrences of duplicate digests, with `later` flagging all but the first.

    Both sides of the join are materialized so adaptive query execution can handle skewed digests.
    """
    occurrences = materialize(occurrences)
    first_ranks = materialize(
        occurrences.groupBy("digest")
        .agg(F.min("rank").alias("first_rank"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_repeat = (F.col("rank") > F.col("first_rank")) | F.col("again")
    return occurrences.join(first_ranks, "digest").withColumn("later", is_repeat)


def _collect_spans_by_document(occurrences: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect sorted `spans` per document. The array size is bounded by the word count."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end", *extra_fields))).alias(
        "spans"
    )
    grouped = occurrences.groupBy("rank", "text_hash").agg(spans)
    return grouped.select(F.struct("rank", "text_hash").alias("key"), "spans")


def _merge_spans(spans: Column, min_words: int, trim: int = 0) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    Merged spans shorter than `min_words` are dropped. The rest lose `trim` words at each end.
    """
    empty_spans = F.array().cast("array<struct<start: int, end: int>>")

    def make_state(merged: Column, start: Column, end: Column) -> Column:
        return F.struct(merged.alias("done"), start.alias("start"), end.alias("end"))

    def flush_span(acc: Column) -> Column:
        trimmed = F.struct(
            (acc["start"] + trim).alias("start"), (acc["end"] - trim).alias("end")
        )
        meets_min_length = acc["end"] - acc["start"] >= min_words
        return F.when(meets_min_length, F.array_append(acc["done"], trimmed)).otherwise(
            acc["done"]
        )

    def merge_span(acc: Column, span: Column) -> Column:
        extended_state = make_state(acc["done"], acc["start"], span["end"])
        new_span_state = make_state(flush_span(acc), span["start"], span["end"])
        return F.when(span["start"] <= acc["end"], extended_state).otherwise(
            new_span_state
        )

    return F.aggregate(
        spans, make_state(empty_spans, F.lit(0), F.lit(0)), merge_span, flush_span
    )


def _hash_chunks(batch: pa.RecordBatch, config: ChunkingConfig) -> Columns:
    words = Texts.of(batch["text"]).words()
    fingerprints = words.fingerprints()
    offsets = config.cuts(words, fingerprints)
    position_in_chunk = np.arange(len(words)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    digests = arrays.reduce_segments(
        arrays.combine(fingerprints, position_in_chunk), offsets
    )
    return _build_occurrences(batch, words, digests, offsets[:-1], offsets[1:])


def _hash_boundary_windows(batch: pa.RecordBatch, config: ChunkingConfig) -> Columns:
    """Hash windows of `min_words` words around shared runs, skipping those inside removed cores."""
    words = Texts.of(batch["text"]).words()
    width = config.min_words
    starts = words.window_starts(width)

    def is_within(spans: pa.ListArray, margin: int = 0) -> np.ndarray:
        prefix_sums = arrays.sizes_to_offsets(_span_word_mask(spans, words, margin))
        return prefix_sums[starts + width] - prefix_sums[starts] == width

    selected_starts = starts[
        is_within(batch["shared"], config.edge_words) & ~is_within(batch["cores"])
    ]
    digests = arrays.sliding_reduce(words.fingerprints(), width)[selected_starts]
    return _build_occurrences(
        batch, words, digests, selected_starts, selected_starts + width
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: Spans,
    digests: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    rank, text_hash = batch["key"].take(row_indices).flatten()
    return {
        "digest": digests.view(np.int64),
        "rank": rank,
        "text_hash": text_hash,
        "start": starts - words.bounds[row_indices],
        "end": ends - words.bounds[row_indices],
        "again": pd.Index(arrays.combine(digests, row_indices)).duplicated(),
    }


def _span_word_mask(spans: pa.ListArray, words: Spans, margin: int = 0) -> np.ndarray:
    """Return a mask of the words in each text's spans, padded by `margin` words on both sides."""
    flat_spans, offsets = arrays.flatten_list_array(spans)
    row_indices = arrays.offsets_to_segment_ids(offsets)
    starts, ends = (field.to_numpy() for field in flat_spans.flatten())
    row_starts = words.bounds[row_indices]
    row_ends = words.bounds[row_indices + 1]
    padded = np.maximum(row_starts + starts - margin, row_starts), np.minimum(
        row_starts + ends + margin, row_ends
    )
    return arrays.span_mask(*padded, len(words))


def _remove_spans(strings: pa.Array, spans: pa.ListArray) -> Columns:
    """Remove the words in `spans`, along with their trailing whitespace."""
    texts = Texts.of(strings)
    words = texts.words()
    is_removed_word = _span_word_mask(spans, words)
    next_starts = np.append(words.starts, len(texts.data))[1:]
    ends = np.minimum(next_starts, texts.bounds[words.owners() + 1])
    is_removed_byte = arrays.span_mask(
        words.starts[is_removed_word], ends[is_removed_word], len(texts.data)
    )
    byte_spans = texts.runs(is_removed_byte)
    char_offsets = arrays.sizes_to_offsets(texts.code_points())
    row_starts = char_offsets[texts.bounds[byte_spans.owners()]]
    char_spans = pa.StructArray.from_arrays(
        [
            char_offsets[byte_spans.starts] - row_starts,
            char_offsets[byte_spans.ends] - row_starts,
        ],
        ["start", "end"],
    )
    buffers = map(
        pa.py_buffer,
        (
            arrays.sizes_to_offsets(texts.count(~is_removed_byte)),
            texts.data[~is_removed_byte],
        ),
    )
    remaining = pa.LargeStringArray.from_buffers(len(strings), *buffers).cast(
        pa.string()
    )
    return {
        "text": pc.if_else(strings.is_valid(), remaining, None),
        "removed_words": words.total(is_removed_word),
        "removed_spans": arrays.to_list_array(char_spans, byte_spans.bounds),
    }
