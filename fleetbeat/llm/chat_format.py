"""Format conversations as token ids, with a loss mask selecting the tokens to train on."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetbeat.llm.support.batches import (
    arrow_schema,
    cache_per_worker,
    slice_batches,
    sanitize_text,
)
from fleetbeat.llm.support.tables import broadcast_if_small, store

Turn = tuple[str, str]

FORMATTED_SCHEMA = (
    "conv_id long, part long, whole boolean, text string,"
    " input_ids array<int>, loss_mask array<boolean>"
)

# Opening and closing markers for each known role.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
BOS_TOKEN = "<s>"
# Other roles are rendered by name, with markers before the name, after it, and after the text.
NAMED_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

_MARKER_BYTES_PER_TURN = 20
_ROWS_PER_BATCH = 16


class ChatTemplate:
    """Marks turns, and escapes control strings in their texts so that no text can forge a turn.

    A control string gets a backslash after its first character: `[INST]` becomes `[\\INST]`, and
    that in turn gets a second one. All other text, backslashes included, stays as it is.
    """

    def __init__(
        self,
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        reserved_tokens: Collection[str] = (),
    ):
        self.role_markers = dict(role_markers)
        flat_markers = [marker for pair in role_markers.values() for marker in pair]
        self.markers = list(
            dict.fromkeys([BOS_TOKEN, *flat_markers, *NAMED_ROLE_MARKERS])
        )
        controls = [*self.markers, *reserved_tokens]
        leading_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or leading_chars & set(control[1:]) for control in controls
        ):
            raise ValueError(
                "the first character of control strings must not recur in any"
            )
        self._escape_point = "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in controls
        )

    def escape(self, text: str) -> str:
        return re.sub(self._escape_point, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._escape_point})\\", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered (role, text) turns and the sorted (start, end) span of each text."""
        parts = [BOS_TOKEN]
        spans = []
        position = len(BOS_TOKEN)
        for role, text in turns:
            opening, closing = self._markers_of(role)
            escaped = self.escape(text)
            start = position + len(opening)
            spans.append((start, start + len(escaped)))
            position = start + len(escaped) + len(closing)
            parts += (opening, escaped, closing)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text produced by `render` back into the original turns."""
        role_by_marker = {
            opening: role for role, (opening, _) in self.role_markers.items()
        }
        parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", rendered)
        texts = [self.unescape(text) for text in parts[::2]]
        return [
            (role_by_marker.get(marker, before), after)
            for before, marker, after in zip(texts, parts[1::2], texts[1:])
            if marker in role_by_marker or marker == NAMED_ROLE_MARKERS[1]
        ]

    def _markers_of(self, role: str) -> tuple[str, str]:
        prefix, suffix, closing = NAMED_ROLE_MARKERS
        return self.role_markers.get(role) or (
            f"{prefix}{self.escape(role)}{suffix}",
            closing,
        )


class ChatTokenizer:
    """Encodes each marker as a single special token, so no token crosses a turn boundary.

    The vocabulary's existing special tokens are also treated as control strings.
    """

    def __init__(
        self,
        tokenizer_json: str,
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        reserved_tokens = [token.content for token in added_tokens if token.special]
        self.template = ChatTemplate(role_markers, reserved_tokens)
        self.tokenizer.add_special_tokens(self.template.markers)

    def encode(self, turns: list[Turn], loss_roles: Collection[str]) -> dict:
        """Render and encode all turns at once, then binary search the offsets to build the mask."""
        text, spans = self.template.render(turns)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        token_indices = range(len(encoding))
        get_offsets = encoding.token_to_chars
        mask = np.zeros(len(token_indices), bool)
        for (role, _), (start, end) in zip(turns, spans):
            if role in loss_roles:
                start_idx = bisect_right(
                    token_indices, start, key=lambda i: get_offsets(i)[1]
                )
                end_idx = bisect_left(
                    token_indices, end, start_idx, key=lambda i: get_offsets(i)[0]
                )
                mask[start_idx:end_idx] = True
        return {
            "text": text,
            "input_ids": np.array(encoding.ids, np.int32),
            "loss_mask": mask,
        }

    def loss_texts(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of tokens selected by the loss mask."""
        spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        runs = (
            self.tokenizer.decode(input_ids[start:end].tolist(), False)
            for start, end in spans
        )
        return [self.template.unescape(run) for run in runs]


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    loss_roles: Collection[str] = ("assistant",),
    role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one `FORMATTED_SCHEMA` row per conversation.

    `loss_mask` covers exactly the texts of `loss_roles`. A conversation larger than `part_bytes`
    is split across tasks by turn number into multiple rows of consecutive, complete turns. These
    rows are ordered by `part` and have `whole` set to false. No turn is dropped or truncated.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null conv_id form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    get_tokenizer = cache_per_worker(
        turns_df.sparkSession, lambda: ChatTokenizer(tokenizer_json, role_markers)
    )
    output_schema = arrow_schema(FORMATTED_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        formatted_rows = (
            metadata | get_tokenizer().encode(turns, loss_roles)
            for metadata, turns in _split_into_parts(rows, part_bytes)
        )
        while batch := list(islice(formatted_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, output_schema)

    return (
        _with_sections(turns_df, part_bytes)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(format_partition, FORMATTED_SCHEMA)
    )


def _with_sections(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add `section`: an equal-width turn bucket for oversized conversations, otherwise null."""
    role = sanitize_text("role")
    text = sanitize_text()
    sized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (F.octet_length(role) + F.octet_length(text) + _MARKER_BYTES_PER_TURN).alias(
            "size"
        ),
    )
    oversized_df = (
        sized_df.groupBy(F.col("conv_id").alias("oversized_id"))
        .agg(
            F.min("turn").cast("double").alias("first"),
            F.max("turn").cast("double").alias("last"),
            F.ceil(F.sum("size") / part_bytes).alias("sections"),
        )
        .filter("sections > 1")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("oversized_id"))
    bucket = F.width_bucket("turn", "first", F.col("last") + 1, "sections")
    section = F.coalesce(bucket, F.col("sections") + 1).alias("section")
    joined_df = sized_df.join(
        broadcast_if_small(store(oversized_df)), join_condition, "left"
    )
    return joined_df.select(*sized_df.columns, section)


def _split_into_parts(
    rows: Iterable[dict], part_bytes: int
) -> Iterator[tuple[dict, list[Turn]]]:
    for (conv_id, section), group in groupby(
        rows, lambda row: (row["conv_id"], row["section"])
    ):
        metadata = {
            "conv_id": conv_id,
            "part": (section or 0) << 32,
            "whole": section is None,
        }
        turns, size = [], 0
        for row in group:
            if turns and size + row["size"] > part_bytes:
                yield metadata, turns
                metadata = metadata | {"part": metadata["part"] + 1}
                turns = []
                size = 0
            turns.append((row["role"], row["text"]))
            size += row["size"]
        yield metadata, turns
