"""Round-trip audit that verifies formatting did not drop, inject or incorrectly mask any turn."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetbeat.llm.chat_format import ChatTokenizer
from fleetbeat.llm.support.batches import (
    Columns,
    arrow_schema,
    map_texts,
    cache_per_worker,
)

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long, n_loss_tokens long"
)
_DECODED_PART_SCHEMA = f"{DIGEST_SCHEMA}, part long, turns binary, loss binary"
_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_loss_tokens",
)
_TOKEN_COLUMNS = ["input_ids", "loss_mask"]
_ROWS_PER_BATCH = 4096


def compute_conversation_digests(
    formatted_df: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Return one `DIGEST_SCHEMA` row per conversation in the output of `format_conversations`.

    `turns_sha256` hashes role, newline, text, newline for every turn parsed from the rendered
    text. `loss_sha256` hashes the text decoded from the token ids selected by the loss mask.
    Unsplit conversations are hashed before the shuffle. Only oversized conversations have their
    text shuffled, and their parts are hashed incrementally.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    get_tokenizer = cache_per_worker(
        formatted_df.sparkSession, lambda: ChatTokenizer(tokenizer_json)
    )
    output_schema = arrow_schema(DIGEST_SCHEMA)
    decoded_columns = arrow_schema(_DECODED_PART_SCHEMA).names

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        rows = batch.drop_columns(_TOKEN_COLUMNS).to_pylist()
        token_arrays = (
            batch[name].to_numpy(zero_copy_only=False) for name in _TOKEN_COLUMNS
        )
        parts = [
            _decode_part(get_tokenizer(), *part) for part in zip(rows, *token_arrays)
        ]
        return {name: [part.get(name) for part in parts] for name in decoded_columns}

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            next(parts) if digest else _compute_digest(parts)
            for (_, digest), parts in groupby(
                rows, itemgetter("conv_id", "turns_sha256")
            )
        )
        while batch := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, output_schema)

    return (
        map_texts(formatted_df, decode_batch, _DECODED_PART_SCHEMA)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(finalize_digests, DIGEST_SCHEMA)
    )


def _decode_part(
    tokenizer: ChatTokenizer, row: dict, ids: np.ndarray, mask: np.ndarray
) -> dict:
    turns = tokenizer.template.parse(row["text"])
    loss_text = "".join(tokenizer.loss_texts(ids, mask))
    part = {
        "conv_id": row["conv_id"],
        "part": row["part"],
        "turns": "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        "loss": loss_text.encode(),
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(row["text"]),
        "n_tokens": len(ids),
        "n_loss_tokens": int(mask.sum()),
    }
    return _compute_digest([part]) if row["whole"] else part


def _compute_digest(parts: Iterable[dict]) -> dict:
    result = dict.fromkeys(_COUNT_COLUMNS, 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        result |= {name: result[name] + part[name] for name in _COUNT_COLUMNS}
        result["conv_id"] = part["conv_id"]
    return result | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
