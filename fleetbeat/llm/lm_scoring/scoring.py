"""Score texts by looking up their n-gram counts in the Bloom filter."""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.lm_scoring.bloom import EMPTY_BLOCK, LogFrequencyFilter
from fleetbeat.llm.lm_scoring.counting import (
    TEXT_BYTES_PER_SHARD,
    NgramModel,
    Tokens,
    iter_shard_slices,
    to_bloom_keys,
    key_dtype,
    assign_shards,
)
from fleetbeat.llm.support.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    reduce_segments,
    sorted_distinct,
    to_list_array,
)
from fleetbeat.llm.support.batches import (
    Columns,
    arrow_schema,
    map_texts,
    sanitize_text,
)
from fleetbeat.llm.support.tables import store

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
MAX_BROADCAST_BYTES = 256 << 20

_LOOKUP_REQUEST_SCHEMA = "bundle long, shard int, n int, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "bundle long, shard int, n int, counts binary"

# Maps (n, sorted keys) to a row of estimated counts, plus a row of exact counts for unigrams.
Probe = Callable[[int, np.ndarray], np.ndarray]


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    context_weight: float = 0.3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one `SCORE_SCHEMA` row per document, with log10 probabilities of its full text.

    `score` interpolates the Bloom filter's quantised counts: each order with a known context gets
    weight `context_weight`, and lower orders get the rest, down to add-one smoothed unigrams.
    `base_score` uses only that unigram model with exact counts. `n_known` is the number of
    in-vocabulary tokens.

    Models of up to `max_broadcast_bytes` are broadcast to avoid a shuffle. For larger models,
    lookup requests are shuffled to the shards instead. Both strategies produce the same scores.

    Null or empty text is scored as a single end token. Null doc_ids are preserved, duplicate rows
    each produce a row, and other columns are ignored. An empty model scores every text as 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    scorer = _Scorer(
        model.order, model.shards, model.tokens + model.types + 1, context_weight
    )
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shuffle(texts, model.table, scorer)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        _concat_shards(model.table.toLocalIterator())
    )

    def probe(n: int, keys: np.ndarray) -> np.ndarray:
        return _probe(
            model_bc.value,
            n,
            assign_shards(keys, scorer.shards),
            keys.astype(key_dtype(n)),
        )

    return map_texts(
        texts, lambda batch: scorer(batch["doc_id"], batch["text"], probe), SCORE_SCHEMA
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    shards: int
    add_one_total: int
    context_weight: float

    def __call__(self, doc_ids: pa.Array, texts: pa.Array, probe: Probe) -> Columns:
        tokens = Tokens.of(texts)
        counts_by_order = (
            self._counts(*ngrams, probe) for ngrams in tokens.ngrams(self.order)
        )
        counts, exact_counts = next(counts_by_order)
        probabilities = np.minimum((counts + 1) / self.add_one_total, 1)
        for (estimated_counts,) in counts_by_order:
            context_counts = np.roll(counts, 1)
            # An n-gram cannot be more frequent than its prefix or suffix. Capping its count
            # corrects most false positives.
            counts = np.minimum(estimated_counts, np.minimum(context_counts, counts))
            weight = self.context_weight * (context_counts > 0)
            probabilities = (
                weight * counts / context_counts.clip(min=1)
                + (1 - weight) * probabilities
            )
        return {
            "doc_id": doc_ids,
            "n_tokens": np.diff(tokens.bounds),
            "n_known": reduce_segments(exact_counts > 0, tokens.bounds),
            "base_score": reduce_segments(
                np.log10((exact_counts + 1) / self.add_one_total), tokens.bounds
            ),
            "score": reduce_segments(np.log10(probabilities), tokens.bounds),
        }

    def _counts(
        self, n: int, end_mask: np.ndarray, keys: np.ndarray, probe: Probe
    ) -> np.ndarray:
        """Return counts for the n-gram ending at each token, looking up each distinct key once."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        key_counts = probe(n, unique_keys)
        counts = np.zeros((len(key_counts), len(end_mask)))
        for row, values in zip(counts, key_counts):
            row[end_mask] = values[inverse]
        return counts


def _concat_shards(shards: Iterable[Mapping]) -> dict:
    """Concatenate shards into plain buffers, with a leading empty block for missing shards."""
    pending = sorted(shards, key=lambda row: -row["shard"])
    index = {
        "shards": np.array([row["shard"] for row in reversed(pending)], np.int64),
        "bounds": sizes_to_offsets(
            [len(EMPTY_BLOCK), *(len(row["bits"]) for row in reversed(pending))]
        ),
    }
    buffers = {
        "bits": bytearray(EMPTY_BLOCK),
        "words": bytearray(),
        "word_counts": bytearray(),
    }
    while pending:
        row = pending.pop()
        for name, buffer in buffers.items():
            buffer += row[name]
    return index | buffers


def _probe(
    shard_data: Mapping, n: int, shards: np.ndarray, stored_keys: np.ndarray
) -> np.ndarray:
    blocks = lookup_sorted(
        shards, shard_data["shards"], 1 + np.arange(len(shard_data["shards"]))
    )
    bloom = LogFrequencyFilter(
        np.frombuffer(shard_data["bits"], np.uint8), shard_data["bounds"]
    )
    rows = [bloom.counts(blocks, to_bloom_keys(stored_keys, n))]
    if n == 1:
        words = np.frombuffer(shard_data["words"], np.uint64)
        rows.append(
            lookup_sorted(
                stored_keys, words, np.frombuffer(shard_data["word_counts"], np.int64)
            )
        )
    return np.stack(rows)


def _score_with_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Score bundles of texts by shuffling their n-gram lookup requests to the model's shards."""

    def bundle_batch(batch: pa.RecordBatch) -> Columns:
        return {
            name: to_list_array(batch[name], [0, len(batch)])
            for name in ("doc_id", "text")
        }

    # Materialize the bundles so their IDs stay stable across task retries.
    bundles = map_texts(texts, bundle_batch, "doc_id array<long>, text array<string>")
    bundles = store(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_replicas = math.ceil(text_bytes / scorer.shards / TEXT_BYTES_PER_SHARD)
    responses_df = _resolve_lookup_requests(
        _build_lookup_requests(bundles, scorer), shards, num_replicas
    )
    schema = arrow_schema(SCORE_SCHEMA)

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        def probe(n: int, keys: np.ndarray) -> np.ndarray:
            buffers = (
                responses.filter(pc.field("n") == n)
                .sort_by("shard")["counts"]
                .to_pylist()
            )
            return np.frombuffer(b"".join(buffers)).reshape(len(keys), 1 + (n == 1)).T

        doc_ids = bundle["doc_id"][0].values
        bundle_texts = bundle["text"][0].values
        return pa.table(scorer(doc_ids, bundle_texts, probe), schema=schema)

    return (
        bundles.groupBy("bundle")
        .cogroup(responses_df.groupBy("bundle"))
        .applyInArrow(score_bundle, SCORE_SCHEMA)
    )


def _build_lookup_requests(bundles: DataFrame, scorer: _Scorer) -> DataFrame:
    def build_requests(batch: pa.RecordBatch) -> Columns:
        rows = []
        for bundle_id, texts in zip(batch["bundle"].to_pylist(), batch["text"]):
            for n, _, keys in Tokens.of(texts.values).ngrams(scorer.order):
                unique_keys = sorted_distinct(keys)
                for shard, key_slice in iter_shard_slices(unique_keys, scorer.shards):
                    rows.append(
                        (
                            bundle_id,
                            shard,
                            n,
                            unique_keys[key_slice].astype(key_dtype(n)).tobytes(),
                        )
                    )
        return dict(zip(("bundle", "shard", "n", "keys"), zip(*rows)))

    return map_texts(bundles, build_requests, _LOOKUP_REQUEST_SCHEMA, max_bytes=1)


def _resolve_lookup_requests(
    requests_df: DataFrame, shards: DataFrame, num_replicas: int
) -> DataFrame:
    """Look up counts, salting requests across shard replicas to bound the load per task."""
    schema = arrow_schema(_LOOKUP_RESPONSE_SCHEMA)

    def lookup_counts(requests: pa.Table, replica: pa.Table) -> pa.Table:
        shard_data = _concat_shards(replica.to_pylist())
        rows = requests.to_pylist()
        for row in rows:
            keys = np.frombuffer(row.pop("keys"), key_dtype(row["n"]))
            counts = _probe(
                shard_data, row["n"], np.full(len(keys), row["shard"]), keys
            )
            row["counts"] = counts.T.tobytes()
        return pa.Table.from_pylist(rows, schema)

    salted_requests = requests_df.withColumn(
        "copy", F.pmod(F.hash("bundle"), F.lit(num_replicas))
    )
    replicas = shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(lookup_counts, _LOOKUP_RESPONSE_SCHEMA)
