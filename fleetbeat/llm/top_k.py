"""Exact maximum inner product search by exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(shard, block) pair is processed in one task. The task builds an inverted index of the shard,
scatter-adds each query term's weighted postings into a dense score array, and selects the top k
with `np.partition`. Only those hits are emitted, to be merged per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.llm.support.arrays import (
    flatten_list_array,
    offsets_to_segment_ids,
    reduce_segments,
)
from fleetbeat.llm.support.batches import arrow_schema
from fleetbeat.llm.support.tables import store

# Number of scores accumulated at a time, sized to fit in the CPU cache.
MAX_ACCUMULATORS = 1 << 17
# Posting lists covering at least this fraction of a shard are accumulated as dense rows.
DENSITY_THRESHOLD = 0.1

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (vec_id, embedding) to sparse (vec_id, terms, weights) with floor(scale * x).

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Vectors
    may differ in length: missing components are treated as 0.
    """
    values = F.col("embedding").cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    dense = vectors.filter(F.col("vec_id").isNotNull() & all_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("dense"),
    )
    return dense.select(
        "vec_id",
        F.array_compact(
            F.transform("dense", lambda x, term: F.when(x != 0, term))
        ).alias("terms"),
        F.array_remove("dense", 0).alias("weights"),
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_values: int = 1_000_000,
) -> DataFrame:
    """Return each query's top `k` candidates as (query_id, rank, vec_id, score).

    Both inputs have a vec_id, and integer arrays of distinct `terms` and their `weights`. Every
    candidate is scored, even if it shares no term with the query, and ties go to the smaller id.
    Scores are clamped to the range of a long. A shard or block holds about `block_values` weights.

    Rows with a null in any of the three columns are dropped, as are duplicate rows. Different
    vectors with the same id are separate candidates, but share one ranking as queries. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    queries, n_blocks = _assign_groups(queries, "block", block_values)
    candidates, n_shards = _assign_groups(candidates, "shard", block_values)
    schema = arrow_schema(_HIT_SCHEMA)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        hits = _search_shard(
            _Rows.of(block), _Rows.of(shard.sort_by("vec_id")), k, exclude_own_id
        )
        return pa.table(hits, schema=schema)

    hits = (
        queries.withColumn("shard", _explode_range(n_shards))
        .groupBy("shard", "block")
        .cogroup(
            candidates.withColumn("block", _explode_range(n_blocks)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search, _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_groups(
    df: DataFrame, group_col: str, values_per_group: int
) -> tuple[DataFrame, int]:
    df = store(df.select("vec_id", "terms", "weights").dropna().distinct())
    n_values = df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    n_groups = math.ceil(n_values / values_per_group)
    group_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_groups)).cast("int")
    return df.withColumn(group_col, group_id), n_groups


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


@dataclass(frozen=True)
class _Rows:
    """Sparse rows in CSR layout: `ids[i]` has terms and weights at `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Rows":
        terms, offsets = flatten_list_array(table["terms"].combine_chunks())
        weights = table["weights"].combine_chunks().flatten()
        return cls(
            table["vec_id"].to_numpy(), terms.to_numpy(), weights.to_numpy(), offsets
        )

    def postings(
        self, rows: slice, dtype: type
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Build an inverted index of `rows`: term -> (row indices within the slice, weights)."""
        offsets = self.bounds[rows.start : rows.stop + 1]
        terms = self.terms[offsets[0] : offsets[-1]]
        weights = self.weights[offsets[0] : offsets[-1]]
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        row_indices = np.split(offsets_to_segment_ids(offsets)[order], starts[1:])
        term_weights = np.split(weights[order].astype(dtype), starts[1:])
        return dict(zip(unique_terms.tolist(), zip(row_indices, term_weights)))


def _search_shard(
    queries: _Rows, shard: _Rows, k: int, exclude_own_id: bool
) -> list[np.ndarray]:
    shard_size = len(shard.ids)
    dtype = _accumulator_dtype(queries, shard)
    inverted_index = shard.postings(slice(0, shard_size), dtype)
    dense_rows = {}
    for term, (vec_idx, weights) in inverted_index.items():
        if len(vec_idx) >= DENSITY_THRESHOLD * shard_size:
            dense_rows[term] = np.zeros(shard_size, dtype)
            dense_rows[term][vec_idx] = weights

    hits = []
    batch_size = max(1, MAX_ACCUMULATORS // shard_size)
    for start in range(0, len(queries.ids), batch_size):
        rows = slice(start, start + batch_size)
        query_ids = queries.ids[rows]
        scores = np.zeros((len(query_ids), shard_size), dtype)
        for term, (query_idx, query_weights) in queries.postings(rows, dtype).items():
            if term in dense_rows:
                scores[query_idx] += np.outer(query_weights, dense_rows[term])
            elif term in inverted_index:
                vec_idx, weights = inverted_index[term]
                scores[np.ix_(query_idx, vec_idx)] += np.outer(query_weights, weights)
        if dtype is object:
            scores = scores.clip(_LOWEST + 1, _HIGHEST)
        scores = scores.astype(np.int64, copy=False)
        if exclude_own_id:
            scores[query_ids[:, None] == shard.ids] = _LOWEST
        query_idx, vec_idx = np.nonzero(
            _top_k_mask(scores, min(k, shard_size)) & (scores != _LOWEST)
        )
        hits.append(
            (query_ids[query_idx], shard.ids[vec_idx], scores[query_idx, vec_idx])
        )
    return [np.concatenate(column) for column in zip(*hits)]


def _accumulator_dtype(queries: _Rows, shard: _Rows) -> type:
    """Return the narrowest integer dtype that can't overflow, with one spare bit for rounding."""
    max_l1_norm = reduce_segments(
        np.abs(queries.weights.astype(float)), queries.bounds
    ).max()
    score_bound = max_l1_norm * np.abs(shard.weights.astype(float)).max(initial=0)
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top `k` scores without sorting. Ties go to the lowest index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
