"""Cluster near-duplicate documents and keep one canonical document per cluster."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.near_dedup.linking import cluster_bucket_members
from fleetbeat.llm.near_dedup.signatures import Similarity
from fleetbeat.llm.support.arrays import to_list_array
from fleetbeat.llm.support.batches import (
    Columns,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from fleetbeat.llm.support.tables import (
    NULL_ID_RANK,
    Materializer,
    join_on_document_key,
    broadcast_if_small,
    document_key,
    store,
    working_tables,
)

_SIGNATURE_SCHEMA = (
    "doc_id long, key struct<rank: long, text_hash: long>, n_shingles long, digest binary,"
    " buckets array<long>"
)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each document.

    `component_id` is the smallest doc_id in the connected component, and that document is marked
    `kept`. Identical shingle sets are deduplicated before comparison, and bucket size is uncapped.

    Text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Null doc_ids sort last, and ties on doc_id are broken by text hash. Duplicate rows
    get the same result, other columns are ignored, and empty input produces an empty result.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("first.rank") < NULL_ID_RANK, F.col("first.rank"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the original rows that `near_duplicate_groups` keeps, without exact duplicates."""
    grouped = _cluster_documents(docs, similarity).groupBy(
        "key", (F.col("key") == F.col("first")).alias("kept")
    )
    duplicate_keys = broadcast_if_small(
        store(grouped.count().filter("NOT kept OR count > 1"))
    )
    dedup_col = unique_column_name(docs)
    flagged_docs = join_on_document_key(docs, duplicate_keys, dedup_col)
    deduplicated = flagged_docs.filter(F.col(dedup_col)["kept"]).dropDuplicates(
        [dedup_col]
    )
    return (
        flagged_docs.filter(F.col(dedup_col).isNull())
        .union(deduplicated)
        .drop(dedup_col)
    )


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (doc_id, key, n_shingles, first), where `first` is the component's smallest key."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with working_tables(docs.sparkSession) as materialize:
        keyed_docs = docs.select(
            "doc_id", document_key().alias("key"), sanitize_text().alias("text")
        )
        signatures = materialize(
            map_texts(
                keyed_docs,
                lambda batch: _compute_signatures(batch, similarity),
                _SIGNATURE_SCHEMA,
            )
        )
        nodes = materialize(_deduplicate_shingle_sets(signatures))
        members = materialize(_find_candidate_buckets(nodes, materialize))
        candidates = nodes.join(members.select("node").distinct(), "node").drop(
            "digest", "buckets"
        )
        texts = join_on_document_key(
            docs, broadcast_if_small(materialize(candidates)), "wanted", "inner"
        )
        texts = texts.select(
            "wanted.node", "wanted.n_shingles", sanitize_text().alias("text")
        )
        components = cluster_bucket_members(
            members,
            materialize(texts.dropDuplicates(["node"])),
            similarity,
            materialize,
        )
        return store(_with_canonical_key(signatures, nodes, components, materialize))


def _compute_signatures(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    shingle_sets = similarity.shingle_sets(batch["text"])
    buckets = similarity.buckets(similarity.signatures(shingle_sets))
    return {
        "doc_id": batch["doc_id"],
        "key": batch["key"],
        "n_shingles": list(map(len, shingle_sets)),
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": to_list_array(
            buckets.ravel(), np.arange(len(shingle_sets) + 1) * buckets.shape[1]
        ),
    }


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set.

    The caller must materialize the result to keep node IDs stable.
    """
    shared_cols = [F.any_value(name).alias(name) for name in ("n_shingles", "buckets")]
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(F.min("key").alias("key"), *shared_cols).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidate_buckets(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (bucket, node, leader) for multi-node buckets. `leader` is the smallest node ID."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return members.join(
        broadcast_if_small(materialize(bucket_stats.filter("n > 1").drop("n"))),
        "bucket",
    )


def _with_canonical_key(
    signatures: DataFrame,
    nodes: DataFrame,
    components: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    clustered_nodes = nodes.join(broadcast_if_small(components), "node", "left").select(
        "digest", "key", F.coalesce("component", "node").alias("component")
    )
    canonical_keys = materialize(
        clustered_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    canonical_by_digest = clustered_nodes.join(canonical_keys, "component").select(
        "digest", "first"
    )
    return signatures.join(canonical_by_digest, "digest", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("first", "key").alias("first")
    )
