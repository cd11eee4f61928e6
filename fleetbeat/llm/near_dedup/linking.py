"""Verify matches within LSH buckets without enumerating all candidate pairs.

A node is a distinct shingle set. Each node is first compared with one likely match, which connects
a group of near-identical texts in linear time. Buckets that still span multiple components are then
compared exhaustively, in bounded-size tiles that emit only edges that merge components. That step
compares every node outside a neighbourhood's anchor component with the whole neighbourhood.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.near_dedup.signatures import Similarity
from fleetbeat.llm.support import arrays
from fleetbeat.llm.support.batches import (
    Columns,
    arrow_schema,
    map_texts,
    slice_batches,
)
from fleetbeat.llm.support.components import connected_components
from fleetbeat.llm.support.tables import Materializer, broadcast_if_small
from fleetbeat.session import get_shuffle_partitions

BLOCK_SHINGLES = 1_000_000
# Fixed overhead added to each node's shingle count, which also bounds the rows per block.
NODE_WEIGHT = 200
TILES_PER_TASK = 2

_EDGE_SCHEMA = "node long, partner long"


def cluster_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the connected components of matching bucket members.

    `members` has (node, bucket, leader) rows and `texts` has (node, n_shingles, text) rows.
    """
    initial_components = connected_components(
        _link_to_leaders(members, texts, similarity), materialize
    )
    clustered_members = _with_component(members, initial_components)
    tiles = _build_tiles(
        _build_neighbourhoods(clustered_members, initial_components, materialize),
        texts,
        materialize,
    )
    schema = arrow_schema(_EDGE_SCHEMA)

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.table(_find_spanning_edges(tile, similarity), schema=schema)

    edges = tiles.groupBy("task", "anchor", "low", "high").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )
    return connected_components(edges.union(initial_components), materialize)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _link_to_leaders(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each node with its most frequent bucket leader and return the matching pairs."""
    non_leaders = members.filter("node != leader").groupBy("node")
    pairs = non_leaders.agg(F.mode("leader", deterministic=True).alias("partner"))
    partners = texts.select(
        F.col("node").alias("partner"), F.col("text").alias("partner_text")
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        node_sets, partner_sets = (
            similarity.shingle_sets(batch[name]) for name in ("text", "partner_text")
        )
        is_match = [
            similarity.links(
                len(a) + len(b), len(np.setxor1d(a, b, assume_unique=True))
            )
            for a, b in zip(node_sets, partner_sets)
        ]
        return {name: batch[name].filter(is_match) for name in ("node", "partner")}

    return map_texts(
        pairs.join(texts, "node").join(partners, "partner"), verify_pairs, _EDGE_SCHEMA
    )


def _build_neighbourhoods(
    members: DataFrame, components: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (anchor, node, component) for members of buckets that span multiple components.

    A bucket's anchor is its largest component. Grouping by anchor merges the overlapping buckets
    of similar texts, so each text is shuffled once per anchor rather than once per bucket.
    """
    component_sizes = broadcast_if_small(
        materialize(components.groupBy("component").count())
    )
    largest = F.max(F.struct(F.coalesce("count", F.lit(0)), "component"))["component"]
    mixed_buckets = materialize(
        members.join(component_sizes, "component", "left")
        .groupBy("bucket")
        .agg(
            largest.alias("anchor"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    unresolved_members = members.join(broadcast_if_small(mixed_buckets), "bucket")
    return unresolved_members.select("anchor", "node", "component").distinct()


def _build_tiles(
    neighbourhoods: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Hash each neighbourhood into blocks and replicate each block to its (low, high) tiles.

    Members of the anchor component fill the last blocks, which need no comparison with each other.
    A neighbourhood's tiles are assigned to tasks round-robin, since hashing would cause skew.
    """
    num_tasks = get_shuffle_partitions(texts.sparkSession)
    nodes = neighbourhoods.join(texts.select("node", "n_shingles"), "node")
    nodes = materialize(
        nodes.withColumn("is_outsider", F.col("component") != F.col("anchor"))
    )
    is_outsider, n_outer, n_inner = map(
        F.col, ("is_outsider", "outer_blocks", "inner_blocks")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_outsider, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outsider, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile_index = F.expr(
        "low * (outer_blocks + inner_blocks) - low * (low + 1) DIV 2 + high"
    )
    return (
        nodes.join(
            broadcast_if_small(materialize(_block_counts(nodes, num_tasks))), "anchor"
        )
        .join(texts.select("node", "text"), "node")
        .select("*", block.alias("block"), F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
        )
        .withColumn(
            "task", F.pmod(F.hash("anchor") + tile_index, F.lit(num_tasks)).cast("int")
        )
        .select(*neighbourhoods.columns, "text", "block", "low", "high", "task")
        .repartitionById(num_tasks, "task")
    )


def _block_counts(nodes: DataFrame, num_tasks: int) -> DataFrame:
    """Return the number of outer and inner blocks for each neighbourhood.

    Blocks are sized to fit in a task and to spread each neighbourhood over its share of tasks.
    """
    weight = F.col("n_shingles") + NODE_WEIGHT
    is_outsider = F.col("is_outsider")
    weight_fraction = F.sum(weight) / (nodes.agg(F.sum(weight)).first()[0] or 1)
    # n blocks produce about n**2 / 2 tiles.
    target_blocks = F.sqrt(2 * TILES_PER_TASK * num_tasks * weight_fraction)
    block_weight = F.least(F.lit(BLOCK_SHINGLES), F.sum(weight) / target_blocks)

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight)) / block_weight),
            F.count_if(condition),
        )

    return nodes.groupBy("anchor").agg(
        count_blocks(is_outsider).alias("outer_blocks"),
        count_blocks(~is_outsider).alias("inner_blocks"),
    )


def _find_spanning_edges(tile: pa.Table, similarity: Similarity) -> Columns:
    """Compare the tile's low and high blocks, returning only edges that merge components."""
    shingle_sets = [
        shingles
        for batch in slice_batches(tile.to_batches())
        for shingles in similarity.shingle_sets(batch["text"])
    ]
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    edges = {"node": [], "partner": []}
    if not len(left) or not len(right):
        return edges
    sizes = np.array(list(map(len, shingle_sets)))
    distances = _SetDistanceIndex(shingle_sets, right)
    for row in left:
        is_disconnected = components[right] != components[row]
        if not is_disconnected.any():
            continue
        matches = right[
            is_disconnected
            & similarity.links(sizes[row] + sizes[right], distances.of(row))
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges["node"] += [nodes[row]] * len(matched_components)
        edges["partner"] += nodes[matches[first_indices]].tolist()
    return edges


class _SetDistanceIndex:
    """Inverted index for exact symmetric difference sizes between one set and many others.

    Sets are delta-encoded against the shingles found in a majority of them. This preserves all
    distances and keeps posting lists short for near-duplicates.
    """

    def __init__(self, shingle_sets: list[np.ndarray], indexed_rows: np.ndarray):
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        majority = shingles[2 * counts > len(shingle_sets)]
        self._edits = [
            np.setxor1d(s, majority, assume_unique=True) for s in shingle_sets
        ]
        self._sizes = np.array([len(self._edits[row]) for row in indexed_rows])
        flat_edits = np.concatenate([self._edits[row] for row in indexed_rows])
        order = np.argsort(flat_edits)
        self._shingles = flat_edits[order]
        self._holders = np.repeat(np.arange(len(indexed_rows)), self._sizes)[order]

    def of(self, row: int) -> np.ndarray:
        edits = self._edits[row]
        starts, ends = (
            np.searchsorted(self._shingles, edits, side) for side in ("left", "right")
        )
        postings = self._holders[arrays.concat_ranges(starts, ends - starts)]
        return (
            len(edits)
            + self._sizes
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
