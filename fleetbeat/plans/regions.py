"""Connected-component labelling of grid cells using hierarchical tiles.

Adjacent cells are first merged within small tiles, then the resulting regions within larger
ones. Only edges that cross a tile boundary remain after a pass, so the tile area bounds the work
per task, and a region of any size takes at most three passes on a worldwide 100-metre grid.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import materialize
from fleetbeat.plans.tasks import self_contained

AXIS_BITS = 20
TILE_BITS = (9, 15, AXIS_BITS)

_ORIGIN_OFFSET = 1 << (AXIS_BITS - 1)
_AXIS_SIZE = 1 << AXIS_BITS
# Offsets to the adjacent cells with a higher ID: north, south-east, east and north-east.
_NEIGHBOUR_OFFSETS = (1, _AXIS_SIZE - 1, _AXIS_SIZE, _AXIS_SIZE + 1)


def label_regions(cells: DataFrame, layer: str) -> DataFrame:
    """Add `region_x` and `region_y`: the minimum cell, by x then y, of each connected region.

    Input rows must be distinct, with a string column named by `layer`, and `cell_x` and `cell_y`
    within +/-500,000. Cells in the same layer are connected if they share a side or a corner.
    """
    cell_id = (
        (F.col("cell_x") + _ORIGIN_OFFSET) * _AXIS_SIZE
        + F.col("cell_y")
        + _ORIGIN_OFFSET
    )
    labelled = materialize(
        cells.withColumnRenamed(layer, "layer").withColumn("region", cell_id)
    )
    offset = F.explode(F.array(*map(F.lit, _NEIGHBOUR_OFFSETS)))
    edges = (
        labelled.select("layer", F.col("region").alias("a"), offset.alias("step"))
        .select("layer", "a", (F.col("a") + F.col("step")).alias("b"))
        .join(
            labelled.select("layer", F.col("region").alias("b")), ["layer", "b"], "semi"
        )
    )
    for bits in TILE_BITS:
        merges = materialize(
            edges.where(_tile_id("a", bits) == _tile_id("b", bits))
            .groupBy("layer", _tile_id("a", bits))
            .applyInPandas(
                _merge_connected_regions, "layer string, region bigint, merged bigint"
            )
        )
        labelled = _apply_label_merges(labelled, merges, "region")
        edges = _apply_label_merges(
            _apply_label_merges(edges, merges, "a"), merges, "b"
        )
        edges = materialize(edges.where("a != b").distinct())
        if edges.isEmpty():
            break
    return labelled.selectExpr(
        f"layer AS {layer}",
        "cell_x",
        "cell_y",
        f"region DIV {_AXIS_SIZE} - {_ORIGIN_OFFSET} AS region_x",
        f"(region & {_AXIS_SIZE - 1}) - {_ORIGIN_OFFSET} AS region_y",
    )


def _tile_id(cell_column: str, bits: int) -> Column:
    """Return the ID of the first cell in the enclosing tile, which is `2**bits` cells wide."""
    axis_mask = _AXIS_SIZE - (1 << bits)
    return F.col(cell_column).bitwiseAND(axis_mask * _AXIS_SIZE + axis_mask)


def _apply_label_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("region", column), ["layer", column], "left"
    )
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


@self_contained
def _merge_connected_regions(contacts: pd.DataFrame) -> pd.DataFrame:
    """Map each region in a tile's edge list to its lowest connected region ID using union-find."""
    regions, endpoint_indices = np.unique(
        contacts[["a", "b"]].to_numpy(), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(-1, 2).T
    root = np.arange(len(regions))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    layer = contacts["layer"].iloc[0]
    return pd.DataFrame({"layer": layer, "region": regions, "merged": regions[root]})
