"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.support.tables import Materializer, broadcast_if_small


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (node, component) rows, where `component` is the component's smallest node id.

    The smallest node itself is omitted. `input_edges` must have two long columns. Each iteration
    attaches every node to its smallest neighbour, redirects its other edges to that neighbour
    and halves all paths (Liu and Tarjan, 2019). The edge count never grows, and the components
    converge to stars in O(log² n) iterations.
    """
    edges = materialize(
        input_edges.select(*_orient_edge(*input_edges.columns))
        .filter("node != parent")
        .distinct()
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        min_parents = broadcast_if_small(min_parents)
        grandparents = min_parents.toDF("parent", "above")
        joined = edges.join(min_parents, "node").join(grandparents, "parent", "left")
        is_tree_edge = F.col("parent") == F.col("smallest")
        if not joined.filter(~is_tree_edge | F.col("above").isNotNull()).count():
            return edges.toDF("node", "component")
        updated_edge_cols = _orient_edge(
            F.when(is_tree_edge, F.col("node")).otherwise(F.col("smallest")),
            F.coalesce("above", "parent"),
        )
        edges = materialize(
            joined.select(*updated_edge_cols).filter("node != parent").distinct()
        )


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")]
