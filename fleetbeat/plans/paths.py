"""All-pairs shortest paths in a weighted graph, up to a cost limit."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import broadcast_if_small, materialize

STEPS_PER_CHECKPOINT = 6

# Cost and hop count are packed into one integer, so `min` prefers lower cost, then fewer hops.
_LINK_BITS = 24
_LINK_COUNT = f"(weight & {2**_LINK_BITS - 1})"
MAX_COST = 2 ** (62 - _LINK_BITS) - 1


def find_shortest_paths(edges: DataFrame, max_cost: int) -> DataFrame:
    """Return `source`, `target`, `cost` and `link_count` for distinct nodes within `max_cost`.

    Edges must be unique (`source`, `target`) pairs with a positive integer `cost` and no
    self-loops. The frontier (the best paths with the most hops) is expanded until empty. It stays
    partitioned by source, so steps need no shuffle while the edges are small enough to broadcast.
    """
    if max_cost > MAX_COST:
        raise ValueError(f"max_cost may be at most {MAX_COST}")
    paths = materialize(
        edges.filter(F.col("cost") <= max_cost).selectExpr(
            "source", "target", f"shiftleft(bigint(cost), {_LINK_BITS}) + 1 AS weight"
        )
    )
    # Zero-weight self-loops preserve shorter paths through the join, avoiding a union.
    self_loops = paths.selectExpr(
        "target AS source", "target", "0L AS weight"
    ).distinct()
    step_edges = broadcast_if_small(
        paths.unionByName(self_loops).toDF("step_from", "step_to", "step")
    )

    for hop_count in count(1, STEPS_PER_CHECKPOINT):
        frontier = paths.filter(f"{_LINK_COUNT} = {hop_count}")
        if frontier.isEmpty():
            break
        # Fix the partition count, or Spark would coalesce these few rows just before the join fans out.
        frontier = frontier.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        for step in range(STEPS_PER_CHECKPOINT):
            frontier = _extend_paths(frontier, step_edges, hop_count + step, max_cost)
        paths = materialize(_keep_shortest_paths(paths.unionByName(frontier)))
    cost_expr = f"shiftright(weight, {_LINK_BITS}) AS cost"
    non_loop_paths = paths.filter("source != target")
    return non_loop_paths.selectExpr(
        "source", "target", cost_expr, f"{_LINK_COUNT} AS link_count"
    )


def _extend_paths(
    paths: DataFrame, step_edges: DataFrame, hop_count: int, max_cost: int
) -> DataFrame:
    """Extend paths that have `hop_count` hops by one edge, and keep the others."""
    join_condition = F.expr(
        f"target = step_from AND (step = 0 OR {_LINK_COUNT} = {hop_count}) "
        f"AND weight + step < {(max_cost + 1) << _LINK_BITS}"
    )
    extended = paths.join(step_edges, join_condition)
    return _keep_shortest_paths(
        extended.selectExpr("source", "step_to AS target", "weight + step AS weight")
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("weight").alias("weight"))
