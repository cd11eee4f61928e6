"""Douglas-Peucker simplification of many polylines at once, vectorized inside Spark tasks."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import broadcast_if_small, stage_as_parquet
from fleetbeat.plans.series import Series
from fleetbeat.plans.tasks import self_contained

MAX_POINTS_IN_MEMORY = 200_000


def simplify_lines(points: DataFrame, lines: Series, tolerance: float) -> DataFrame:
    """Simplify each polyline so that every dropped point is within `tolerance` of the result.

    `lng` and `lat` are treated as planar coordinates. A line with more than `MAX_POINTS_IN_MEMORY`
    points is first split using Spark aggregations until each span fits in a task. The result is
    the same either way.
    """
    # A span is keyed by its line and the split point it starts at, shared with the previous span.
    sort_key = F.struct(*lines.order, "lng", "lat")
    span_key = F.struct(*lines.keys, F.when(F.lit(False), sort_key).alias("start"))
    spans = points.withColumns({"_place": sort_key, "_span": span_key})
    small_spans = []
    while not (oversized := _find_oversized_spans(spans)).isEmpty():
        small_spans.append(spans.join(oversized, "_span", "anti"))
        spans = stage_as_parquet(
            _split_at_farthest(spans.join(oversized, "_span", "semi"), tolerance)
        )

    row_number = F.row_number().over(Window.partitionBy("_span").orderBy("_place"))
    is_shared = F.col("_place").eqNullSafe(F.col("_span.start")).alias("_shared")
    flagged = reduce(DataFrame.unionByName, small_spans, spans).select(
        *points.columns, (row_number == 1).alias("_starts_line"), is_shared
    )
    simplified = flagged.mapInArrow(
        partial(_simplify_partition, tolerance), flagged.schema
    )
    return simplified.filter("NOT _shared").select(points.columns)


def _find_oversized_spans(spans: DataFrame) -> DataFrame:
    sizes = spans.groupBy("_span").count()
    return broadcast_if_small(
        sizes.filter(F.col("count") > MAX_POINTS_IN_MEMORY).select("_span")
    )


def _split_at_farthest(spans: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at the point farthest from its chord.

    If that point is within `tolerance`, keep only the span's endpoints.
    """
    sort_key, pivot = F.col("_place"), F.col("_pivot")
    endpoints = spans.groupBy("_span").agg(
        F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
    )
    with_endpoints = spans.join(broadcast_if_small(endpoints), "_span")
    farthest = F.min(F.struct((-_chord_distance()).alias("nearness"), sort_key))
    pivots = with_endpoints.groupBy("_span").agg(
        F.when(-farthest["nearness"] > tolerance, farthest["_place"]).alias("_pivot")
    )
    points = with_endpoints.join(broadcast_if_small(pivots), "_span")
    right_span_key = F.col("_span").withField("start", pivot)
    unsplit_endpoints = points.filter(
        pivot.isNull() & ((sort_key == F.col("_first")) | (sort_key == F.col("_last")))
    )
    return (
        points.filter(sort_key <= pivot)
        .unionByName(
            points.filter(sort_key >= pivot).withColumn("_span", right_span_key)
        )
        .unionByName(unsplit_endpoints.dropDuplicates(["_span", "_place"]))
        .select(spans.columns)
    )


def _chord_distance() -> Column:
    """Return the distance from a point to its span's chord.

    The arithmetic must match `_segment_distance` so that both pick the same farthest point.
    """
    chord_x, chord_y = (
        F.col("_last")[axis] - F.col("_first")[axis] for axis in ("lng", "lat")
    )
    dx, dy = (F.col(axis) - F.col("_first")[axis] for axis in ("lng", "lat"))
    fraction = F.try_divide(
        dx * chord_x + dy * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    residual_x = dx - fraction * chord_x
    residual_y = dy - fraction * chord_y
    return F.sqrt(residual_x * residual_x + residual_y * residual_y)


@self_contained
def _simplify_partition(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in _rebatch_by_line(batches):
        x = points["lng"].to_numpy()
        y = points["lat"].to_numpy()
        keep_mask = _douglas_peucker(x, y, points["_starts_line"].to_numpy(), tolerance)
        yield from points.filter(keep_mask).to_batches()


def _rebatch_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables that contain only complete lines."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        points = pa.Table.from_batches([*pending_batches, batch])
        last_start = np.flatnonzero(points["_starts_line"].to_numpy()).max(initial=0)
        if last_start:
            yield points.slice(0, last_start)
        pending_batches = points.slice(last_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, is_line_start: np.ndarray, tolerance: float
):
    """Return a mask of points to keep. Each pass splits pending spans at their farthest point."""
    keep_mask = is_line_start | np.roll(is_line_start, -1)
    keep_mask[[0, -1]] = True
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        vertices = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(vertices, pending)
        distance = _segment_distance(
            x, y, pending, vertices[span_ids - 1], vertices[span_ids]
        )
        span_starts = np.flatnonzero(np.diff(span_ids, prepend=-1))
        span_sizes = np.diff(span_starts, append=len(span_ids))
        max_distance = np.repeat(np.maximum.reduceat(distance, span_starts), span_sizes)
        candidates = np.flatnonzero(
            (distance == max_distance) & (max_distance > tolerance)
        )
        keep_mask[
            pending[candidates[np.diff(span_ids[candidates], prepend=-1) > 0]]
        ] = True
        pending = pending[(max_distance > tolerance) & ~keep_mask[pending]]
    return keep_mask


def _segment_distance(
    x, y, indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    chord_x = x[end] - x[start]
    chord_y = y[end] - y[start]
    dx = x[indices] - x[start]
    dy = y[indices] - y[start]
    squared_length = chord_x**2 + chord_y**2
    fraction = (dx * chord_x + dy * chord_y) / np.where(
        squared_length > 0, squared_length, 1
    )
    fraction = fraction.clip(0, 1)
    return np.sqrt((dx - fraction * chord_x) ** 2 + (dy - fraction * chord_y) ** 2)
