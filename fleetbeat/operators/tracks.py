"""Vehicle track geometry: resampling, simplification and off-route detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.geo import grid_cell, has_gps_fix
from fleetbeat.functions.times import (
    HOUR,
    Instant,
    floor_time,
    timestamp_literal,
    seconds_between,
    add_seconds,
    timestamp_sequence,
)
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.operators.feed import PING_KEYS, TRACK_SERIES, filter_known_line_pings
from fleetbeat.plans.reuse import broadcast_if_small
from fleetbeat.plans.series import Series, with_previous
from fleetbeat.plans.simplify import simplify_lines


def interpolate_positions(
    pings: DataFrame, step_seconds: int = 10, max_gap_seconds: float = 60
) -> DataFrame:
    """Linearly interpolate each vehicle's map position at fixed intervals, without extrapolating.

    Fixes with the same timestamp are deduplicated, keeping the last to arrive.
    """
    fixes = (
        pings.filter(has_gps_fix())
        .groupBy(*PING_KEYS)
        .agg(*[F.max_by(axis, "seq").alias(axis) for axis in ("lng", "lat")])
    )
    track_series = Series(keys=TRACK_SERIES.keys, order=("gps_time",))
    time = F.col("gps_time")
    previous_time = F.col("previous.gps_time")
    frame_time = F.col("frame_time")
    gap = seconds_between(previous_time, time)
    range_start = F.when(
        gap <= max_gap_seconds, add_seconds(previous_time, 1e-6)
    ).otherwise(time)

    def interpolate(axis: str) -> Column:
        start = F.col(f"previous.{axis}")
        end = F.col(axis)
        interpolated = (
            start + (end - start) * seconds_between(previous_time, frame_time) / gap
        )
        return F.when(frame_time == time, end).otherwise(interpolated).alias(axis)

    frames = (
        with_previous(fixes, track_series, ["gps_time", "lng", "lat"])
        .withColumn(
            "frame_time", F.explode(timestamp_sequence(range_start, time, step_seconds))
        )
        .withColumn("interpolated", frame_time != time)
        .select(
            "vehicle_id",
            "frame_time",
            interpolate("lng"),
            interpolate("lat"),
            "interpolated",
        )
    )
    return wgs84_to_bd09(frames)


def simplify_tracks(pings: DataFrame, tolerance_degrees: float = 0.0002) -> DataFrame:
    """Reduce each vehicle's hourly track to the fixes that approximate it within the tolerance."""
    fixes = pings.filter(has_gps_fix()).select(
        "seq", "vehicle_id", "gps_time", "lng", "lat"
    )
    fixes_with_hour = fixes.withColumn(
        "hour_start", floor_time(F.col("gps_time"), HOUR)
    )
    track_series = Series(keys=("vehicle_id", "hour_start"), order=TRACK_SERIES.order)
    return simplify_lines(fixes_with_hour, track_series, tolerance_degrees).drop(
        "hour_start"
    )


def detect_off_route_pings(
    pings: DataFrame, since: Instant, cells_per_degree: int = 500, min_vehicles: int = 2
) -> DataFrame:
    """Return pings at or after `since` outside their line's corridor, built from earlier pings.

    A corridor is the set of grid cells visited by at least `min_vehicles` vehicles, buffered by
    one cell in every direction. Lines without a corridor are skipped.
    """
    cell_keys = ["line", "cell_x", "cell_y"]
    fixes = (
        filter_known_line_pings(pings)
        .filter(has_gps_fix())
        .withColumns(grid_cell(cells_per_degree))
    )
    is_recent = F.col("gps_time") >= timestamp_literal(since)
    corridors = broadcast_if_small(
        fixes.filter(~is_recent)
        .groupBy(cell_keys)
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
        .filter(F.col("vehicles") >= min_vehicles)
        .withColumn("cell_x", F.expr("explode(sequence(cell_x - 1, cell_x + 1))"))
        .withColumn("cell_y", F.expr("explode(sequence(cell_y - 1, cell_y + 1))"))
        .select(cell_keys)
        .distinct()
    )
    return (
        fixes.filter(is_recent)
        .join(corridors, cell_keys, "anti")
        .join(corridors.select("line").distinct(), "line")
        .select("seq", "vehicle_id", "gps_time", "line", "lng", "lat")
    )
