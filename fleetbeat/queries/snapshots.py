"""Queries that serve user requests for point-in-time snapshots of the fleet."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.jobs.serving import validate_requests
from fleetbeat.operators import snapshots
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.sources.inputs import read_input


def positions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each map request, return every vehicle's position closest to the requested minute."""
    requests, frame_pings = _load_requests_and_pings(
        spark, data_dir, "vehicles", "query"
    )
    return _join_to_requests(requests, snapshots.get_nearest_positions(frame_pings))


def snapshot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dashboard request, compute the four indicators around the requested minute."""
    requests, frame_pings = _load_requests_and_pings(spark, data_dir, "indicators")
    return snapshots.compute_frame_indicators(frame_pings, requests).drop("frame_time")


def snapshot_last_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dashboard request, return the ping that sets each vehicle's moving/parked status."""
    requests, frame_pings = _load_requests_and_pings(spark, data_dir, "indicators")
    return _join_to_requests(requests, snapshots.get_last_ping_per_frame(frame_pings))


def snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert request, return the earliest 50 speed alerts around the requested minute."""
    requests, frame_pings = _load_requests_and_pings(spark, data_dir, "alerts")
    return _join_to_requests(requests, snapshots.get_earliest_alerts(frame_pings))


def pings_around(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request to any endpoint, return all pings used to compute its response."""
    requests, frame_pings = _load_requests_and_pings(
        spark, data_dir, "vehicles", "query", "indicators", "alerts"
    )
    return _join_to_requests(requests, frame_pings.drop("line_code"))


def position_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's map marker for every minute of the ping history."""
    return snapshots.build_position_frames(
        snapshots.with_line_code(read_input(spark, data_dir, "pings"))
    )


def _load_requests_and_pings(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid requests for the given endpoints and the pings in the requested frames."""
    all_requests = read_input(spark, data_dir, "snapshot_requests")
    requests = validate_requests(
        all_requests, endpoints, new_scratch_path(spark, "invalid_requests")
    )
    return requests, snapshots.assign_to_requested_frames(
        read_input(spark, data_dir, "pings"), requests
    )


def _join_to_requests(requests: DataFrame, frame_results: DataFrame) -> DataFrame:
    return requests.join(frame_results, "frame_time").drop("frame_time")
