"""Queries for the map: reprojection, vehicle positions and GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.jobs import serving
from fleetbeat.operators import coordinates, positions
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.sources.inputs import read_input


def wgs84_to_gcj02(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ping coordinates from WGS-84 to GCJ-02."""
    points = read_input(spark, data_dir, "pings").select("seq", "lng", "lat")
    return coordinates.wgs84_to_gcj02(points).toDF("seq", "gcj_lng", "gcj_lat")


def gcj02_to_bd09(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ping coordinates to BD-09 for the map, for devices that already report GCJ-02."""
    points = read_input(spark, data_dir, "pings").select("seq", "lng", "lat")
    return coordinates.gcj02_to_bd09(points).toDF("seq", "bd_lng", "bd_lat")


def wgs84_to_bd09(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ping coordinates from WGS-84 to BD-09 for the map."""
    points = read_input(spark, data_dir, "pings").select("seq", "lng", "lat")
    return coordinates.wgs84_to_bd09(points).toDF("seq", "bd_lng", "bd_lat")


def bd09_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover WGS-84 coordinates for stored alerts, which have only BD-09 map coordinates."""
    alerts = read_input(spark, data_dir, "alert_history").selectExpr(
        "plate",
        "alert_time",
        "alert_type",
        "lng",
        "lat",
        "lng AS wgs_lng",
        "lat AS wgs_lat",
    )
    return coordinates.bd09_to_wgs84(alerts, "wgs_lng", "wgs_lat")


def last_ping_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ping received per vehicle and minute."""
    return positions.get_last_ping_per_window(read_input(spark, data_dir, "pings"))


def position_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ping to a map position with its status and position store payload."""
    return positions.build_position_updates(read_input(spark, data_dir, "pings"))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last reported position and status."""
    return positions.latest_positions(read_input(spark, data_dir, "pings"))


def upsert_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged writes into the position table one date at a time and return its rows."""
    writes = read_input(spark, data_dir, "position_writes")
    return serving.merge_position_writes(
        writes, new_scratch_path(spark, "positions")
    ).read()


def vehicle_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live map layer: one GeoJSON point per vehicle in the position store."""
    writes = read_input(spark, data_dir, "position_writes")
    return serving.export_map_layer(writes, new_scratch_path(spark, "map_layer"))


def feature_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fleet's latest positions as one GeoJSON FeatureCollection per line."""
    pings = read_input(spark, data_dir, "pings")
    return serving.export_line_collections(
        pings, new_scratch_path(spark, "collections")
    )
