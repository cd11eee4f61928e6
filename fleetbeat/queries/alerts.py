"""Queries on speed alerts and their stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.jobs.messages import merge_alert_topic
from fleetbeat.operators import alerts, sketches
from fleetbeat.operators.stations import estimate_station_locations
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.schemas import ALERT_HISTORY_SCHEMA
from fleetbeat.sources.inputs import read_input, read_raw_input
from fleetbeat.sources.tables import AppendTable


def speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overspeed or low-speed alert for each ping that violates a speed threshold."""
    return alerts.speed_alerts(read_input(spark, data_dir, "pings"))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently received alerts, newest first."""
    return alerts.recent_alerts(read_input(spark, data_dir, "pings"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse per-ping alerts into continuous overspeed or low-speed episodes."""
    return alerts.detect_alert_episodes(read_input(spark, data_dir, "pings"))


def alert_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replayed topic into the alert history and return each row with its origin."""
    out_dir = new_scratch_path(spark, "alert_merge")
    history = AppendTable(spark, f"{out_dir}/history", ALERT_HISTORY_SCHEMA)
    history.append(read_input(spark, data_dir, "alert_history"))
    messages = read_raw_input(spark, data_dir, "alert_messages")
    merged_batch = merge_alert_topic(messages, history, f"{out_dir}/quarantine")
    origin = F.when(F.col("batch") == merged_batch, "topic").otherwise("history")
    return history.read_with_batch().withColumn("origin", origin).drop("batch")


def alert_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored alerts by day, line and type, with subtotals."""
    return alerts.roll_up_alert_history(read_input(spark, data_dir, "alert_history"))


def alerts_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by the nearest station within 300 metres."""
    stations = estimate_station_locations(read_input(spark, data_dir, "pings"))
    return alerts.count_alerts_by_station(
        read_input(spark, data_dir, "alert_history"), stations
    )


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions with a high density of stored alerts."""
    return alerts.detect_alert_hotspots(read_input(spark, data_dir, "alert_history"))


def approx_frequent_alert_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that account for approximately 5% or more of their line's stored alerts."""
    return sketches.find_frequent_alert_vehicles(
        read_input(spark, data_dir, "alert_history")
    )
