"""Queries for traffic and load by line and location."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.operators import sketches, traffic
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.sources.inputs import read_input
from fleetbeat.sources.tables import publish


def line_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per line: vehicles, speed, traffic level and alerts."""
    return traffic.compute_line_hourly_traffic(read_input(spark, data_dir, "pings"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of continuous congestion on each line."""
    return traffic.detect_congestion_episodes(read_input(spark, data_dir, "pings"))


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly heat map of mean speed and traffic level."""
    return traffic.build_congestion_grid(read_input(spark, data_dir, "pings"))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moving buses within 200 metres of another bus on the same line, per minute."""
    return traffic.detect_bus_bunching(read_input(spark, data_dir, "pings"))


def approx_online_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle counts per line and hour, and roll the stored hourly sketches up to days."""
    hourly = sketches.build_online_sketches(read_input(spark, data_dir, "pings"))
    return sketches.roll_up_online_sketches(
        publish(hourly, new_scratch_path(spark, "online_sketches"))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 95th percentiles of moving speed per line and hour of day."""
    return sketches.estimate_speed_percentiles(read_input(spark, data_dir, "pings"))
