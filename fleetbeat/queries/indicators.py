"""Queries for dashboard indicators, computed from pings and the indicator store's write log."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.jobs.serving import export_dashboards
from fleetbeat.operators import dashboard, indicators
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.sources.inputs import read_input


def fleet_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute online count, traffic level, status counts, alerts and as-of time."""
    return indicators.fleet_indicators(read_input(spark, data_dir, "pings"))


def online_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online vehicles per minute."""
    return indicators.online_count(read_input(spark, data_dir, "pings"))


def line_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per known line in each six-minute sliding window."""
    return indicators.count_vehicles_by_line(read_input(spark, data_dir, "pings"))


def top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five lines by vehicle count in each six-minute sliding window."""
    return indicators.top_lines(read_input(spark, data_dir, "pings"))


def traffic_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of moving buses and the traffic level per minute."""
    return indicators.traffic_speed(read_input(spark, data_dir, "pings"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moving, parked and offline vehicles per minute."""
    return indicators.compute_status_distribution(read_input(spark, data_dir, "pings"))


def arrival_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between live arrival-time indicators and their GPS-time equivalents."""
    return indicators.compute_arrival_time_drift(read_input(spark, data_dir, "pings"))


def current_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values in the indicator store, excluding expired ones."""
    return dashboard.current_indicators(read_input(spark, data_dir, "indicator_writes"))


def dashboard_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard as displayed at each minute of the days in the write log."""
    writes = read_input(spark, data_dir, "indicator_writes")
    return export_dashboards(writes, new_scratch_path(spark, "dashboards"))


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored status distribution to a total and three percentages."""
    return dashboard.compute_status_shares(
        read_input(spark, data_dir, "indicator_writes")
    )


def indicator_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an indicator had expired and the dashboard showed its default value."""
    return dashboard.detect_indicator_outages(
        read_input(spark, data_dir, "indicator_writes")
    )
