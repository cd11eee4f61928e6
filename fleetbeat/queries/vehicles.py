"""Queries for individual vehicles and their tracks."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.operators import tracks, vehicles
from fleetbeat.queries.periods import HOLDOUT_START
from fleetbeat.sources.inputs import read_input


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize online, moving and parked time and distance driven per vehicle and day."""
    return vehicles.build_vehicle_daily_summary(read_input(spark, data_dir, "pings"))


def offline_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known buses that were offline in each hour, with their last-seen times."""
    return vehicles.find_offline_vehicles(read_input(spark, data_dir, "pings"))


def parking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of parking episodes lasting at least five minutes."""
    return vehicles.detect_parking_episodes(read_input(spark, data_dir, "pings"))


def line_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's line assignments as validity intervals."""
    return vehicles.build_line_assignments(read_input(spark, data_dir, "pings"))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect positions that a bus could not have reached since its previous ping."""
    return vehicles.detect_gps_jumps(read_input(spark, data_dir, "pings"))


def interpolated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track at ten-second intervals for smooth animation."""
    return tracks.interpolate_positions(read_input(spark, data_dir, "pings"))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of about 20 metres."""
    return tracks.simplify_tracks(read_input(spark, data_dir, "pings"))


def off_route_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pings outside the corridor that their line used on previous days."""
    return tracks.detect_off_route_pings(
        read_input(spark, data_dir, "pings"), HOLDOUT_START
    )
