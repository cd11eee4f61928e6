"""Queries that train a model, save it and run inference with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.models import (
    driving_styles,
    line_inference,
    ride_times,
    speed_anomalies,
    speed_forecast,
)
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.queries.periods import HOLDOUT_START
from fleetbeat.sources.inputs import read_input


def traffic_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each line's speed and traffic level per 15-minute interval in the holdout set."""
    pings = read_input(spark, data_dir, "pings")
    out_dir = new_scratch_path(spark, "speed_forecast")
    return speed_forecast.backtest(pings, HOLDOUT_START, out_dir).predictions


def segment_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual travel times to the next station for the holdout set."""
    pings = read_input(spark, data_dir, "pings")
    out_dir = new_scratch_path(spark, "ride_times")
    return ride_times.backtest(pings, HOLDOUT_START, out_dir).predictions


def unknown_line_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the line for each vehicle-hour that has no reported line or is in the holdout set."""
    pings = read_input(spark, data_dir, "pings")
    out_dir = new_scratch_path(spark, "line_inference")
    return line_inference.backtest(pings, HOLDOUT_START, out_dir).predictions


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's speed and alert features and its driving style, one of three clusters."""
    pings = read_input(spark, data_dir, "pings")
    return driving_styles.cluster_vehicles(
        pings, new_scratch_path(spark, "driving_styles")
    )


def speed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pings with an anomalous speed for their location and time of day, across all dates."""
    pings = read_input(spark, data_dir, "pings")
    return speed_anomalies.detect_on_all_dates(
        pings, new_scratch_path(spark, "speed_anomalies")
    )
