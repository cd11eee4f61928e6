"""Queries for stations, station-to-station rides and routes."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.operators import routes, service, stations
from fleetbeat.plans.reuse import materialize
from fleetbeat.sources.inputs import read_input


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's location from the GPS fixes reported there."""
    return stations.estimate_station_locations(read_input(spark, data_dir, "pings"))


def station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's arrivals, departures and dwell times at stations."""
    return stations.detect_station_visits(read_input(spark, data_dir, "pings"))


def station_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's rides between consecutive stations."""
    return stations.extract_rides(read_input(spark, data_dir, "pings"))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between consecutive stations by hour of day."""
    return stations.compute_segment_travel_times(
        materialize(station_rides(spark, data_dir))
    )


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and expected passenger wait times at each station."""
    return stations.compute_station_headways(
        materialize(station_rides(spark, data_dir))
    )


def station_reach_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations reachable within 15 minutes of ride time from each station."""
    return stations.compute_station_reach_times(
        materialize(station_rides(spark, data_dir))
    )


def trip_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete and partial trips between termini, with running times and layovers."""
    return routes.segment_trips(materialize(station_visits(spark, data_dir)))


def line_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's daily trips, service hours, peak fleet, running times and layovers."""
    return service.build_line_service_report(trip_segmentation(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each line's stop sequence and route shape per direction from noisy tracks."""
    visits = materialize(station_visits(spark, data_dir))
    return routes.infer_route_shapes(read_input(spark, data_dir, "pings"), visits)
