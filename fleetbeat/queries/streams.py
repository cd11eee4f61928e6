"""Queries that run a streaming job over an entire stored table and return the job's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.jobs.serving import export_live_view
from fleetbeat.operators.polls import build_polled_dashboard
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.schemas import ALERT_HISTORY_SCHEMA
from fleetbeat.sources.inputs import read_input, stream_input
from fleetbeat.sources.tables import AppendTable
from fleetbeat.sources.topics import open_folder_topic
from fleetbeat.streaming import alerts, indicators, landing, monitor, vehicles
from fleetbeat.streaming.runner import StreamRunner


def stream_ping_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw ping topic into a typed ping table."""
    return _run(
        landing.land_pings, stream_input(spark, data_dir, "ping_messages")
    ).pings.read()


def stream_distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ping stream by dropping resent pings."""
    table = _run(landing.land_distinct_pings, stream_input(spark, data_dir, "pings"))
    value_columns = ("seq", "lat", "lng", "speed", "line", "station", "ingest_time")
    return table.read().select("vehicle_id", "gps_time", *value_columns)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitoring job on the raw ping topic and return its indicator history."""
    return _run_monitor(spark, data_dir).indicator_history()


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard, map and ticker state at every poll, including during feed gaps."""
    tables = _run_monitor(spark, data_dir)
    export_live_view(tables.live, new_scratch_path(spark, "live_view"))
    return build_polled_dashboard(
        tables.landing.pings.read(), tables.indicator_history()
    )


def stream_online_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the online vehicle count per GPS-time minute as each window closes."""
    return _run_windowed_job(indicators.publish_online_count, spark, data_dir)


def stream_traffic_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the mean speed and traffic level per GPS-time minute as each window closes."""
    return _run_windowed_job(indicators.publish_traffic_speed, spark, data_dir)


def stream_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the moving, parked and offline counts per GPS-time minute as each window closes."""
    return _run_windowed_job(indicators.publish_status_distribution, spark, data_dir)


def stream_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the five busiest lines as each six-minute sliding window closes."""
    return _run_windowed_job(indicators.publish_top_lines, spark, data_dir)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet indicators over six-second arrival-time windows, which have no late data."""
    job = partial(indicators.publish_fleet_indicators, windows=monitor.LIVE_WINDOWS)
    return _run_windowed_job(job, spark, data_dir)


def stream_approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, estimate the number of vehicles that reported in the past hour."""
    return _run_windowed_job(indicators.publish_active_fleet, spark, data_dir)


def stream_indicator_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a per-minute indicator table, updating it whenever late pings arrive."""
    return _run(
        indicators.correct_indicators, stream_input(spark, data_dir, "pings")
    ).read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's latest map position from the ping stream."""
    return _run(vehicles.track_positions, stream_input(spark, data_dir, "pings")).read()


def stream_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's latest data timestamp from the ping stream."""
    return _run(vehicles.track_clock, stream_input(spark, data_dir, "pings")).read()


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings into periods of uninterrupted reporting."""
    return _run_to_completion(
        vehicles.publish_online_sessions, spark, data_dir, "pings"
    ).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts from the ping stream, update the recent alerts and return the messages."""
    out_dir = new_scratch_path(spark, "alerts")
    pings = stream_input(spark, data_dir, "pings")
    topic = open_folder_topic(spark, f"{out_dir}/alert_topic")
    with StreamRunner(spark, f"{out_dir}/progress") as runner:
        alerts.publish_alerts(runner, pings, topic)
        alerts.track_recent_alerts(runner, pings, out_dir)
    schema = "time string, type string, plate string, speed double, line string, lng double, lat double"
    parsed_alerts = topic.read().selectExpr(
        f"inline(array(from_json(payload, '{schema}')))"
    )
    return parsed_alerts.withColumnsRenamed({"time": "time_text", "type": "alert_type"})


def stream_recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's ticker of the 50 most recent alerts from the ping stream."""
    return _run(
        alerts.track_recent_alerts, stream_input(spark, data_dir, "pings")
    ).read()


def stream_alert_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich alerts with the line's per-minute traffic level to tell a slow bus from congestion."""
    return _run_to_completion(
        alerts.publish_alert_context, spark, data_dir, "pings"
    ).read()


def stream_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all parseable messages from the alert topic to the alert history and return it."""
    history = AppendTable(
        spark, new_scratch_path(spark, "alert_history"), ALERT_HISTORY_SCHEMA
    )
    history.append(read_input(spark, data_dir, "alert_history"))
    _run(
        alerts.archive_alerts,
        stream_input(spark, data_dir, "alert_messages"),
        history=history,
    )
    return history.read()


def stream_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new alert history from raw ping messages via the alert topic."""
    messages = stream_input(spark, data_dir, "ping_messages")
    topic = open_folder_topic(spark, new_scratch_path(spark, "alert_topic"))
    history = AppendTable(
        spark, new_scratch_path(spark, "alert_history"), ALERT_HISTORY_SCHEMA
    )
    _run(alerts.deliver_alerts, messages, topic=topic, history=history)
    return history.read()


def _run(job: Callable, stream: DataFrame, **options):
    """Run a streaming job on all available input in a new scratch folder and return its tables."""
    out_dir = new_scratch_path(stream.sparkSession, "stream")
    with StreamRunner(stream.sparkSession, f"{out_dir}/progress") as runner:
        return job(runner, stream, out_dir=out_dir, **options)


def _run_to_completion(job: Callable, spark: SparkSession, data_dir: str, table: str):
    """Like `_run`, but treat the table as a bounded stream so that the final windows also close."""
    out_dir = new_scratch_path(spark, "stream")
    with StreamRunner(spark, f"{out_dir}/progress") as runner:
        runner.end_feed()
        return job(runner, stream_input(spark, data_dir, table), out_dir=out_dir)


def _run_monitor(spark: SparkSession, data_dir: str) -> monitor.MonitorTables:
    topic = open_folder_topic(spark, new_scratch_path(spark, "alert_topic"))
    job = partial(monitor.start_monitor, alert_topic=topic)
    return _run_to_completion(job, spark, data_dir, "ping_messages")


def _run_windowed_job(job: Callable, spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_to_completion(job, spark, data_dir, "pings").windows.read()
