"""Queries on the ping feed as a whole and on the raw topics."""

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.jobs.compaction import PingHistory, land_and_compact
from fleetbeat.jobs.messages import quarantine_messages
from fleetbeat.operators import feed, messages
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.queries.periods import PERIOD_END, PERIOD_START, SERVICE_DAY
from fleetbeat.schemas import PINGS_SCHEMA
from fleetbeat.sources.inputs import read_input, read_raw_input
from fleetbeat.sources.tables import AppendTable, publish


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings in the default period, with inclusive bounds."""
    return feed.filter_by_time_range(
        read_input(spark, data_dir, "pings"), PERIOD_START, PERIOD_END
    )


def service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings for one service day."""
    return feed.filter_by_service_date(
        read_input(spark, data_dir, "pings"), SERVICE_DAY
    )


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pings in time order and return each ping's replay position."""
    ordered = feed.order_by_time(read_input(spark, data_dir, "pings"))
    published = publish(ordered, new_scratch_path(spark, "replay"))
    return published.select("seq", "vehicle_id", "gps_time", "replay_position")


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds between consecutive pings across the whole feed."""
    return feed.with_feed_gaps(
        read_input(spark, data_dir, "pings").select("seq", "gps_time")
    )


def latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's as-of time: the GPS time of the last ping received."""
    return feed.latest_time(read_input(spark, data_dir, "pings"))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, out-of-order, late and incomplete pings per device and day."""
    return feed.compute_feed_quality(read_input(spark, data_dir, "pings"))


def ping_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ping history by service date after daily compaction of hourly batches."""
    out_dir = new_scratch_path(spark, "compaction")
    history = PingHistory(
        AppendTable(spark, f"{out_dir}/landed", PINGS_SCHEMA), f"{out_dir}/history"
    )
    land_and_compact(read_input(spark, data_dir, "pings"), history)
    return history.read()


def decode_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid messages in the stored ping topic into typed pings."""
    decoded = messages.decode_pings(read_raw_input(spark, data_dir, "ping_messages"))
    return messages.get_accepted_pings(decoded)


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid messages in the stored alert topic into alert history rows."""
    decoded = messages.decode_alerts(read_raw_input(spark, data_dir, "alert_messages"))
    return messages.get_accepted_alerts(decoded)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages from both topics and return their rejection reasons."""
    ping_messages = read_raw_input(spark, data_dir, "ping_messages")
    alert_messages = read_raw_input(spark, data_dir, "alert_messages")
    rejects = quarantine_messages(
        ping_messages, alert_messages, new_scratch_path(spark, "quarantine")
    )
    return rejects.select("topic", "seq", "reason")
