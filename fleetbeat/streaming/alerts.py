"""Detect speed alerts in the ping stream, publish them to the alert topic and archive them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions import rules
from fleetbeat.functions.rules import DEFAULT_LIMITS, SpeedLimits
from fleetbeat.functions.times import MINUTE, TimeWindows
from fleetbeat.operators.alerts import RECENT_ALERT_COUNT, recent_alerts, speed_alerts
from fleetbeat.operators.messages import (
    get_accepted_alerts,
    encode_alert_payload,
    decode_alerts,
    get_rejected_messages,
)
from fleetbeat.plans.reuse import broadcast_if_small, cached
from fleetbeat.plans.tasks import ensure_min_partitions
from fleetbeat.sources.tables import AppendTable, Sink, VersionedTable
from fleetbeat.sources.topics import Topic, assign_sequence_numbers
from fleetbeat.streaming.landing import consume_pings
from fleetbeat.streaming.runner import StreamRunner
from fleetbeat.streaming.windowed import start_windowed_aggregation


def alert_messages(pings: DataFrame, limits: SpeedLimits = DEFAULT_LIMITS) -> DataFrame:
    """Build an alert topic message for each ping that violates the speed limits."""
    alerts = speed_alerts(pings, limits, carry=("seq", "ingest_time"))
    return alerts.select("seq", "ingest_time", encode_alert_payload().alias("payload"))


def open_recent_alert_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    schema = f"list_position bigint, seq bigint, {schemas.ALERT_HISTORY_SCHEMA}"
    return VersionedTable(spark, f"{out_dir}/recent_alerts", schema)


def publish_alerts(
    runner: StreamRunner,
    pings: DataFrame,
    topic: Topic,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> None:
    """Publish a JSON message to the topic for each ping that violates the speed limits."""
    runner.start("publish_alerts", alert_messages(pings, limits), topic.append)


def track_recent_alerts(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    limits: SpeedLimits = DEFAULT_LIMITS,
    length: int = RECENT_ALERT_COUNT,
) -> VersionedTable:
    """Maintain the dashboard's list of the most recent alerts. Entries have no TTL."""
    table = open_recent_alert_table(runner.spark, out_dir)

    def update_recent_alerts(batch_pings: DataFrame, batch: str) -> None:
        table.replace(
            recent_alerts(batch_pings, length, limits, earlier_list=table.read())
        )

    runner.start(
        "recent_alerts", pings.drop("station", "ingest_time"), update_recent_alerts
    )
    return table


def archive_alerts(
    runner: StreamRunner, messages: DataFrame, history: Sink, out_dir: str
) -> AppendTable:
    """Append valid alerts to the history and return the quarantine table of rejected messages."""
    quarantine = AppendTable(
        runner.spark, f"{out_dir}/alert_quarantine", schemas.REJECTED_MESSAGES_SCHEMA
    )

    def route_batch(batch_messages: DataFrame, batch: str) -> None:
        with cached(
            decode_alerts(
                ensure_min_partitions(assign_sequence_numbers(batch_messages))
            )
        ) as decoded:
            quarantine.append(get_rejected_messages(decoded, "alerts"), batch)
            history.append(get_accepted_alerts(decoded).drop("seq"), batch)

    runner.start("archive_alerts", messages, route_batch)
    return quarantine


def deliver_alerts(
    runner: StreamRunner,
    ping_messages: DataFrame,
    topic: Topic,
    history: Sink,
    out_dir: str,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> None:
    """Publish alerts from raw ping messages to the topic, and archive them in a separate query."""

    def publish_batch_alerts(pings: DataFrame, batch: str) -> None:
        topic.append(alert_messages(pings, limits), batch)

    consume_pings(runner, ping_messages, out_dir, publish_batch_alerts)
    runner.catch_up()
    archive_alerts(runner, topic.stream(), history, out_dir)


def publish_alert_context(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> AppendTable:
    """Append each alert with its line's mean speed for that minute, once the window closes.

    A stream-stream join would put all of a busy line's alerts in one state partition. To avoid
    that skew, each alert forms its own group, separate from the line's other pings, and is only
    joined to the line speed in the output batch.
    """
    speed = F.col("speed")
    alert = F.when(
        limits.violated(speed), F.struct("seq", "vehicle_id", "speed")
    ).alias("alert")
    windows = TimeWindows("ingest_time", MINUTE)

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(windows.column(), "line", alert).agg(
            F.sum(rules.moving_speed(speed)).alias("speed_sum"),
            F.count(rules.moving_speed(speed)).alias("moving_pings"),
        )

    schema = (
        "seq bigint, plate string, alert_type string, speed double, line string, "
        "window_start timestamp, line_speed double, traffic_status string"
    )
    table = AppendTable(runner.spark, f"{out_dir}/alert_context", schema)

    def write_batch(aggregates: DataFrame, batch: str) -> None:
        table.append(_with_line_speed(aggregates, limits), batch)

    start_windowed_aggregation(
        runner, "alert_context", pings, out_dir, windows, aggregate, write_batch
    )
    return table


def _with_line_speed(aggregates: DataFrame, limits: SpeedLimits) -> DataFrame:
    line_speeds = (
        aggregates.filter(rules.is_known(F.col("line")))
        .groupBy("window", "line")
        .agg(
            F.try_divide(F.sum("speed_sum"), F.sum("moving_pings")).alias("line_speed")
        )
    )
    alerts = aggregates.filter(F.col("alert").isNotNull())
    return alerts.join(
        broadcast_if_small(line_speeds), ["window", "line"], "left"
    ).select(
        "alert.seq",
        F.col("alert.vehicle_id").alias("plate"),
        limits.alert_type(F.col("alert.speed")).alias("alert_type"),
        "alert.speed",
        "line",
        F.col("window.start").alias("window_start"),
        "line_speed",
        rules.traffic_level(F.col("line_speed")).alias("traffic_status"),
    )
