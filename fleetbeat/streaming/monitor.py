"""The end-to-end live job, which derives all dashboard data from one raw ping stream."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fleetbeat import schemas
from fleetbeat.functions.rules import DEFAULT_LIMITS, FLEET_SIZE, SpeedLimits
from fleetbeat.functions.times import TimeWindows
from fleetbeat.operators.alerts import recent_alerts
from fleetbeat.operators.positions import latest_positions
from fleetbeat.plans.tasks import run_concurrently
from fleetbeat.sources.tables import RollingTable
from fleetbeat.sources.topics import Topic
from fleetbeat.streaming.alerts import alert_messages
from fleetbeat.streaming.indicators import (
    WindowTables,
    publish_fleet_indicators,
    publish_top_lines,
)
from fleetbeat.streaming.landing import LandingTables, consume_pings
from fleetbeat.streaming.live_state import LiveState
from fleetbeat.streaming.runner import StreamRunner

LIVE_WINDOWS = TimeWindows("ingest_time", 6)
LIVE_LINE_WINDOWS = TimeWindows("ingest_time", 36, 12)
BATCHES_PER_COMPACTION = 50

_WINDOW_QUERIES = ("fleet_indicators", "top_lines")


@dataclass(frozen=True)
class MonitorTables:
    """The tables maintained by the live job."""

    landing: LandingTables
    fleet: WindowTables
    lines: WindowTables
    live: LiveState

    def indicator_history(self) -> DataFrame:
        """Return one row per `window_end`, with nulls where a window type has no matching row."""
        fleet = self.fleet.windows.read().drop("window_start", "ping_count")
        return fleet.join(
            self.lines.windows.read().drop("window_start"), "window_end", "full"
        )


def start_monitor(
    runner: StreamRunner,
    messages: DataFrame,
    alert_topic: Topic,
    out_dir: str,
    fleet_size: int = FLEET_SIZE,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> MonitorTables:
    """Start the queries for the four indicators, alerts, positions and data clock.

    Messages are decoded once, and all non-windowed outputs are written from that batch. The two
    windowed queries, both on ingestion time, stream the latest batches from the ping table.
    Consumed batches are compacted, so the cost per trigger stays constant over the job's lifetime.
    """
    pings = RollingTable(
        runner.spark, f"{out_dir}/pings", schemas.PINGS_SCHEMA, "ingest_time"
    )
    live = LiveState(runner.spark, out_dir)

    def write_to_sinks(batch_pings: DataFrame, batch: str) -> None:
        if pings.waiting_batches() >= BATCHES_PER_COMPACTION:
            pings.compact(runner.consumed_before(_WINDOW_QUERIES))
        alert_table = live.recent_alerts
        run_concurrently(
            batch_pings.sparkSession,
            lambda: pings.append(batch_pings, batch),
            lambda: alert_topic.append(alert_messages(batch_pings, limits), batch),
            lambda: alert_table.replace(
                recent_alerts(
                    batch_pings, limits=limits, earlier_list=alert_table.read()
                )
            ),
            lambda: live.positions.upsert(latest_positions(batch_pings)),
            lambda: live.record_clock(batch_pings),
        )

    quarantine = consume_pings(runner, messages, out_dir, write_to_sinks)
    runner.catch_up()

    ping_stream = pings.stream()
    fleet_listener, lines_listener = (
        partial(live.record_windows, window_type) for window_type in ("fleet", "lines")
    )
    fleet = publish_fleet_indicators(
        runner, ping_stream, out_dir, LIVE_WINDOWS, fleet_size, limits, fleet_listener
    )
    lines = publish_top_lines(
        runner, ping_stream, out_dir, LIVE_LINE_WINDOWS, lines_listener
    )
    runner.catch_up()
    if runner.is_done():
        pings.compact()
    return MonitorTables(LandingTables(pings, quarantine), fleet, lines, live)
