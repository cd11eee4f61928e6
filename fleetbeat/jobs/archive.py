"""Batch jobs on the GPS archive: topic backfill and historical replay."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetbeat.functions.rules import FLEET_SIZE
from fleetbeat.functions.times import Instant
from fleetbeat.operators import archive, dashboard, feed, indicators, snapshots
from fleetbeat.operators.messages import encode_ping_payload
from fleetbeat.operators.positions import build_collection_fragments
from fleetbeat.sources.tables import publish

log = logging.getLogger(__name__)

FIRST_FRAME = "05:09"
LAST_FRAME = "23:00"

# History is replayed at 10x speed, so the TTL covers 20 minutes of event time.
REPLAY_TTL_SECONDS = 10 * dashboard.TTL_SECONDS


@dataclass(frozen=True)
class Backfill:
    messages: DataFrame
    total_rows: int
    selected_rows: int
    sent_rows: int

    def as_live_messages(self) -> DataFrame:
        """Return the messages as topic rows, using each message's GPS time as its `ingest_time`."""
        ingest_time_expr = (
            "timestamp(get_json_object(payload, '$.gpsTime')) AS ingest_time"
        )
        return self.messages.selectExpr(
            "send_order AS seq", ingest_time_expr, "payload"
        )


def backfill_topic(
    raw_df: DataFrame,
    out_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
) -> Backfill:
    """Publish archive records from `start` to `end` as ping messages in time-ordered files.

    Each message has a `payload`, a `send_order` and its source `row_no`. The archive is scanned
    once; records outside the period are counted but not parsed or written.
    """
    observation = Observation()
    records = archive.filter_archive_by_period(raw_df, start, end, observation)
    ordered_pings = feed.order_by_time(
        _validate_archive_pings(records, f"{out_dir}/archive_quarantine")
    )
    messages = ordered_pings.select(
        F.col("seq").alias("row_no"),
        F.col("replay_position").alias("send_order"),
        encode_ping_payload().alias("payload"),
    )
    messages = publish(messages, f"{out_dir}/ping_topic")
    counts = (
        observation.get["total_rows"],
        observation.get["selected_rows"],
        messages.count(),
    )
    log.info("backfill: %d rows in all, %d in the period, %d sent", *counts)
    return Backfill(messages, *counts)


def replay_dashboard(
    raw_df: DataFrame, out_dir: str, fleet_size: int = FLEET_SIZE
) -> DataFrame:
    """Rebuild and save the live job's write log, and return one dashboard row per minute."""
    pings = _validate_archive_pings(raw_df, f"{out_dir}/archive_quarantine")
    fleet_indicators = indicators.fleet_indicators(
        pings, fleet_size=fleet_size, order=feed.time_order()
    )
    top_lines = indicators.collect_top_lines(
        indicators.summarize_lines(indicators.line_activity(pings))
    )
    writes = dashboard.build_store_writes(
        fleet_indicators, ["online_count", "avg_speed", "status"]
    )
    writes = writes.unionByName(dashboard.build_store_writes(top_lines, ["top_lines"]))
    history = publish(writes, f"{out_dir}/indicator_history")
    payloads = dashboard.get_unexpired_payloads(history, REPLAY_TTL_SECONDS)
    return dashboard.assemble_dashboard(payloads, fleet_size).drop("latest_time")


def snapshot_dashboard(
    raw_df: DataFrame,
    out_dir: str,
    day: date | str,
    first_frame: str = FIRST_FRAME,
    last_frame: str = LAST_FRAME,
    fleet_size: int = FLEET_SIZE,
) -> DataFrame:
    """Write and return per-minute snapshots of the four indicators for one service day."""
    frames = snapshots.build_frame_grid(
        raw_df.sparkSession, f"{day} {first_frame}", f"{day} {last_frame}"
    )
    pings = _validate_day_pings(raw_df, out_dir, day)
    frame_indicators = snapshots.compute_frame_indicators(
        snapshots.assign_to_frames(pings), frames, fleet_size
    )
    frame_indicators = frame_indicators.withColumnRenamed("frame_time", "snapshot_time")
    return publish(frame_indicators, f"{out_dir}/snapshots/{day}")


def map_playback(
    raw_df: DataFrame,
    out_dir: str,
    day: date | str,
    first_frame: str = FIRST_FRAME,
    last_frame: str = LAST_FRAME,
) -> DataFrame:
    """Write and return per-minute vehicle markers for one service day.

    Every frame, including empty ones, is also written as a single-line GeoJSON FeatureCollection.
    """
    pings = _validate_day_pings(raw_df, out_dir, day)
    markers = snapshots.build_position_frames(
        pings, f"{day} {first_frame}", f"{day} {last_frame}"
    )
    markers = markers.withColumnRenamed("seq", "row_no").drop("gps_time")
    markers = publish(markers, f"{out_dir}/playback/{day}")
    frames = snapshots.build_frame_grid(
        raw_df.sparkSession, f"{day} {first_frame}", f"{day} {last_frame}"
    )
    publish(
        build_collection_fragments(frames, markers),
        f"{out_dir}/frames/{day}",
        "text",
        lineSep=" ",
    )
    return markers


def _validate_archive_pings(
    raw_df: DataFrame,
    quarantine_path: str,
    required_columns: tuple[str, ...] = archive.STRICT_REQUIRED_COLUMNS,
) -> DataFrame:
    """Quarantine invalid archive rows and return the valid ones, with `row_no` renamed to `seq`."""
    valid_df, rejected_df = archive.split_archive(raw_df, required_columns)
    publish(rejected_df.hint("rebalance"), quarantine_path)
    return valid_df.withColumnRenamed("row_no", "seq")


def _validate_day_pings(raw_df: DataFrame, out_dir: str, day: date | str) -> DataFrame:
    """Run `_validate_archive_pings` on one day's records.

    Only the minimal columns are required, since snapshots include any vehicle with a valid time.
    """
    records = archive.filter_archive_by_date(raw_df, day)
    return _validate_archive_pings(
        records, f"{out_dir}/set_aside/{day}", archive.MINIMAL_REQUIRED_COLUMNS
    )
