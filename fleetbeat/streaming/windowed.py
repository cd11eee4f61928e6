"""Windowed streaming aggregations with a side output for late or invalid pings."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.times import SessionWindows, TimeWindows, seconds_between
from fleetbeat.operators.feed import MAX_DELAY_SECONDS
from fleetbeat.plans.reuse import cached
from fleetbeat.sources.tables import AppendTable
from fleetbeat.streaming.runner import BatchHandler, StreamRunner, parse_batch_id

log = logging.getLogger(__name__)

EXCLUDED_PINGS_SCHEMA = "seq bigint, vehicle_id string, gps_time timestamp, ingest_time timestamp, reason string"
MISTIMED = "mistimed"
WINDOW_CLOSED = "window_closed"


def start_windowed_aggregation(
    runner: StreamRunner,
    name: str,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows | SessionWindows,
    aggregate: Callable[[DataFrame], DataFrame],
    handle_closed_windows: BatchHandler,
) -> AppendTable:
    """Aggregate the stream and emit each window's groups once, in one batch, when it closes.

    Returns the `<name>_set_aside` table of pings excluded from a window for one of two reasons:

    - `MISTIMED`: the timestamp is null or, for windows on GPS time, differs from the ingestion time
      by more than `MAX_DELAY_SECONDS`. This prevents clock skew from closing windows early.
    - `WINDOW_CLOSED`: the ping arrived late, after one of its windows had been published.
    """
    event_time = F.col(windows.time_column)
    has_valid_time = event_time.isNotNull()
    delay_seconds = 0
    if windows.time_column == "gps_time":
        clock_skew = F.abs(seconds_between(event_time, F.col("ingest_time")))
        has_valid_time = F.coalesce(clock_skew <= MAX_DELAY_SECONDS, F.lit(False))
        delay_seconds = 2 * MAX_DELAY_SECONDS
    watermark = runner.watermark(name, windows.seconds, delay_seconds)
    aggregates = aggregate(
        watermark.apply(pings.filter(has_valid_time), windows.time_column)
    )
    excluded_table = AppendTable(
        runner.spark, f"{out_dir}/{name}_set_aside", EXCLUDED_PINGS_SCHEMA
    )

    # Per-ping timestamps bypass the aggregation in the same query, so both see the same batches.
    closes_at = F.when(has_valid_time, windows.first_end()).alias("closes_at")
    ping_timing = F.struct(
        "seq", "vehicle_id", "gps_time", "ingest_time", closes_at
    ).alias("ping")

    def route_batch(batch_df: DataFrame, batch: str) -> None:
        classified = batch_df.withColumn(
            "reason", _exclusion_reason(watermark.closed_before(parse_batch_id(batch)))
        )
        with cached(classified.filter("ping IS NULL OR reason IS NOT NULL")) as output:
            handle_closed_windows(
                output.filter("ping IS NULL").select(aggregates.columns), batch
            )
            excluded_pings = output.filter("ping IS NOT NULL").select(
                "ping.*", "reason"
            )
            if counts := dict(excluded_pings.groupBy("reason").count().collect()):
                excluded_table.append(excluded_pings, batch)
                level = logging.WARNING if WINDOW_CLOSED in counts else logging.INFO
                log.log(level, "%s set pings aside: %s", name, counts)

    runner.start(
        name,
        aggregates.unionByName(pings.select(ping_timing), allowMissingColumns=True),
        route_batch,
    )
    return excluded_table


def _exclusion_reason(late_cutoff: Column) -> Column:
    closes_at = F.col("ping.closes_at")
    return F.when(closes_at.isNull(), MISTIMED).when(
        closes_at <= late_cutoff, WINDOW_CLOSED
    )
