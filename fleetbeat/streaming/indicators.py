"""Build indicator tables incrementally from the ping stream, reusing the batch operators."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.rules import DEFAULT_LIMITS, FLEET_SIZE, STATUSES, SpeedLimits
from fleetbeat.functions.times import TimeWindows
from fleetbeat.operators import indicators, sketches
from fleetbeat.operators.indicators import (
    MINUTE_WINDOWS,
    SLIDING_SIX_MINUTE_WINDOWS,
    WINDOW_KEYS,
)
from fleetbeat.plans.reuse import broadcast_if_small
from fleetbeat.sources.tables import AppendTable, KeyedTable
from fleetbeat.streaming.runner import StreamRunner
from fleetbeat.streaming.windowed import start_windowed_aggregation

# In the corrected indicators table, dates that share a bucket are at least this many days apart.
DATE_BUCKETS = 512

WindowListener = Callable[[DataFrame], object]


@dataclass(frozen=True)
class WindowTables:
    """Results of closed windows (`windows`) and excluded pings with the reason (`set_aside`)."""

    windows: AppendTable
    set_aside: AppendTable


def publish_online_count(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = MINUTE_WINDOWS,
) -> WindowTables:
    """Append the number of vehicles online as each window closes."""

    def count_online(activity: DataFrame) -> DataFrame:
        return indicators.summarize_fleet(activity).select(*WINDOW_KEYS, "online_count")

    aggregate = indicators.vehicle_activity
    return _publish_windows(
        runner, "online_count", pings, out_dir, windows, aggregate, count_online
    )


def publish_traffic_speed(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = MINUTE_WINDOWS,
) -> WindowTables:
    """Append the mean moving speed and traffic level as each window closes."""
    return _publish_windows(
        runner, "traffic_speed", pings, out_dir, windows, indicators.traffic_speed
    )


def publish_status_distribution(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = MINUTE_WINDOWS,
    fleet_size: int = FLEET_SIZE,
) -> WindowTables:
    """Append the moving, parking and offline counts as each window closes."""

    def count_by_status(activity: DataFrame) -> DataFrame:
        return indicators.summarize_fleet(activity, fleet_size).select(
            *WINDOW_KEYS, *STATUSES
        )

    aggregate = indicators.vehicle_activity
    return _publish_windows(
        runner,
        "status_distribution",
        pings,
        out_dir,
        windows,
        aggregate,
        count_by_status,
    )


def publish_top_lines(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = SLIDING_SIX_MINUTE_WINDOWS,
    listener: WindowListener | None = None,
) -> WindowTables:
    """Append the busiest lines as each window closes."""

    def rank_lines(activity: DataFrame) -> DataFrame:
        return indicators.collect_top_lines(indicators.summarize_lines(activity))

    aggregate = indicators.line_activity
    return _publish_windows(
        runner, "top_lines", pings, out_dir, windows, aggregate, rank_lines, listener
    )


def publish_active_fleet(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = sketches.SLIDING_HOUR_WINDOWS,
) -> WindowTables:
    """Append an approximate distinct vehicle count as each window closes, with fixed-size state."""
    return _publish_windows(
        runner, "active_fleet", pings, out_dir, windows, sketches.active_fleet
    )


def publish_fleet_indicators(
    runner: StreamRunner,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows = MINUTE_WINDOWS,
    fleet_size: int = FLEET_SIZE,
    limits: SpeedLimits = DEFAULT_LIMITS,
    listener: WindowListener | None = None,
) -> WindowTables:
    """Append all fleet indicators together as each window closes."""
    aggregate = partial(indicators.vehicle_activity, limits=limits)
    summarize = partial(indicators.summarize_fleet, fleet_size=fleet_size)
    return _publish_windows(
        runner,
        "fleet_indicators",
        pings,
        out_dir,
        windows,
        aggregate,
        summarize,
        listener,
    )


def correct_indicators(
    runner: StreamRunner, pings: DataFrame, out_dir: str, fleet_size: int = FLEET_SIZE
) -> KeyedTable:
    """Keep per-minute indicators consistent with a batch computation, however late pings arrive.

    Windows are never finalized, so per-vehicle summaries are stored in a date-partitioned table
    instead of streaming state. Each batch appends its summaries and recomputes only the affected
    windows.
    """

    def summarize_vehicles(df: DataFrame) -> DataFrame:
        activity = indicators.vehicle_activity(df)
        return activity.withColumn("service_date", F.to_date("window.start"))

    def compute_indicators(activity: DataFrame) -> DataFrame:
        fleet_summary = indicators.summarize_fleet(
            indicators.merge_activity(activity), fleet_size
        )
        return fleet_summary.drop("alert_count", "latest_time")

    spark = runner.spark
    summary_schema = summarize_vehicles(pings).schema
    summaries = AppendTable(
        spark, f"{out_dir}/vehicle_minutes", summary_schema, ["service_date"]
    )
    schema = compute_indicators(summaries.read()).schema
    epoch_day = F.unix_date(F.to_date("window_start"))
    table = KeyedTable(
        spark,
        f"{out_dir}/indicators",
        schema,
        ["window_start"],
        DATE_BUCKETS,
        epoch_day,
    )

    def upsert_indicators(batch_pings: DataFrame, batch: str) -> None:
        summaries.append(summarize_vehicles(batch_pings), batch)
        new_summaries = summaries.read(batch)
        affected_windows = broadcast_if_small(new_summaries.select("window").distinct())
        affected_summaries = summaries.read_partitions_of(new_summaries).join(
            affected_windows, "window", "semi"
        )
        table.upsert(compute_indicators(affected_summaries), order="ping_count")

    runner.start("indicator_corrections", pings, upsert_indicators)
    return table


def _publish_windows(
    runner: StreamRunner,
    name: str,
    pings: DataFrame,
    out_dir: str,
    windows: TimeWindows,
    aggregate: Callable[[DataFrame, TimeWindows], DataFrame],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    listener: WindowListener | None = None,
) -> WindowTables:
    """Append each window's results once it closes, and pass the written rows to `listener`.

    All groups of a window are emitted in the same batch, so `finalize` is a stateless rollup.
    """
    table = AppendTable(
        runner.spark, f"{out_dir}/{name}", finalize(aggregate(pings, windows)).schema
    )

    def write_batch(aggregates: DataFrame, batch: str) -> None:
        table.append(finalize(aggregates), batch)
        if listener:
            listener(table.read(batch))

    aggregate_windows = partial(aggregate, windows=windows)
    return WindowTables(
        table,
        start_windowed_aggregation(
            runner, name, pings, out_dir, windows, aggregate_windows, write_batch
        ),
    )
