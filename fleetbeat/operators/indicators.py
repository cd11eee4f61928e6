"""Windowed dashboard indicators: online vehicles, busiest lines, traffic and vehicle status.

Empty windows produce no rows. `vehicle_activity`, `line_activity` and `traffic_speed` also run
on watermarked streams, so they use conditional aggregates instead of filters. Spark would push
a filter below the watermark, leaving windows open while only parked buses are reporting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.rules import DEFAULT_LIMITS, FLEET_SIZE, SpeedLimits
from fleetbeat.functions.times import MINUTE, TimeWindows, floor_time, window_bounds
from fleetbeat.operators.feed import filter_known_line_pings
from fleetbeat.plans.ranking import get_top_n_per_group

MINUTE_WINDOWS = TimeWindows("gps_time", 60)
SLIDING_SIX_MINUTE_WINDOWS = TimeWindows("gps_time", 360, 120)
TOP_LINE_COUNT = 5
WINDOW_KEYS = ("window_start", "window_end")


def fleet_indicators(
    pings: DataFrame,
    windows: TimeWindows = MINUTE_WINDOWS,
    fleet_size: int = FLEET_SIZE,
    order: Column | str = "seq",
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute all fleet indicators per window. Spark prunes any that the caller does not select."""
    return summarize_fleet(vehicle_activity(pings, windows, order, limits), fleet_size)


def vehicle_activity(
    pings: DataFrame,
    windows: TimeWindows = MINUTE_WINDOWS,
    order: Column | str = "seq",
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate pings into one mergeable summary per `window` and vehicle."""
    speed = F.col("speed")
    return pings.groupBy(windows.column(), "vehicle_id").agg(
        F.count("*").alias("ping_count"),
        F.sum(rules.moving_speed(speed)).alias("speed_sum"),
        F.count(rules.moving_speed(speed)).alias("moving_pings"),
        F.count_if(limits.violated(speed)).alias("alert_count"),
        F.max(order).alias("last_order"),
        F.max_by(rules.is_moving(speed), order).alias("is_moving"),
        F.max_by("gps_time", order).alias("latest_time"),
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge partial `vehicle_activity` aggregates from different batches of pings."""
    additive_columns = ("ping_count", "speed_sum", "moving_pings", "alert_count")
    return activity.groupBy("window", "vehicle_id").agg(
        *[F.sum(name).alias(name) for name in additive_columns],
        F.max("last_order").alias("last_order"),
        *[
            F.max_by(name, "last_order").alias(name)
            for name in ("is_moving", "latest_time")
        ],
    )


def summarize_fleet(activity: DataFrame, fleet_size: int = FLEET_SIZE) -> DataFrame:
    """Roll up `vehicle_activity` by window.

    `offline` is negative if the number of online vehicles exceeds `fleet_size`.
    """
    totals = activity.groupBy("window").agg(
        F.sum("ping_count").alias("ping_count"),
        F.count("*").alias("online_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("moving_pings")).alias("avg_speed"),
        F.count_if("is_moving").alias("moving"),
        F.sum("alert_count").alias("alert_count"),
        F.max_by("latest_time", "last_order").alias("latest_time"),
    )
    return totals.select(
        *window_bounds(),
        "ping_count",
        "online_count",
        "avg_speed",
        rules.traffic_level(F.col("avg_speed")).alias("traffic_status"),
        "moving",
        (F.col("online_count") - F.col("moving")).alias("parking"),
        (fleet_size - F.col("online_count")).alias("offline"),
        "alert_count",
        "latest_time",
    )


def online_count(pings: DataFrame, windows: TimeWindows = MINUTE_WINDOWS) -> DataFrame:
    """Return the exact distinct vehicle count per window, including parked vehicles."""
    return fleet_indicators(pings, windows).select(*WINDOW_KEYS, "online_count")


def compute_status_distribution(
    pings: DataFrame,
    windows: TimeWindows = MINUTE_WINDOWS,
    fleet_size: int = FLEET_SIZE,
) -> DataFrame:
    """Count moving, parked and offline vehicles per window, using each one's last received ping."""
    return fleet_indicators(pings, windows, fleet_size).select(
        *WINDOW_KEYS, *rules.STATUSES
    )


def traffic_speed(pings: DataFrame, windows: TimeWindows = MINUTE_WINDOWS) -> DataFrame:
    """Compute the mean moving speed and traffic level, omitting windows with no moving pings."""
    return (
        pings.groupBy(windows.column())
        .agg(F.avg(rules.moving_speed(F.col("speed"))).alias("avg_speed"))
        .filter(F.col("avg_speed").isNotNull())
        .select(*window_bounds(), "avg_speed")
        .withColumn("traffic_status", rules.traffic_level(F.col("avg_speed")))
    )


def line_activity(
    pings: DataFrame, windows: TimeWindows = SLIDING_SIX_MINUTE_WINDOWS
) -> DataFrame:
    """Return one row per `window`, line and vehicle, with unknown lines normalized to null."""
    line = F.nullif(F.col("line"), F.lit(rules.UNKNOWN)).alias("line")
    return pings.groupBy(windows.column(), line, "vehicle_id").count().drop("count")


def summarize_lines(activity: DataFrame) -> DataFrame:
    """Roll up `line_activity` to a `vehicle_count` per window and line."""
    counts = activity.groupBy("window", "line").agg(F.count("*").alias("vehicle_count"))
    return counts.select(*window_bounds(), "line", "vehicle_count")


def count_vehicles_by_line(
    pings: DataFrame, windows: TimeWindows = SLIDING_SIX_MINUTE_WINDOWS
) -> DataFrame:
    """Count distinct vehicles per window and known line. A vehicle on two lines counts for both."""
    return summarize_lines(line_activity(filter_known_line_pings(pings), windows))


def top_lines(
    pings: DataFrame,
    windows: TimeWindows = SLIDING_SIX_MINUTE_WINDOWS,
    limit: int = TOP_LINE_COUNT,
) -> DataFrame:
    """Return the top `limit` lines per window by vehicle count, breaking ties by line name."""
    ranked = _rank_lines(count_vehicles_by_line(pings, windows), WINDOW_KEYS, limit)
    return ranked.select(*WINDOW_KEYS, "line_rank", "line", "vehicle_count")


def collect_top_lines(
    counts: DataFrame, keys: Sequence[str] = WINDOW_KEYS, limit: int = TOP_LINE_COUNT
) -> DataFrame:
    """Collect per-line counts into a ranked `top_lines` array, empty if the only line is null."""
    entry = F.when(
        F.col("line").isNotNull(), F.struct("line_rank", "line", "vehicle_count")
    )
    sorted_entries = F.sort_array(F.collect_list(entry))
    lines = F.transform(sorted_entries, lambda x: x.dropFields("line_rank"))
    return _rank_lines(counts, keys, limit).groupBy(*keys).agg(lines.alias("top_lines"))


def compute_arrival_time_drift(pings: DataFrame) -> DataFrame:
    """Compare per-minute online counts and mean speeds by arrival time versus GPS time."""
    unpivoted = pings.selectExpr(
        "vehicle_id",
        "speed",
        "stack(2, true, ingest_time, false, gps_time) AS (by_arrival, time)",
    )
    time_bases = {"arrival": F.col("by_arrival"), "gps": ~F.col("by_arrival")}
    vehicle_aggs, speed_aggs = [], []
    for basis, condition in time_bases.items():
        speed = F.when(condition, rules.moving_speed(F.col("speed")))
        vehicle_aggs += [
            F.bool_or(condition).alias(f"{basis}_seen"),
            F.sum(speed).alias(f"{basis}_sum"),
            F.count(speed).alias(f"{basis}_count"),
        ]
        mean_speed = F.try_divide(F.sum(f"{basis}_sum"), F.sum(f"{basis}_count"))
        speed_aggs.append(mean_speed.alias(f"{basis}_speed"))
    minute = floor_time(F.col("time"), MINUTE).alias("window_start")
    arrival_level, gps_level = (
        rules.traffic_level(F.col(f"{basis}_speed")) for basis in time_bases
    )
    return (
        unpivoted.groupBy(minute, "vehicle_id")
        .agg(*vehicle_aggs)
        .groupBy("window_start")
        .agg(
            F.count_if("arrival_seen").alias("arrival_online"),
            F.count_if("gps_seen").alias("gps_online"),
            F.count_if(F.col("arrival_seen") & F.col("gps_seen")).alias("both_online"),
            *speed_aggs,
        )
        .withColumn("level_differs", arrival_level != gps_level)
    )


def _rank_lines(counts: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    order = [F.col("line").isNull(), F.desc("vehicle_count"), "line"]
    return get_top_n_per_group(counts, keys, order, limit, "line_rank")
