"""Approximate reports from fixed-size, mergeable sketches, for fleets too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.rules import fill_unknown
from fleetbeat.functions.times import DAY, HOUR, TimeWindows, floor_time, window_bounds
from fleetbeat.operators.feed import filter_moving_pings

# 2**13 registers: about 4 KB per sketch and a standard error of 1.2%.
HLL_PRECISION = 13
PERCENTILE_ACCURACY = 1000
TRACKED_VEHICLES_PER_LINE = 1000
SLIDING_HOUR_WINDOWS = TimeWindows("ingest_time", 3600, 300)


def build_online_sketches(pings: DataFrame) -> DataFrame:
    """Compute the `ping_count` and a HyperLogLog sketch of `vehicles` per hour and line."""
    hour = floor_time(F.col("gps_time"), HOUR).alias("period_start")
    return pings.groupBy(hour, fill_unknown(F.col("line")).alias("line")).agg(
        *_sketch_aggregates()
    )


def roll_up_online_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles at the line-hour, line-day and day grains.

    Requires only the output of `build_online_sketches`.
    """
    day = floor_time(F.col("period_start"), DAY).alias("period_start")
    line_day_sketches = sketches.groupBy(day, "line").agg(*_sketch_merge_aggregates())
    day_sketches = line_day_sketches.groupBy("period_start").agg(
        *_sketch_merge_aggregates()
    )
    rollups = (
        sketches.withColumn("grain", F.lit("line_hour"))
        .unionByName(line_day_sketches.withColumn("grain", F.lit("line_day")))
        .unionByName(
            day_sketches.withColumn("grain", F.lit("day")), allowMissingColumns=True
        )
    )
    return rollups.select(
        "grain", "period_start", "line", "ping_count", _vehicle_estimate()
    )


def active_fleet(
    pings: DataFrame, windows: TimeWindows = SLIDING_HOUR_WINDOWS
) -> DataFrame:
    """Estimate distinct vehicles per sliding window. Supports watermarked streams.

    Pings are pre-aggregated into one sketch per slide interval, then merged for each window.
    """
    slide_seconds = windows.slide_seconds or windows.seconds
    if windows.seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of its slide")
    slide_sketches = pings.groupBy(
        TimeWindows(windows.time_column, slide_seconds).column()
    ).agg(*_sketch_aggregates())
    sliding_windows = TimeWindows("window", windows.seconds, slide_seconds)
    merged = slide_sketches.groupBy(sliding_windows.column()).agg(
        *_sketch_merge_aggregates()
    )
    return merged.select(*window_bounds(), "ping_count", _vehicle_estimate())


def estimate_speed_percentiles(
    pings: DataFrame, percentiles: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Estimate moving speed percentiles per line and hour of day, within 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    grouped = filter_moving_pings(pings).groupBy(
        fill_unknown(F.col("line")).alias("line"),
        F.hour("gps_time").alias("hour_of_day"),
    )
    summary = grouped.agg(
        F.count("*").alias("ping_count"),
        F.percentile_approx("speed", quantiles, PERCENTILE_ACCURACY).alias("speeds"),
    )
    columns = {
        f"p{percentile}": F.col("speeds")[index]
        for index, percentile in enumerate(percentiles)
    }
    return summary.withColumns(columns).drop("speeds")


def find_frequent_alert_vehicles(
    alert_history: DataFrame, min_share: float = 0.05
) -> DataFrame:
    """Find vehicles with at least `min_share` of a line's alerts, using a frequent-items sketch.

    The count error is under 0.5% of the line's alerts. The threshold is lowered by the same amount
    to avoid false negatives.
    """
    threshold = min_share - 0.005
    if threshold < 0.005:
        raise ValueError("min_share must be at least 0.01")
    top_k_expr = (
        f"approx_top_k(plate, {int(1 / threshold) + 10}, {TRACKED_VEHICLES_PER_LINE})"
    )
    return (
        alert_history.groupBy("line")
        .agg(F.count("*").alias("line_alerts"), F.expr(top_k_expr).alias("top"))
        .selectExpr("line", "line_alerts", "inline(top) AS (plate, alert_estimate)")
        .filter(F.col("alert_estimate") >= threshold * F.col("line_alerts"))
        .select("line", "plate", "line_alerts", "alert_estimate")
    )


def _sketch_aggregates() -> list[Column]:
    # Hash the vehicle ID first because the sketch ignores empty strings.
    vehicle_sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), HLL_PRECISION)
    return [F.count("*").alias("ping_count"), vehicle_sketch.alias("vehicles")]


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("ping_count").alias("ping_count"),
        F.hll_union_agg("vehicles").alias("vehicles"),
    ]


def _vehicle_estimate() -> Column:
    # Union the sketch with itself because an unmerged sketch's estimate depends on input order.
    return F.hll_sketch_estimate(F.hll_union("vehicles", "vehicles")).alias(
        "vehicle_estimate"
    )
