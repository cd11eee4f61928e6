"""Traffic conditions by line and by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.geo import grid_cell, has_gps_fix
from fleetbeat.functions.rules import DEFAULT_LIMITS, SpeedLimits
from fleetbeat.functions.times import HOUR, MINUTE, floor_time, add_seconds
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.operators.feed import (
    filter_known_line_pings,
    filter_moving_pings,
    time_order,
)
from fleetbeat.plans.nearest import find_nearest_site
from fleetbeat.plans.ranking import get_last_per_group, get_top_n_per_group
from fleetbeat.plans.reuse import materialize, stage_as_parquet


def compute_line_hourly_traffic(
    pings: DataFrame, limits: SpeedLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute hourly metrics per known line. `speed_ratio` is relative to the network average."""
    speed = F.col("speed")
    group_keys = ["hour_start", "line"]
    pings_with_hour = pings.withColumn(
        "hour_start", floor_time(F.col("gps_time"), HOUR)
    )
    # A vehicle's online minutes fit in one 64-bit mask, so an hour of pings aggregates to one row.
    per_vehicle = pings_with_hour.groupBy(*group_keys, "vehicle_id").agg(
        F.expr("bit_or(shiftleft(1L, minute(gps_time)))").alias("minutes"),
        F.sum(rules.moving_speed(speed)).alias("speed_sum"),
        F.count(rules.moving_speed(speed)).alias("moving_pings"),
        F.count_if(limits.too_fast(speed)).alias("overspeed_count"),
        F.count_if(limits.too_slow(speed)).alias("low_speed_count"),
    )
    online_by_minute = ", ".join(
        f"sum(getbit(minutes, {minute}))" for minute in range(60)
    )
    sum_columns = ("speed_sum", "moving_pings", "overspeed_count", "low_speed_count")
    per_line = per_vehicle.groupBy(group_keys).agg(
        F.count("*").alias("vehicle_count"),
        F.expr(f"greatest({online_by_minute})").alias("peak_online"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    hour_window = Window.partitionBy("hour_start")
    network_speed = F.try_divide(
        F.sum("speed_sum").over(hour_window), F.sum("moving_pings").over(hour_window)
    )
    line_speed = F.try_divide("speed_sum", "moving_pings")
    line_metrics = per_line.select(
        *group_keys,
        "vehicle_count",
        "peak_online",
        line_speed.alias("avg_speed"),
        rules.traffic_level(line_speed).alias("traffic_status"),
        F.try_divide(line_speed, network_speed).alias("speed_ratio"),
        "overspeed_count",
        "low_speed_count",
    )
    return line_metrics.filter(rules.is_known(F.col("line")))


def detect_congestion_episodes(pings: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes in which a line's moving buses averaged a congested speed."""
    mean_speed = (F.sum("speed_sum") / F.sum("ping_count")).alias("avg_speed")
    per_vehicle = stage_as_parquet(
        filter_known_line_pings(filter_moving_pings(pings))
        .groupBy(
            "line", floor_time(F.col("gps_time"), MINUTE).alias("minute"), "vehicle_id"
        )
        .agg(F.sum("speed").alias("speed_sum"), F.count("*").alias("ping_count"))
    )
    # The window sees one row per line and minute, so busy lines don't skew its partitions.
    row_number = (
        F.row_number().over(Window.partitionBy("line").orderBy("minute")).cast("bigint")
    )
    congested_minutes = (
        per_vehicle.groupBy("line", "minute")
        .agg(mean_speed)
        .filter(F.col("avg_speed") < rules.CONGESTED_BELOW_KMH)
        .select(
            "line",
            "minute",
            (F.unix_seconds("minute") - row_number * MINUTE).alias("episode"),
        )
    )
    return (
        per_vehicle.join(congested_minutes, ["line", "minute"])
        .groupBy("line", "episode")
        .agg(
            F.min("minute").alias("started_at"),
            add_seconds(F.max("minute"), MINUTE).alias("ended_at"),
            F.expr("timestampdiff(MINUTE, min(minute), max(minute)) + 1").alias(
                "minute_count"
            ),
            mean_speed,
            F.count_distinct("vehicle_id").alias("vehicle_count"),
        )
        .drop("episode")
    )


def build_congestion_grid(pings: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Build an hourly heat map of moving buses' mean speed per grid cell, mapped at cell centres."""
    cells = (
        filter_moving_pings(pings)
        .filter(has_gps_fix())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(
            floor_time(F.col("gps_time"), HOUR).alias("hour_start"), "cell_x", "cell_y"
        )
        .agg(
            F.count("*").alias("ping_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.avg("speed").alias("avg_speed"),
        )
    )
    cells_with_centres = cells.withColumns(
        {
            "traffic_status": rules.traffic_level(F.col("avg_speed")),
            "map_lng": (F.col("cell_x") + 0.5) / cells_per_degree,
            "map_lat": (F.col("cell_y") + 0.5) / cells_per_degree,
        }
    )
    return wgs84_to_bd09(cells_with_centres, "map_lng", "map_lat")


def detect_bus_bunching(pings: DataFrame, radius_m: float = 200) -> DataFrame:
    """Find moving buses within `radius_m` of another on their line, using each minute's last fix."""
    group_keys = ["window_start", "line"]
    fixes = pings.filter(has_gps_fix()).withColumn(
        "window_start", floor_time(F.col("gps_time"), MINUTE)
    )
    last_fixes = get_last_per_group(
        fixes,
        ["window_start", "vehicle_id"],
        time_order(),
        ["line", "speed", "lng", "lat"],
    )
    buses = materialize(
        filter_known_line_pings(filter_moving_pings(last_fixes)).drop("speed")
    )
    # Among buses with identical coordinates, only the first two by ID can be a nearest neighbour.
    candidates = get_top_n_per_group(
        buses, [*group_keys, "lng", "lat"], ["vehicle_id"], 2, "rank"
    )
    sites = candidates.selectExpr(
        *group_keys, "vehicle_id site", "lng site_lng", "lat site_lat"
    )
    is_other_bus = F.col("site") != F.col("vehicle_id")
    return (
        find_nearest_site(buses, sites, radius_m, group_keys, is_other_bus)
        .filter(F.col("distance_m").isNotNull())
        .selectExpr(
            "window_start",
            "vehicle_id",
            "line",
            "site AS nearest_vehicle",
            "distance_m",
        )
    )
