"""Point-in-time views of the history: the map, indicators and alerts around a given minute.

A *frame* holds the pings of the same date that are at most 30 seconds from its `frame_time`.
Snapshot rules differ from those of the live indicators: lines are shown as plain codes, the
unknown line is included in rankings, speed is rounded before it is classified, and only a speed
of exactly 0 counts as parking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.rules import DEFAULT_LIMITS, FLEET_SIZE, SpeedLimits
from fleetbeat.functions.times import (
    DAY,
    MINUTE,
    Instant,
    floor_time,
    in_period,
    timestamp_literal,
    seconds_between,
    add_seconds,
    timestamp_sequence,
)
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.operators.feed import time_order
from fleetbeat.operators.indicators import TOP_LINE_COUNT
from fleetbeat.plans.ranking import get_last_per_group, get_top_n_per_group

TOLERANCE_SECONDS = 30
SNAPSHOT_ALERT_COUNT = 50
DEFAULT_REQUEST_TIME = "12:00"


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's `H:M` text into a `frame_time` column, which is null if invalid.

    The `query` endpoint requires a time and ignores seconds; the others default to noon.
    """
    time_text = F.when(
        F.col("endpoint") == "query", F.substring_index("time_text", ":", 2)
    ).otherwise(F.coalesce("time_text", F.lit(DEFAULT_REQUEST_TIME)))
    timestamp_text = F.concat(
        F.col("service_date").cast("string"), F.lit(" "), time_text, F.lit(":00")
    )
    frame_time = F.when(
        time_text.rlike(r"\A\d\d?:\d\d?\z"), timestamp_text.try_cast("timestamp")
    )
    return requests.withColumn("frame_time", frame_time)


def build_frame_grid(
    spark: SparkSession, start: Instant, end: Instant, step_seconds: int = MINUTE
) -> DataFrame:
    """Generate one row per `frame_time` from `start` to `end`, inclusive."""
    frame_times = timestamp_sequence(
        timestamp_literal(start), timestamp_literal(end), step_seconds
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(frame_times).alias("frame_time")
    )


def with_line_code(pings: DataFrame) -> DataFrame:
    """Add the `line_code` that snapshots show. Pings from the archive already have it."""
    return pings.withColumn("line_code", rules.line_code(F.col("line")))


def assign_to_frames(
    pings: DataFrame,
    step_seconds: int = MINUTE,
    tolerance_seconds: float = TOLERANCE_SECONDS,
) -> DataFrame:
    """Explode each ping into one row per matching frame, so a range join becomes an equi-join."""
    time = F.col("gps_time")
    earliest = add_seconds(time, -tolerance_seconds)
    latest = add_seconds(time, tolerance_seconds)
    frame_times = F.explode(timestamp_sequence(earliest, latest, step_seconds))
    is_same_date = floor_time(F.col("frame_time"), DAY) == floor_time(time, DAY)
    return pings.withColumn("frame_time", frame_times).filter(is_same_date)


def assign_to_requested_frames(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign pings to the frames of the resolved requests and add their `line_code`.

    Repeated requests do not duplicate a frame, and only the requested time range is scanned.
    """
    frames = requests.select("frame_time")
    start = frames.select(add_seconds(F.min("frame_time"), -TOLERANCE_SECONDS)).scalar()
    end = frames.select(add_seconds(F.max("frame_time"), TOLERANCE_SECONDS)).scalar()
    pings_in_range = with_line_code(pings).filter(F.col("gps_time").between(start, end))
    dates = frames.select(F.collect_set(F.to_date("frame_time"))).scalar()
    candidate_pings = pings_in_range.filter(
        F.array_contains(dates, F.to_date("gps_time"))
    )
    return assign_to_frames(candidate_pings).join(frames, "frame_time", "semi")


def get_nearest_positions(frame_pings: DataFrame) -> DataFrame:
    """Return a map marker per frame and vehicle from the ping nearest in time (earliest on ties)."""
    offset = F.abs(seconds_between(F.col("frame_time"), F.col("gps_time")))
    ping = F.struct("seq", "gps_time", "lng", "lat", "speed", "line_code")
    nearest_pings = (
        frame_pings.groupBy("frame_time", F.col("vehicle_id").alias("plate"))
        .agg(F.min_by(ping, F.struct(offset, "gps_time", "seq")).alias("ping"))
        .select("frame_time", "plate", "ping.*")
    )
    marker_columns = {
        "line": rules.fill_unknown(F.col("line_code")),
        "color": rules.marker_color(F.col("speed") > 0),
    }
    return wgs84_to_bd09(nearest_pings).withColumns(marker_columns).drop("line_code")


def build_position_frames(
    pings: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Apply `get_nearest_positions` at every minute from `start` to `end`, for map playback."""
    return get_nearest_positions(
        assign_to_frames(pings).filter(in_period(F.col("frame_time"), start, end))
    )


def get_last_ping_per_frame(frame_pings: DataFrame) -> DataFrame:
    """Return each vehicle's latest ping per frame by GPS time, which determines its status."""
    columns = ["seq", "gps_time", "lat", "lng", "speed", "line"]
    return get_last_per_group(
        frame_pings, ["frame_time", "vehicle_id"], time_order(), columns
    )


def get_earliest_alerts(
    frame_pings: DataFrame,
    limit: int = SNAPSHOT_ALERT_COUNT,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the first `limit` speed alerts per frame, with `list_position` 1 for the earliest."""
    alerts = frame_pings.filter(limits.violated(F.col("speed")))
    earliest_alerts = get_top_n_per_group(
        alerts, ["frame_time"], ["gps_time", "seq"], limit, "list_position"
    )
    return earliest_alerts.select(
        "frame_time",
        "list_position",
        "seq",
        F.col("gps_time").alias("alert_time"),
        limits.alert_type(F.col("speed")).alias("alert_type"),
        F.col("vehicle_id").alias("plate"),
        "speed",
        rules.fill_unknown(F.col("line_code")).alias("line"),
    )


def compute_frame_indicators(
    frame_pings: DataFrame, frames: DataFrame, fleet_size: int = FLEET_SIZE
) -> DataFrame:
    """Add the four indicators to every row of `frames`; empty frames report all vehicles offline."""
    speed = F.col("speed")
    per_vehicle = frame_pings.groupBy("frame_time", "vehicle_id").agg(
        F.sum(rules.moving_speed(speed)).alias("speed_sum"),
        F.count(rules.moving_speed(speed)).alias("moving_pings"),
        F.max_by(speed, time_order()).alias("speed"),
        F.collect_set("line_code").alias("lines"),
    )
    # A vehicle counts toward each of its lines; fleet totals use only the first to avoid duplicates.
    fleet_metrics = {
        "online_count": F.lit(1),
        "speed_sum": F.col("speed_sum"),
        "moving_pings": F.col("moving_pings"),
        "moving": (speed > 0).cast("int"),
        "parking": (speed == 0).cast("int"),
    }
    is_first_line = F.coalesce("line_no", F.lit(0)) == 0
    per_line = (
        per_vehicle.select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .groupBy("frame_time", "line")
        .agg(
            F.count("*").alias("vehicle_count"),
            *[
                F.sum(F.when(is_first_line, value)).alias(name)
                for name, value in fleet_metrics.items()
            ],
        )
    )
    indicators = (
        per_line.groupBy("frame_time")
        .agg(
            _top_lines().alias("top_lines"),
            *[F.sum(name).alias(name) for name in fleet_metrics],
        )
        .withColumn(
            "avg_speed", F.expr("rint(try_divide(speed_sum, moving_pings) * 10) / 10")
        )
    )
    traffic_level = F.when(
        F.col("online_count") > 0, rules.traffic_level(F.col("avg_speed"))
    )
    return (
        frames.join(indicators, "frame_time", "left")
        .fillna(0, ["online_count", "avg_speed", "moving", "parking"])
        .select(
            *frames.columns,
            "online_count",
            F.coalesce("top_lines", F.array()).alias("top_lines"),
            "avg_speed",
            traffic_level.otherwise(rules.FREE_FLOWING).alias("traffic_status"),
            "moving",
            "parking",
            (fleet_size - F.col("online_count")).alias("offline"),
        )
    )


def _top_lines() -> Column:
    entry = F.struct((-F.col("vehicle_count")).alias("rarity"), "line", "vehicle_count")
    ranked_lines = F.sort_array(
        F.collect_list(F.when(F.col("line").isNotNull(), entry))
    )
    return F.transform(
        F.slice(ranked_lines, 1, TOP_LINE_COUNT), lambda line: line.dropFields("rarity")
    )
