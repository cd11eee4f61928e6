"""Vehicle history: daily summaries, offline periods, parking, line assignments and GPS jumps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.geo import distance_from, has_gps_fix
from fleetbeat.functions.times import HOUR, MINUTE, floor_time, seconds_between
from fleetbeat.operators.feed import TRACK_SERIES, filter_known_line_pings, time_order
from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.reuse import broadcast_if_small, materialize
from fleetbeat.plans.series import (
    Series,
    collapse_runs,
    with_next,
    with_row_number,
    with_previous,
    with_running_aggregates,
)

MAX_GAP_SECONDS = 60


def build_vehicle_daily_summary(
    pings: DataFrame, max_gap_seconds: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Summarize minutes online, seconds moving and parked, and metres driven per vehicle and date.

    Gaps over `max_gap_seconds` add neither time nor distance, and GPS jumps add no distance.
    """
    daily_series = Series(keys=("vehicle_id", "service_date"), order=TRACK_SERIES.order)
    pings_with_previous = with_running_aggregates(
        pings.withColumn("service_date", F.to_date("gps_time")),
        daily_series,
        {
            "previous": (F.max, F.struct("gps_time", "seq", "speed")),
            "last_fix": (
                F.max,
                F.when(has_gps_fix(), F.struct("gps_time", "seq", "lng", "lat")),
            ),
        },
    )
    time = F.col("gps_time")
    previous_time = F.col("previous.gps_time")
    gap = seconds_between(previous_time, time)
    valid_gap = F.when(gap <= max_gap_seconds, gap)
    was_moving = rules.is_moving(F.col("previous.speed"))
    is_new_minute = ~floor_time(time, MINUTE).eqNullSafe(
        floor_time(previous_time, MINUTE)
    )
    fix_gap = seconds_between(F.col("last_fix.gps_time"), time)
    distance_m = F.when(has_gps_fix(), distance_from("last_fix"))
    is_valid_move = (
        (fix_gap > 0)
        & (fix_gap <= max_gap_seconds)
        & (distance_m <= rules.max_travel_distance_m(fix_gap))
    )
    summary = pings_with_previous.groupBy(*daily_series.keys).agg(
        F.count("*").alias("ping_count"),
        F.count_if(is_new_minute).alias("online_minutes"),
        F.sum(F.when(was_moving, valid_gap)).alias("moving_seconds"),
        F.sum(F.when(~was_moving, valid_gap)).alias("parking_seconds"),
        F.sum(F.when(is_valid_move, distance_m)).alias("distance_m"),
    )
    return summary.fillna(0.0, ["moving_seconds", "parking_seconds", "distance_m"])


def find_offline_vehicles(pings: DataFrame) -> DataFrame:
    """Find previously seen vehicles that sent no pings, for each hour the feed was active."""
    pings_with_hour = pings.withColumn(
        "hour_start", floor_time(F.col("gps_time"), HOUR)
    )
    last_pings = materialize(
        get_last_per_group(
            pings_with_hour,
            ["vehicle_id", "hour_start"],
            time_order(),
            ["gps_time", "line"],
        )
    )
    # Explode gaps over numbered active hours, so a clock that is years off doesn't inflate row counts.
    active_hours = last_pings.select("hour_start").distinct()
    hour_series = Series(keys=(), order=("hour_start",))
    numbered_hours = broadcast_if_small(
        with_row_number(active_hours, hour_series, "hour_no")
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("hour_no")
    offline_hours = (
        last_pings.join(numbered_hours, "hour_start")
        .withColumn(
            "back_at",
            F.lead("hour_no", default=numbered_hours.count() + 1).over(vehicle_window),
        )
        .filter("back_at > hour_no + 1")
        .selectExpr(
            "explode(sequence(hour_no + 1, back_at - 1)) AS hour_no",
            "vehicle_id",
            "gps_time AS last_seen",
            "line AS last_line",
        )
    )
    return offline_hours.join(numbered_hours, "hour_no").select(
        "hour_start", "vehicle_id", "last_seen", "last_line"
    )


def detect_parking_episodes(
    pings: DataFrame, min_seconds: float = 300, max_gap_seconds: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Find periods in which a vehicle reported without moving, located at each one's first fix."""
    episodes = collapse_runs(
        pings.withColumn("parked", ~rules.is_moving(F.col("speed"))),
        TRACK_SERIES,
        same=["parked"],
        max_gap_seconds=max_gap_seconds,
        keep=F.col("parked"),
        measures={
            "started_at": (F.min, F.col("gps_time")),
            "ended_at": (F.max, F.col("gps_time")),
            "ping_count": (F.sum, F.lit(1)),
            "fix": (
                F.min,
                F.when(has_gps_fix(), F.struct(*TRACK_SERIES.order, "lng", "lat")),
            ),
        },
    )
    meets_min_duration = (
        seconds_between(F.col("started_at"), F.col("ended_at")) >= min_seconds
    )
    return episodes.filter(meets_min_duration).select(
        "vehicle_id", "started_at", "ended_at", "ping_count", "fix.lng", "fix.lat"
    )


def build_line_assignments(pings: DataFrame) -> DataFrame:
    """Build each vehicle's numbered line history (SCD Type 2); current rows have a null `valid_to`."""
    runs = collapse_runs(
        filter_known_line_pings(pings),
        TRACK_SERIES,
        same=["line"],
        measures={"start": (F.min, time_order()), "ping_count": (F.sum, F.lit(1))},
    )
    # A device that alternates between two lines produces about as many periods as pings.
    periods = materialize(runs.select("vehicle_id", "line", "start.*", "ping_count"))
    assignments = materialize(with_row_number(periods, TRACK_SERIES, "assignment_no"))
    return with_next(assignments, TRACK_SERIES, ["gps_time"]).selectExpr(
        "vehicle_id",
        "assignment_no",
        "line",
        "gps_time AS valid_from",
        "next.gps_time AS valid_to",
        "ping_count",
    )


def detect_gps_jumps(pings: DataFrame, min_metres: float = 200) -> DataFrame:
    """Return GPS fixes that are implausibly far from the vehicle's previous fix."""
    fix_pairs = with_previous(
        pings.filter(has_gps_fix()), TRACK_SERIES, ["seq", "gps_time", "lng", "lat"]
    )
    displacements = fix_pairs.select(
        "seq",
        "vehicle_id",
        "gps_time",
        F.col("previous.seq").alias("previous_seq"),
        distance_from("previous").alias("distance_m"),
        seconds_between(F.col("previous.gps_time"), F.col("gps_time")).alias(
            "gap_seconds"
        ),
    )
    threshold_m = F.greatest(
        F.lit(min_metres), rules.max_travel_distance_m(F.col("gap_seconds"))
    )
    return displacements.filter(F.col("distance_m") > threshold_m)
