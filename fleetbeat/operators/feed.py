"""Feed-level operators for filtering, deduplication, replay order, gaps and data quality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.geo import has_gps_fix
from fleetbeat.functions.times import (
    DAY,
    Instant,
    in_period,
    timestamp_literal,
    seconds_between,
    add_seconds,
    format_time,
)
from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.series import (
    Series,
    with_row_number,
    with_previous,
    with_running_aggregates,
)

REPLAY_SERIES = Series(keys=(), order=("gps_time", "seq"))
TRACK_SERIES = Series(keys=("vehicle_id",), order=("gps_time", "seq"))
PING_KEYS = ("vehicle_id", "gps_time")
MAX_DELAY_SECONDS = 30


def time_order() -> Column:
    """Return a GPS-time sort key for operators that default to arrival order."""
    return F.struct(*TRACK_SERIES.order)


def filter_by_time_range(
    pings: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Return pings with a GPS time from `start` to `end`, inclusive. Both bounds are optional."""
    return pings.filter(in_period(F.col("gps_time"), start, end))


def filter_by_service_date(pings: DataFrame, day: date | str) -> DataFrame:
    """Return pings with a GPS time on `day`, using a range filter to allow predicate pushdown."""
    gps_time = F.col("gps_time")
    return pings.filter(
        (gps_time >= timestamp_literal(day))
        & (gps_time < add_seconds(timestamp_literal(day), DAY))
    )


def filter_moving_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a speed above 0."""
    return pings.filter(F.col("speed") > 0)


def filter_known_line_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a known line."""
    return pings.filter(rules.is_known(F.col("line")))


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate pings by vehicle and GPS time, keeping the first to arrive."""
    value_columns = [name for name in pings.columns if name not in PING_KEYS]
    return get_last_per_group(pings, PING_KEYS, F.bitwise_not("seq"), value_columns)


def order_by_time(pings: DataFrame) -> DataFrame:
    """Order pings by GPS time and then arrival, adding a 1-based `replay_position`."""
    return with_row_number(pings, REPLAY_SERIES, "replay_position")


def with_feed_gaps(pings: DataFrame) -> DataFrame:
    """Add `gap_seconds` since the previous ping from any vehicle (null for the first ping)."""
    gap = seconds_between(F.col("previous.gps_time"), F.col("gps_time"))
    lagged = with_previous(pings, REPLAY_SERIES, ["gps_time"])
    return lagged.withColumn("gap_seconds", gap).drop("previous")


def latest_time(pings: DataFrame) -> DataFrame:
    """Return one row with the GPS time of the last ping to arrive, which may not be the maximum."""
    latest = pings.agg(F.max_by("gps_time", "seq").alias("latest_time"))
    return latest.withColumn(
        "display_time", F.coalesce(format_time(F.col("latest_time")), F.lit(""))
    )


def compute_feed_quality(
    pings: DataFrame, max_delay_seconds: float = MAX_DELAY_SECONDS
) -> DataFrame:
    """Count duplicate, out-of-order, late and incomplete pings per vehicle and ingest date.

    Duplicate and out-of-order checks use all of the vehicle's earlier pings, across dates.
    """
    vehicle_day_keys = ["vehicle_id", "ingest_date"]
    ping_metrics = pings.select(
        "seq",
        *PING_KEYS,
        F.to_date("ingest_time").alias("ingest_date"),
        seconds_between(F.col("gps_time"), F.col("ingest_time")).alias("delay"),
        has_gps_fix().alias("located"),
        rules.is_known(F.col("line")).alias("has_line"),
    )
    arrival_series = Series(keys=("vehicle_id",), order=("seq",))
    counts = (
        with_running_aggregates(
            ping_metrics, arrival_series, {"newest_so_far": (F.max, F.col("gps_time"))}
        )
        .groupBy(vehicle_day_keys)
        .agg(
            F.count("*").alias("ping_count"),
            F.count_if(F.col("gps_time") < F.col("newest_so_far")).alias(
                "out_of_order_count"
            ),
            F.count_if(F.col("delay") > max_delay_seconds).alias("late_count"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if(~F.col("located")).alias("unlocated_count"),
            F.count_if(~F.col("has_line")).alias("unknown_line_count"),
        )
    )
    distinct_counts = (
        ping_metrics.groupBy(*PING_KEYS)
        .agg(F.min_by("ingest_date", "seq").alias("ingest_date"))
        .groupBy(vehicle_day_keys)
        .agg(F.count("*").alias("original_count"))
    )
    return counts.join(distinct_counts, vehicle_day_keys, "left").select(
        *vehicle_day_keys,
        "ping_count",
        F.expr("ping_count - coalesce(original_count, 0)").alias("resent_count"),
        "out_of_order_count",
        "late_count",
        "max_delay_seconds",
        "unlocated_count",
        "unknown_line_count",
    )
