"""Reconstruct the dashboard state for a client polling the live job, including during feed gaps.

Each ping is assigned to the first poll at which it is visible, then aggregated into one *arrival*
row per vehicle and poll. This bounds the rows per vehicle and day, regardless of the ping rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.rules import DEFAULT_LIMITS, FLEET_SIZE, SpeedLimits
from fleetbeat.functions.times import (
    ceil_time,
    seconds_between,
    add_seconds,
    timestamp_sequence,
)
from fleetbeat.operators.dashboard import TTL_SECONDS
from fleetbeat.plans.reuse import stage_as_parquet
from fleetbeat.plans.series import Series, with_running_aggregates

POLL_INTERVAL_SECONDS = 2
# How long to generate polls after a ping; long enough for all resulting TTLs to expire.
WATCH_SECONDS = 180

_POLL_SERIES = Series(keys=(), order=("as_of",))
_VEHICLE_POLL_SERIES = Series(keys=("vehicle_id",), order=("as_of",))
_MARKER_COUNT_COLUMNS = ("marker_count", "green_count")


def build_polled_dashboard(
    pings: DataFrame,
    indicator_history: DataFrame,
    fleet_size: int = FLEET_SIZE,
    limits: SpeedLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the indicators, last ping time, marker counts and latest alert for each poll.

    A poll reflects the pings received and the windows closed by its `as_of` time. Each indicator
    is forward-filled from the latest window with a value until its TTL expires, then reverts to
    its default. The last ping time also expires; markers and alerts do not.
    """
    defaults = {
        "online_count": F.lit(0),
        "top_lines": F.array(),
        "avg_speed": F.lit(0.0),
        "traffic_status": F.lit(rules.FREE_FLOWING),
        "moving": F.lit(0),
        "parking": F.lit(0),
        "offline": F.lit(fleet_size),
    }
    arrivals = stage_as_parquet(_aggregate_arrivals(pings, limits))
    indicators = indicator_history.select(F.col("window_end").alias("as_of"), *defaults)
    poll_updates = stage_as_parquet(
        _build_polls(arrivals)
        .join(_compute_marker_deltas(arrivals), "as_of", "left")
        .join(indicators, "as_of", "left")
        .fillna(0, _MARKER_COUNT_COLUMNS)
    )
    running_aggs = {
        **{f"earlier_{name}": (F.max, _timestamped_value(name)) for name in defaults},
        **{f"earlier_{name}": (F.sum, F.col(name)) for name in _MARKER_COUNT_COLUMNS},
        "earlier_alert_seq": (F.max, F.col("alert_seq")),
    }
    return with_running_aggregates(poll_updates, _POLL_SERIES, running_aggs).select(
        "as_of",
        *[
            F.coalesce(name, _unexpired_value(F.col(f"earlier_{name}")), default).alias(
                name
            )
            for name, default in defaults.items()
        ],
        "latest_time",
        *[
            (F.col(name) + F.zeroifnull(f"earlier_{name}")).alias(name)
            for name in _MARKER_COUNT_COLUMNS
        ],
        F.greatest("alert_seq", "earlier_alert_seq").alias("newest_alert_seq"),
    )


def _aggregate_arrivals(pings: DataFrame, limits: SpeedLimits) -> DataFrame:
    speed = F.col("speed")
    seen_at = ceil_time(F.col("ingest_time"), POLL_INTERVAL_SECONDS)
    return pings.groupBy(seen_at.alias("as_of"), "vehicle_id").agg(
        *_last_arrival_aggregates(),
        F.max_by(rules.is_moving(speed).cast("int"), "seq").alias("green"),
        F.max(F.when(limits.violated(speed), F.col("seq"))).alias("alert_seq"),
    )


def _last_arrival_aggregates() -> list[Column]:
    max_aggs = [F.max(name).alias(name) for name in ("seq", "ingest_time")]
    return [*max_aggs, F.max_by("gps_time", "seq").alias("gps_time")]


def _build_polls(arrivals: DataFrame) -> DataFrame:
    """Return one row per poll with its last ping time and latest alert within `WATCH_SECONDS`."""
    seen_at = F.col("seen_at")
    poll_until = add_seconds(F.col("ingest_time"), WATCH_SECONDS)
    is_fresh = seconds_between(seen_at, F.col("as_of")) < TTL_SECONDS
    latest_time = F.max_by("gps_time", F.when(is_fresh, F.col("seq"))).alias(
        "latest_time"
    )
    last_alert = F.max("alert_seq").alias("alert_seq")
    return (
        arrivals.groupBy(F.col("as_of").alias("seen_at"))
        .agg(*_last_arrival_aggregates(), last_alert)
        # Arrivals close in time share most of their polls. Partition by hour so that partial
        # aggregation combines them before the shuffle.
        .repartition(F.date_trunc("hour", seen_at))
        .withColumn(
            "as_of",
            F.explode(timestamp_sequence(seen_at, poll_until, POLL_INTERVAL_SECONDS)),
        )
        .groupBy("as_of")
        .agg(latest_time, last_alert)
    )


def _compute_marker_deltas(arrivals: DataFrame) -> DataFrame:
    """Compute marker count deltas per poll, ignoring pings superseded by a higher `seq`."""
    running_aggs = {"shown": (F.max, F.struct("seq", "green"))}
    return (
        with_running_aggregates(
            arrivals.select("vehicle_id", "as_of", "seq", "green"),
            _VEHICLE_POLL_SERIES,
            running_aggs,
        )
        .filter("shown IS NULL OR shown.seq < seq")
        .groupBy("as_of")
        .agg(
            F.count_if(F.col("shown").isNull()).alias("marker_count"),
            F.sum(F.col("green") - F.zeroifnull("shown.green")).alias("green_count"),
        )
    )


def _timestamped_value(name: str) -> Column:
    return F.when(
        F.col(name).isNotNull(), F.struct("as_of", F.col(name).alias("value"))
    )


def _unexpired_value(timestamped: Column) -> Column:
    age = seconds_between(timestamped["as_of"], F.col("as_of"))
    return F.when(age < TTL_SECONDS, timestamped["value"])
