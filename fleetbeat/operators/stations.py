"""Passenger-facing service metrics: station visits, rides, headways and reachability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.geo import has_gps_fix
from fleetbeat.functions.parsing import is_blank
from fleetbeat.functions.times import MICROS_PER_SECOND, seconds_between
from fleetbeat.operators.feed import TRACK_SERIES, time_order
from fleetbeat.plans.paths import find_shortest_paths
from fleetbeat.plans.ranking import compute_exact_medians
from fleetbeat.plans.series import Series, collapse_runs, with_previous

SEGMENT_KEYS = ("line", "from_station", "to_station")


def is_at_station() -> Column:
    """Return whether a ping has a known, non-blank station."""
    return rules.is_known(F.col("station")) & ~is_blank(F.col("station"))


def estimate_station_locations(pings: DataFrame) -> DataFrame:
    """Estimate each station's position as the median of its fixes, which is robust to outliers."""
    fixes = pings.filter(is_at_station() & has_gps_fix())
    return compute_exact_medians(
        fixes, ["station"], ["lng", "lat"], fix_count=F.count("*")
    )


def detect_station_visits(pings: DataFrame, max_gap_seconds: float = 300) -> DataFrame:
    """Sessionize each vehicle's pings into station visits, ignoring pings without a station."""
    visits = collapse_runs(
        _filter_station_pings(pings),
        TRACK_SERIES,
        same=["line", "station"],
        max_gap_seconds=max_gap_seconds,
        measures={
            "start": (F.min, time_order()),
            "left_at": (F.max, F.col("gps_time")),
            "ping_count": (F.sum, F.lit(1)),
        },
    )
    return visits.select(
        F.col("start.seq").alias("first_seq"),
        "vehicle_id",
        "line",
        "station",
        F.col("start.gps_time").alias("arrived_at"),
        "left_at",
        seconds_between(F.col("start.gps_time"), F.col("left_at")).alias(
            "dwell_seconds"
        ),
        "ping_count",
    )


def extract_rides(pings: DataFrame, max_seconds: float = 600) -> DataFrame:
    """Extract each vehicle's rides between consecutive stations on a known line.

    A ride runs from the last ping of one visit to the first of the next, and uses the latter's `seq`.
    The reports below read rides more than once, so materialize or store them first.
    """
    ping_pairs = with_previous(
        _filter_station_pings(pings), TRACK_SERIES, ["gps_time", "line", "station"]
    )
    is_station_change = F.expr("line = previous.line AND station != previous.station")
    rides = ping_pairs.filter(is_station_change & rules.is_known(F.col("line"))).select(
        "seq",
        "vehicle_id",
        "line",
        F.col("previous.station").alias("from_station"),
        F.col("station").alias("to_station"),
        F.col("previous.gps_time").alias("departed_at"),
        F.col("gps_time").alias("arrived_at"),
        seconds_between(F.col("previous.gps_time"), F.col("gps_time")).alias("seconds"),
    )
    return rides.filter((F.col("seconds") > 0) & (F.col("seconds") <= max_seconds))


def compute_segment_travel_times(rides: DataFrame) -> DataFrame:
    """Aggregate ride durations by line, pair of consecutive stations and departure hour."""
    keys = [*SEGMENT_KEYS, "hour_of_day"]
    rides_with_hour = rides.withColumn("hour_of_day", F.hour("departed_at"))
    travel_times = compute_exact_medians(
        rides_with_hour,
        keys,
        ["seconds"],
        ride_count=F.count("*"),
        mean_seconds=F.avg("seconds"),
        max_seconds=F.max("seconds"),
    )
    median = F.col("seconds").alias("median_seconds")
    return travel_times.select(
        *keys, "ride_count", "mean_seconds", median, "max_seconds"
    )


def compute_station_headways(rides: DataFrame) -> DataFrame:
    """Aggregate the intervals between arrivals at each station by date, line and direction.

    `expected_wait` assumes passengers arrive at random, so longer headways carry more weight.
    """
    arrival_series = Series(
        keys=("service_date", *SEGMENT_KEYS), order=("arrived_at", "seq")
    )
    rides_with_date = rides.withColumn("service_date", F.to_date("arrived_at"))
    headway = seconds_between(F.col("previous.arrived_at"), F.col("arrived_at"))
    return (
        with_previous(rides_with_date, arrival_series, ["arrived_at"])
        .groupBy(*arrival_series.keys)
        .agg(
            F.count("*").alias("arrival_count"),
            F.avg(headway).alias("mean_headway"),
            F.max(headway).alias("max_headway"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait"
            ),
        )
        .filter(F.col("arrival_count") >= 2)
    )


def compute_station_reach_times(
    rides: DataFrame, max_seconds: float = 900, min_rides: int = 2
) -> DataFrame:
    """Compute shortest ride times between stations, up to `max_seconds`, with no transfer penalty.

    Station pairs with at least `min_rides` rides form an edge, weighted by their median duration.
    """
    # Medians are multiples of half a microsecond; using that unit keeps sums and ties exact.
    units_per_second = 2 * MICROS_PER_SECOND
    station_pairs = rides.selectExpr(
        "from_station AS source", "to_station AS target", "seconds"
    )
    edges = (
        compute_exact_medians(
            station_pairs, ["source", "target"], ["seconds"], ride_count=F.count("*")
        )
        .filter(F.col("ride_count") >= min_rides)
        .withColumn("cost", F.round(F.col("seconds") * units_per_second).cast("bigint"))
    )
    return find_shortest_paths(edges, int(max_seconds * units_per_second)).select(
        F.col("source").alias("from_station"),
        F.col("target").alias("to_station"),
        (F.col("cost") / units_per_second).alias("ride_seconds"),
        "link_count",
    )


def _filter_station_pings(pings: DataFrame) -> DataFrame:
    return pings.filter(is_at_station()).withColumn(
        "line", rules.fill_unknown(F.col("line"))
    )
