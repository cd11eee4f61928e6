"""Infer termini, trips and route shapes from GPS tracks alone.

`stop_order` derives each line's stop sequence from all observed runs. The termini are the first
and last stops in that sequence, which are the same stop on a loop route. `visits` is the output
of `stations.detect_station_visits`. It is read more than once, so materialize or store it first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions.geo import distance_from, distance_m, has_gps_fix
from fleetbeat.functions.rules import is_known
from fleetbeat.functions.times import HOUR, MINUTE, floor_time, seconds_between
from fleetbeat.operators.feed import filter_moving_pings
from fleetbeat.operators.stations import SEGMENT_KEYS, estimate_station_locations
from fleetbeat.operators.stop_order import order_stops
from fleetbeat.plans.periods import interval_join
from fleetbeat.plans.reuse import broadcast_if_small, materialize
from fleetbeat.plans.series import (
    Measure,
    Series,
    collapse_runs,
    with_next,
    with_previous,
)

LAYOVER_SECONDS = 120
MAX_VISIT_GAP_SECONDS = 1200

# Stations with less than this share of the line's highest pass count are noise or misspellings.
MIN_STOP_SHARE = 0.1
# A layover stop must have a dwell time of LAYOVER_SECONDS or more on at least this share of passes.
MIN_LAYOVER_SHARE = 0.2

SHAPE_SPACING_M = 75
# A GPS fix is an outlier if passing through it more than doubles the distance between two stops.
MAX_DETOUR_RATIO = 2.0

ROUTE_KEYS = ["line", "direction"]
VISIT_SERIES = Series(keys=("vehicle_id",), order=("arrived_at", "first_seq"))


def infer_line_stops(visits: DataFrame) -> DataFrame:
    """Return the stations that each line serves regularly, with an `is_layover` flag."""
    dwell = F.col("dwell_seconds")
    stop_counts = (
        visits.filter(is_known(F.col("line")))
        .groupBy("line", "station")
        .agg(
            _distinct_pass_count().alias("passes"),
            F.count_if(dwell >= LAYOVER_SECONDS).alias("layovers"),
        )
    )
    line_window = Window.partitionBy("line")
    layover_rank = F.row_number().over(
        line_window.orderBy(F.desc("layovers"), "station")
    )
    has_frequent_layovers = F.col("layovers") >= MIN_LAYOVER_SHARE * F.col("passes")
    return (
        stop_counts.withColumn(
            "share", F.col("passes") / F.max("passes").over(line_window)
        )
        .filter(F.col("share") >= MIN_STOP_SHARE)
        .select(
            "line",
            "station",
            ((layover_rank <= 2) & has_frequent_layovers).alias("is_layover"),
        )
    )


def infer_stop_sequences(visits: DataFrame) -> DataFrame:
    """Infer the `stops` for each line and direction, in travel order."""
    merged_visits = collapse_runs(
        materialize(visits.join(infer_line_stops(visits), ["line", "station"])),
        VISIT_SERIES,
        same=["line", "station", "is_layover"],
        max_gap_seconds=MAX_VISIT_GAP_SECONDS,
        measures=_time_range_measures(),
    )
    merged_visits = materialize(merged_visits.select("*", "start.*").drop("start"))
    with_adjacent = _with_adjacent_visits(
        merged_visits, ["line", "station", "arrived_at", "left_at"]
    )

    def get_adjacent_station(side: str) -> Column:
        station = F.col(f"{side}.station")
        return F.when(_is_contiguous(side) & (station != F.col("station")), station)

    before = get_adjacent_station("previous").alias("before")
    after = get_adjacent_station("next").alias("after")
    transitions = with_adjacent.groupBy("line", before, "station", after, "is_layover")
    return order_stops(transitions.agg(_distinct_pass_count().alias("passes")))


def segment_trips(visits: DataFrame, sequences: DataFrame | None = None) -> DataFrame:
    """Segment each vehicle's visits into trips, one per run of consecutive intermediate stops.

    A trip `is_complete` if it runs from one terminus to the other, or closes a loop after visiting
    at least half of its stops. It is partial if it turns back, or is interrupted by a line change
    or a gap longer than `MAX_VISIT_GAP_SECONDS`. An unobserved terminus is null, and the departure
    or arrival time then comes from the first or last observed stop.

    `stop_count` excludes the termini, and `layover_seconds` is the dwell time at the destination.
    `direction` is 0 on a loop, and null if it cannot be determined from the termini. Pass the
    materialized output of `infer_stop_sequences` as `sequences` to avoid recomputing it.
    """
    sequences = (
        materialize(infer_stop_sequences(visits)) if sequences is None else sequences
    )
    longest_sequence = F.max_by("stops", F.struct(F.size("stops"), "direction")).alias(
        "stops"
    )
    termini = broadcast_if_small(
        sequences.groupBy("line")
        .agg(longest_sequence)
        .withColumn("ends", F.expr("array(stops[0], element_at(stops, -1))"))
        .selectExpr(
            "line", "ends", "IF(ends[0] = ends[1], size(stops) - 2, NULL) AS loop_stops"
        )
    )
    stop_visits = visits.join(infer_line_stops(visits), ["line", "station"]).join(
        termini, "line"
    )
    terminus = F.expr("IF(array_contains(ends, station), station, NULL)")
    # A leg is either a dwell at one terminus or a run of intermediate stops (`terminus` is null).
    legs = collapse_runs(
        materialize(stop_visits.withColumn("terminus", terminus)),
        VISIT_SERIES,
        same=["line", "terminus"],
        max_gap_seconds=MAX_VISIT_GAP_SECONDS,
        measures={**_time_range_measures(), "stop_count": (F.sum, F.lit(1))},
    ).select("vehicle_id", "start.*", "left_at", "line", "terminus", "stop_count")
    with_adjacent = _with_adjacent_visits(
        materialize(legs), ["line", "terminus", "arrived_at", "left_at"]
    )
    endpoints = {
        name: F.when(
            _is_contiguous(side) & F.col(f"{side}.terminus").isNotNull(), F.col(side)
        )
        for name, side in (("origin", "previous"), ("destination", "next"))
    }
    return _runs_to_trips(
        with_adjacent.filter("terminus IS NULL")
        .withColumns(endpoints)
        .join(termini, "line")
    )


def infer_route_shapes(pings: DataFrame, visits: DataFrame) -> DataFrame:
    """Infer the ordered `stops`, GPS `path` and length for each line and direction.

    GPS fixes between two stops are binned by distance, about every `SHAPE_SPACING_M`. The path
    connects the median of each bin, so it follows curves and is robust to outliers.
    """
    sequences = materialize(infer_stop_sequences(visits))
    complete_trips = segment_trips(visits, sequences).filter("is_complete")
    trip_counts = complete_trips.groupBy(ROUTE_KEYS).agg(
        F.count("*").alias("trip_count")
    )
    numbered_stops = sequences.select(
        *ROUTE_KEYS, F.posexplode("stops").alias("stop_no", "station")
    )
    stops = materialize(
        numbered_stops.join(estimate_station_locations(pings), "station", "left")
    )
    points = stops.withColumn("stretch", F.lit(-1)).unionByName(
        _get_points_between_stops(pings, visits, stops), allowMissingColumns=True
    )
    route_window = Window.partitionBy(ROUTE_KEYS).orderBy("stop_no", "stretch")
    point = F.when(F.col("lng").isNotNull(), F.struct("lng", "lat"))
    preceding_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    entry = F.struct("stop_no", "stretch", "station", point.alias("point"))
    routes = (
        points.withColumn(
            "previous", F.last(point, ignorenulls=True).over(preceding_window)
        )
        .groupBy(ROUTE_KEYS)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.round(F.sum(distance_from("previous")), 1).alias("length_m"),
        )
        .join(trip_counts, ROUTE_KEYS, "left")
        .fillna({"trip_count": 0})
    )
    stop_names = F.array_compact("entries.station").alias("stops")
    path = F.col("entries.point").alias("path")
    return routes.select(*ROUTE_KEYS, stop_names, path, "length_m", "trip_count")


def _with_adjacent_visits(visits: DataFrame, columns: list[str]) -> DataFrame:
    return with_next(
        materialize(with_previous(visits, VISIT_SERIES, columns)), VISIT_SERIES, columns
    )


def _is_contiguous(side: str) -> Column:
    """Check whether the `previous` or `next` visit is on the same line and within the maximum gap."""
    earlier_prefix, later_prefix = (
        ("previous.", "") if side == "previous" else ("", "next.")
    )
    gap_seconds = seconds_between(
        F.col(f"{earlier_prefix}left_at"), F.col(f"{later_prefix}arrived_at")
    )
    return (F.col(f"{side}.line") == F.col("line")) & (
        gap_seconds <= MAX_VISIT_GAP_SECONDS
    )


def _runs_to_trips(runs: DataFrame) -> DataFrame:
    """Convert runs of intermediate stops to trips using their `origin` and `destination` visits."""
    origin = F.col("origin.terminus")
    destination = F.col("destination.terminus")
    departed_at = F.coalesce("origin.left_at", "arrived_at")
    arrived_at = F.coalesce("destination.arrived_at", "left_at")
    is_reverse = F.coalesce(
        origin > F.array_min("ends"), destination < F.array_max("ends")
    )
    direction = F.when(F.col("loop_stops").isNotNull(), 0).when(
        ~origin.eqNullSafe(destination), is_reverse.cast("int")
    )
    completes_loop = (origin == destination) & (
        2 * F.col("stop_count") >= F.col("loop_stops")
    )
    return runs.filter(departed_at < arrived_at).select(
        "vehicle_id",
        "line",
        direction.alias("direction"),
        origin.alias("from_terminus"),
        destination.alias("to_terminus"),
        departed_at.alias("departed_at"),
        arrived_at.alias("arrived_at"),
        "stop_count",
        seconds_between(departed_at, arrived_at).alias("running_seconds"),
        seconds_between(arrived_at, F.col("destination.left_at")).alias(
            "layover_seconds"
        ),
        F.coalesce((origin != destination) | completes_loop, F.lit(False)).alias(
            "is_complete"
        ),
    )


def _distinct_pass_count() -> Column:
    """Count distinct vehicle-hours so a device flapping between stations cannot inflate counts."""
    return F.count_distinct("vehicle_id", floor_time(F.col("arrived_at"), HOUR))


def _time_range_measures() -> dict[str, Measure]:
    return {
        "start": (F.min, F.struct(*VISIT_SERIES.order)),
        "left_at": (F.max, F.col("left_at")),
    }


def _get_points_between_stops(
    pings: DataFrame, visits: DataFrame, stops: DataFrame
) -> DataFrame:
    route_window = Window.partitionBy(ROUTE_KEYS).orderBy("stop_no")
    segments = stops.select(
        *ROUTE_KEYS,
        "stop_no",
        F.col("station").alias("from_station"),
        F.lead("station").over(route_window).alias("to_station"),
        F.struct("lng", "lat").alias("start"),
        F.lead(F.struct("lng", "lat")).over(route_window).alias("end"),
    )
    length = distance_m(*map(F.col, ["start.lng", "start.lat", "end.lng", "end.lat"]))
    segments = segments.withColumn("length", length).filter(
        F.col("length") > SHAPE_SPACING_M
    )

    gps_fixes = (
        filter_moving_pings(pings)
        .filter(has_gps_fix())
        .select("vehicle_id", "gps_time", "lng", "lat")
    )
    return (
        interval_join(
            gps_fixes,
            "gps_time",
            _get_periods_between_stops(visits),
            ["vehicle_id"],
            MINUTE,
        )
        .join(segments, list(SEGMENT_KEYS))
        .withColumns({"behind": distance_from("start"), "ahead": distance_from("end")})
        .filter(f"behind + ahead <= {MAX_DETOUR_RATIO} * length")
        .withColumn("metres_along", F.expr("length * behind / (behind + ahead)"))
        .withColumn("stretch", F.floor(F.col("metres_along") / SHAPE_SPACING_M))
        .groupBy(*ROUTE_KEYS, "stop_no", "stretch")
        .agg(*[F.percentile_approx(axis, 0.5).alias(axis) for axis in ("lng", "lat")])
    )


def _get_periods_between_stops(visits: DataFrame) -> DataFrame:
    periods = with_previous(visits, VISIT_SERIES, ["station", "left_at"]).selectExpr(
        "vehicle_id",
        "line",
        "previous.station AS from_station",
        "station AS to_station",
        "previous.left_at AS period_start",
        "arrived_at AS period_end",
    )
    gap_seconds = seconds_between(F.col("period_start"), F.col("period_end"))
    return periods.filter((gap_seconds > 0) & (gap_seconds <= MAX_VISIT_GAP_SECONDS))
