"""Test trip segmentation and route shape inference using simulated buses on known routes."""

import random

import numpy as np
import pytest

from fleetbeat.operators import routes, service, stations
from fleetbeat.plans.reuse import materialize
from fleetbeat.queries import stations as queries
from tests.support import time_at, create_df, make_ping, create_pings_df, collect_sorted

# An L-shaped road of 61 points spaced 0.0005 degrees apart, with its corner between two stops.
ROAD = [
    (110 + min(step, 25) * 0.0005, 31 + max(step - 25, 0) * 0.0005)
    for step in range(61)
]
STOPS = {0: "西站", 10: "医院", 20: "学校", 30: "市场", 45: "公园", 60: "北站"}
OUT = list(range(61))
BACK = list(range(60, -1, -1))
LAYOVER = 18


def simulate_trip(
    vehicle_id: str, steps: list[int], start: int = 0, line: str = "1路"
) -> list[dict]:
    """Generate a ping every ten seconds at the given ROAD indices, with a few metres of noise."""
    rng = random.Random(f"{vehicle_id}{start}")
    return [
        make_ping(
            0, vehicle_id, start + 10 * tick, line=line, station=STOPS.get(step, "未知")
        )
        | dict(
            lng=ROAD[step][0] + rng.gauss(0, 2e-5),
            lat=ROAD[step][1] + rng.gauss(0, 2e-5),
        )
        for tick, step in enumerate(steps)
    ]


@pytest.fixture(scope="module")
def pings(spark):
    round_trip = [0] * LAYOVER + OUT + [60] * LAYOVER + BACK + [0] * LAYOVER
    rows = [
        row
        for bus in range(12)
        for row in simulate_trip(f"regular {bus:02}", round_trip, 300 * bus)
    ]
    # Synthetic faults: a misspelled terminus mid-layover, GPS outlier, missing fix and duplicate.
    rows[LAYOVER + 65]["station"] = "北站 "
    rows[LAYOVER + 13]["lng"] += 0.05
    rows[LAYOVER + 14]["lat"] = None
    rows.append(dict(rows[LAYOVER + 20]))
    rows += simulate_trip("turns back", OUT[:35] + BACK[-35:])
    rows += simulate_trip("overnight", OUT[:35]) + simulate_trip(
        "overnight", OUT[35:], start=40_000
    )
    rows += [
        make_ping(0, "flickers", tick / 10, station="甲乙"[tick % 2])
        for tick in range(600)
    ]
    rows += simulate_trip("no line", round_trip, line="未知")
    return create_pings_df(spark, [row | {"seq": seq} for seq, row in enumerate(rows)])


def test_only_trips_between_termini_are_complete(pings, tiny_pieces):
    trips = materialize(
        routes.segment_trips(materialize(stations.detect_station_visits(pings)))
    )
    columns = [
        "direction",
        "from_terminus",
        "to_terminus",
        "stop_count",
        "running_seconds",
    ]
    assert collect_sorted(
        trips.filter("is_complete").groupBy(*columns, "layover_seconds").count()
    ) == [
        (0, "北站", "西站", 4, 600, 180, 12),
        (1, "西站", "北站", 4, 600, 190, 12),
    ]
    assert collect_sorted(trips.filter("NOT is_complete"), "vehicle_id", *columns) == [
        ("overnight", 1, None, "北站", 1, 150),
        ("overnight", 1, "西站", None, 3, 300),
        ("turns back", None, "西站", "西站", 5, 690),
    ]


def test_route_shape_matches_stop_sequence_and_road_geometry(pings):
    visits = materialize(stations.detect_station_visits(pings))
    shapes = sorted(routes.infer_route_shapes(pings, visits).collect())
    stop_names = list(STOPS.values())
    assert [(shape.line, shape.stops) for shape in shapes] == [
        ("1路", stop_names[::-1]),
        ("1路", stop_names),
    ]

    for shape, road in zip(shapes, (ROAD[::-1], ROAD)):
        distances = np.linalg.norm(
            np.array(shape.path)[:, None] - np.array(road), axis=2
        )
        assert distances.min(axis=1).max() < 0.0003, "the path leaves the road"
        assert distances.min(axis=0).max() < 0.0011, "the path skips a part of the road"
        assert (np.diff(distances.argmin(axis=1)) >= 0).all(), "the path doubles back"
        assert shape.length_m == pytest.approx(25 * 47.7 + 35 * 55.6, rel=0.03)


def simulate_stop_visits(spark, runs: list[str]):
    """Infer routes from buses visiting one lettered stop per minute; uppercase marks a layover."""
    rows = []
    for bus, run in enumerate(runs):
        stop_sequence = [
            stop.lower() for stop in run for _ in range(4 if stop.isupper() else 1)
        ]
        for minute, stop in enumerate(stop_sequence):
            location = {
                "lng": 110 + np.cos(ord(stop)) / 100,
                "lat": 31 + np.sin(ord(stop)) / 100,
            }
            rows.append(
                make_ping(len(rows), str(bus), 60 * minute, station=stop, **location)
            )
    pings = create_pings_df(spark, rows)
    shapes = routes.infer_route_shapes(
        pings, materialize(stations.detect_station_visits(pings))
    )
    return collect_sorted(
        shapes.selectExpr("direction", "trip_count", "array_join(stops, '') AS stops")
    )


@pytest.mark.parametrize(
    "runs, expected",
    [
        (["AbcdefAbcdefA", "AbdefA", "AbA"], [(0, 3, "abcdefa")]),
        (["AbcdEdxybA"] * 2, [(0, 2, "abcde"), (1, 2, "edxyba")]),
        (["Abcd", "cdefg", "bdef"], [(0, 0, "abcdefg")]),
    ],
    ids=["loop", "one-way street", "no whole trip"],
)
def test_route_inference_handles_loops_one_way_streets_and_partial_trips(
    spark, runs, expected
):
    assert simulate_stop_visits(spark, runs) == expected


def test_every_sample_line_has_a_shape_in_both_directions(spark, sample_dir):
    shapes = collect_sorted(
        queries.route_shape_inference(spark, sample_dir), "line", "direction"
    )
    assert {(f"{n}路", direction) for n in range(1, 14) for direction in (0, 1)} <= set(
        shapes
    )


def test_opposite_directions_have_reversed_stops_and_similar_length(spark, data_root):
    shapes = queries.route_shape_inference(spark, data_root / "sf0.1").collect()
    by_route = {
        (shape.line, shape.direction): shape for shape in shapes if shape.trip_count
    }
    assert len(by_route) > 40
    for (line, direction), shape in by_route.items():
        opposite = by_route[line, 1 - direction]
        assert shape.stops == opposite.stops[::-1]
        assert shape.length_m == pytest.approx(opposite.length_m, rel=0.05)


def test_vehicle_trips_do_not_overlap(spark, data_dir):
    trips = queries.trip_segmentation(spark, data_dir)
    intervals = collect_sorted(trips, "vehicle_id", "departed_at", "arrived_at")
    assert intervals and all(departed < arrived for _, departed, arrived in intervals)
    assert all(a[2] <= b[1] for a, b in zip(intervals, intervals[1:]) if a[0] == b[0])


def test_service_report_aggregates_by_date_and_line(spark, tiny_pieces):
    schema = (
        "line string, vehicle_id string, departed_at timestamp, arrived_at timestamp, "
        "running_seconds double, layover_seconds double, is_complete boolean"
    )
    trips = [
        ("1路", "a", 0, 600, 60, True),
        ("1路", "b", 300, 1500, 120, True),
        ("1路", "a", 600, 2400, None, False),
        ("2路", "c", 57_600, 64_800, None, False),
    ]
    rows = [
        (line, bus, time_at(start), time_at(end), end - start, *rest)
        for line, bus, start, end, *rest in trips
    ]
    assert collect_sorted(
        service.build_line_service_report(create_df(spark, rows, schema))
    ) == [
        (
            time_at(0).date(),
            "1路",
            3,
            2,
            2,
            time_at(0),
            time_at(2400),
            1.0,
            2,
            900.0,
            90.0,
        ),
        (
            time_at(0).date(),
            "2路",
            1,
            0,
            1,
            time_at(57_600),
            time_at(64_800),
            2.0,
            1,
            None,
            None,
        ),
    ]


def test_service_report_counts_all_trips_and_peak_vehicles(spark, sample_dir):
    trips = materialize(queries.trip_segmentation(spark, sample_dir))
    intervals = collect_sorted(trips, "line", "departed_at", "arrived_at")
    report = service.build_line_service_report(trips).collect()
    assert sum(row.trip_count for row in report) == len(intervals) > 0
    for row in report:
        group_intervals = [
            (a, b)
            for line, a, b in intervals
            if (a.date(), line) == (row.service_date, row.line)
        ]
        assert row.peak_vehicles == max(
            sum(a <= time < b for a, b in group_intervals)
            for time, _ in group_intervals
        )
