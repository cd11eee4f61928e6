"""Test indicators and snapshots against hand-computed results for a small set of pings."""

import json

import pytest

from fleetbeat.jobs.serving import export_dashboards, validate_requests
from fleetbeat.operators import (
    alerts,
    dashboard,
    feed,
    indicators,
    positions,
    snapshots,
)
from fleetbeat.schemas import SNAPSHOT_REQUESTS_SCHEMA
from tests.support import (
    START_TIME,
    time_at,
    create_df,
    make_ping,
    create_pings_df,
    list_data_files,
    collect_sorted,
)

# (vehicle_id, seconds after 07:30, speed, line), in arrival order.
SAMPLE_PINGS = [
    ("101", 0, 30, "1路"),
    ("102", 10, 0, "1路"),
    ("103", 20, 60, "2路"),
    ("101", 30, 15, "1路"),
    ("101", 50, 0, "1路"),
    ("104", 60, 60.5, "3路"),
    ("101", 70, 20, "2路"),
    ("105", 90, 45, "未知"),
    ("106", 125, 19.5, "4路"),
    ("107", 135, 30.5, "5路"),
    ("108", 145, -1, "10路"),
    ("102", 190, 0, "1路"),
    ("103", 340, 0, "2路"),
    ("103", 320, 10, "2路"),
]


@pytest.fixture(scope="module")
def pings(spark):
    rows = [
        make_ping(seq, vehicle_id, seconds, speed=speed, line=line)
        for seq, (vehicle_id, seconds, speed, line) in enumerate(SAMPLE_PINGS, start=1)
    ]
    return create_pings_df(spark, rows)


@pytest.fixture(scope="module")
def writes(pings):
    indicator_names = ["online_count", "avg_speed", "status", "latest_time"]
    return dashboard.build_store_writes(
        indicators.fleet_indicators(pings), indicator_names
    )


def test_minute_indicators(pings):
    columns = (
        "window_start",
        "online_count",
        "avg_speed",
        "traffic_status",
        "moving",
        "offline",
    )
    assert collect_sorted(indicators.fleet_indicators(pings), *columns) == [
        (time_at(0), 3, 35, "缓行", 1, 87),
        (time_at(60), 3, pytest.approx(125.5 / 3), "通畅", 3, 87),
        (time_at(120), 3, 25, "缓行", 2, 87),
        (time_at(180), 1, None, None, 0, 89),
        (time_at(300), 1, 10, "拥堵", 1, 89),
    ]


def test_top_lines_break_ties_by_name(pings):
    window_df = indicators.top_lines(pings).filter(f"window_start = '{START_TIME}'")
    ranked = collect_sorted(window_df, "line_rank", "line", "vehicle_count")
    assert ranked == [
        (1, "1路", 2),
        (2, "2路", 2),
        (3, "10路", 1),
        (4, "3路", 1),
        (5, "4路", 1),
    ]


def test_latest_uses_arrival_order_unless_event_time_order_is_specified(pings):
    out_of_order_df = pings.filter("vehicle_id = '103'")
    assert collect_sorted(
        positions.latest_positions(out_of_order_df), "seq", "status"
    ) == [(14, "moving")]
    latest_by_time_df = positions.latest_positions(out_of_order_df, feed.time_order())
    assert collect_sorted(latest_by_time_df, "seq", "status") == [(13, "parking")]
    assert collect_sorted(feed.latest_time(pings)) == [
        (time_at(320), "2022-05-07 07:35:20")
    ]


def test_speeds_at_threshold_do_not_trigger_alerts(pings):
    speed_alerts = collect_sorted(alerts.speed_alerts(pings), "seq", "alert_type")
    assert speed_alerts == [(4, "低速"), (6, "超速"), (9, "低速"), (14, "低速")]
    assert collect_sorted(alerts.recent_alerts(pings, 2), "list_position", "seq") == [
        (1, 14),
        (2, 9),
    ]


def test_time_range_filter_treats_none_as_unbounded(pings):
    time_ranges = [
        (None, None),
        (time_at(60), None),
        (None, time_at(60)),
        (time_at(60), time_at(60)),
    ]
    assert [
        feed.filter_by_time_range(pings, *bounds).count() for bounds in time_ranges
    ] == [14, 9, 6, 1]


def test_snapshot_indicators_and_ping_selection_per_frame(spark, pings):
    framed_df = snapshots.assign_to_frames(snapshots.with_line_code(pings))
    indicators_df = snapshots.compute_frame_indicators(
        framed_df, snapshots.build_frame_grid(spark, time_at(60), time_at(240))
    )
    columns = (
        "frame_time",
        "avg_speed",
        "traffic_status",
        "moving",
        "parking",
        "offline",
    )
    assert collect_sorted(indicators_df, *columns, "top_lines.line") == [
        (time_at(60), 35.1, "通畅", 3, 0, 87, ["1", "2", "3", "未知"]),
        (time_at(120), 31.7, "缓行", 3, 0, 86, ["10", "4", "5", "未知"]),
        (time_at(180), 0, "拥堵", 0, 1, 89, ["1"]),
        (time_at(240), 0, "通畅", 0, 0, 90, []),
    ]
    equidistant_df = framed_df.filter(
        f"frame_time = '{time_at(60)}' AND vehicle_id = '101'"
    )
    assert collect_sorted(snapshots.get_nearest_positions(equidistant_df), "seq") == [
        (5,)
    ]
    assert collect_sorted(snapshots.get_last_ping_per_frame(equidistant_df), "seq") == [
        (7,)
    ]


def test_requests_with_an_invalid_time_are_reported(spark, tmp_path):
    requests = [
        ("query", "7:30:15"),
        ("query", None),
        ("alerts", None),
        ("alerts", "7:30:15"),
    ]
    rows = [
        (request_id, endpoint, START_TIME.date(), time_text)
        for request_id, (endpoint, time_text) in enumerate(requests)
    ]
    valid_df = validate_requests(
        create_df(spark, rows, SNAPSHOT_REQUESTS_SCHEMA), ["query", "alerts"], tmp_path
    )
    assert collect_sorted(valid_df) == [
        (0, START_TIME),
        (2, START_TIME.replace(hour=12, minute=0)),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "request_id") == [
        (1,),
        (3,),
    ]


def test_store_keys_expire_independently(writes):
    def get_unexpired_values(seconds: float, **options) -> dict:
        current_df = dashboard.current_indicators(writes, time_at(seconds), **options)
        return dict(collect_sorted(current_df, "store_key", "payload"))

    speed_key = dashboard.STORE_KEYS["avg_speed"]
    assert get_unexpired_values(59) == {}
    assert get_unexpired_values(299.999)[speed_key] == "25.0|缓行"
    assert len(
        get_unexpired_values(300)
    ) == 3 and speed_key not in get_unexpired_values(300)
    assert speed_key in get_unexpired_values(300, lifetime_seconds=121)


def test_dashboards_are_exported_as_json(writes, tmp_path):
    export_dashboards(writes, tmp_path)
    lines = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    documents = {document.pop("as_of"): document for document in map(json.loads, lines)}
    assert len(documents) == 1440
    assert documents["2022-05-07 07:34:00"] == {
        "online_count": 1,
        "top5_lines": [],
        "avg_speed": 25,
        "traffic_status": "缓行",
        "status_dist": {"moving": 0, "parking": 1, "offline": 89},
        "latest_time": "2022-05-07 07:33:10",
    }
