import json
import random

import numpy as np
import pytest

from fleetbeat.jobs import serving
from fleetbeat.operators import coordinates, positions, tracks
from fleetbeat.plans import simplify
from fleetbeat.queries import maps, sql
from fleetbeat.session import temporary_settings
from fleetbeat.sources.inputs import read_input
from tests.support import (
    create_df,
    make_ping,
    create_pings_df,
    run_sql,
    list_data_files,
    collect_sorted,
)

POINTS_SCHEMA = "lng double, lat double"
TOLERANCE = 0.0002


def make_feature(plate, lng, lat, speed, line, color) -> dict:
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [lng, lat]},
        "properties": {"plate": plate, "speed": speed, "line": line, "color": color},
    }


@pytest.mark.parametrize(
    "gps, gcj02, bd09",
    [
        (
            (116.404, 39.915),
            (116.410244499, 39.916404282),
            (116.416627244, 39.922699552),
        ),
        ((105, 35), (105.003286241, 34.999098632), (105.009666828, 35.005403668)),
        ((0, 0), (0.015498497, 0.002728458), (0.022001296, 0.008728984)),
        ((None, 35), (None, None), (None, None)),
        ((105, None), (None, None), (None, None)),
    ],
)
def test_coordinate_conversions_match_reference_values(spark, gps, gcj02, bd09):
    point_df = create_df(spark, [gps], POINTS_SCHEMA)
    assert collect_sorted(coordinates.wgs84_to_gcj02(point_df)) == [
        pytest.approx(gcj02, abs=1e-9)
    ]
    assert collect_sorted(coordinates.wgs84_to_bd09(point_df)) == [
        pytest.approx(bd09, abs=1e-9)
    ]


def test_bd09_to_wgs84_round_trips_worldwide(spark):
    rng = random.Random(17)
    points = [(rng.uniform(-180, 180), rng.uniform(-80, 80)) for _ in range(50_000)]
    points += [
        (rng.uniform(-180, 180), rng.choice([-80, 80]) * 0.9999**n) for n in range(50)
    ] * 2
    points += [
        (lng, lat)
        for lng in (-180, 0, 105.009666828, 180)
        for lat in (-80, 0, 35.0054, 80)
    ]
    wgs84_df = coordinates.bd09_to_wgs84(create_df(spark, points, POINTS_SCHEMA))
    round_tripped = coordinates.wgs84_to_bd09(wgs84_df).toPandas().to_numpy()
    assert np.abs(round_tripped - points).max() < 1e-8
    assert np.abs(wgs84_df.toPandas().to_numpy() - points).max() < 1


def test_alerts_preserve_bd09_coordinates_and_have_null_wgs84_near_poles(
    spark, data_dir
):
    alerts = maps.bd09_to_wgs84(spark, data_dir)
    history = read_input(spark, data_dir, "alert_history")
    assert collect_sorted(alerts, "plate", "lng", "lat") == collect_sorted(
        history, "plate", "lng", "lat"
    )
    for alert in alerts.collect():
        assert (
            (alert.wgs_lng is None) == (alert.wgs_lat is None) == (abs(alert.lat) > 80)
        )


def test_position_payload_matches_row_values(spark, data_dir):
    updates = maps.position_updates(spark, data_dir)
    assert collect_sorted(updates, "seq", "lng", "lat") == collect_sorted(
        maps.wgs84_to_bd09(spark, data_dir)
    )
    for update in (
        updates.withColumnRenamed("vehicle_id", "chehao").drop("seq").collect()
    ):
        values = {
            name: value for name, value in update.asDict().items() if value is not None
        }
        assert json.loads(values.pop("payload")) == values
        assert update.status == ("moving" if (update.speed or 0) > 0 else "parking")


def test_map_layer_contains_latest_write_per_key_if_parseable(
    spark, data_dir, tmp_path
):
    writes = read_input(spark, data_dir, "position_writes")
    store = {
        key: payload
        for _, _, key, payload in collect_sorted(writes)
        if key.startswith("bus:latest:")
    }
    expected = {}
    for key, payload in store.items():
        if payload and payload.endswith("}"):
            entry = {"chehao": "", "lng": 0, "lat": 0, "speed": 0, "line": "未知"}
            entry |= json.loads(payload)
            color = "green" if entry.pop("status", None) == "moving" else "red"
            expected[key] = (*entry.values(), color)

    layer = collect_sorted(serving.export_map_layer(writes, tmp_path))
    assert {row[0]: row[1:-1] for row in layer} == expected
    assert all(json.loads(row[-1]) == make_feature(*row[1:-1]) for row in layer)
    documents = [json.loads(file.read_text()) for file in list_data_files(tmp_path)]
    assert all(document["count"] == len(document["features"]) for document in documents)
    assert sum(document["count"] for document in documents) == len(expected)


def test_feature_collections_group_all_vehicles_by_line(spark, data_dir):
    expected = {}
    latest = collect_sorted(maps.latest_positions(spark, data_dir))
    for plate, _, _, lng, lat, speed, line, status in latest:
        line = "未知" if line is None else line
        color = "green" if status == "moving" else "red"
        marker = make_feature(plate, lng or 0, lat or 0, speed or 0, line, color)
        expected.setdefault(line, []).append(marker)

    for line, count, plates, geojson in maps.feature_collection(
        spark, data_dir
    ).collect():
        features = expected.pop(line)
        assert plates == [marker["properties"]["plate"] for marker in features]
        assert count == len(features)
        assert json.loads(geojson) == dict(
            type="FeatureCollection", count=count, features=features
        )
    assert not expected


def test_large_feature_collection_is_paginated(spark, sample_dir):
    markers = positions.build_position_markers(maps.latest_positions(spark, sample_dir))
    pages = positions.build_paged_feature_collections(
        markers, ["color"], page_size=7
    ).collect()
    assert max(page.feature_count for page in pages) == 7
    assert sorted(
        (plate,) for page in pages for plate in page.plates
    ) == collect_sorted(markers, "plate")


def test_paginating_large_collection_does_not_split_small_collection(spark):
    rows = [
        make_ping(seq, str(seq), line="1路" if seq < 6 else "2路") for seq in range(60)
    ]
    markers = positions.build_position_markers(
        positions.latest_positions(create_pings_df(spark, rows))
    )
    pages = positions.build_paged_feature_collections(markers, ["line"], page_size=7)
    assert collect_sorted(pages.where("line = '1路'"), "feature_count") == [(6,)]


def load_hourly_tracks(data_dir: str) -> list:
    gps_fixes = run_sql(sql.load_statement("located_pings"), data_dir).to_pandas()
    gps_fixes = gps_fixes.sort_values(["gps_time", "seq"])
    return [
        track
        for _, track in gps_fixes.groupby(
            ["vehicle_id", gps_fixes.gps_time.dt.floor("h")]
        )
    ]


def distances_from_chord(points: np.ndarray) -> np.ndarray:
    chord = points[-1] - points[0]
    offsets = points - points[0]
    fractions = np.clip(
        (offsets * chord).sum(axis=1) / ((chord * chord).sum() or 1), 0, 1
    )
    return np.hypot(*(offsets - np.outer(fractions, chord)).T)


def douglas_peucker_count(points: np.ndarray) -> int:
    distances = distances_from_chord(points)
    if distances.max() <= TOLERANCE:
        return min(len(points), 2)
    split = distances.argmax()
    return (
        douglas_peucker_count(points[: split + 1])
        + douglas_peucker_count(points[split:])
        - 1
    )


def assert_tracks_within_tolerance(data_dir: str, retained_seqs: set[int]) -> None:
    for track in load_hourly_tracks(data_dir):
        points = track[["lng", "lat"]].to_numpy()
        vertex_indices = np.flatnonzero(track.seq.isin(retained_seqs))
        assert vertex_indices[0] == 0 and vertex_indices[-1] == len(track) - 1
        for start, end in zip(vertex_indices, vertex_indices[1:]):
            assert distances_from_chord(points[start : end + 1]).max() <= TOLERANCE


def collect_simplified_seqs(spark, data_dir: str) -> set[int]:
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        retained_rows = tracks.simplify_tracks(
            read_input(spark, data_dir, "pings")
        ).collect()
    return {row.seq for row in retained_rows}


def test_simplified_tracks_are_within_tolerance_and_match_douglas_peucker_count(
    spark, data_dir
):
    retained_seqs = collect_simplified_seqs(spark, data_dir)
    assert_tracks_within_tolerance(data_dir, retained_seqs)
    polylines = [
        track[["lng", "lat"]].to_numpy() for track in load_hourly_tracks(data_dir)
    ]
    assert len(retained_seqs) == sum(map(douglas_peucker_count, polylines))


def test_simplification_is_independent_of_memory_limit(spark, sample_dir, monkeypatch):
    single_task_seqs = collect_simplified_seqs(spark, sample_dir)
    monkeypatch.setattr(simplify, "MAX_POINTS_IN_MEMORY", 20)
    assert collect_simplified_seqs(spark, sample_dir) == single_task_seqs


def test_oversized_stationary_track_simplifies_to_endpoints(spark, monkeypatch):
    monkeypatch.setattr(simplify, "MAX_POINTS_IN_MEMORY", 20)
    stationary_pings = create_pings_df(
        spark, [make_ping(seq, seconds=seq) for seq in range(100)]
    )
    assert collect_sorted(tracks.simplify_tracks(stationary_pings), "seq") == [
        (0,),
        (99,),
    ]
