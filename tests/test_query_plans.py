"""Test the physical plan properties that determine query scalability."""

import pytest

from fleetbeat.queries import (
    alerts,
    archive,
    feed,
    indicators,
    maps,
    snapshots,
    stations,
    traffic,
    vehicles,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (alerts.speed_alerts, 0),
        (maps.position_updates, 0),
        (maps.bd09_to_wgs84, 0),
        (maps.latest_positions, 1),
        (indicators.traffic_speed, 1),
        (feed.feed_gaps, 1),
        (vehicles.gps_jumps, 1),
        (stations.station_rides, 1),
        (indicators.fleet_indicators, 2),
        (stations.station_visits, 2),
        (indicators.top_lines, 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    for node in ("Python", "SinglePartition", "Cartesian", "NestedLoop"):
        assert node not in plan


@pytest.mark.parametrize("query", [feed.time_slice, feed.service_day])
def test_time_filters_are_pushed_down(spark, sample_dir, query):
    assert "GreaterThanOrEqual(gps_time" in get_physical_plan(query(spark, sample_dir))


def test_online_count_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(indicators.online_count(spark, sample_dir))
    assert "ReadSchema: struct<vehicle_id:string,gps_time:timestamp>" in plan


def test_text_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(feed.decode_pings(spark, sample_dir)).count("from_json") == 1
    )
    assert (
        get_physical_plan(archive.normalize_archive(spark, sample_dir)).count(
            "extract(sudu"
        )
        == 1
    )


@pytest.mark.parametrize("query", [snapshots.positions_at, snapshots.snapshot_alerts])
def test_snapshot_requests_are_equi_joined_to_pings(
    spark, sample_dir, no_auto_broadcast, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Broadcast"))


def test_pings_are_scanned_once(spark, sample_dir):
    def count_ping_scans(query) -> int:
        return get_physical_plan(query(spark, sample_dir)).count("gps_time:timestamp")

    assert count_ping_scans(snapshots.snapshot_indicators) == 1
    assert (
        count_ping_scans(traffic.congestion_episodes) == 0
    ), "both branches read the staged minutes"
