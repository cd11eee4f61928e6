"""Test attribution of stored alerts to stations. Station names and plates are synthetic."""

import pytest

from fleetbeat.operators.alerts import count_alerts_by_station
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.plans import nearest
from tests.support import create_df, measure_shuffle_bytes, collect_sorted


def build_station_report(spark, alerts: list[tuple], stations: list[tuple]):
    alerts_df = create_df(
        spark, alerts, "plate string, alert_type string, lng double, lat double"
    )
    stations_df = create_df(spark, stations, "station string, lng double, lat double")
    return count_alerts_by_station(wgs84_to_bd09(alerts_df), stations_df)


def test_long_station_name_is_not_shuffled_per_alert(spark):
    alerts = [(str(plate), "超速", 110.0, 31 + plate * 1e-6) for plate in range(1000)]
    long_name = "x" * 5000
    short_name_df, long_name_df = (
        build_station_report(spark, alerts, [(name, 110.0, 31.0)])
        for name in ("x", long_name)
    )
    assert collect_sorted(long_name_df) == [(long_name, "超速", 1000, 1000)]
    assert measure_shuffle_bytes(long_name_df) - measure_shuffle_bytes(
        short_name_df
    ) < 10 * len(long_name)


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_handles_duplicate_locations_duplicate_names_and_unknown_stations(
    spark, monkeypatch, tiny_pieces, crowd
):
    monkeypatch.setattr(nearest, "CROWDED_CELL_SITES", crowd)
    stations = [(chr(0x20000 + index), 110.0, 31.0) for index in range(300)]
    stations += [("Ａ", 110.0, 31.0), ("Ａ", 111.0, 31.0), ("B", 110.0, 31.001)]
    stations += [(None, 112.0, 31.0), ("未知", 113.0, 31.0)]
    locations = [
        (110.0, 31.0),
        (110.0, 31.0),
        (110.0, 30.998),
        (111.0, 31.0),
        (110.0, 31.0009),
    ]
    locations += [(112.0, 31.0), (113.0, 31.0), (110.0, 30.99), (31.0, 110.0)]
    alerts = [
        (plate, "低速", *location) for plate in ("101", "102") for location in locations
    ]
    expected = [("B", "低速", 2, 2), ("未知", "低速", 8, 2), ("Ａ", "低速", 8, 2)]
    assert collect_sorted(build_station_report(spark, alerts, stations)) == expected
