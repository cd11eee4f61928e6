"""Test that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fleetbeat.operators import sketches
from fleetbeat.queries import streams, traffic
from fleetbeat.sources.inputs import read_input
from tests.support import assert_same_rows


@pytest.fixture
def large_fleet(spark):
    return spark.range(400_000).selectExpr(
        "string(abs(hash(id)) DIV 20000) AS vehicle_id",
        "timestamp_seconds(1651900000 + id / 4) AS gps_time",
        "gps_time AS ingest_time",
        "IF(hash(id, 1) > 0, '1路', NULL) AS line",
        "abs(hash(id, 2)) / 2e7 AS speed",
    )


def compute_exact_counts(pings, *group_cols) -> dict:
    counts = pings.groupBy(*group_cols).agg(
        F.count("*"), F.count_distinct("vehicle_id")
    )
    return {row[:-2]: row[-2:] for row in counts.collect()}


def compute_exact_rollup(pings) -> dict:
    line, hour, day = F.coalesce("line", F.lit("未知")), *map(F.lit, ("hour", "day"))
    grains = [
        ("line_hour", hour, line),
        ("line_day", day, line),
        ("day", day, F.lit(None)),
    ]
    counts = {}
    for grain, unit, group_col in grains:
        period = F.call_function("date_trunc", unit, "gps_time")
        counts |= compute_exact_counts(pings, F.lit(grain), period, group_col)
    return counts


def assert_estimates_are_close(estimates, exact_counts: dict) -> None:
    rows = estimates.collect()
    assert len(rows) == len(exact_counts)
    for *group_key, ping_count, estimate in rows:
        exact_ping_count, exact_vehicle_count = exact_counts[tuple(group_key)]
        assert ping_count == exact_ping_count
        assert estimate >= 1 and estimate == pytest.approx(
            exact_vehicle_count, rel=0.05
        )


def test_online_rollup_is_within_error_bounds(spark, data_dir):
    exact_counts = compute_exact_rollup(read_input(spark, data_dir, "pings"))
    assert_estimates_are_close(
        traffic.approx_online_rollup(spark, data_dir), exact_counts
    )


def test_large_fleet_online_rollup_is_within_error_bounds(large_fleet):
    estimates = sketches.roll_up_online_sketches(
        sketches.build_online_sketches(large_fleet)
    )
    assert_estimates_are_close(estimates, compute_exact_rollup(large_fleet))


def test_estimates_are_unaffected_by_duplicate_and_reordered_pings(large_fleet):
    duplicated_pings = large_fleet.unionByName(large_fleet).repartition(3)
    first, second = (
        sketches.roll_up_online_sketches(sketches.build_online_sketches(pings)).drop(
            "ping_count"
        )
        for pings in (large_fleet.coalesce(1), duplicated_pings)
    )
    assert_same_rows(first, second)


def test_streaming_active_fleet_is_within_error_bounds(spark, data_dir):
    windowed = read_input(spark, data_dir, "pings").withColumn(
        "w", sketches.SLIDING_HOUR_WINDOWS.column()
    )
    exact_counts = compute_exact_counts(windowed, "w.start", "w.end")
    assert_estimates_are_close(
        streams.stream_approx_active_fleet(spark, data_dir), exact_counts
    )


def test_speed_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, large_fleet
):
    stored_pings = read_input(spark, data_dir, "pings")
    pings = stored_pings.unionByName(large_fleet, allowMissingColumns=True)
    groups = (
        pings.filter("speed > 0")
        .fillna({"line": "未知"})
        .groupBy("line", F.hour("gps_time"))
    )
    speeds_by_group = {
        row[:2]: row[2]
        for row in groups.agg(F.sort_array(F.collect_list("speed"))).collect()
    }
    for line, hour, count, *percentiles in sketches.estimate_speed_percentiles(
        pings
    ).collect():
        speeds = speeds_by_group.pop((line, hour))
        tolerance = 0.01 * count + 1
        assert count == len(speeds) and percentiles == sorted(percentiles)
        for quantile, speed in zip((0.5, 0.85, 0.95), percentiles):
            min_rank = bisect_left(speeds, speed) + 1
            max_rank = bisect_right(speeds, speed)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not speeds_by_group


def test_finds_heavy_hitters_among_many_infrequent_vehicles(spark, data_dir):
    long_tail_alerts = spark.range(100_000).selectExpr(
        "CASE WHEN id < 5000 THEN 'at 5%' WHEN id < 8990 THEN 'under 4%' ELSE string(id) END plate",
        "'crowded' AS line",
    )
    stored_alerts = read_input(spark, data_dir, "alert_history").select("plate", "line")
    history = stored_alerts.unionByName(long_tail_alerts).repartition(5)
    exact_counts = {
        row[:2]: row[2] for row in history.groupBy("line", "plate").count().collect()
    }
    totals = dict(history.groupBy("line").count().collect())

    reported = {
        row[:2]: row[2:]
        for row in sketches.find_frequent_alert_vehicles(history).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.05 * totals[key[0]]
    } <= set(reported)
    for key, (total, estimate) in reported.items():
        assert total == totals[key[0]] and exact_counts[key] >= 0.04 * total
        assert abs(estimate - exact_counts[key]) <= 0.01 * total
