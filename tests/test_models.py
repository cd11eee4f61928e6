"""Test that models beat their baselines on held-out data, reproducibly and without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbeat.models import (
    driving_styles,
    effects,
    line_inference,
    ride_times,
    speed_anomalies,
    speed_forecast,
)
from fleetbeat.operators.stations import extract_rides
from fleetbeat.plans import reuse
from fleetbeat.plans.reuse import materialize
from fleetbeat.queries import models, sql
from fleetbeat.queries.periods import HOLDOUT_START
from fleetbeat.sources.inputs import read_input
from fleetbeat.sources.tables import read_published
from tests.support import (
    assert_same_rows,
    time_at,
    get_physical_plan,
    make_ping,
    create_pings_df,
    run_sql,
    collect_sorted,
)

NOON = f"{HOLDOUT_START} 12:00:00"


@pytest.fixture(scope="module")
def pings(spark, data_root):
    return read_input(spark, data_root / "sf0.1", "pings")


def mean_absolute_error(predictions, actual_col: str, predicted) -> float:
    return predictions.agg(F.avg(F.abs(F.col(actual_col) - predicted))).first()[0]


def test_speed_forecast_beats_mean_baseline_without_leakage(pings, tmp_path):
    result = speed_forecast.backtest(pings, HOLDOUT_START, tmp_path)
    mae = mean_absolute_error(
        result.predictions, "actual_speed", F.col("predicted_speed")
    )
    assert mae == pytest.approx(result.metrics["model_mae"])
    assert mae < 0.7 * result.metrics["baseline_mae"]
    saved_model = read_published(pings.sparkSession, tmp_path / "model")
    reloaded_predictions = speed_forecast.predict(
        speed_forecast.aggregate_line_speeds(pings), saved_model
    )
    assert_same_rows(
        reloaded_predictions.where(f"window_start >= '{HOLDOUT_START}'"),
        result.predictions,
    )

    perturbed_pings = pings.withColumn(
        "speed", F.expr(f"IF(gps_time >= '{NOON}', speed * 2, speed)")
    )
    rerun = speed_forecast.backtest(
        perturbed_pings.repartition(5), HOLDOUT_START, tmp_path
    )
    columns = ("line", "window_start", "predicted_speed")
    until_noon = f"window_start <= '{NOON}'"
    expected, actual = (
        collect_sorted(run.predictions.where(until_noon), *columns)
        for run in (result, rerun)
    )
    assert expected == actual


def test_ride_predictions_beat_median_baseline_without_leakage(pings, tmp_path):
    result = ride_times.backtest(pings, HOLDOUT_START, tmp_path)
    training_rides = extract_rides(pings).where(f"arrived_at < '{HOLDOUT_START}'")
    median = training_rides.agg(F.median("seconds")).first()[0]
    mae = mean_absolute_error(
        result.predictions, "actual_seconds", F.col("predicted_seconds")
    )
    assert mae < 0.7 * mean_absolute_error(result.predictions, "actual_seconds", median)

    pre_holdout_rides = materialize(
        extract_rides(pings.where(f"gps_time < '{HOLDOUT_START}'")).repartition(5)
    )
    departures = result.predictions.drop("actual_seconds", "predicted_seconds")
    leakage_free_predictions = ride_times.predict(
        departures, ride_times.train(pre_holdout_rides)
    )
    assert collect_sorted(leakage_free_predictions) == collect_sorted(
        result.predictions.drop("actual_seconds")
    )


def test_line_inference_is_accurate_without_label_leakage(pings, tmp_path):
    result = line_inference.backtest(pings, HOLDOUT_START, tmp_path)
    labelled = result.predictions.where("reported_line IS NOT NULL")
    accuracy = (
        labelled.where("reported_line = predicted_line").count() / labelled.count()
    )
    assert accuracy == pytest.approx(result.metrics["accuracy"]) and accuracy > 0.9

    masked_pings = pings.withColumn(
        "line", F.expr(f"IF(gps_time < '{HOLDOUT_START}', line, NULL)")
    )
    rerun = line_inference.backtest(
        masked_pings.repartition(5), HOLDOUT_START, tmp_path
    )
    expected, actual = (
        collect_sorted(run.predictions.drop("reported_line")) for run in (result, rerun)
    )
    assert expected == actual


def test_every_holdout_case_has_valid_prediction(spark, data_dir):
    line_speeds_sql = f"""
        SELECT line, time_bucket(INTERVAL 15 MINUTE, gps_time) AS window_start,
               avg(speed) AS actual_speed
        FROM pings WHERE speed > 0 AND line != '未知' AND gps_time >= '{HOLDOUT_START}'
        GROUP BY ALL"""
    departures_sql = f"""
        SELECT vehicle_id, departed_at, line, from_station, to_station, seconds AS actual_seconds
        FROM ({sql.load_statement("station_rides")}) WHERE departed_at >= '{HOLDOUT_START}'"""
    vehicle_hours_sql = f"""
        SELECT vehicle_id, hour_start,
               first(line ORDER BY n DESC, line) FILTER (line != '未知') AS reported_line
        FROM (SELECT vehicle_id, date_trunc('hour', gps_time) AS hour_start, line, count(*) AS n
              FROM ({sql.load_statement("located_pings")}) GROUP BY ALL)
        GROUP BY ALL
        HAVING sum(n) >= 20 AND (hour_start >= '{HOLDOUT_START}' OR reported_line IS NULL)"""
    for query, statement, is_valid in [
        (
            models.traffic_speed_forecast,
            line_speeds_sql,
            "predicted_speed BETWEEN 0.001 AND 1000",
        ),
        (
            models.segment_time_prediction,
            departures_sql,
            "predicted_seconds BETWEEN 0.001 AND 6000",
        ),
        (
            models.unknown_line_inference,
            vehicle_hours_sql,
            "predicted_line IS NOT NULL",
        ),
    ]:
        expected = run_sql(statement, data_dir)
        assert_same_rows(
            query(spark, data_dir).where(is_valid).select(expected.column_names),
            expected,
        )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    rows = [make_ping(seq, seconds=10 * seq, station=str(seq)) for seq in range(20)]
    holdout_pings = create_pings_df(spark, rows)
    cutoff = "2000-01-01"
    forecasts = speed_forecast.backtest(
        holdout_pings, cutoff, tmp_path / "speeds"
    ).predictions
    durations = ride_times.backtest(
        holdout_pings, cutoff, tmp_path / "rides"
    ).predictions
    lines = line_inference.backtest(
        holdout_pings, cutoff, tmp_path / "lines"
    ).predictions
    assert collect_sorted(forecasts, "predicted_speed") == [
        (speed_forecast.DEFAULT_SPEED_KMH,)
    ]
    assert set(collect_sorted(durations, "predicted_seconds")) == {
        (ride_times.DEFAULT_RIDE_SECONDS,)
    }
    assert collect_sorted(lines, "reported_line", "predicted_line") == [("1路", None)]


def test_unseen_locations_fall_back_to_most_frequent_line(spark, tmp_path):
    labelled = [make_ping(seq, "101", seq, line="7路") for seq in range(20)]
    unlabelled = [
        make_ping(seq, "102", seq, line=None, lng=20.0) for seq in range(20, 40)
    ]
    result = line_inference.backtest(
        create_pings_df(spark, labelled + unlabelled), HOLDOUT_START, tmp_path
    )
    assert collect_sorted(result.predictions, "vehicle_id", "predicted_line") == [
        ("102", "7路")
    ]


def test_driving_style_clusters_beat_quantile_baseline_and_are_deterministic(
    pings, tmp_path
):
    styles = driving_styles.cluster_vehicles(pings, tmp_path)
    vehicles = styles.toPandas().sort_values(["mean_speed", "vehicle_id"])
    features = vehicles[list(driving_styles.FEATURES)]
    scaled = (features - features.mean()) / features.std()

    def compute_inertia(labels) -> float:
        return ((scaled - scaled.groupby(labels).transform("mean")) ** 2).sum().sum()

    assert compute_inertia(vehicles["style"]) < compute_inertia(
        np.arange(len(vehicles)) * 3 // len(vehicles)
    )
    assert list(vehicles.groupby("style").mean_speed.mean().sort_values().index) == [
        0,
        1,
        2,
    ]
    assert_same_rows(
        driving_styles.cluster_vehicles(pings.repartition(5), tmp_path), styles
    )


@pytest.mark.parametrize(
    "speeds, styles",
    [
        ([30], [0]),
        ([30] * 4, [0] * 4),
        ([30, 30, 30, 50], [0, 0, 0, 1]),
        ([30] * 10 + [50, 51], [0] * 10 + [1, 2]),
        ([10] + [30] * 10 + [70], [0] + [1] * 10 + [2]),
    ],
)
def test_driving_style_clustering_handles_few_distinct_speeds(
    spark, tmp_path, speeds, styles
):
    rows = [
        make_ping(100 * vehicle + seq, f"{vehicle:02}", seq, speed=speed)
        for vehicle, speed in enumerate(speeds)
        for seq in range(20)
    ]
    rows += [
        make_ping(-seq, "rarely moves", speed=30 if seq < 20 else None)
        for seq in range(1, 40)
    ]
    labelled = driving_styles.cluster_vehicles(create_pings_df(spark, rows), tmp_path)
    assert [
        style for _, style in collect_sorted(labelled, "vehicle_id", "style")
    ] == styles


def test_speed_anomalies_depend_on_location_and_time_of_day(spark, tmp_path):
    alley_lng = 110.0
    highway_lng = 110.5
    rush_hour = 0
    night = 15 * 3600
    next_day = 86400
    mean_speeds = {(alley_lng, rush_hour): 12, (alley_lng, night): 25}
    mean_speeds |= {(highway_lng, rush_hour): 50, (highway_lng, night): 75}
    rng = np.random.default_rng(19)
    training_rows = [
        make_ping(0, "history", time, lng=lng, speed=speed + rng.normal(0, 2))
        for (lng, time), speed in mean_speeds.items()
        for _ in range(1000)
    ]
    holdout_rows = [
        make_ping(1, "slow as usual", next_day + rush_hour, lng=alley_lng, speed=12),
        make_ping(2, "fast as usual", next_day + night, lng=highway_lng, speed=75),
        make_ping(
            3, "fast for the place", next_day + rush_hour, lng=alley_lng, speed=50
        ),
        make_ping(4, "slow for the hour", next_day + night, lng=highway_lng, speed=50),
        make_ping(5, "parked", next_day + night, lng=highway_lng, speed=0),
        make_ping(6, "no fix", next_day + night, lng=None, speed=255),
        make_ping(7, "faulty, in a new place", next_day + night, lng=20.0, speed=255),
    ]
    result = speed_anomalies.backtest(
        create_pings_df(spark, training_rows + holdout_rows),
        time_at(next_day),
        tmp_path,
    )
    assert collect_sorted(result.predictions, "seq", "alert_type") == [
        (3, "超速"),
        (4, "低速"),
        (7, "超速"),
    ]


def test_anomalies_are_rare_and_include_sensor_faults_from_all_dates(spark, sample_dir):
    pings = read_input(spark, sample_dir, "pings")
    flagged = set(
        collect_sorted(models.speed_anomaly_detection(spark, sample_dir), "seq")
    )
    faults = set(
        collect_sorted(
            pings.where("speed = 255 AND lat BETWEEN 1 AND 90 AND lng > 1"), "seq"
        )
    )
    assert faults and faults <= flagged
    assert len(flagged) < 0.05 * pings.where("speed > 0").count()


def test_small_term_of_large_model_is_joined_without_shuffle(
    spark, monkeypatch, no_auto_broadcast
):
    monkeypatch.setattr(reuse, "BROADCAST_LIMIT_BYTES", 10_000)
    df = spark.range(5000).selectExpr("id AS place", "id % 24 AS hour_of_day")
    terms = [("hour_of_day",), ("place",)]
    model = effects.fit_effects(df, F.col("hour_of_day"), terms, default=0)
    plan = get_physical_plan(effects.with_prediction(df, model, terms, "estimate"))
    assert (
        "hashpartitioning(place" in plan and "hashpartitioning(hour_of_day" not in plan
    )


def test_visited_places_excludes_blank_and_unknown_stations(spark):
    rows = [
        make_ping(seq, station=name)
        for seq, name in enumerate(["", " ", "\u3000", None, "未知"])
    ]
    assert line_inference.visited_places(create_pings_df(spark, rows)).count() == 1


def test_driving_style_training_reports_convergence(pings):
    vehicles = materialize(driving_styles.vehicle_features(pings))
    assert driving_styles.train(vehicles).first().converged
    assert not driving_styles.train(vehicles, max_iterations=1).first().converged
