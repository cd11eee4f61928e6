"""Predict a bus's travel time to the next station at departure.

Duration is modelled as a product of time-of-day, station-pair and vehicle factors.
Fitting the log duration targets the typical ride and limits the influence of long outliers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.times import Instant, timestamp_literal, time_of_day
from fleetbeat.models import effects
from fleetbeat.models.backtest import BacktestResult, mae_metrics, record_backtest
from fleetbeat.operators import stations
from fleetbeat.plans.reuse import materialize
from fleetbeat.sources.tables import publish

TERMS = (
    ("hour_of_day",),
    ("from_station", "to_station"),
    ("vehicle_id",),
    ("quarter_of_day",),
)
DEFAULT_RIDE_SECONDS = 60.0


def train(rides: DataFrame) -> DataFrame:
    """Fit the model on the output of `stations.extract_rides`."""
    features = rides.withColumns(time_of_day("departed_at"))
    return effects.fit_effects(
        features, F.log("seconds"), TERMS, math.log(DEFAULT_RIDE_SECONDS)
    )


def predict(departures: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds` based on each row's vehicle, station pair and `departed_at`."""
    features = departures.withColumns(time_of_day("departed_at"))
    seconds = F.greatest(F.round(F.exp("log_seconds"), 3), F.lit(0.001))
    predictions = effects.with_prediction(features, model, TERMS, "log_seconds")
    return predictions.select(*departures.columns, seconds.alias("predicted_seconds"))


def backtest(pings: DataFrame, split: Instant, out_dir: str) -> BacktestResult:
    """Train and save a model on rides completed before `split`, then test on later departures."""
    rides = materialize(stations.extract_rides(pings))
    training_rides = rides.filter(F.col("arrived_at") < timestamp_literal(split))
    model = publish(train(training_rides), f"{out_dir}/model")
    departures = rides.filter(
        F.col("departed_at") >= timestamp_literal(split)
    ).selectExpr(
        "vehicle_id",
        "departed_at",
        "line",
        "from_station",
        "to_station",
        "seconds actual_seconds",
    )
    baseline = training_rides.agg(F.percentile_approx("seconds", 0.5)).scalar()
    metrics = mae_metrics("actual_seconds", "predicted_seconds", baseline)
    return record_backtest(predict(departures, model), out_dir, **metrics)
