"""Forecast each line's mean speed for the next 15-minute window.

Log speed is modelled as a daily profile plus a line effect. An autoregressive term adds a fitted
fraction of the line's residual from the previous window.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions.rules import traffic_level
from fleetbeat.functions.times import (
    Instant,
    floor_time,
    timestamp_literal,
    seconds_between,
    time_of_day,
)
from fleetbeat.models import effects
from fleetbeat.models.backtest import BacktestResult, mae_metrics, record_backtest
from fleetbeat.operators.feed import filter_known_line_pings, filter_moving_pings
from fleetbeat.plans.reuse import materialize
from fleetbeat.sources.tables import publish

QUARTER_HOUR_SECONDS = 900
TERMS = (("hour_of_day",), ("line",), ("quarter_of_day",))
AUTOREGRESSIVE_TERM = "carry_over"
DEFAULT_SPEED_KMH = 30.0

# A window with this many pings has weight 0.5; the weight approaches 1 as the count grows.
SHRINKAGE_PRIOR_PINGS = 10


def aggregate_line_speeds(pings: DataFrame) -> DataFrame:
    """Return the mean speed (`actual_speed`) of moving pings per known line and quarter-hour."""
    window_start = floor_time(F.col("gps_time"), QUARTER_HOUR_SECONDS).alias(
        "window_start"
    )
    return (
        filter_known_line_pings(filter_moving_pings(pings))
        .groupBy("line", window_start)
        .agg(F.avg("speed").alias("actual_speed"), F.count("*").alias("ping_count"))
        .withColumns(time_of_day("window_start"))
    )


def train(cases: DataFrame) -> DataFrame:
    """Fit the model on the output of `aggregate_line_speeds`."""
    default_log_speed = math.log(DEFAULT_SPEED_KMH)
    baseline_model = effects.fit_effects(
        cases,
        F.log("actual_speed"),
        TERMS,
        default_log_speed,
        weight=_shrinkage_weight(),
    )
    lagged_residual = F.col("surprise_before")
    residual = F.col("surprise")
    slope = effects.deterministic_sum(lagged_residual * residual) / (
        effects.deterministic_sum(lagged_residual * lagged_residual) + 0.1
    )
    ar_coefficient = _with_residuals(cases, baseline_model).agg(slope).first()[0] or 0.0
    ar_row = effects.constant_row(
        cases.sparkSession, AUTOREGRESSIVE_TERM, min(max(ar_coefficient, 0.0), 1.0)
    )
    return baseline_model.unionByName(ar_row, allowMissingColumns=True)


def predict(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Forecast each window's speed from the model and the line's previous window."""
    ar_adjustment = effects.get_constant(model, AUTOREGRESSIVE_TERM) * F.col(
        "surprise_before"
    )
    speed = F.greatest(F.round(F.exp(F.col("usual") + ar_adjustment), 3), F.lit(0.001))
    return (
        _with_residuals(cases, model)
        .select("line", "window_start", "actual_speed", speed.alias("predicted_speed"))
        .withColumn("predicted_status", traffic_level(F.col("predicted_speed")))
    )


def backtest(pings: DataFrame, split: Instant, out_dir: str) -> BacktestResult:
    """Train and save a model on windows before `split`, then use it to forecast the rest."""
    cases = materialize(aggregate_line_speeds(pings))
    is_holdout = F.col("window_start") >= timestamp_literal(split)
    model = publish(train(cases.filter(~is_holdout)), f"{out_dir}/model")
    baseline = cases.filter(~is_holdout).agg(F.avg("actual_speed")).scalar()
    metrics = mae_metrics("actual_speed", "predicted_speed", baseline)
    return record_backtest(predict(cases, model).filter(is_holdout), out_dir, **metrics)


def _shrinkage_weight() -> Column:
    return F.col("ping_count") / (F.col("ping_count") + SHRINKAGE_PRIOR_PINGS)


def _with_residuals(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Add baseline log speed (`usual`), the residual (`surprise`) and its weighted lag."""
    line_window = Window.partitionBy("line").orderBy("window_start")
    gap_seconds = seconds_between(
        F.lag("window_start").over(line_window), F.col("window_start")
    )
    lagged_residual = F.lag(F.col("surprise") * _shrinkage_weight()).over(line_window)
    return (
        effects.with_prediction(cases, model, TERMS, "usual")
        .withColumn("surprise", F.log("actual_speed") - F.col("usual"))
        .withColumn(
            "surprise_before",
            F.when(gap_seconds == QUARTER_HOUR_SECONDS, lagged_residual).otherwise(0.0),
        )
    )
