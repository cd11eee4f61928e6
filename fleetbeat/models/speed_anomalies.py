"""Detect speed anomalies relative to location and time of day rather than fixed limits.

One additive model estimates the baseline speed of moving buses, and a second estimates the
variance around it. Both use the square root of speed, which is roughly symmetrically distributed,
and fall back from street-level cells to districts to the whole network where data is sparse.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import rules
from fleetbeat.functions.geo import grid_cell, has_gps_fix
from fleetbeat.functions.times import Instant, timestamp_literal, time_of_day
from fleetbeat.models import effects
from fleetbeat.models.backtest import BacktestResult, record_backtest
from fleetbeat.operators.feed import filter_moving_pings
from fleetbeat.plans.reuse import materialize
from fleetbeat.sources.tables import publish

CELLS_PER_DEGREE = 1000
CELLS_PER_DISTRICT = 8
Z_SCORE_THRESHOLD = 3.0
DATE_FOLDS = 3

_DISTRICT_KEYS = ("district_x", "district_y")
_CELL_KEYS = ("cell_x", "cell_y")
_FOLD_KEYS = ("fold",)
BASELINE_TERMS = (
    _FOLD_KEYS,
    (*_FOLD_KEYS, "quarter_of_day"),
    (*_FOLD_KEYS, *_CELL_KEYS),
    (*_FOLD_KEYS, *_DISTRICT_KEYS, "hour_of_day"),
)
VARIANCE_TERMS = ((*_FOLD_KEYS, *_CELL_KEYS),)

# With no history, approximate the fixed limits: 3 standard deviations around 37 km/h span 20 to 60.
DEFAULT_SQRT_SPEED = 6.1
DEFAULT_VARIANCE = 0.3
MIN_VARIANCE = 0.04
PRIOR_PINGS = 20.0


def train(pings: DataFrame, folds: int = 1) -> DataFrame:
    """Fit the baseline and variance models, labelled by `part`, excluding implausible speeds.

    Dates are assigned to `folds` folds round-robin. With multiple folds, each fold's effects are
    fitted on the dates in the other folds.
    """
    ping_count = F.count("*")
    target_folds = (
        F.array_remove(F.lit(list(range(folds))), F.col("fold"))
        if folds > 1
        else F.lit([0])
    )
    cell_stats = materialize(
        _build_features(pings.filter(F.col("speed") <= rules.MAX_SPEED_KMH), folds)
        .groupBy(effects.term_columns(BASELINE_TERMS))
        .agg(
            ping_count.alias("pings"),
            (effects.deterministic_sum(F.sqrt("speed")) / ping_count).alias(
                "root_speed"
            ),
            (effects.deterministic_sum(F.col("speed")) / ping_count).alias("speed"),
        )
        .withColumn("fold", F.explode(target_folds))
    )
    fit = partial(effects.fit_effects, weight=F.col("pings"), shrinkage=PRIOR_PINGS)
    baseline_model = fit(
        cell_stats, F.col("root_speed"), BASELINE_TERMS, DEFAULT_SQRT_SPEED
    )
    predictions = effects.with_prediction(
        cell_stats, baseline_model, BASELINE_TERMS, "usual"
    )
    mean_squared_error = F.expr("speed - 2 * root_speed * usual + usual * usual")
    variance_model = fit(
        predictions, mean_squared_error, VARIANCE_TERMS, DEFAULT_VARIANCE
    )
    return baseline_model.withColumn("part", F.lit("usual")).unionByName(
        variance_model.withColumn("part", F.lit("variance")), allowMissingColumns=True
    )


def detect(
    pings: DataFrame,
    model: DataFrame,
    threshold: float = Z_SCORE_THRESHOLD,
    folds: int = 1,
) -> DataFrame:
    """Return moving pings whose z-score (`score`) exceeds `threshold` in absolute value."""
    features = _build_features(pings, folds)
    for part, terms in (("usual", BASELINE_TERMS), ("variance", VARIANCE_TERMS)):
        features = effects.with_prediction(
            features, model.filter(F.col("part") == part), terms, part
        )
    z_score = F.expr(
        f"(sqrt(speed) - usual) / sqrt(greatest(variance, {MIN_VARIANCE}))"
    )
    scored = features.select(
        *("seq", "vehicle_id", "gps_time", "line", "lng", "lat", "speed"),
        F.round(F.col("usual") ** 2, 2).alias("expected_speed"),
        F.round(z_score, 3).alias("score"),
        F.when(z_score > 0, rules.OVERSPEED)
        .otherwise(rules.LOW_SPEED)
        .alias("alert_type"),
    )
    return scored.filter(F.abs("score") > threshold)


def detect_on_all_dates(
    pings: DataFrame, model_path: str, folds: int = DATE_FOLDS
) -> DataFrame:
    """Train and save a model, then detect anomalies on every date using out-of-fold predictions."""
    return detect(pings, publish(train(pings, folds), model_path), folds=folds)


def backtest(pings: DataFrame, split: Instant, out_dir: str) -> BacktestResult:
    """Train and save a model on pings before `split`, then score the rest with the saved model."""
    is_holdout = F.col("gps_time") >= timestamp_literal(split)
    model = publish(train(pings.filter(~is_holdout)), f"{out_dir}/model")
    return record_backtest(
        detect(pings.filter(is_holdout), model),
        out_dir,
        cases=_build_features(pings.filter(is_holdout)).agg(F.count("*")).scalar(),
        too_fast=F.count_if(F.col("score") > 0),
        too_slow=F.count_if(F.col("score") < 0),
    )


def _build_features(pings: DataFrame, folds: int = 1) -> DataFrame:
    district_cols = grid_cell(CELLS_PER_DEGREE // CELLS_PER_DISTRICT).values()
    features = {
        **grid_cell(CELLS_PER_DEGREE),
        **dict(zip(_DISTRICT_KEYS, district_cols, strict=True)),
        **time_of_day("gps_time"),
        "fold": F.pmod(F.unix_date(F.to_date("gps_time")), F.lit(folds)),
    }
    return filter_moving_pings(pings).filter(has_gps_fix()).withColumns(features)
