"""Backtest results and metrics for models trained on past data and evaluated on a later period."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.sources.tables import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    predictions: DataFrame
    metrics: dict[str, float | None]


def record_backtest(
    predictions: DataFrame, out_dir: str, **metrics: Column
) -> BacktestResult:
    """Write the predictions and their aggregate metrics to `out_dir`, and log the metrics."""
    predictions = publish(predictions, f"{out_dir}/predictions")
    summary = predictions.agg(*[metric.alias(name) for name, metric in metrics.items()])
    metric_values = publish(summary, f"{out_dir}/metrics", "json").first().asDict()
    log.info("backtest in %s: %s", out_dir, metric_values)
    return BacktestResult(predictions, metric_values)


def mae_metrics(
    actual_col: str, predicted_col: str, baseline: Column
) -> dict[str, Column]:
    """Return aggregates for the row count and the model and baseline mean absolute errors."""
    return {
        "cases": F.count("*"),
        "model_mae": F.avg(F.abs(F.col(actual_col) - F.col(predicted_col))),
        "baseline_mae": F.avg(F.abs(F.col(actual_col) - baseline)),
    }
