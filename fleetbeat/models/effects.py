"""Additive model: predicts the target as a global mean plus one effect per categorical term.

Terms are fitted sequentially, each on the residuals of the previous ones. The model is stored as
a DataFrame, so terms can have any cardinality. Levels unseen in training have zero effect.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import broadcast_if_small, materialize

# The columns of a categorical term. Each distinct combination of their values is one level.
Term = tuple[str, ...]

MEAN = "mean"


def deterministic_sum(value: Column) -> Column:
    """Sum to nine decimal places. Unlike a sum of doubles, this is independent of row order."""
    return F.sum(value.cast("decimal(28, 9)")).cast("double")


def term_columns(terms: Sequence[Term]) -> list[str]:
    return sorted({name for term in terms for name in term})


def fit_effects(
    rows: DataFrame,
    target: Column,
    terms: Sequence[Term],
    default: float,
    weight: Column | None = None,
    shrinkage: float = 2.0,
) -> DataFrame:
    """Fit the model and return it as rows of `term`, `effect` and the term's columns.

    To avoid overfitting rare levels, effects are shrunk towards 0 as if each level had `shrinkage`
    extra rows with zero residual. With no training rows, the model predicts `default`.
    """
    weight = F.lit(1.0) if weight is None else weight
    group_totals = materialize(
        rows.groupBy(term_columns(terms)).agg(
            deterministic_sum(target * weight).alias("_residual"),
            deterministic_sum(weight).alias("_weight"),
        )
    )
    total_residual = deterministic_sum(F.col("_residual"))
    total_weight = deterministic_sum(F.col("_weight"))
    mean = group_totals.agg(
        F.coalesce(F.try_divide(total_residual, total_weight), F.lit(default))
    ).first()[0]
    group_totals = group_totals.withColumn(
        "_residual", F.col("_residual") - mean * F.col("_weight")
    )

    components = [constant_row(rows.sparkSession, MEAN, mean)]
    for term in terms:
        effect = (total_residual / (total_weight + shrinkage)).alias("effect")
        effects = broadcast_if_small(group_totals.groupBy(*term).agg(effect))
        updated_residual = F.expr("_residual - effect * _weight")
        group_totals = (
            group_totals.join(effects, list(term))
            .withColumn("_residual", updated_residual)
            .drop("effect")
        )
        components.append(effects.withColumn("term", F.lit(_term_label(term))))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), components
    )


def with_prediction(
    rows: DataFrame, model: DataFrame, terms: Sequence[Term], output_col: str
) -> DataFrame:
    """Add the model's prediction as `output_col`.

    The broadcast decision is made per term, so low-cardinality terms never cause a skewed shuffle.
    """
    predictions = rows.withColumn(output_col, get_constant(model, MEAN))
    for term in terms:
        levels = model.filter(F.col("term") == _term_label(term))
        effects = broadcast_if_small(levels.select(*term, "effect"))
        total = F.expr(f"{output_col} + coalesce(effect, 0)")
        predictions = predictions.join(effects, list(term), "left").withColumn(
            output_col, total
        )
        predictions = predictions.drop("effect")
    return predictions.select(*rows.columns, output_col)


def constant_row(spark: SparkSession, term: str, value: float) -> DataFrame:
    """Create a model row for a scalar parameter."""
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        F.lit(term).alias("term"), F.lit(float(value)).alias("effect")
    )


def get_constant(model: DataFrame, term: str) -> Column:
    """Return the value stored by `constant_row` as a scalar subquery."""
    return model.filter(F.col("term") == term).select("effect").scalar()


def _term_label(term: Term) -> str:
    return " x ".join(term)
