"""Per-group row selection, ranks and medians that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import broadcast_if_small

SKETCH_ACCURACY = 10_000


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of each group's last row by `order`, which must have no ties.

    Using an aggregate allows partial aggregation before the shuffle and also works on streams.
    """
    last_row = F.max_by(F.struct(*columns), order).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in the column named by `rank`.

    Spark also applies the limit per input partition, so skewed groups shrink before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn(rank, row_number).filter(F.col(rank) <= limit)
    return top_rows.withColumn(rank, F.col(rank).cast("bigint"))


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count: str, rank: str
) -> DataFrame:
    """Rank each group's rows by descending count, with ties sharing a rank.

    Only the distinct counts are sorted, and n events produce at most sqrt(2n) + 1 of those.
    The input is read twice; materialize it if it is expensive to compute.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(count))
    ranks = (
        df.groupBy(*keys, count)
        .agg(F.count("*").alias("_ties"))
        .select(
            *keys,
            count,
            (F.sum("_ties").over(rank_window) - F.col("_ties") + 1).alias(rank),
        )
    )
    return df.join(ranks, [*keys, count]).select(*df.columns, rank)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute exact medians of `value_cols` and any other `aggregates` per group of non-null keys.

    Spark's built-in median holds every distinct value of a group in one task. For large groups, a
    quantile sketch therefore bounds the median first, and values are clamped to those bounds. This
    preserves the median and leaves at most about 1/2000 of the values distinct. The input is
    read twice; materialize it if it is expensive to compute.
    """
    margin = 1.5 / SKETCH_ACCURACY
    quantiles = [0.5 - margin, 0.5 + margin]
    sketches = [
        F.percentile_approx(name, quantiles, SKETCH_ACCURACY).alias(f"_{name}")
        for name in value_cols
    ]
    bounds = broadcast_if_small(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"), *sketches)
        .filter(F.col("_size") > SKETCH_ACCURACY)
    )
    medians = [
        F.expr(f"median(greatest(_{name}[0], least(_{name}[1], {name}))) AS {name}")
        for name in value_cols
    ]
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.join(bounds, list(keys), "left")
        .groupBy(*keys)
        .agg(*medians, *extra_aggregates)
    )
