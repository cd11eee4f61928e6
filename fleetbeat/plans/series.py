"""Skew-resistant window operations: lag, lead, running aggregates and gaps-and-islands.

A plain window sorts each key's rows in one task, and a single faulty device can send a third of
the feed, possibly all with the same timestamp. This module samples the sort keys to choose
*boundaries* that split large series into *chunks* of roughly equal size. Windows run per chunk,
and only one row or partial aggregate is carried across each boundary. The sample affects how the
work is distributed, never the result. As in a global sort, sampling costs one extra pass over
the sort keys. It runs eagerly, when a function in this module is called.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetbeat.functions.times import seconds_between
from fleetbeat.plans.reuse import with_pushdown_barrier
from fleetbeat.session import get_shuffle_partitions

CHUNK_COLUMN = "_piece"
CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 16_384
MIN_PIECE_ROWS = 8_192
SAMPLES_PER_PIECE = 32

# An aggregate that can merge its own partial results (`F.sum`, `F.min` or `F.max`) and its input.
Measure = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, which must have no nulls or ties."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)


def with_previous(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row (null for the first row)."""
    previous_row = F.lag(F.struct(*columns)).over(series.piece_window())
    chunks = _build_overlapping_chunks(df, series).withColumn("previous", previous_row)
    return chunks.filter("NOT _borrowed").select(*df.columns, "previous")


def with_next(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Add `next`, a struct of `columns` from the following row (null for the last row)."""
    next_row = F.lead(F.struct(*columns)).over(series.piece_window())
    chunks = _build_overlapping_chunks(df, series).withColumn("next", next_row)
    return chunks.filter("_borrowed OR NOT _at_cut").select(*df.columns, "next")


def with_running_aggregates(
    df: DataFrame, series: Series, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add each measure aggregated over all *preceding* rows of the series (null for the first row).

    For a series without keys, the result is sorted within and across partitions.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(F.col(name)).over(window)
            for name, (agg_fn, _) in measures.items()
        }

    chunks, num_chunks = _split_into_chunks(df, series, MIN_PIECE_ROWS)
    chunks = chunks.withColumns({name: value for name, (_, value) in measures.items()})
    # Each chunk after a boundary gets an extra row that aggregates earlier chunks and sorts first.
    prefix_aggregates = (
        chunks.filter("_continued")
        .groupBy(*series.keys, (F.col(CHUNK_COLUMN) + 1).alias(CHUNK_COLUMN))
        .agg(*_merge_aggregates(measures))
        .withColumns(
            aggregate_over(
                _cumulative_window(
                    Window.partitionBy(*series.keys).orderBy(CHUNK_COLUMN)
                )
            )
        )
    )
    chunks = chunks.unionByName(prefix_aggregates, allowMissingColumns=True)
    return (
        _repartition_chunks(chunks, series, num_chunks)
        .withColumns(
            aggregate_over(
                series.piece_window().rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        .filter(F.col("_at_cut").isNotNull())
        .select(*df.columns, *measures)
    )


def with_row_number(df: DataFrame, series: Series, name: str) -> DataFrame:
    """Add a 1-based row number within each series."""
    counted = with_running_aggregates(
        df, series, {name: (F.sum, F.lit(1).cast("bigint"))}
    )
    return counted.withColumn(name, F.coalesce(F.col(name), F.lit(0)) + 1)


def collapse_runs(
    df: DataFrame,
    series: Series,
    same: Sequence[str],
    measures: Mapping[str, Measure],
    max_gap_seconds: float | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows with equal `same` columns into one row.

    A run also ends when the gap in the first order column, a timestamp, exceeds `max_gap_seconds`.
    `keep` is a predicate on the `same` columns that filters runs before the next shuffle.
    The result contains the series keys, the `same` columns and the measures.
    """
    window = series.piece_window()
    state = F.struct(*same)
    is_run_start = ~F.lag(state).over(window).eqNullSafe(state)
    if max_gap_seconds is not None:
        timestamp = F.col(series.order[0])
        is_run_start |= (
            seconds_between(F.lag(timestamp).over(window), timestamp) > max_gap_seconds
        )

    # Runs are numbered from 1 in each chunk; run 0 continues the previous chunk's last run.
    partial_runs = (
        _build_overlapping_chunks(df, series)
        .withColumn("_starts", is_run_start)
        .filter("NOT _borrowed")
        .withColumn("_run", F.count_if("_starts").over(_cumulative_window(window)))
        .filter(F.lit(True) if keep is None else keep)
        .groupBy(*series.keys, CHUNK_COLUMN, "_run", *same)
        .agg(
            F.bool_or("_at_cut").alias("_at_cut"),
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()],
        )
    )
    # Only partial runs next to a boundary (at most two per chunk) go into one group per series.
    merge_group = F.when(F.col("_at_cut") | (F.col("_run") == 0), -1).otherwise(
        F.col(CHUNK_COLUMN)
    )
    merge_window = Window.partitionBy(*series.keys, "_group").orderBy(
        CHUNK_COLUMN, "_run"
    )
    return (
        partial_runs.withColumn("_group", merge_group)
        .withColumn(
            "_whole_run",
            F.count_if(F.col("_run") > 0).over(_cumulative_window(merge_window)),
        )
        .groupBy(*series.keys, "_group", "_whole_run", *same)
        .agg(*_merge_aggregates(measures))
        .drop("_group", "_whole_run")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _merge_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items()]


def _build_overlapping_chunks(df: DataFrame, series: Series) -> DataFrame:
    """Split into chunks that start with a copy of the previous chunk's last row (`_borrowed`)."""
    chunks, num_chunks = _split_into_chunks(df, series, MIN_PIECE_ROWS)
    is_overlap = F.expr("explode(IF(_at_cut, array(false, true), array(false)))")
    chunks = chunks.withColumn("_borrowed", is_overlap)
    chunks = chunks.withColumn(CHUNK_COLUMN, F.expr(f"{CHUNK_COLUMN} + int(_borrowed)"))
    return _repartition_chunks(chunks, series, num_chunks)


def _repartition_chunks(
    pieces: DataFrame, series: Series, num_chunks: int
) -> DataFrame:
    """Give each chunk of an unkeyed series its own partition; keyed series use hash partitioning."""
    return pieces if series.keys else pieces.repartitionById(num_chunks, CHUNK_COLUMN)


def _split_into_chunks(
    df: DataFrame, series: Series, min_chunk_rows: int
) -> tuple[DataFrame, int]:
    """Return the DataFrame with `CHUNK_COLUMN` added, and the number of chunks.

    `_at_cut` flags the last row before a boundary. `_continued` flags every row of a chunk that
    ends at a boundary.
    """
    chunks_per_partition = CHUNKS_PER_PARTITION if series.keys else 1
    target_chunks = min(
        chunks_per_partition * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    keyed_df = df.withColumn("_place", _place(df, series))
    boundaries = _choose_chunk_boundaries(
        keyed_df.select("_place"), target_chunks, min_chunk_rows
    )
    boundaries_column = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(keyed_df.schema["_place"].dataType)
    )
    chunks = keyed_df.withColumns({"_cuts": boundaries_column, CHUNK_COLUMN: F.lit(0)})
    # Binary search for the number of boundaries before each row, unrolled to stay within codegen.
    for bit in reversed(range(len(boundaries).bit_length())):
        is_past_boundary = f"_place > get(_cuts, {CHUNK_COLUMN} + {2**bit - 1})"
        chunks = chunks.withColumn(
            CHUNK_COLUMN,
            F.expr(f"{CHUNK_COLUMN} + IF({is_past_boundary}, {2**bit}, 0)"),
        )
    chunk_columns = {
        CHUNK_COLUMN: F.col(CHUNK_COLUMN),
        "_at_cut": F.expr(f"_place <=> get(_cuts, {CHUNK_COLUMN})"),
        "_continued": F.expr(f"_place._series <=> get(_cuts, {CHUNK_COLUMN})._series"),
    }
    return (
        with_pushdown_barrier(chunks, chunk_columns).drop("_place", "_cuts"),
        len(boundaries) + 1,
    )


def _place(df: DataFrame, series: Series) -> Column:
    """Build a sort key across all series, using types that round-trip through JSON."""
    dtypes = dict(df.dtypes)
    order_columns = [
        F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in series.order
    ]
    return F.struct(F.xxhash64(F.lit(0), *series.keys).alias("_series"), *order_columns)


def _choose_chunk_boundaries(
    sort_keys: DataFrame, num_chunks: int, min_chunk_rows: int
) -> list[dict]:
    """Return evenly spaced sort keys, in ascending order, for each series larger than one chunk.

    The sample holds one row per hash bucket, so its size is bounded regardless of the input size.
    """
    sample_rate = min(1.0, SAMPLES_PER_PIECE / min_chunk_rows)
    sample = (
        sort_keys.withColumn("draw", F.shiftrightunsigned(F.xxhash64("_place"), 2))
        .filter(F.col("draw") < int(sample_rate * 2**62))
        .groupBy(F.pmod("draw", F.lit(num_chunks * SAMPLES_PER_PIECE)))
        .agg(F.min_by("_place", "draw").alias("place"))
        .select("place.*")
        .collect()
    )
    return [
        sort_key.asDict()
        for _, series_sample in groupby(
            sorted(sample), key=lambda sort_key: sort_key[0]
        )
        for sort_key in list(series_sample)[SAMPLES_PER_PIECE::SAMPLES_PER_PIECE]
    ]
