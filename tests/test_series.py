import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetbeat.plans import series
from fleetbeat.plans.series import CHUNK_COLUMN, Series
from tests.support import assert_same_rows, time_at, create_df, collect_sorted

KEYED_SERIES = Series(keys=("key",), order=("time", "id"))
KEYLESS_SERIES = Series(keys=(), order=("time", "id"))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    times = [0] * 200 + list(range(0, 900, 3))
    return [
        (
            rng.choice(keys),
            time_at(rng.choice(times)),
            id_,
            rng.choice([1, 1, 1, 1, 1, 2, None]),
        )
        for id_ in rng.sample(range(-500, 500), 600)
    ]


@pytest.fixture
def table(spark, rows, tiny_pieces):
    return create_df(spark, rows, "key string, time timestamp, id bigint, value bigint")


@pytest.mark.parametrize("ordered", [KEYED_SERIES, KEYLESS_SERIES])
def test_lag_lead_and_running_aggregates_match_window_functions(table, ordered):
    window = Window.partitionBy(*ordered.keys).orderBy(*ordered.order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    row_struct = F.struct("id", "value")
    measures = {"total": (F.sum, F.col("value")), "top": (F.max, F.col("id"))}

    assert_same_rows(
        series.with_previous(table, ordered, ["id", "value"]),
        table.withColumn("previous", F.lag(row_struct).over(window)),
    )
    assert_same_rows(
        series.with_next(table, ordered, ["id", "value"]),
        table.withColumn("next", F.lead(row_struct).over(window)),
    )
    aggregates = {
        "total": F.sum("value").over(preceding_window),
        "top": F.max("id").over(preceding_window),
    }
    assert_same_rows(
        series.with_running_aggregates(table, ordered, measures),
        table.withColumns(aggregates),
    )


def test_keyless_series_is_numbered_and_globally_sorted(table, rows):
    numbered = series.with_row_number(table, KEYLESS_SERIES, "position").collect()
    assert [row.position for row in numbered] == list(range(1, len(rows) + 1))
    assert [(row.time, row.id) for row in numbered] == sorted(row[1:3] for row in rows)


@pytest.mark.parametrize("max_gap", [None, 6])
def test_runs_are_merged_across_chunk_boundaries(table, rows, max_gap):
    run_id, previous, numbered = 0, None, []
    for row in sorted(rows, key=lambda row: (str(row[0]), *row[1:3])):
        matches_previous = previous and (previous[0], previous[3]) == (row[0], row[3])
        run_id += not matches_previous or (
            max_gap is not None and (row[1] - previous[1]).seconds > max_gap
        )
        numbered.append(((run_id, row[0], row[3]), row[2]))
        previous = row
    expected = set()
    for (_, key, value), run in groupby(numbered, key=lambda entry: entry[0]):
        ids = [entry[1] for entry in run]
        if value != 2:
            expected.add((key, value, len(ids), min(ids)))

    measures = {"length": (F.sum, F.lit(1)), "low": (F.min, F.col("id"))}
    run_filter = ~F.col("value").eqNullSafe(2)
    runs = collect_sorted(
        series.collapse_runs(
            table, KEYED_SERIES, ["value"], measures, max_gap, run_filter
        )
    )
    assert len(runs) == len(expected) and set(runs) == expected


def test_single_run_can_span_all_chunks(table, rows):
    constant_df = table.withColumn("value", F.lit(1))
    runs = series.collapse_runs(
        constant_df, KEYLESS_SERIES, ["value"], {"length": (F.sum, F.lit(1))}
    )
    assert collect_sorted(runs) == [(1, len(rows))]


@pytest.mark.parametrize("ordered", [KEYED_SERIES, KEYLESS_SERIES])
def test_hot_key_with_duplicate_timestamps_is_split_across_chunks(spark, ordered):
    row_count = 300_000
    skewed_df = spark.range(row_count).selectExpr(
        "IF(id < 100000, 'stuck', string(id DIV 100)) AS key",
        "timestamp_seconds(IF(id < 100000, 0, id)) AS time",
        "id",
    )
    chunked_df, _ = series._split_into_chunks(skewed_df, ordered, series.MIN_PIECE_ROWS)
    chunk_sizes = chunked_df.groupBy("key", CHUNK_COLUMN).count()
    assert chunk_sizes.agg(F.max("count")).first()[0] < row_count / 5
