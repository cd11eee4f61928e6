"""Infer a bus's line from the locations it visits.

Each case is one vehicle-hour, and its features are the *places* visited: grid cells and
stations. As in naive Bayes, each place contributes a vote to the lines that serve it, weighted
by how frequently each line's buses visit that place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.geo import grid_cell, has_gps_fix
from fleetbeat.functions.rules import is_known
from fleetbeat.functions.times import HOUR, Instant, floor_time, timestamp_literal
from fleetbeat.models.backtest import BacktestResult, record_backtest
from fleetbeat.operators.stations import is_at_station
from fleetbeat.plans.reuse import materialize
from fleetbeat.sources.tables import publish

CASE = ["vehicle_id", "hour_start"]
MIN_PINGS = 20
CELLS_PER_DEGREE = 500

# Assumed probability that a bus visits a place that is not on its line.
NOISE_FRACTION = 0.02


def vehicle_hours(pings: DataFrame) -> DataFrame:
    """Return vehicle-hours with enough GPS fixes and their most common `reported_line`, if any."""
    return (
        _gps_fixes_with_hour(pings)
        .groupBy(*CASE, "line")
        .count()
        .groupBy(CASE)
        .agg(
            F.sum("count").alias("fixes"),
            _top_scoring_line("line", "count").alias("reported_line"),
        )
        .filter(F.col("fixes") >= MIN_PINGS)
        .drop("fixes")
    )


def visited_places(pings: DataFrame) -> DataFrame:
    """Return one row per vehicle-hour and `place`, a hash of a grid cell or station name."""
    cell_hash = F.xxhash64(*grid_cell(CELLS_PER_DEGREE).values())
    station_hash = F.when(is_at_station(), F.xxhash64("station"))
    places = _gps_fixes_with_hour(pings).select(
        *CASE, F.explode(F.array(cell_hash, station_hash)).alias("place")
    )
    return places.filter(F.col("place").isNotNull()).distinct()


def train(cases: DataFrame, places: DataFrame) -> DataFrame:
    """Return model rows of `place`, `line` and `vote`. A null place marks the most common line.

    Votes are integers, so their sums are independent of row order.
    """
    labelled = cases.withColumnRenamed("reported_line", "line")
    line_counts = labelled.groupBy("line").agg(F.count("*").alias("cases"))
    visit_rate = F.col("count") / (F.col("cases") + 1)
    votes = (
        places.join(labelled, CASE)
        .groupBy("place", "line")
        .count()
        .join(line_counts, "line")
        .select(
            "place",
            "line",
            F.ceil(1000 * F.log1p(visit_rate / NOISE_FRACTION)).alias("vote"),
        )
    )
    most_common_line = line_counts.agg(_top_scoring_line("line", "cases").alias("line"))
    return votes.unionByName(most_common_line, allowMissingColumns=True)


def predict(cases: DataFrame, places: DataFrame, model: DataFrame) -> DataFrame:
    """Add the top-voted `predicted_line`, or the most common line if no place is in the model."""
    top_lines = (
        places.join(cases, CASE, "semi")
        .join(model, "place")
        .groupBy(*CASE, "line")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(CASE)
        .agg(_top_scoring_line("line", "votes").alias("winner"))
    )
    most_common_line = model.filter(F.col("place").isNull()).select("line").scalar()
    predicted_line = F.coalesce("winner", most_common_line).alias("predicted_line")
    return cases.join(top_lines, CASE, "left").select(*cases.columns, predicted_line)


def backtest(pings: DataFrame, split: Instant, out_dir: str) -> BacktestResult:
    """Train and save a model on labelled vehicle-hours before `split`, then predict the rest."""
    cases = materialize(vehicle_hours(pings))
    places = materialize(visited_places(pings))
    is_training = (F.col("hour_start") < timestamp_literal(split)) & F.col(
        "reported_line"
    ).isNotNull()
    model = publish(train(cases.filter(is_training), places), f"{out_dir}/model")
    is_correct = (F.col("predicted_line") == F.col("reported_line")).cast("int")
    predictions = predict(cases.filter(~is_training), places, model)
    return record_backtest(
        predictions, out_dir, cases=F.count(is_correct), accuracy=F.avg(is_correct)
    )


def _gps_fixes_with_hour(pings: DataFrame) -> DataFrame:
    return pings.filter(has_gps_fix()).withColumn(
        "hour_start", floor_time(F.col("gps_time"), HOUR)
    )


def _top_scoring_line(line: str, score: str) -> Column:
    """Aggregate to the known line with the highest score, breaking ties by ascending line name."""
    return F.min(F.when(is_known(F.col(line)), F.struct(-F.col(score), line)))[line]
