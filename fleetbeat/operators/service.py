"""Daily service metrics for each line, computed from its trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.times import HOUR
from fleetbeat.plans.ranking import compute_exact_medians
from fleetbeat.plans.reuse import stage_as_parquet
from fleetbeat.plans.series import Series, with_running_aggregates

LINE_DAY_KEYS = ["service_date", "line"]


def build_line_service_report(trips: DataFrame) -> DataFrame:
    """Report trip counts, service hours, peak vehicles and typical durations per date and line.

    Each trip from `routes.segment_trips` is assigned to its departure date. Partial trips are
    included in every metric except `complete_count` and `median_running_seconds`.
    """
    dated_trips = stage_as_parquet(
        trips.withColumn("service_date", F.to_date("departed_at"))
    )
    totals = dated_trips.groupBy(LINE_DAY_KEYS).agg(
        F.count("*").alias("trip_count"),
        F.count_if("is_complete").alias("complete_count"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.min("departed_at").alias("first_departure"),
        F.max("arrived_at").alias("last_arrival"),
        (F.sum("running_seconds") / HOUR).alias("running_hours"),
        F.avg("layover_seconds").alias("mean_layover_seconds"),
    )
    medians = compute_exact_medians(
        dated_trips.filter("is_complete"), LINE_DAY_KEYS, ["running_seconds"]
    )
    report = totals.join(_count_peak_vehicles(dated_trips), LINE_DAY_KEYS).join(
        medians, LINE_DAY_KEYS, "left"
    )
    return report.select(
        *totals.drop("mean_layover_seconds").columns,
        "peak_vehicles",
        F.col("running_seconds").alias("median_running_seconds"),
        "mean_layover_seconds",
    )


def _count_peak_vehicles(trips: DataFrame) -> DataFrame:
    """Count peak concurrent trips. A trip that ends exactly as another starts does not overlap it."""
    deltas = (
        trips.selectExpr(
            *LINE_DAY_KEYS, "stack(2, departed_at, 1, arrived_at, -1) AS (time, change)"
        )
        .groupBy(*LINE_DAY_KEYS, "time")
        .agg(F.sum("change").alias("change"))
    )
    timeline = Series(keys=tuple(LINE_DAY_KEYS), order=("time",))
    active_counts = with_running_aggregates(
        deltas, timeline, {"under_way": (F.sum, F.col("change"))}
    )
    return active_counts.groupBy(LINE_DAY_KEYS).agg(
        F.zeroifnull(F.max("under_way")).alias("peak_vehicles")
    )
