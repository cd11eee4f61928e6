"""Interval joins between events and the periods that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.times import floor_time, timestamp_sequence


def interval_join(
    events: DataFrame,
    time_col: str,
    periods: DataFrame,
    keys: Sequence[str],
    slot_seconds: int,
) -> DataFrame:
    """Join events to periods on `keys`, with `time_col` in [`period_start`, `period_end`].

    Both sides are binned into time slots, which spreads hot keys across partitions and compares
    an event only with periods in its own slot. Choose slots about as long as a typical period.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    slots = F.explode(
        timestamp_sequence(floor_time(start, slot_seconds), end, slot_seconds)
    )
    return (
        events.withColumn("_slot", floor_time(F.col(time_col), slot_seconds))
        .join(periods.withColumn("_slot", slots), [*keys, "_slot"])
        .filter(F.col(time_col).between(start, end))
        .drop("_slot")
    )
