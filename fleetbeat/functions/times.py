"""Time arithmetic at microsecond precision. Grids and windows are aligned to the epoch."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

Instant = str | date | datetime


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows on a time column: sliding if `slide_seconds` is set, otherwise tumbling."""

    time_column: str
    seconds: int
    slide_seconds: int | None = None

    def column(self) -> Column:
        """Return the `window` grouping column, a struct of `start` and `end`."""
        slide = self.slide_seconds or self.seconds
        return F.window(self.time_column, f"{self.seconds} seconds", f"{slide} seconds")

    def first_end(self) -> Column:
        """Return the end time of the earliest window containing the row."""
        slide = self.slide_seconds or self.seconds
        previous_start = floor_time(
            add_seconds(F.col(self.time_column), -self.seconds), slide
        )
        return add_seconds(previous_start, slide + self.seconds)


@dataclass(frozen=True)
class SessionWindows:
    """Session windows that close after an inactivity gap of `seconds`."""

    time_column: str
    seconds: int

    def column(self) -> Column:
        """Return the `session_window` grouping column."""
        return F.session_window(self.time_column, f"{self.seconds} seconds")

    def first_end(self) -> Column:
        """Return the end time of the row's session, assuming no later row extends it."""
        return add_seconds(F.col(self.time_column), self.seconds)


def window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def timestamp_literal(value: Instant) -> Column:
    """Build a timestamp literal, casting from a string to bypass the Python process's time zone."""
    return F.lit(str(value)).cast("timestamp")


def in_period(timestamp: Column, start: Instant | None, end: Instant | None) -> Column:
    """Check whether a timestamp is between `start` and `end`, inclusive. None means unbounded."""
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= timestamp_literal(start)
    if end is not None:
        in_range &= timestamp <= timestamp_literal(end)
    return in_range


def add_seconds(timestamp: Column, seconds: float) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND)
    )


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(step_seconds * MICROS_PER_SECOND))
    )


def ceil_time(timestamp: Column, step_seconds: int) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(step_seconds * MICROS_PER_SECOND))
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def timestamp_sequence(start: Column, end: Column, step_seconds: int) -> Column:
    """Return step-aligned timestamps from `start` to `end`, inclusive, or null if there are none."""
    aligned_start = ceil_time(start, step_seconds)
    step = F.expr(f"INTERVAL {step_seconds} SECONDS")
    return F.when(aligned_start <= end, F.sequence(aligned_start, end, step))


def time_of_day(time_column: str) -> dict[str, Column]:
    """Return the `hour_of_day` (0-23) and `quarter_of_day` (0-95) columns."""
    second_of_day = f"pmod(unix_seconds({time_column}), {DAY})"
    return {
        "hour_of_day": F.expr(f"int({second_of_day} DIV {HOUR})"),
        "quarter_of_day": F.expr(f"int({second_of_day} DIV {HOUR // 4})"),
    }


def format_time(timestamp: Column) -> Column:
    """Format a timestamp for ping messages and the dashboard."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")


def format_stored_time(timestamp: Column) -> Column:
    """Format a timestamp for alert messages and the dashboard's store."""
    return F.concat(format_time(timestamp), F.lit(".0"))
