"""Parse and validate raw GPS history exports into typed pings.

Metadata columns outside the export schema, such as `row_no` or `file_name`, identify the source
record and are passed through.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetbeat.functions import parsing
from fleetbeat.functions.rules import LINE_SUFFIX, UNKNOWN, fill_unknown
from fleetbeat.functions.times import Instant, in_period, timestamp_literal
from fleetbeat.plans.reuse import stage_as_parquet, with_pushdown_barrier
from fleetbeat.schemas import ARCHIVE_COLUMNS

UNITS_PER_DEGREE = 600_000.0

# Validated columns, in export order, mapped to the predicate that flags them invalid after parsing.
_INVALID_CONDITIONS = {
    "chehao": "vehicle_id IS NULL",
    "gpsshijian_": "gps_time IS NULL",
    "weidu": "lat IS NULL",
    "jingdu": "lng IS NULL",
    "sudu": "speed IS NULL",
    "xianlu": f"line = '{UNKNOWN}' AND line_code IS NOT NULL AND line_code != '{UNKNOWN}'",
}
STRICT_REQUIRED_COLUMNS = tuple(_INVALID_CONDITIONS)
MINIMAL_REQUIRED_COLUMNS = ("chehao", "gpsshijian_")

_PING_COLUMNS = (
    "vehicle_id",
    "gps_time",
    "lat",
    "lng",
    "speed",
    "line",
    "line_code",
    "station",
)


def parse_archive(raw: DataFrame) -> DataFrame:
    """Add typed ping columns alongside the raw columns, with null for unparseable values.

    `line` is a numbered line or `UNKNOWN`; `line_code` is the bare number or any non-numeric text.
    """
    parsed = with_pushdown_barrier(
        raw,
        {
            "_vehicle_no": parsing.parse_number(F.col("chehao")),
            "gps_time": parsing.parse_time(F.col("gpsshijian_")),
            "lat": parsing.parse_number(F.col("weidu")) / UNITS_PER_DEGREE,
            "lng": parsing.parse_number(F.col("jingdu")) / UNITS_PER_DEGREE,
            "speed": parsing.parse_number(F.col("sudu")),
            "_line_no": parsing.parse_number(F.col("xianlu")),
        },
    )
    line_no = parsing.format_integer(F.col("_line_no"))
    station = F.col("zhandianmingcheng")
    return parsed.withColumns(
        {
            "vehicle_id": parsing.format_integer(F.col("_vehicle_no")),
            "line": fill_unknown(F.concat(line_no, F.lit(LINE_SUFFIX))),
            "line_code": F.coalesce(line_no, parsing.strip_whitespace(F.col("xianlu"))),
            "station": F.when(parsing.is_blank(station), UNKNOWN).otherwise(station),
        }
    ).select(*raw.columns, *_PING_COLUMNS)


def filter_archive_by_date(raw: DataFrame, day: date | str) -> DataFrame:
    """Keep raw records from `day`, plus those with an unparseable time, which may belong to it."""
    record_date = F.to_date(parsing.parse_time(F.col("gpsshijian_")))
    return raw.filter(
        F.coalesce(record_date == F.to_date(timestamp_literal(day)), F.lit(True))
    )


def filter_archive_by_period(
    raw: DataFrame, start: Instant | None, end: Instant | None, observation: Observation
) -> DataFrame:
    """Like `filter_archive_by_date`, but for a period. Also observes `profile_archive` metrics."""
    gps_time = F.col("gps_time")
    observed = _with_gps_time(raw).observe(
        observation, *_profile_aggregates(start, end)
    )
    return observed.filter(gps_time.isNull() | in_period(gps_time, start, end)).drop(
        "gps_time"
    )


def get_accepted_records(
    parsed: DataFrame, required_cols: tuple[str, ...] = STRICT_REQUIRED_COLUMNS
) -> DataFrame:
    """Return typed pings for the parsed records whose `required_cols` are all valid."""
    return parsed.filter(~_has_invalid_column(required_cols)).drop(*ARCHIVE_COLUMNS)


def get_rejected_records(
    parsed: DataFrame, required_cols: tuple[str, ...] = STRICT_REQUIRED_COLUMNS
) -> DataFrame:
    """Return invalid records in raw form, with `bad_columns`, `first_bad_value` and `reason`."""
    name_exprs = ", ".join(
        f"IF({_INVALID_CONDITIONS[name]}, '{name}', NULL)" for name in required_cols
    )
    when_clauses = " ".join(
        f"WHEN {_INVALID_CONDITIONS[name]} THEN {name}" for name in required_cols
    )
    return (
        parsed.filter(_has_invalid_column(required_cols))
        .withColumn("bad_columns", F.expr(f"array_compact(array({name_exprs}))"))
        .withColumn("first_bad_value", F.expr(f"CASE {when_clauses} END"))
        .withColumn("reason", F.expr("'unreadable ' || array_join(bad_columns, ', ')"))
        .drop(*_PING_COLUMNS)
    )


def split_archive(
    raw: DataFrame, required_cols: tuple[str, ...] = STRICT_REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Eagerly parse the records once and return the accepted and rejected DataFrames."""
    raw_values_if_rejected = {
        name: F.when(_has_invalid_column(required_cols), F.col(name))
        for name in ARCHIVE_COLUMNS
    }
    parsed = stage_as_parquet(parse_archive(raw).withColumns(raw_values_if_rejected))
    return get_accepted_records(parsed, required_cols), get_rejected_records(
        parsed, required_cols
    )


def normalize_archive(raw: DataFrame) -> DataFrame:
    """Parse pings strictly, dropping records with an invalid value in any required column."""
    return get_accepted_records(parse_archive(raw))


def get_archive_rejects(raw: DataFrame) -> DataFrame:
    """Return the records `normalize_archive` drops, with the columns that failed validation."""
    return get_rejected_records(parse_archive(raw))


def repair_archive(raw: DataFrame) -> DataFrame:
    """Parse pings leniently, replacing malformed readings with 0 and flagging them as `repaired`.

    Missing readings (blank or `NaN`) stay null. If either coordinate is malformed, both are reset
    to avoid a misleading partial position.
    """

    def is_malformed(name: str) -> Column:
        return F.expr(
            f"{_INVALID_CONDITIONS[name]} AND {name} != 'NaN'"
        ) & ~parsing.is_blank(F.col(name))

    def zero_if(condition: Column, name: str) -> Column:
        return F.when(condition, 0.0).otherwise(F.col(name))

    malformed_position = is_malformed("weidu") | is_malformed("jingdu")
    malformed_speed = is_malformed("sudu")
    repaired = parse_archive(raw).withColumns(
        {
            "lat": zero_if(malformed_position, "lat"),
            "lng": zero_if(malformed_position, "lng"),
            "speed": zero_if(malformed_speed, "speed"),
            "repaired": malformed_position | malformed_speed,
        }
    )
    return get_accepted_records(repaired, (*MINIMAL_REQUIRED_COLUMNS, "xianlu")).drop(
        "line_code"
    )


def profile_archive(
    raw: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Return one row with the earliest timestamp and total, in-period and null-time row counts."""
    return _with_gps_time(raw).agg(*_profile_aggregates(start, end))


def _with_gps_time(raw: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        raw, {"gps_time": parsing.parse_time(F.col("gpsshijian_"))}
    )


def _profile_aggregates(start: Instant | None, end: Instant | None) -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        F.min("gps_time").alias("first_time"),
        F.count_if(in_period(F.col("gps_time"), start, end)).alias("selected_rows"),
        F.count_if(F.col("gps_time").isNull()).alias("untimed_rows"),
    ]


def _has_invalid_column(required_cols: tuple[str, ...]) -> Column:
    return F.expr(
        " OR ".join(f"({_INVALID_CONDITIONS[name]})" for name in required_cols)
    )
