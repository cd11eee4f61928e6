"""JSON encoding and decoding of ping and alert messages, for batch and streaming DataFrames.

Decoding never raises. It keeps every message and adds a `reason` column, which is null for valid
messages and otherwise names the first failed check: `empty`, `malformed`, `missing_field`,
`not_finite` or `bad_time`.

Devices send inconsistent types, so fields are coerced rather than rejected. In numeric fields,
numeric strings are parsed and other values become 0. In text fields, null becomes the string `null`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions import parsing
from fleetbeat.functions.rules import UNKNOWN
from fleetbeat.functions.times import format_stored_time, format_time
from fleetbeat.plans.reuse import with_pushdown_barrier

# Required JSON fields for each message type.
PING_FIELDS = ("chehao", "gpsTime", "lat", "lng", "speed", "line")
ALERT_FIELDS = ("time", "type", "plate", "speed", "line", "lng", "lat")

PING_COLUMNS = ("vehicle_id", "gps_time", "lat", "lng", "speed", "line", "station")
ALERT_COLUMNS = ("plate", "speed", "alert_type", "alert_time", "lng", "lat", "line")

_NUMERIC_FIELDS = ("lat", "lng", "speed")


def decode_pings(messages: DataFrame) -> DataFrame:
    """Add the ping columns and `reason`. An unparseable GPS time falls back to `ingest_time`."""
    has_station = F.map_contains_key("_members", "station")
    fields = {
        "vehicle_id": _get_text_field("chehao"),
        "gps_time": F.coalesce(
            parsing.parse_leading_time(_get_field("gpsTime")), "ingest_time"
        ),
        "line": _get_text_field("line"),
        "station": F.when(has_station, _get_text_field("station")).otherwise(UNKNOWN),
    }
    return _decode(messages, PING_FIELDS, fields, time_field="gps_time")


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add the alert history columns and `reason`."""
    fields = {
        "plate": _get_text_field("plate"),
        "alert_type": _get_text_field("type"),
        "alert_time": parsing.parse_time_before_dot(_get_field("time")),
        "line": _get_text_field("line"),
    }
    return _decode(messages, ALERT_FIELDS, fields, time_field="alert_time")


def get_accepted_pings(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL").select("seq", *PING_COLUMNS, "ingest_time")


def get_accepted_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL").select("seq", *ALERT_COLUMNS)


def get_rejected_messages(decoded: DataFrame, topic: str) -> DataFrame:
    """Return invalid messages as quarantine table rows, preserving the raw payload bytes."""
    return decoded.filter("reason IS NOT NULL").select(
        F.lit(topic).alias("topic"),
        "seq",
        "ingest_time",
        F.col("payload").cast("binary"),
        "reason",
    )


def encode_ping_payload() -> Column:
    """Serialize the ping columns to a JSON payload."""
    vehicle_id = F.col("vehicle_id").alias("chehao")
    gps_time = format_time(F.col("gps_time")).alias("gpsTime")
    return F.to_json(
        F.struct(vehicle_id, gps_time, "lat", "lng", "speed", "line", "station")
    )


def encode_alert_payload() -> Column:
    """Serialize the alert columns to a JSON payload."""
    alert_time = format_stored_time(F.col("alert_time")).alias("time")
    alert_type = F.col("alert_type").alias("type")
    payload = F.struct(alert_time, alert_type, "plate", "speed", "line", "lng", "lat")
    return F.to_json(payload, {"ignoreNullFields": "false"})


def _decode(
    messages: DataFrame,
    required_fields: Sequence[str],
    fields: Mapping[str, Column],
    time_field: str,
) -> DataFrame:
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    parsed = with_pushdown_barrier(messages, {"_members": parsing.parse_json_map(text)})
    numeric_fields = {
        name: F.coalesce(
            parsing.parse_decimal(_get_field(name)), _numeric_fallback(name)
        )
        for name in _NUMERIC_FIELDS
    }
    typed = with_pushdown_barrier(parsed, {**fields, **numeric_fields})

    is_complete = F.expr(
        " AND ".join(
            f"map_contains_key(_members, '{name}')" for name in required_fields
        )
    )
    has_non_finite = reduce(
        or_, [F.abs(name) == float("inf") for name in _NUMERIC_FIELDS]
    )
    reason = (
        F.when(F.expr("coalesce(octet_length(payload), 0) = 0"), "empty")
        .when(F.col("_members").isNull(), "malformed")
        .when(~is_complete, "missing_field")
        .when(has_non_finite, "not_finite")
        .when(F.col(time_field).isNull(), "bad_time")
    )
    return typed.withColumn("reason", reason).drop("_members")


def _get_field(name: str) -> Column:
    return F.expr(f"_members['{name}']")


def _get_text_field(name: str) -> Column:
    return F.coalesce(_get_field(name), F.lit("null"))


def _numeric_fallback(name: str) -> Column:
    return F.when(
        parsing.is_non_finite_literal(_get_field(name)), float("inf")
    ).otherwise(0.0)
