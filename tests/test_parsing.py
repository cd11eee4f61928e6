"""Test that a payload is accepted only if it contains exactly one JSON value."""

import json

import pytest

from fleetbeat import schemas
from fleetbeat.operators import dashboard, messages, positions
from tests.support import time_at, create_df, collect_sorted

# Synthetic trailing data that could follow a valid JSON value in a corrupted payload.
JSON_SUFFIXES = ["", ",null]", ",{}] junk", ",[]]", "]", ",null", " {}", ',{"":"1"}]']

READINGS = {"lat": 31, "lng": 110, "speed": 70, "line": "1路"}
PING = {"chehao": "101", "gpsTime": str(time_at(0)), **READINGS}
ALERT = {"plate": "101", "time": str(time_at(0)), "type": "超速", **READINGS}


def create_store_writes_df(spark, key_template: str, value):
    rows = [
        (seq, time_at(600 * seq), key_template.format(seq), json.dumps(value) + suffix)
        for seq, suffix in enumerate(JSON_SUFFIXES)
    ]
    return create_df(spark, rows, schemas.STORE_WRITES_SCHEMA)


@pytest.mark.parametrize(
    "decode, value", [(messages.decode_pings, PING), (messages.decode_alerts, ALERT)]
)
def test_messages_with_trailing_data_are_malformed(spark, decode, value):
    messages_df = create_store_writes_df(spark, "", value).withColumnRenamed(
        "written_at", "ingest_time"
    )
    reasons = [
        reason for _, reason in collect_sorted(decode(messages_df), "seq", "reason")
    ]
    assert reasons == [None] + ["malformed"] * (len(JSON_SUFFIXES) - 1)


def test_stored_values_with_trailing_data_are_rejected(spark):
    status_writes = create_store_writes_df(
        spark, dashboard.STORE_KEYS["status"], {"moving": 1}
    )
    assert collect_sorted(dashboard.compute_status_shares(status_writes), "seq") == [
        (0,)
    ]
    markers = positions.decode_stored_markers(
        create_store_writes_df(spark, "bus:latest:{}", PING)
    )
    assert collect_sorted(markers, "store_key") == [("bus:latest:0",)]
    top_lines_writes = create_store_writes_df(
        spark, dashboard.STORE_KEYS["top_lines"], [{"line": "1路", "count": 1}]
    )
    indicators = dashboard.compute_dashboard_indicators(top_lines_writes).filter(
        "size(top_lines) > 0"
    )
    assert collect_sorted(indicators, "as_of") == [(time_at(0),), (time_at(60),)]
