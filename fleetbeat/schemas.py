"""Schemas of the tables shared between jobs. A *ping* is a single vehicle position report."""

# `seq` is the arrival order, `gps_time` the device's event time and `ingest_time` the arrival time.
# Coordinates are in WGS-84 degrees and speeds in km/h.
PINGS_SCHEMA = (
    "seq bigint, vehicle_id string, gps_time timestamp, lat double, lng double, speed double, "
    "line string, station string, ingest_time timestamp"
)

# Topics of JSON messages, with binary or text payloads.
BINARY_MESSAGES_SCHEMA = "seq bigint, ingest_time timestamp, payload binary"
TEXT_MESSAGES_SCHEMA = "seq bigint, ingest_time timestamp, payload string"
REJECTED_MESSAGES_SCHEMA = (
    "topic string, seq bigint, ingest_time timestamp, payload binary, reason string"
)

# History export columns: vehicle, time, latitude, longitude, speed, line, station, staff code.
ARCHIVE_COLUMNS = (
    "chehao",
    "gpsshijian_",
    "weidu",
    "jingdu",
    "sudu",
    "xianlu",
    "zhandianmingcheng",
    "jiashiyuan",
)
_RAW_COLUMNS_DDL = ", ".join(f"{column} string" for column in ARCHIVE_COLUMNS)
ARCHIVE_SCHEMA = f"row_no bigint, {_RAW_COLUMNS_DDL}"
ARCHIVE_FILES_SCHEMA = "file_name string, file_bytes binary"

# Ingestion output for an export's valid and rejected records.
INGESTED_PINGS_SCHEMA = (
    "file_path string, file_name string, vehicle_id string, gps_time timestamp, service_date date, "
    "lat double, lng double, speed double, line string, line_code string, station string"
)
REJECTED_RECORDS_SCHEMA = f"file_path string, file_name string, {_RAW_COLUMNS_DDL}, bad_columns array<string>, reason string"

# Alerts and map positions use BD-09 coordinates.
ALERT_HISTORY_SCHEMA = (
    "plate string, speed double, alert_type string, alert_time timestamp, "
    "lng double, lat double, line string"
)

# Write log of the key-value store that backs the dashboard and the map.
STORE_WRITES_SCHEMA = (
    "seq bigint, written_at timestamp, store_key string, payload string"
)

SNAPSHOT_REQUESTS_SCHEMA = (
    "request_id bigint, endpoint string, service_date date, time_text string"
)
