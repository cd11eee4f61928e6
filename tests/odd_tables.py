"""Generate small input tables with boundary values, ties, duplicates and malformed records.

All data is synthetic, including the corrupted messages and cells.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetbeat.operators.dashboard import STORE_KEYS
from fleetbeat.schemas import ARCHIVE_COLUMNS
from fleetbeat.sources.inputs import INPUT_SCHEMAS
from tests.support import create_arrow_table

START_TIMES = [
    datetime(2022, 5, 7, 7, 28),
    datetime(2022, 5, 7, 11, 58),
    datetime(2022, 5, 7, 23, 54),
]
VEHICLES = [
    "1000",
    "1000",
    "1000",
    "1001",
    "01001",
    "1002",
    "test-a",
    "Test-A",
    "",
    "𠮷",
    "｡",
]
LINES = [
    "1路",
    "1路",
    "2路",
    "10路",
    "１路",
    "1路 ",
    "路",
    "1",
    "1路路",
    "",
    "null",
    "未知",
    None,
]
STATIONS = [
    "甲",
    "乙",
    "丙",
    "丁",
    "甲 ",
    "𠮷" * 2000,
    "",
    " 　\t",
    "未知",
    "null",
    None,
]
SPEEDS = [None, -1.0, 0.0, 0.0, 0.5, 19.5, 20.0, 25.0, 30.25, 35.0, 60.0, 60.5, 255.0]
TIME_STEPS = [0, 0, 0.25, 5, 10, 10, 15, 30, 30, 30, 60, 60.000001, 120, 300, 301, 600]
DELAYS = [0, 0, 0.4, 0.4, 1, 30, 30.000001, -30, -45, 120, 86400]
POINTS = [
    (None, 31.0),
    (110.0, None),
    (0.0, 0.0),
    (31.0, 110.0),
    (179.9999, 5.0),
    (-179.9999, 5.0),
]

NUMBER_CELLS = [
    None,
    "",
    " ",
    "　",
    "NaN",
    "nan",
    "1e999",
    "Infinity",
    "12km/h",
    "1d",
    "0x1F",
]
NUMBER_CELLS += [
    "１２",
    "1,5",
    "-0.5",
    "+7",
    ".5",
    "5.",
    " 0102.7 ",
    "1.8E+07",
    "--",
    "1_0",
    "3\n",
]
TIME_CELLS = [
    None,
    "",
    "2022-5-7 7:30:0",
    " 2022-05-07 07:30:30.999 ",
    "2022-05-07T07:30:00",
]
TIME_CELLS += [
    "2022-02-30 07:30:00",
    "2022-05-07 25:00:00",
    "2022-05-07 07:30:60",
    "2022-05-07",
]
TIME_CELLS += [
    "2022-05-07 07:30:00Z",
    "2022-05-07 23:00:00",
    "1970-01-01 00:00:00",
    "########",
]
LINE_CELLS = [
    None,
    "",
    "未知",
    " 未知 ",
    "Y2",
    " y2 ",
    "3.0",
    "-0.5",
    "10",
    "1e1",
    "区间",
]

JSON_NUMBER_VALUES = [
    "null",
    '"35.5"',
    '"fast"',
    '""',
    "NaN",
    '"NaN"',
    '"-Infinity"',
    "1e999",
    "1E1",
]
JSON_NUMBER_VALUES += ['"1e999"', "-Infinity", '"inf"', "61", "-0"]
JSON_TEXT_VALUES = ["null", "101", '" 1路 "', '""', r'"1路"', r'"a\"b\\"', r'"𠮷"']
STORE_PAYLOADS = {
    "online_count": ["42", "0", "-3", "4.5", "n/a"],
    "top_lines": [
        '[{"line":"2路","count":1},{"count":9,"line":"1路"}]',
        "[]",
        '[{"line":"1',
    ],
    "avg_speed": ["35.5|通畅", "12", "30|", "x|拥堵", "NaN|拥堵", "1e1|拥堵|b"],
    "status": [
        '{"moving":1,"parking":15,"offline":0}',
        '{"moving":95,"parking":2,"offline":-17}',
        '{"moving":0,"parking":0,"offline":0}',
        '{"moving":1,"parking":null,"offline":-4}',
        '{"Moving":3}',
        '{"moving":"3","parking":1}',
        '{"moving":2,"parking":1.5}',
        '{"moving":[2],"parking":1}',
        '[{"moving":2}]',
        '{"moving":2} {',
    ],
    "latest_time": ["2022-05-07 07:30:00.0", "soon", ".0"],
}
POSITION_PAYLOADS = [
    '{"chehao":"1","lng":110.5,"lat":31,"speed":0,"line":"1路","status":"moving"}',
    '{"chehao":null,"lng":null,"speed":null,"line":null,"status":"Moving"}',
    "{}",
    '{"chehao":"1"',
    "[{}]",
    "",
    None,
]
REQUEST_TIMES = [
    None,
    "",
    "7:30",
    "07:30",
    "7:31",
    "07:30:45",
    "7:30:",
    "23:59",
    "0:0",
    "24:00",
]
REQUEST_TIMES += [
    "12:60",
    "07：30",
    "０7:30",
    " 7:30",
    "7:30\n",
    "0730",
    "noon",
    "3:3",
    "007:30",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> Path:
    rng = random.Random(seed)
    pings = _make_pings(rng)
    tables = {
        "pings": pings,
        "ping_messages": [_make_ping_message(rng, ping) for ping in pings],
        "alert_messages": [_make_alert_message(rng, ping) for ping in pings],
        "gps_archive": [_make_archive_row(rng, ping) for ping in pings],
        "archive_files": [],
        "alert_history": _make_alert_history(rng, pings),
        "position_writes": [_make_position_write(rng, ping) for ping in pings],
        "indicator_writes": [_make_indicator_write(rng, ping) for ping in pings],
        "snapshot_requests": _make_requests(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def write_tables(data_dir: Path, **tables: list) -> Path:
    """Write every input table to `data_dir` as Parquet, leaving unspecified tables empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_pings(rng: random.Random) -> list[dict]:
    pings = []
    for start_time in START_TIMES:
        for vehicle_id in VEHICLES:
            time = start_time
            line = "1路"
            station = "甲"
            speed = 0.0
            for _ in range(30):
                time += timedelta(seconds=_maybe_edge_case(rng, 0.5, TIME_STEPS, 10))
                line = _maybe_edge_case(rng, 0.12, LINES, line)
                station = _maybe_edge_case(rng, 0.5, STATIONS, station)
                speed = _maybe_edge_case(rng, 0.3, SPEEDS, speed)
                nearby_point = (110 + rng.random() ** 4 / 40, 31 + rng.random() / 500)
                lng, lat = _maybe_edge_case(
                    rng, 0.2, [*POINTS, *[(110.0, 31.0)] * 4], nearby_point
                )
                gps_time = _maybe_edge_case(rng, 0.01, [datetime(2000, 1, 1)], time)
                ingest_time = time + timedelta(seconds=rng.choice(DELAYS))
                pings.append(
                    dict(
                        vehicle_id=vehicle_id,
                        gps_time=gps_time,
                        lat=lat,
                        lng=lng,
                        speed=speed,
                    )
                    | dict(line=line, station=station, ingest_time=ingest_time)
                )
                time = _maybe_edge_case(rng, 0.7, [time.replace(microsecond=0)], time)
    pings += _make_overnight_parked_pings(rng, pings)
    pings.sort(key=lambda ping: ping["ingest_time"])
    return [{"seq": 3 * index - 100, **ping} for index, ping in enumerate(pings)]


def _make_overnight_parked_pings(
    rng: random.Random, base_pings: list[dict]
) -> list[dict]:
    """Generate pings for parked periods of exactly, just under and well over 300 seconds."""
    offsets = [*range(0, 301, 60), *range(361, 602, 60), 660.9, *range(800, 1500, 20)]
    times = [
        datetime(2022, 5, 7, 23, 40) + timedelta(seconds=offset) for offset in offsets
    ]
    return [
        rng.choice(base_pings)
        | dict(
            vehicle_id="parked",
            gps_time=time,
            ingest_time=time,
            speed=rng.choice(SPEEDS[:4]),
        )
        for time in times
    ]


def _make_archive_row(rng: random.Random, ping: dict) -> dict:
    cells = [
        _maybe_edge_case(
            rng, 0.1, NUMBER_CELLS, str(sum(map(ord, ping["vehicle_id"])))
        ),
        _maybe_edge_case(rng, 0.1, TIME_CELLS, str(ping["gps_time"])),
        _maybe_edge_case(
            rng, 0.1, NUMBER_CELLS, str(rng.randrange(18_600_000, 18_601_000))
        ),
        _maybe_edge_case(rng, 0.1, NUMBER_CELLS, "66000000.0"),
        _maybe_edge_case(rng, 0.1, NUMBER_CELLS, str(ping["speed"])),
        _maybe_edge_case(rng, 0.4, LINE_CELLS, str(rng.randrange(8))),
        ping["station"],
        rng.choice(["007", "7", "7 ", "　", None]),
    ]
    return {"row_no": ping["seq"], **dict(zip(ARCHIVE_COLUMNS, cells))}


def _make_message(
    rng: random.Random, ping: dict, time_field: str, text_fields: dict
) -> str | None:
    time = _maybe_edge_case(rng, 0.15, TIME_CELLS, str(ping["gps_time"]))
    fields = {time_field: json.dumps(time), "unit": '{"speed": "NaN", "lat": [1]}'}
    for name, text in text_fields.items():
        fields[name] = _maybe_edge_case(
            rng, 0.1, JSON_TEXT_VALUES, json.dumps(text, ensure_ascii=False)
        )
    for name in ("lat", "lng", "speed"):
        fields[name] = _maybe_edge_case(
            rng, 0.08, JSON_NUMBER_VALUES, json.dumps(ping[name])
        )
    if rng.random() < 0.15:
        name = rng.choice(list(fields))
        fields[name.upper()] = fields.pop(name)
    parts = rng.sample(
        [f'"{name}": {value}' for name, value in fields.items()], len(fields)
    )
    payload = " {" + ",\n".join(parts) + "}\n"
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        payload[:-9],
        f"[{payload}]",
        payload + "x",
        payload + payload,
    ]
    malformed += [
        payload + "]",
        f"{payload},{payload}",
        payload.replace('"', "'"),
        payload[:-2] + ",}",
    ]
    return _maybe_edge_case(rng, 0.1, malformed, payload)


def _make_ping_message(rng: random.Random, ping: dict) -> tuple:
    text_fields = {
        "chehao": ping["vehicle_id"],
        "line": ping["line"],
        "station": ping["station"],
    }
    payload = _make_message(rng, ping, "gpsTime", text_fields)
    return (
        ping["seq"],
        ping["ingest_time"],
        None if payload is None else payload.encode(),
    )


def _make_alert_message(rng: random.Random, ping: dict) -> tuple:
    text_fields = {"plate": ping["vehicle_id"], "line": ping["line"], "type": "低速"}
    return (
        ping["seq"],
        ping["ingest_time"],
        _make_message(rng, ping, "time", text_fields),
    )


def _make_alert_history(rng: random.Random, pings: list[dict]) -> list[tuple]:
    alerts = []
    for ping in rng.sample(pings, 700):
        nearby_point = (110.008 + rng.random() / 100, 31.002 + rng.random() / 200)
        near_origin = (rng.uniform(-0.001, 0.001), rng.uniform(-0.001, 0.001))
        point = _maybe_edge_case(
            rng, 0.2, [near_origin, near_origin, (31.0, 110.0)], nearby_point
        )
        alert_type = rng.choice(["超速", "低速"])
        line = ping["line"] or "未知"
        speed = ping["speed"] or 0.0
        alerts.append(
            (ping["vehicle_id"], speed, alert_type, ping["gps_time"], *point, line)
        )
    return alerts + alerts[:40] + alerts[:1] * 10


def _make_position_write(rng: random.Random, ping: dict) -> tuple:
    other_keys = ["BUS:LATEST:1", "bus:latest_time"]
    key = _maybe_edge_case(rng, 0.02, other_keys, f"bus:latest:{rng.randrange(60)}")
    return ping["seq"], ping["gps_time"], key, rng.choice(POSITION_PAYLOADS)


def _make_indicator_write(rng: random.Random, ping: dict) -> tuple:
    name = rng.choice(list(STORE_KEYS))
    key = _maybe_edge_case(rng, 0.03, [STORE_KEYS[name].upper()], STORE_KEYS[name])
    return (
        ping["seq"],
        ping["gps_time"],
        key,
        rng.choice([*STORE_PAYLOADS[name], "", None]),
    )


def _make_requests() -> list[tuple]:
    requests = [
        (endpoint, day, time_text)
        for endpoint in ("query", "vehicles", "indicators", "alerts", "Alerts")
        for day in (date(2022, 5, 7), date(2022, 5, 8))
        for time_text in REQUEST_TIMES
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
