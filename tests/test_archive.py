import csv
import gzip
import io
import json
import os
import random
from collections import Counter
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fleetbeat import schemas
from fleetbeat.jobs import archive as jobs
from fleetbeat.jobs.ingestion import ingest_exports
from fleetbeat.operators import archive
from fleetbeat.queries import archive as queries
from fleetbeat.schemas import ARCHIVE_COLUMNS
from fleetbeat.session import temporary_settings
from fleetbeat.sources.deliveries import unpack_exports
from fleetbeat.sources.exports import read_exports
from fleetbeat.sources.inputs import read_input, read_raw_input
from fleetbeat.sources.tables import AppendTable
from tests.support import assert_same_rows, create_df, list_data_files, collect_sorted

HEADER = ",".join(ARCHIVE_COLUMNS).upper()

# Synthetic test data, including the unparseable values.
EXPORT = f"""{HEADER}
101,2022-05-07 07:30:00,22584000,70080000,30,1,汽车站,007
102.0,2022-05-07 07:30:10,22590000,70086000,0,3.0,　,
103,2022-05-07 07:30:20,22584000,70080000,61,未知,未知,A12
104,2022-05-08 00:00:00,22584000,70080000,15,,医院,
105,2022-05-07 07:30:40,bad,70080000,fast,2,医院,
106,2022-05-07 07:30:50,22584000,70080000,25,K1,医院,
107,2022-05-07 07:30:55,NaN,70080000,,2,医院,
"""
EDGE_CASE_FILES = {
    "plain.csv": EXPORT,
    "copy of plain+50%.csv": EXPORT,
    "倒序.csv": '\ufeffSUDU,"备注,其他",ZHANDIANMINGCHENG,"CHEHAO"\r\n 7 ,x,"𠮷,""甲""\\",01\r\n',
    "ragged.csv": 'CHEHAO,SUDU,XIANLU\n1\n\n2,,\r\n3,"",4,extra\nCHEHAO,SUDU,XIANLU\n,,\n#5,6,7',
    "breaks [1].csv": 'CHEHAO,ZHANDIANMINGCHENG\n1,"上\n\n下"\n2,"a""b"\n',
    "breaks-crlf.csv": 'CHEHAO,ZHANDIANMINGCHENG\r\n1,"上\r\n下"\r\n\r\n2,"a\nb"\n3,c\r\n,\r\n',
    "foreign.csv": "A,B\n1,2\n",
    "header only.csv": HEADER + "\r\n",
    "empty.csv": "",
}


def parse_expected_records(files: dict[str, str]) -> Counter:
    return Counter(
        (name, *[record.get(column.upper()) or None for column in ARCHIVE_COLUMNS])
        for name, text in files.items()
        for record in csv.DictReader(
            io.StringIO(text.removeprefix("\ufeff"), newline="")
        )
    )


def write_exports(export_dir, files: dict[str, str]) -> str:
    export_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (export_dir / name).write_bytes(text.encode("gb18030"))
    return str(export_dir)


@pytest.fixture
def raw(spark):
    rows = [
        (row_no, *line.split(","))
        for row_no, line in enumerate(EXPORT.splitlines()[1:])
    ]
    return create_df(spark, rows, schemas.ARCHIVE_SCHEMA)


def test_read_exports_matches_csv_module_on_edge_cases(spark, tmp_path):
    records_df = read_exports(spark, write_exports(tmp_path, EDGE_CASE_FILES)).drop(
        "file_path"
    )
    assert Counter(collect_sorted(records_df)) == parse_expected_records(
        EDGE_CASE_FILES
    )


def test_random_values_round_trip_across_layouts_and_quoting(spark, tmp_path):
    rng = random.Random(23)
    files = {}
    for file_index in range(120):
        characters = ['"', '"', ",", " ", "\\", "'", "#", "\t", "0", "乗", "𠮷", "　"]
        characters += ["\n", "\r\n"] * (file_index < 40)
        columns = rng.sample([*HEADER.split(","), "OTHER"], rng.randint(2, 9))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerow(columns)
        for _ in range(20):
            writer.writerow(
                ["".join(rng.choices(characters, k=rng.randint(0, 4))) for _ in columns]
            )
        files[f"{file_index}.csv"] = buffer.getvalue()
    records_df = read_exports(spark, write_exports(tmp_path, files)).drop("file_path")
    assert Counter(collect_sorted(records_df)) == parse_expected_records(files)


def test_read_archive_matches_csv_module_on_sample_files(spark, sample_dir):
    files = collect_sorted(read_input(spark, sample_dir, "archive_files"))
    expected = parse_expected_records(
        {name: content.decode("gb18030") for name, content in files}
    )
    assert Counter(collect_sorted(queries.read_archive(spark, sample_dir))) == expected


def test_large_file_is_split_into_partitions(spark, tmp_path):
    files = {"large.csv": EXPORT + EXPORT.partition("\n")[2] * 300}
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        records_df = read_exports(spark, write_exports(tmp_path, files)).drop(
            "file_path"
        )
        assert records_df.rdd.getNumPartitions() > 4
        assert Counter(collect_sorted(records_df)) == parse_expected_records(files)


def test_unpack_exports_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(spark, [("../escaped.csv", b"")], schemas.ARCHIVE_FILES_SCHEMA)
    with pytest.raises(Exception, match="not a plain file name"):
        unpack_exports(files_df, str(tmp_path / "exports"))


def test_strict_and_lenient_normalization(raw):
    columns = ("vehicle_id", "lat", "lng", "speed", "line")
    assert collect_sorted(
        archive.normalize_archive(raw), *columns, "line_code", "station"
    ) == [
        ("101", 37.64, 116.8, 30, "1路", "1", "汽车站"),
        ("102", 37.65, 116.81, 0, "3路", "3", "未知"),
        ("103", 37.64, 116.8, 61, "未知", "未知", "未知"),
        ("104", 37.64, 116.8, 15, "未知", None, "医院"),
    ]
    assert collect_sorted(
        archive.get_archive_rejects(raw), "chehao", "first_bad_value", "reason"
    ) == [
        ("105", "bad", "unreadable weidu, sudu"),
        ("106", "K1", "unreadable xianlu"),
        ("107", "NaN", "unreadable weidu, sudu"),
    ]
    assert collect_sorted(archive.repair_archive(raw), *columns, "repaired")[4:] == [
        ("105", 0, 0, 0, "2路", True),
        ("107", None, 116.8, None, "2路", False),
    ]


def test_ingestion_is_partitioned_complete_and_idempotent(spark, tmp_path):
    export_dir = write_exports(tmp_path / "exports", {"a.csv": EXPORT})
    targets = (str(tmp_path / "pings"), str(tmp_path / "quarantine"))
    initial_tables = ingest_exports(spark, export_dir, *targets)
    initial_rows = collect_sorted(initial_tables.pings.read())
    assert (len(initial_rows), initial_tables.quarantine.read().count()) == (4, 3)
    assert {path.name[-10:] for path in tmp_path.glob("pings/*/service_date=*")} == {
        "2022-05-07",
        "2022-05-08",
    }
    assert (
        collect_sorted(ingest_exports(spark, export_dir, *targets).pings.read())
        == initial_rows
    )

    write_exports(tmp_path / "exports", {"b.csv": EXPORT})
    updated_tables = ingest_exports(spark, export_dir, *targets)
    assert (
        updated_tables.pings.read().count(),
        updated_tables.quarantine.read().count(),
    ) == (8, 6)


def test_ingestion_rerun_recovers_from_failure_between_table_writes(spark, tmp_path):
    export_dir = write_exports(tmp_path / "exports", {"a.csv": EXPORT})
    targets = (str(tmp_path / "pings"), str(tmp_path / "quarantine"))
    original_append = AppendTable.append

    def fail_on_pings_append(table, df, batch):
        if "service_date" in df.columns:
            raise InterruptedError
        original_append(table, df, batch)

    with patch.object(AppendTable, "append", fail_on_pings_append), pytest.raises(
        InterruptedError
    ):
        ingest_exports(spark, export_dir, *targets)
    write_exports(tmp_path / "exports", {"b.csv": EXPORT})
    tables = ingest_exports(spark, export_dir, *targets)
    assert (tables.pings.read().count(), tables.quarantine.read().count()) == (8, 6)


def test_ingestion_appends_new_records_and_skips_unchanged_files(spark, tmp_path):
    export_dir = write_exports(tmp_path / "exports", {"a.csv": EXPORT})
    ingested_file = tmp_path / "exports" / "b.csv.gz"
    ingested_file.write_bytes(gzip.compress(EXPORT.encode("gb18030")))
    targets = (str(tmp_path / "pings"), str(tmp_path / "quarantine"))
    ingest_exports(spark, export_dir, *targets)

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it would fail.
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_exports(
        tmp_path / "exports", {"a.csv": f"{EXPORT}{EXPORT.splitlines()[1]}\nbad\n"}
    )
    tables = ingest_exports(spark, export_dir, *targets)
    assert (tables.pings.read().count(), tables.quarantine.read().count()) == (9, 7)


def test_delivered_files_with_special_names_are_loaded(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "gps 07:30.csv",
        "%5Fb+.csv",
        "d._COPYING_",
        "_SUCCESS",
    ]
    files = [(name, EXPORT.encode("gb18030")) for name in names]
    create_df(spark, files, schemas.ARCHIVE_FILES_SCHEMA).write.parquet(
        f"{tmp_path}/archive_files.parquet"
    )
    expected = parse_expected_records(dict.fromkeys(names, EXPORT))
    assert Counter(collect_sorted(queries.read_archive(spark, tmp_path))) == expected
    ingested = collect_sorted(queries.archive_ingest(spark, tmp_path), "file_name")
    assert ingested == sorted((name,) for name in names * 4)


def test_files_that_spark_cannot_read_are_reported(spark, tmp_path, caplog):
    unreadable = [".c.csv", "_b.csv", "gps 07:30.csv"]
    export_dir = write_exports(
        tmp_path / "exports", dict.fromkeys(["a.csv", *unreadable], EXPORT)
    )
    tables = ingest_exports(
        spark, export_dir, str(tmp_path / "pings"), str(tmp_path / "quarantine")
    )
    assert (tables.unread, tables.pings.read().count()) == (unreadable, 4)
    assert "must be renamed" in caplog.text


def test_ingested_sample_matches_normalized_archive(spark, sample_dir):
    ingested_df = queries.archive_ingest(spark, sample_dir).drop("service_date")
    normalized_df = archive.normalize_archive(queries.read_archive(spark, sample_dir))
    assert_same_rows(ingested_df, normalized_df.select(ingested_df.columns))


def test_backfill_filters_by_time_range_and_reports_counts(raw, tmp_path):
    start = datetime(2022, 5, 7, 7, 30, 10)
    end = datetime(2022, 5, 7, 7, 30, 40)
    result = jobs.backfill_topic(raw, str(tmp_path), start, end)
    assert (result.total_rows, result.selected_rows, result.sent_rows) == (7, 3, 2)
    assert json.loads(collect_sorted(result.messages)[0][2]) == {
        "chehao": "102",
        "gpsTime": "2022-05-07 07:30:10",
        "lat": 37.65,
        "lng": 116.81,
        "speed": 0,
        "line": "3路",
        "station": "未知",
    }
    quarantined = pq.read_table(list_data_files(tmp_path / "archive_quarantine"))
    assert quarantined["chehao"].to_pylist() == [
        "105"
    ], "only the period's records are staged"


def test_backfill_of_empty_archive_reports_zero_rows(spark, empty_dir, tmp_path):
    result = jobs.backfill_topic(
        read_raw_input(spark, empty_dir, "gps_archive"), str(tmp_path)
    )
    assert (result.total_rows, result.selected_rows, result.sent_rows) == (0, 0, 0)


def test_backfill_files_are_in_time_order(spark, sample_dir, tmp_path, tiny_pieces):
    result = jobs.backfill_topic(
        read_input(spark, sample_dir, "gps_archive"), str(tmp_path)
    )
    files = list_data_files(tmp_path / "ping_topic")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    sort_keys = [(json.loads(row["payload"])["gpsTime"], row["row_no"]) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert [row["send_order"] for row in rows] == list(range(1, result.sent_rows + 1))


def test_backfilled_messages_contain_normalized_values(spark, data_dir):
    value_columns = ["lat", "lng", "speed", "line", "station"]
    backfilled_df = queries.archive_backfill(spark, data_dir).selectExpr(
        "row_no",
        "chehao AS vehicle_id",
        "timestamp(gps_time_text) AS gps_time",
        *value_columns,
    )
    assert_same_rows(
        backfilled_df, queries.normalize_archive(spark, data_dir).drop("line_code")
    )


def test_replay_overwrites_previous_results(raw, tmp_path):
    jobs.replay_dashboard(raw, str(tmp_path))
    rerun_df = jobs.replay_dashboard(raw.filter("chehao = '104'"), str(tmp_path))
    assert {as_of.date() for (as_of,) in collect_sorted(rerun_df, "as_of")} == {
        date(2022, 5, 8)
    }


def test_playback_writes_each_frame_as_a_feature_collection(raw, tmp_path):
    jobs.map_playback(raw, str(tmp_path), date(2022, 5, 7), "07:30", "07:32")
    files = list_data_files(tmp_path / "frames" / "2022-05-07")
    frames = [
        json.loads(line) for file in files for line in file.read_text().split("\n")[:-1]
    ]
    plates_by_minute = {
        frame["frame_time"][11:16]: [
            feature["properties"]["plate"] for feature in frame["features"]
        ]
        for frame in frames
    }
    assert plates_by_minute == {
        "07:30": ["101", "102", "103"],
        "07:31": ["105", "106", "107"],
        "07:32": [],
    }
    assert sorted(frame["count"] for frame in frames) == [0, 3, 3]
    assert {frame["type"] for frame in frames} == {"FeatureCollection"}
