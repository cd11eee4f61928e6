import json
import time
from datetime import date
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetbeat.sources import tables
from fleetbeat.sources.database import JdbcTable
from fleetbeat.sources.tables import (
    AppendTable,
    KeyedTable,
    RollingTable,
    VersionedTable,
)
from fleetbeat.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    assign_sequence_numbers,
    to_kafka_records,
)
from tests.support import time_at, create_df, collect_sorted

SCHEMA = "key string, seq bigint"


def with_failing_column(df):
    return df.withColumn("seq", F.raise_error("executor lost").cast("bigint"))


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "odd [name], {1}", SCHEMA)
    assert collect_sorted(table.read()) == []
    table.append(create_df(spark, [("a", 1)], SCHEMA), "first")
    table.append(create_df(spark, [("a", 1)], SCHEMA), "first")
    table.append(create_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    assert collect_sorted(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert collect_sorted(table.read("first")) == [("a", 1)]


def test_failed_append_leaves_no_partial_output(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    df = create_df(spark, [("a", 1)], SCHEMA).repartition(2)
    with pytest.raises(Exception, match="executor lost"):
        table.append(with_failing_column(df), "first")
    assert list(tmp_path.iterdir()) == []
    table.append(df, "first")
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "key", "seq") == [("a", 1)]


def test_read_ignores_uncommitted_staging_files(spark, tmp_path):
    create_df(spark, [("half-written", 9)], SCHEMA).write.parquet(
        str(tmp_path / "_staged-0")
    )
    assert collect_sorted(AppendTable(spark, tmp_path, SCHEMA).read()) == []
    assert collect_sorted(VersionedTable(spark, tmp_path, SCHEMA).read()) == []


def test_new_batches_do_not_hide_existing_parquet_data(spark, tmp_path):
    create_df(spark, [("old", 1)], SCHEMA).write.parquet(
        str(tmp_path / "batch=initial")
    )
    with pytest.raises(ValueError, match="batch=initial"):
        AppendTable(spark, tmp_path / "batch=initial", SCHEMA)
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(create_df(spark, [("new", 2)], SCHEMA))
    assert collect_sorted(table.read()) == [("new", 2), ("old", 1)]


def test_reads_only_matching_partitions(spark, tmp_path):
    schema = "day date, seq bigint"
    df = create_df(spark, [(date(2022, 5, day), day) for day in (6, 7, 8)], schema)
    table = AppendTable(spark, tmp_path, schema, partition_by=["day"])
    table.append(df)
    assert collect_sorted(table.read_partitions_of(df.where("seq = 7"))) == [
        (date(2022, 5, 7), 7)
    ]


def test_upserts_are_order_independent_and_atomic(spark, tmp_path):
    older_df = create_df(spark, [("a", 1), ("b", 2)], SCHEMA)
    newer_df = create_df(spark, [("a", 3)], SCHEMA)
    table = VersionedTable(spark, tmp_path, SCHEMA)
    for batch_df in (newer_df, older_df, older_df):
        table.upsert(batch_df, ["key"])
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(with_failing_column(older_df.repartition(2)), ["key"])
    assert collect_sorted(VersionedTable(spark, tmp_path, SCHEMA).read()) == [
        ("a", 3),
        ("b", 2),
    ]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    (tmp_path / "_notes.txt").write_text("kept")
    df = create_df(spark, [("a", 1)], SCHEMA)
    VersionedTable(spark, tmp_path, SCHEMA).replace(df)
    reopened_table = VersionedTable(spark, tmp_path, SCHEMA)
    for _ in range(4):
        reopened_table.replace(df)
    assert sorted(int(path.name[-2:]) for path in tmp_path.glob("version=*")) == [1, 5]
    assert (tmp_path / "_notes.txt").exists()


def test_snapshot_remains_readable_after_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    for _ in range(12):
        table.replace(create_df(spark, [], SCHEMA))
    assert collect_sorted(snapshot_df) == [("a", 1)]


def test_keyed_table_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    table = KeyedTable(
        spark, tmp_path, SCHEMA, ["key"], buckets=3, locality=F.ascii("key")
    )
    initial_df = create_df(spark, [("a", 1), ("b", 2), ("d", 3)], SCHEMA)
    updates_df = create_df(spark, [("a", 4)], SCHEMA)
    for batch_df in (
        initial_df,
        updates_df,
        initial_df.where("key = 'a'"),
        initial_df.limit(0),
    ):
        table.upsert(batch_df)
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(with_failing_column(updates_df.repartition(2)))
    assert collect_sorted(table.read()) == [("a", 4), ("b", 2), ("d", 3)]
    stored_buckets = sorted(
        (path.parent.name[-1], path.name) for path in tmp_path.glob("*/bucket=*")
    )
    assert stored_buckets == [("1", "bucket=1"), ("1", "bucket=2"), ("3", "bucket=1")]


def test_rolling_table_archives_consumed_batches_exactly_once(spark, tmp_path):
    schema = "seq bigint, time timestamp"
    path = tmp_path / "events"
    df = create_df(spark, [(1, time_at(0))], schema)
    RollingTable(spark, path, schema, "time").append(df, "01")
    table = RollingTable(spark, path, schema, "time")
    table.append(df, "02")
    consumed_until = time.time()
    table.append(df, "03")
    for _ in range(2):
        table.compact(consumed_until)
    assert sorted(path.name[-2:] for path in tmp_path.glob("events_recent/*")) == [
        "01",
        "03",
    ]
    assert [path.name for path in tmp_path.glob("events/*/date=*")] == [
        "date=2022-05-07"
    ]
    assert collect_sorted(table.read()) == [(1, time_at(0))] * 3


def test_kafka_records_are_ordered_by_timestamp_partition_and_full_offset(spark):
    ordered_records = [
        (b"a", 0, 4095, time_at(0)),
        (b"b", 0, 4096, time_at(0)),
        (b"c", 0, 8191, time_at(0)),
        (b"d", 0, 9_000_000_001, time_at(0)),
        (b"e", 5000, 5, time_at(0)),
        (b"f", 1, 0, time_at(0.001)),
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka_records(create_df(spark, ordered_records[::-1], schema))
    batch = collect_sorted(assign_sequence_numbers(messages))
    next_batch = collect_sorted(assign_sequence_numbers(messages))
    assert b"".join(payload for _, _, payload in batch) == b"abcdef"
    assert len({seq for seq, _, _ in batch}) == 6 and batch[-1][0] < next_batch[0][0]


def test_kafka_records_for_each_vehicle_are_ordered_in_one_spark_partition(spark):
    messages = spark.range(200).selectExpr(
        "id AS seq", "to_json(struct(string(id % 7) AS chehao, id AS seq)) AS payload"
    )
    records = to_kafka_records(messages.repartition(5)).withColumn(
        "task", F.spark_partition_id()
    )
    records_pdf = records.toPandas().assign(
        seq=lambda pdf: pdf.value.map(json.loads).str["seq"]
    )
    for _, vehicle_pdf in records_pdf.groupby("key"):
        assert (
            vehicle_pdf.task.nunique() == 1 and vehicle_pdf.seq.is_monotonic_increasing
        )


def test_kafka_source_passes_options_to_connector():
    spark = MagicMock()
    KafkaTopic(
        spark, "broker:9092", "alerts", "earliest", {"minPartitions": "64"}
    ).stream()
    spark.readStream.format.assert_called_once_with("kafka")
    assert spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "alerts",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_jdbc_sink_appends_with_limited_connections(spark):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        JdbcTable("jdbc:example", "alerts", options={"batchsize": "500"}).append(
            spark.range(1)
        )
    properties = {"numPartitions": "8", "batchsize": "500"}
    mock_jdbc.assert_called_once_with(
        "jdbc:example", "alerts", mode="append", properties=properties
    )
