"""Streaming jobs must produce the same tables regardless of batching, restarts and retries."""

import json
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetbeat import schemas
from fleetbeat.operators import dashboard, sketches
from fleetbeat.operators.alerts import recent_alerts, speed_alerts
from fleetbeat.operators.positions import latest_positions
from fleetbeat.queries import sql, streams
from fleetbeat.sources.inputs import INPUT_SCHEMAS, read_input, stream_parquet
from fleetbeat.sources.tables import AppendTable
from fleetbeat.sources.topics import open_folder_topic
from fleetbeat.streaming import alerts, indicators, landing, vehicles
from fleetbeat.streaming import monitor as monitor_module
from fleetbeat.streaming.monitor import start_monitor
from fleetbeat.streaming.runner import StreamRunner
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    time_at,
    make_ping,
    run_sql,
    collect_sorted,
)


class CrashingRunner(StreamRunner):
    """Fails after a batch's output is written but before it is committed to the checkpoint."""

    def start(self, name, stream, handle_batch):
        def write_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        super().start(name, stream, write_then_crash)


class Deployment:
    """Test harness that runs a job on its own source directory, restarting it on each run."""

    def __init__(self, spark, base_dir: Path, job, schema: str = schemas.PINGS_SCHEMA):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.schema = schema
        self.source = base_dir / "source"
        self.source.mkdir()

    def deliver(self, rows: pa.Table | list[dict]) -> "Deployment":
        table = (
            create_arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        )
        pq.write_table(table, self.folder / "next.parquet")
        (self.folder / "next.parquet").rename(self.source / f"{time.time_ns()}.parquet")
        return self

    def start(self, runner: StreamRunner):
        stream = stream_parquet(self.spark, self.source, self.schema)
        return self.job(runner, stream, str(self.folder / "out"))

    def run(self, runner_cls=StreamRunner, final: bool = False):
        with runner_cls(self.spark, str(self.folder / "progress")) as runner:
            if final:
                runner.end_feed()
            return self.start(runner)

    def run_in_parts_with_a_crash(self, table_path: str):
        rows = pq.read_table(table_path).sort_by("seq")
        first_split = len(rows) // 5
        second_split = len(rows) * 2 // 5
        self.deliver(rows[:first_split]).run()
        with pytest.raises(StreamingQueryException, match="power cut"):
            self.deliver(rows[first_split:second_split]).run(CrashingRunner)
        self.run()
        return self.deliver(rows[second_split:]).run(final=True)


def archive_alerts(runner, messages, out_dir):
    history = AppendTable(
        runner.spark, f"{out_dir}/history", schemas.ALERT_HISTORY_SCHEMA
    )
    return history, alerts.archive_alerts(runner, messages, history, out_dir)


def deliver_alerts(runner, messages, out_dir):
    history = AppendTable(
        runner.spark, f"{out_dir}/history", schemas.ALERT_HISTORY_SCHEMA
    )
    topic = open_folder_topic(runner.spark, f"{out_dir}/topic")
    alerts.deliver_alerts(runner, messages, topic, history, out_dir)
    return history


def publish_alerts(runner, pings, out_dir):
    topic = open_folder_topic(runner.spark, f"{out_dir}/topic")
    alerts.publish_alerts(runner, pings, topic)
    return topic


def monitor(runner, messages, out_dir):
    topic = open_folder_topic(runner.spark, f"{out_dir}/topic")
    return start_monitor(runner, messages, topic, out_dir), topic


@pytest.fixture
def interrupted(spark, tmp_path, odd_dir):
    def run(job, table_name: str = "pings"):
        deployment = Deployment(spark, tmp_path, job, INPUT_SCHEMAS[table_name])
        return deployment.run_in_parts_with_a_crash(f"{odd_dir}/{table_name}.parquet")

    return run


@pytest.fixture
def expected(odd_dir):
    return lambda name: run_sql(sql.load_statement(name), odd_dir)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (indicators.correct_indicators, "pings", "stream_indicator_corrections"),
        (landing.land_distinct_pings, "pings", "stream_distinct_pings"),
        (vehicles.track_positions, "pings", "latest_positions"),
        (vehicles.track_clock, "pings", "stream_latest_time"),
        (vehicles.publish_online_sessions, "pings", "stream_online_sessions"),
        (alerts.track_recent_alerts, "pings", "recent_alerts"),
        (alerts.publish_alert_context, "pings", "stream_alert_traffic_context"),
        (deliver_alerts, "ping_messages", "stream_alert_delivery"),
    ],
)
def test_output_matches_sql_after_restarts_and_retries(
    interrupted, expected, job, table, statement
):
    actual_df = interrupted(job, table).read()
    assert_same_rows(
        actual_df.select(expected(statement).column_names), expected(statement)
    )


def test_alert_messages_are_archived_or_quarantined_exactly_once(
    interrupted, expected, odd_dir
):
    history, quarantine = interrupted(archive_alerts, "alert_messages")
    assert_same_rows(history.read(), expected("decode_alerts").drop_columns("seq"))
    rejected_sql = (
        f"FROM ({sql.load_statement('parsed_alert_messages')}) WHERE reason IS NOT NULL"
    )
    expected_quarantine = run_sql(
        f"SELECT seq, encode(text) AS payload, reason {rejected_sql}", odd_dir
    )
    assert_same_rows(
        quarantine.read().select("seq", "payload", "reason"), expected_quarantine
    )


def test_alerts_are_published_exactly_once(interrupted, expected):
    messages = collect_sorted(interrupted(publish_alerts).read(), "seq", "payload")
    assert [seq for seq, _ in messages] == sorted(
        expected("speed_alerts")["seq"].to_pylist()
    )
    expected_fields = {"time", "type", "plate", "speed", "line", "lng", "lat"}
    assert all(set(json.loads(payload)) == expected_fields for _, payload in messages)


def test_monitor_tables_are_correct_after_restarts_and_retries(
    interrupted, expected, odd_dir
):
    tables, topic = interrupted(monitor, "ping_messages")
    pings = tables.landing.pings.read()
    history = tables.indicator_history()
    message_count = pq.read_metadata(f"{odd_dir}/ping_messages.parquet").num_rows
    writes = dashboard.build_store_writes(history, list(dashboard.STORE_KEYS))

    assert_same_rows(pings, expected("decode_pings"))
    assert pings.count() + tables.landing.quarantine.read().count() == message_count
    assert_same_rows(history, expected("stream_monitor"))
    assert_same_rows(tables.live.positions.read(), latest_positions(pings))
    assert_same_rows(tables.live.recent_alerts.read(), recent_alerts(pings))
    assert collect_sorted(topic.read(), "seq") == collect_sorted(
        speed_alerts(pings), "seq"
    )
    expected_indicators = collect_sorted(
        dashboard.current_indicators(writes), "store_key", "payload"
    )
    assert (
        collect_sorted(tables.live.current_indicators(), "store_key", "payload")
        == expected_indicators
    )
    assert tables.live.current_indicators("2022-06-01").isEmpty()


def test_active_fleet_matches_batch_after_restarts_and_retries(
    interrupted, spark, odd_dir
):
    tables = interrupted(indicators.publish_active_fleet)
    expected_df = sketches.active_fleet(read_input(spark, odd_dir, "pings"))
    assert_same_rows(tables.windows.read(), expected_df)


def poll_until(runner: StreamRunner, condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        runner.poll()


def test_monitor_compacts_and_keeps_running_when_feed_is_idle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitor_module, "BATCHES_PER_COMPACTION", 2)
    job = Deployment(spark, tmp_path, monitor, schemas.BINARY_MESSAGES_SCHEMA)
    runner_options = {
        "interval": "500 milliseconds",
        "disorder_seconds": 0,
        "heartbeat_seconds": 1,
    }
    with StreamRunner(spark, str(tmp_path / "progress"), **runner_options) as runner:
        tables, _ = job.start(runner)
        for seq in range(5):
            now = time_at(60 * seq + 5)
            payload = dict(
                chehao="101", gpsTime=str(now), lat=31, lng=110, speed=30, line="1路"
            )
            job.deliver([(seq, now, json.dumps(payload).encode())])
            poll_until(runner, lambda: tables.fleet.windows.read().count() == seq + 1)
        poll_until(
            runner, lambda: tables.live.current_indicators(lifetime_seconds=1).isEmpty()
        )
        runner.stop()
    dashboard_rows = collect_sorted(
        tables.live.current_dashboard(), "online_count", "latest_time"
    )
    assert dashboard_rows == [(1, str(now))]
    assert collect_sorted(tables.landing.pings.read(), "seq") == [
        (seq,) for seq in range(5)
    ]
    assert len(list(tmp_path.glob("out/pings_recent/batch=*"))) <= 3
    assert tables.fleet.set_aside.read().isEmpty()


def test_windows_close_when_only_parked_buses_report(spark, tmp_path):
    job = Deployment(spark, tmp_path, indicators.publish_traffic_speed)
    assert (
        job.deliver([make_ping(1, seconds=10, speed=30)]).run().windows.read().isEmpty()
    )
    tables = job.deliver([make_ping(2, seconds=300, speed=0)]).run()
    assert collect_sorted(tables.windows.read()) == [
        (time_at(0), time_at(60), 30, "缓行")
    ]


def test_clock_skew_does_not_close_windows_early(spark, tmp_path):
    job = Deployment(spark, tmp_path, indicators.publish_online_count)
    now = time_at(89)
    future_pings = [
        make_ping(1, "fast", 119, ingest_time=now),
        make_ping(2, "lost", 9999, ingest_time=now),
    ]
    job.deliver(future_pings).run()
    tables = job.deliver([make_ping(3, "slow", 59, ingest_time=now)]).run(final=True)
    assert collect_sorted(tables.windows.read()) == [
        (time_at(0), time_at(60), 1),
        (time_at(60), time_at(120), 1),
    ]
    assert collect_sorted(tables.set_aside.read(), "vehicle_id") == [("lost",)]


def test_late_ping_is_stored_and_counted_in_logs(spark, tmp_path, caplog):
    job = Deployment(spark, tmp_path, indicators.publish_online_count)
    job.deliver([make_ping(1, "101", 0), make_ping(2, "101", 3600)]).run()
    assert "window_closed" not in caplog.text
    tables = job.deliver(
        [make_ping(3, "102", 1), make_ping(4, "103", 3600, gps_time=None)]
    ).run()
    assert "'window_closed': 1" in caplog.text
    assert collect_sorted(tables.windows.read()) == [(time_at(0), time_at(60), 1)]
    rejected = collect_sorted(tables.set_aside.read(), "seq", "reason")
    assert rejected == [(3, "window_closed"), (4, "mistimed")]


def test_every_ping_is_published_or_rejected_with_single_row_batches(spark, tmp_path):
    job = Deployment(spark, tmp_path, alerts.publish_alert_context)
    event_seconds = [30, 66, 59, 58, 200, 119, 120, 179, 181, 0]
    for seq, seconds in enumerate(event_seconds):
        job.deliver([make_ping(seq, seconds=seconds, speed=70)])
        time.sleep(0.01)
    single_file_reader = spark.readStream.schema(schemas.PINGS_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    with StreamRunner(spark, str(tmp_path / "progress")) as runner:
        alerts.publish_alert_context(
            runner, single_file_reader.parquet(str(job.source)), f"{tmp_path}/out"
        )
    published = collect_sorted(job.run(final=True).read(), "seq")
    rejected = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/alert_context_set_aside"), "seq"
    )
    assert rejected and sorted(published + rejected) == [
        (seq,) for seq in range(len(event_seconds))
    ]


def test_unordered_files_stream_without_data_loss(spark, odd_dir, tmp_path, expected):
    read_input(spark, odd_dir, "pings").repartition(5).write.parquet(
        f"{tmp_path}/pings.parquet"
    )
    assert_same_rows(
        streams.stream_online_count(spark, tmp_path), expected("stream_online_count")
    )


def test_session_continues_at_exact_gap_boundary_after_restart(spark, tmp_path):
    job = Deployment(spark, tmp_path, vehicles.publish_online_sessions)
    job.deliver([make_ping(1, "101", 0), make_ping(2, "102", 120)]).run()
    sessions = job.deliver(
        [make_ping(3, "101", 120), make_ping(4, "101", 240.001)]
    ).run(final=True)
    assert collect_sorted(
        sessions.read(), "vehicle_id", "first_seen", "ping_count"
    ) == [
        ("101", time_at(0), 2),
        ("101", time_at(240.001), 1),
        ("102", time_at(120), 1),
    ]


def test_chained_stages_keep_running_with_processing_time_trigger(spark, tmp_path):
    job = Deployment(spark, tmp_path, deliver_alerts, schemas.BINARY_MESSAGES_SCHEMA)
    speeding_payload = dict(
        chehao="101", gpsTime=str(time_at(0)), lat=31, lng=110, speed=70, line="1路"
    )
    with StreamRunner(
        spark, str(tmp_path / "progress"), interval="200 milliseconds"
    ) as runner:
        history = job.start(runner)
        for seq in (1, 2):
            job.deliver([(seq, time_at(seq), json.dumps(speeding_payload).encode())])
            deadline = time.monotonic() + 60
            while history.read().count() < seq:
                assert time.monotonic() < deadline
                time.sleep(0.2)
        runner.stop()
    assert (
        collect_sorted(history.read(), "plate", "alert_type") == [("101", "超速")] * 2
    )
