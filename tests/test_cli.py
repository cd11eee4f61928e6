import json
from unittest.mock import patch

import pytest

from fleetbeat import cli
from tests.support import list_data_files


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str, *flags: str, **options) -> None:
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags, *arguments])

    return run_command


def test_list_describes_every_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.all_queries()) and all(
        line.endswith(".") for line in lines
    )


@pytest.mark.parametrize(
    "command, inputs, options, output",
    [
        ("query", {"data": ""}, {"name": "online_count"}, ""),
        (
            "replay-dashboard",
            {"archive": "gps_archive.parquet"},
            {"fleet_size": 9},
            "dashboard",
        ),
        ("export-dashboards", {"writes": "indicator_writes.parquet"}, {}, ""),
        ("export-map", {"writes": "position_writes.parquet"}, {}, ""),
        (
            "backtest",
            {"pings": "pings.parquet"},
            {"model": "line-inference", "split": "2022-05-08"},
            "metrics",
        ),
        (
            "snapshot-dashboard",
            {"archive": "gps_archive.parquet"},
            {"day": "2022-05-07"},
            "snapshots/2022-05-07",
        ),
        (
            "map-playback",
            {"archive": "gps_archive.parquet"},
            {"day": "2022-05-07", "first": "07:00", "last": "08:00"},
            "frames/2022-05-07",
        ),
    ],
)
def test_batch_commands_write_output(
    run, odd_dir, tmp_path, command, inputs, options, output
):
    paths = {name: f"{odd_dir}/{file}" for name, file in inputs.items()}
    run(command, out=tmp_path, **paths, **options)
    assert list_data_files(tmp_path / output)


def test_backfill_monitor_and_alert_history_end_to_end(run, spark, odd_dir, tmp_path):
    ping_topic, alert_topic, history_dir, out_dir = map(
        tmp_path.joinpath, ("pings", "alerts", "history", "out")
    )
    run(
        "backfill",
        archive=f"{odd_dir}/gps_archive.parquet",
        out=out_dir,
        topic=ping_topic,
    )
    run(
        "monitor",
        "--final",
        source=ping_topic,
        topic=alert_topic,
        out=out_dir,
        progress=tmp_path / "monitor",
    )
    run(
        "archive-alerts",
        source=alert_topic,
        history=history_dir,
        out=out_dir,
        progress=tmp_path / "archive",
    )

    windows_df = spark.read.parquet(str(out_dir / "fleet_indicators"))
    ping_count, alert_count = windows_df.selectExpr(
        "sum(ping_count)", "sum(alert_count)"
    ).first()
    assert ping_count == spark.read.parquet(str(ping_topic)).count()
    assert alert_count == spark.read.parquet(str(history_dir)).count() > 0

    run("export-live", live=out_dir, out=tmp_path / "now")
    (dashboard,) = [
        json.loads(file.read_text())
        for file in list_data_files(tmp_path / "now/dashboard")
    ]
    (layer,) = [
        json.loads(file.read_text()) for file in list_data_files(tmp_path / "now/map")
    ]
    landed_df = spark.read.parquet(str(out_dir / "pings"))
    vehicle_count, latest_time = landed_df.selectExpr(
        "count(DISTINCT vehicle_id)", "max(gps_time)"
    ).first()
    assert dashboard["online_count"] > 0 and dashboard["latest_time"] == str(
        latest_time
    )
    assert layer["count"] == len(layer["features"]) == vehicle_count
    (alerts_file,) = list_data_files(tmp_path / "now/alerts")
    alert_seqs = [
        json.loads(line)["seq"] for line in alerts_file.read_text().splitlines()
    ]
    assert alert_seqs == sorted(alert_seqs, reverse=True) and len(alert_seqs) == min(
        alert_count, 50
    )

    run("compact-pings", landed=out_dir / "pings", table=tmp_path / "ping_history")
    assert spark.read.parquet(str(tmp_path / "ping_history")).count() == ping_count


def test_export_live_without_pings_writes_defaults_and_empty_map(run, tmp_path):
    run("export-live", live=tmp_path / "live", out=tmp_path)
    (dashboard_file,), (layer_file,) = (
        list_data_files(tmp_path / name) for name in ("dashboard", "map")
    )
    assert json.loads(dashboard_file.read_text())["status_dist"]["offline"] == 90
    assert (
        json.loads(layer_file.read_text()).items()
        >= {"count": 0, "features": []}.items()
    )


def test_connector_options_are_passed_to_kafka_and_jdbc(run, tmp_path):
    addresses = {
        "source": "kafka://broker/alerts",
        "history": "jdbc:example",
        "jdbc_table": "t",
    }
    options = {"kafka_option": "kafka.client.id=a=b", "jdbc_option": "batchsize=5"}
    with (
        patch.object(cli.KafkaTopic, "stream", lambda topic: topic),
        patch.object(cli.alerts, "archive_alerts") as mock_job,
    ):
        run("archive-alerts", out=tmp_path, progress=tmp_path, **addresses, **options)
    _, topic, sink, _ = mock_job.call_args.args
    assert (topic.options, sink.options) == (
        {"kafka.client.id": "a=b"},
        {"batchsize": "5"},
    )


def test_single_streaming_job_consumes_landed_pings(run, spark, odd_dir, tmp_path):
    paths = {"out": tmp_path, "progress": tmp_path / "progress"}
    run("land-pings", source=f"{odd_dir}/ping_messages.parquet", **paths)
    run("stream", "--final", job="online-sessions", pings=tmp_path / "pings", **paths)
    sessions_df = spark.read.parquet(str(tmp_path / "online_sessions"))
    ping_count = spark.read.parquet(str(tmp_path / "pings")).count()
    assert sessions_df.selectExpr("sum(ping_count)").first()[0] == ping_count


def test_merge_alerts_is_idempotent(run, spark, odd_dir, tmp_path):
    messages_path = f"{odd_dir}/alert_messages.parquet"
    history_dir = tmp_path / "history"
    counts = []
    for _ in range(2):
        run(
            "merge-alerts",
            messages=messages_path,
            history=history_dir,
            quarantine=tmp_path / "quarantine",
        )
        counts.append(spark.read.parquet(str(history_dir)).count())
    assert counts[0] == counts[1] > 0
    assert list_data_files(tmp_path / "quarantine")
