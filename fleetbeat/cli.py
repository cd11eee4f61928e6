"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetbeat import schemas
from fleetbeat.functions.rules import FLEET_SIZE
from fleetbeat.jobs import archive as archive_jobs
from fleetbeat.jobs import serving
from fleetbeat.jobs.compaction import PingHistory
from fleetbeat.jobs.ingestion import ingest_exports
from fleetbeat.jobs.messages import merge_alert_topic
from fleetbeat.models import line_inference, ride_times, speed_anomalies, speed_forecast
from fleetbeat.queries.catalog import all_queries
from fleetbeat.session import build_session
from fleetbeat.sources.database import JdbcTable
from fleetbeat.sources.inputs import read_parquet, stream_parquet
from fleetbeat.sources.tables import AppendTable, Sink, publish
from fleetbeat.sources.topics import KafkaTopic, Topic, open_folder_topic
from fleetbeat.streaming import alerts, indicators, landing, vehicles
from fleetbeat.streaming.live_state import LiveState
from fleetbeat.streaming.monitor import start_monitor
from fleetbeat.streaming.runner import MAX_OUT_OF_ORDER_SECONDS, StreamRunner

KAFKA_SCHEME = "kafka://"

# Repeated KEY=VALUE options for a connector.
Settings = Sequence[str] | None

# Streaming jobs that read typed pings.
STREAMING_JOBS = {
    "online-count": indicators.publish_online_count,
    "traffic-speed": indicators.publish_traffic_speed,
    "status-distribution": indicators.publish_status_distribution,
    "top-lines": indicators.publish_top_lines,
    "active-fleet": indicators.publish_active_fleet,
    "corrected-indicators": indicators.correct_indicators,
    "distinct-pings": landing.land_distinct_pings,
    "positions": vehicles.track_positions,
    "clock": vehicles.track_clock,
    "online-sessions": vehicles.publish_online_sessions,
    "recent-alerts": alerts.track_recent_alerts,
    "alert-context": alerts.publish_alert_context,
}
MODELS = {
    "speed-forecast": speed_forecast,
    "ride-times": ride_times,
    "line-inference": line_inference,
    "speed-anomalies": speed_anomalies,
}

# Command parameters are exposed as CLI options; these are the argparse settings for each.
_KEY_VALUE_OPTION = {"action": "append", "metavar": "KEY=VALUE"}
OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the command `list`",
    },
    "job": {"choices": STREAMING_JOBS},
    "model": {"choices": MODELS},
    "pings": {"help": "Parquet table of typed pings"},
    "split": {
        "type": date.fromisoformat,
        "help": "first date that is held out of training",
    },
    "data": {"help": "folder that holds the input tables as <table>.parquet"},
    "out": {"help": "folder for the results"},
    "exports": {"help": "folder of GB18030 CSV exports"},
    "table": {"help": "folder of the ping table"},
    "landed": {"help": "the folder `pings` that `monitor` or `land-pings` writes"},
    "quarantine": {"help": "folder of the table for rejected input"},
    "archive": {"help": "Parquet table of raw history cells"},
    "writes": {"help": "Parquet table of logged store writes"},
    "start": {"type": datetime.fromisoformat, "help": "earliest GPS time to include"},
    "end": {"type": datetime.fromisoformat, "help": "latest GPS time to include"},
    "day": {"type": date.fromisoformat, "help": "the service day, as YYYY-MM-DD"},
    "first": {"help": "first minute, as HH:MM (default %(default)s)"},
    "last": {"help": "last minute, as HH:MM (default %(default)s)"},
    "fleet_size": {"type": int, "help": "vehicles in the fleet (default %(default)s)"},
    "source": {
        "help": f"topic to read: Parquet messages, or {KAFKA_SCHEME}SERVERS/TOPIC"
    },
    "messages": {"help": "Parquet table of alert messages"},
    "topic": {"help": f"topic to publish to: a folder, or {KAFKA_SCHEME}SERVERS/TOPIC"},
    "history": {
        "help": "folder of the alert history, or its JDBC URL with --jdbc-table"
    },
    "jdbc_table": {"help": "name of the history table in the database"},
    "progress": {"help": "folder in which the job remembers how far it has read"},
    "interval": {
        "help": "keep running, with a batch every e.g. '6 seconds'; else stop when done"
    },
    "final": {
        "action": "store_true",
        "help": "the feed is over for good: close the last windows",
    },
    "disorder_seconds": {
        "type": int,
        "help": "how long windows wait (default %(default)s)",
    },
    "live": {"help": "folder to which `monitor` writes"},
    "kafka_option": {
        **_KEY_VALUE_OPTION,
        "help": "for the Kafka connector, e.g. maxOffsetsPerTrigger=9000",
    },
    "jdbc_option": {
        **_KEY_VALUE_OPTION,
        "help": "for the JDBC writer, e.g. batchsize=5000",
    },
}


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a predefined query, then write its result or show the first rows."""
    result = all_queries()[name](spark, data)
    if out:
        publish(result, out)
    else:
        result.show()


def ingest(spark: SparkSession, exports: str, table: str, quarantine: str) -> None:
    """Load new CSV exports into a date-partitioned ping table."""
    ingest_exports(spark, exports, table, quarantine)


def compact_pings(spark: SparkSession, landed: str, table: str) -> None:
    """Compact landed pings into a date-partitioned history and list batches safe to delete."""
    history = PingHistory(AppendTable(spark, landed, schemas.PINGS_SCHEMA), table)
    history.compact()
    for batch in history.spent_batches():
        print(f"{landed}/batch={batch}")


def backfill(
    spark: SparkSession,
    archive: str,
    out: str,
    start: datetime | None = None,
    end: datetime | None = None,
    topic: str | None = None,
    kafka_option: Settings = None,
) -> None:
    """Write the archive as time-ordered ping messages and optionally publish them to a topic."""
    result = archive_jobs.backfill_topic(_archive(spark, archive), out, start, end)
    if topic:
        _open_topic(spark, topic, kafka_option).append(result.as_live_messages())


def replay_dashboard(
    spark: SparkSession, archive: str, out: str, fleet_size: int = FLEET_SIZE
) -> None:
    """Recompute the live dashboard's per-minute state from the archive."""
    dashboards = archive_jobs.replay_dashboard(
        _archive(spark, archive), out, fleet_size
    )
    publish(dashboards, f"{out}/dashboard")


def snapshot_dashboard(
    spark: SparkSession, archive: str, out: str, day: date, fleet_size: int = FLEET_SIZE
) -> None:
    """Write per-minute indicator snapshots for one service day."""
    archive_jobs.snapshot_dashboard(
        _archive(spark, archive), out, day, fleet_size=fleet_size
    )


def map_playback(
    spark: SparkSession,
    archive: str,
    out: str,
    day: date,
    first: str = archive_jobs.FIRST_FRAME,
    last: str = archive_jobs.LAST_FRAME,
) -> None:
    """Write per-minute map frames for one service day as GeoJSON."""
    archive_jobs.map_playback(_archive(spark, archive), out, day, first, last)


def export_dashboards(spark: SparkSession, writes: str, out: str) -> None:
    """Export one JSON dashboard per minute from the indicator write log."""
    serving.export_dashboards(
        read_parquet(spark, writes, schemas.STORE_WRITES_SCHEMA), out
    )


def export_map(spark: SparkSession, writes: str, out: str) -> None:
    """Export the current map as GeoJSON files from the position write log."""
    serving.export_map_layer(
        read_parquet(spark, writes, schemas.STORE_WRITES_SCHEMA), out
    )


def export_live(
    spark: SparkSession, live: str, out: str, fleet_size: int = FLEET_SIZE
) -> None:
    """Export the live job's current dashboard and alerts as JSON, and its map as GeoJSON."""
    serving.export_live_view(LiveState(spark, live), out, fleet_size)


def merge_alerts(
    spark: SparkSession, messages: str, history: str, quarantine: str
) -> None:
    """Merge alerts from a replayed topic into the alert history, skipping existing ones."""
    table = AppendTable(spark, history, schemas.ALERT_HISTORY_SCHEMA)
    merge_alert_topic(
        read_parquet(spark, messages, schemas.TEXT_MESSAGES_SCHEMA), table, quarantine
    )


def backtest(
    spark: SparkSession, model: str, pings: str, split: date, out: str
) -> None:
    """Train and save a model, then write its predictions and errors for the held-out dates."""
    MODELS[model].backtest(read_parquet(spark, pings, schemas.PINGS_SCHEMA), split, out)


def monitor(
    spark: SparkSession,
    source: str,
    topic: str,
    out: str,
    progress: str,
    interval: str | None = None,
    fleet_size: int = FLEET_SIZE,
    final: bool = False,
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
    kafka_option: Settings = None,
) -> None:
    """Run the live job: derive indicators, alerts, positions and the event-time clock from pings."""
    messages = _read_message_stream(spark, source, kafka_option, "latest")
    job_args = (messages, _open_topic(spark, topic, kafka_option), out, fleet_size)
    runner = StreamRunner(spark, progress, interval, disorder_seconds)
    _run_stream(runner, final, start_monitor, *job_args)


def stream(
    spark: SparkSession,
    job: str,
    pings: str,
    out: str,
    progress: str,
    interval: str | None = None,
    final: bool = False,
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> None:
    """Incrementally update a single table by streaming from a table of typed pings."""
    runner = StreamRunner(spark, progress, interval, disorder_seconds)
    _run_stream(
        runner,
        final,
        STREAMING_JOBS[job],
        stream_parquet(spark, pings, schemas.PINGS_SCHEMA),
        out,
    )


def land_pings(
    spark: SparkSession,
    source: str,
    out: str,
    progress: str,
    interval: str | None = None,
    kafka_option: Settings = None,
) -> None:
    """Decode ping messages into a typed table and quarantine undecodable ones."""
    with StreamRunner(spark, progress, interval) as runner:
        landing.land_pings(
            runner, _read_message_stream(spark, source, kafka_option), out
        )


def archive_alerts(
    spark: SparkSession,
    source: str,
    history: str,
    out: str,
    progress: str,
    interval: str | None = None,
    jdbc_table: str | None = None,
    jdbc_option: Settings = None,
    kafka_option: Settings = None,
) -> None:
    """Append every decodable message from the alert topic to the alert history."""
    messages = _read_message_stream(spark, source, kafka_option)
    sink = _open_alert_history_sink(spark, history, jdbc_table, jdbc_option)
    with StreamRunner(spark, progress, interval) as runner:
        alerts.archive_alerts(runner, messages, sink, out)


def deliver_alerts(
    spark: SparkSession,
    source: str,
    topic: str,
    history: str,
    out: str,
    progress: str,
    interval: str | None = None,
    jdbc_table: str | None = None,
    jdbc_option: Settings = None,
    kafka_option: Settings = None,
) -> None:
    """Publish speed alerts from ping messages to the alert topic, then append them to the history."""
    messages = _read_message_stream(spark, source, kafka_option, "latest")
    sink = _open_alert_history_sink(spark, history, jdbc_table, jdbc_option)
    with StreamRunner(spark, progress, interval) as runner:
        alerts.deliver_alerts(
            runner, messages, _open_topic(spark, topic, kafka_option), sink, out
        )


COMMANDS = (
    query,
    ingest,
    compact_pings,
    backfill,
    replay_dashboard,
    snapshot_dashboard,
    map_playback,
    export_dashboards,
    export_map,
    export_live,
    merge_alerts,
    backtest,
    monitor,
    stream,
    land_pings,
    archive_alerts,
    deliver_alerts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fleetbeat", description="Bus fleet telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if options.get("final") and options["interval"]:
        parser.error("a job that keeps running can't be --final")
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:32}{query_fn.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetbeat").setLevel(logging.INFO)
    command(build_session(f"fleetbeat {command.__name__}"), **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[parameter.name],
        )


def _run_stream(runner: StreamRunner, final: bool, job: Callable, *job_args) -> None:
    with runner:
        job(runner, *job_args)
        if final:
            runner.catch_up()
            runner.end_feed()
            job(runner, *job_args)


def _archive(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.ARCHIVE_SCHEMA)


def _open_topic(
    spark: SparkSession, address: str, settings: Settings, start: str = "earliest"
) -> Topic:
    if not address.startswith(KAFKA_SCHEME):
        return open_folder_topic(spark, address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, name, start, _parse_settings(settings))


def _read_message_stream(
    spark: SparkSession, address: str, settings: Settings, start: str = "earliest"
) -> DataFrame:
    if address.startswith(KAFKA_SCHEME):
        return _open_topic(spark, address, settings, start).stream()
    return stream_parquet(spark, address, schemas.BINARY_MESSAGES_SCHEMA)


def _open_alert_history_sink(
    spark: SparkSession, address: str, jdbc_table: str | None, settings: Settings
) -> Sink:
    if jdbc_table:
        return JdbcTable(address, jdbc_table, options=_parse_settings(settings))
    return AppendTable(spark, address, schemas.ALERT_HISTORY_SCHEMA)


def _parse_settings(settings: Settings) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings or ())
