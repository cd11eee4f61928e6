"""Queries on the GPS archive exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.jobs import archive as jobs
from fleetbeat.jobs.ingestion import ingest_exports
from fleetbeat.operators import alerts, archive
from fleetbeat.plans.reuse import new_scratch_path
from fleetbeat.queries.periods import PERIOD_END, PERIOD_START, SERVICE_DAY
from fleetbeat.sources.deliveries import unpack_exports
from fleetbeat.sources.exports import read_exports
from fleetbeat.sources.inputs import read_input, read_raw_input


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields of all delivered CSV exports, regardless of column order."""
    export_dir = _unpack_delivered_exports(spark, data_dir)
    return read_exports(spark, export_dir, encoded_names=True).drop("file_path")


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV exports into a date-partitioned ping table and return its rows."""
    out_dir = new_scratch_path(spark, "ingest")
    export_dir = _unpack_delivered_exports(spark, data_dir)
    output_paths = (f"{out_dir}/pings", f"{out_dir}/quarantine")
    tables = ingest_exports(spark, export_dir, *output_paths, encoded_names=True)
    return tables.pings.read().drop("file_path", "line_code")


def normalize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archive rows to typed pings, dropping rows with an unparseable required field."""
    return archive.normalize_archive(read_raw_input(spark, data_dir, "gps_archive"))


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows that fail normalization, with their invalid columns."""
    rejects = archive.get_archive_rejects(
        read_raw_input(spark, data_dir, "gps_archive")
    )
    return rejects.select("row_no", "bad_columns", "first_bad_value")


def repair_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archive rows to typed pings, replacing invalid coordinates and speeds with 0."""
    return archive.repair_archive(read_raw_input(spark, data_dir, "gps_archive"))


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's size, earliest timestamp and how much falls in the default period."""
    raw_df = read_input(spark, data_dir, "gps_archive")
    return archive.profile_archive(raw_df, PERIOD_START, PERIOD_END)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full archive as ping messages in time order and read them back."""
    raw_df = read_raw_input(spark, data_dir, "gps_archive")
    published = jobs.backfill_topic(
        raw_df, new_scratch_path(spark, "backfill")
    ).messages
    payload_schema = (
        "chehao string, gpsTime string, lat double, lng double, speed double, "
        "line string, station string"
    )
    payload_fields = F.inline(F.array(F.from_json("payload", payload_schema)))
    parsed_df = published.select("row_no", "send_order", payload_fields, "payload")
    return parsed_df.withColumnRenamed("gpsTime", "gps_time_text")


def archive_replay_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the live dashboard for each minute, including stale and expired values."""
    raw_df = read_raw_input(spark, data_dir, "gps_archive")
    return jobs.replay_dashboard(raw_df, new_scratch_path(spark, "replay"))


def archive_snapshot_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four indicators around each minute of one service day."""
    raw_df = read_raw_input(spark, data_dir, "gps_archive")
    return jobs.snapshot_dashboard(
        raw_df, new_scratch_path(spark, "snapshots"), SERVICE_DAY
    )


def archive_map_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's map marker for every minute of one service day."""
    raw_df = read_raw_input(spark, data_dir, "gps_archive")
    return jobs.map_playback(raw_df, new_scratch_path(spark, "playback"), SERVICE_DAY)


def driver_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bus drivers by speeding frequency for each day."""
    raw_df = read_raw_input(spark, data_dir, "gps_archive").withColumn(
        "driver", F.col("jiashiyuan")
    )
    return alerts.build_driver_alert_report(archive.normalize_archive(raw_df))


def _unpack_delivered_exports(spark: SparkSession, data_dir: str) -> str:
    files = read_input(spark, data_dir, "archive_files")
    return unpack_exports(files, new_scratch_path(spark, "exports"))
