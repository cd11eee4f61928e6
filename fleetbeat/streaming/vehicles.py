"""The live state of the fleet: positions, the data clock and online sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.functions.times import SessionWindows, format_stored_time
from fleetbeat.operators.positions import latest_positions
from fleetbeat.sources.tables import AppendTable, KeyedTable, VersionedTable
from fleetbeat.streaming.runner import StreamRunner
from fleetbeat.streaming.windowed import start_windowed_aggregation


def open_position_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = (
        "vehicle_id string, seq bigint, gps_time timestamp, lng double, lat double, speed double, "
        "line string, status string"
    )
    return KeyedTable(spark, f"{out_dir}/positions", schema, ["vehicle_id"])


def track_positions(runner: StreamRunner, pings: DataFrame, out_dir: str) -> KeyedTable:
    """Upsert each vehicle's latest map position, by arrival order. Rows never expire."""
    table = open_position_table(runner.spark, out_dir)
    updates = pings.drop("station", "ingest_time")
    runner.start("positions", updates, lambda df, _: table.upsert(latest_positions(df)))
    return table


def track_clock(runner: StreamRunner, pings: DataFrame, out_dir: str) -> VersionedTable:
    """Maintain a single-row table with the GPS time of the most recently received ping."""
    schema = "seq bigint, latest_time timestamp, stored_text string"
    table = VersionedTable(runner.spark, f"{out_dir}/clock", schema)

    def update_clock(batch_df: DataFrame, batch: str) -> None:
        candidates = batch_df.unionByName(table.read().drop("stored_text"))
        latest = candidates.orderBy(F.desc("seq")).limit(1)
        table.replace(
            latest.withColumn("stored_text", format_stored_time(F.col("latest_time")))
        )

    runner.start(
        "clock", pings.selectExpr("seq", "gps_time AS latest_time"), update_clock
    )
    return table


def publish_online_sessions(
    runner: StreamRunner, pings: DataFrame, out_dir: str, max_gap_seconds: int = 120
) -> AppendTable:
    """Sessionize pings by vehicle and append each session once it closes.

    Sessions are merged within input partitions first, reducing the shuffle for high-volume vehicles.
    """
    sessions = SessionWindows("ingest_time", max_gap_seconds)

    def summarize_sessions(df: DataFrame) -> DataFrame:
        summaries = df.groupBy("vehicle_id", sessions.column()).agg(
            F.min("ingest_time").alias("first_seen"),
            F.max("ingest_time").alias("last_seen"),
            F.count("*").alias("ping_count"),
            F.count_if(F.col("speed") > 0).alias("moving_pings"),
        )
        return summaries.drop("session_window")

    table = AppendTable(
        runner.spark, f"{out_dir}/online_sessions", summarize_sessions(pings).schema
    )
    start_windowed_aggregation(
        runner,
        "online_sessions",
        pings,
        out_dir,
        sessions,
        summarize_sessions,
        table.append,
    )
    return table
