"""Current dashboard and map state, as persisted by the live job."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.functions.rules import FLEET_SIZE
from fleetbeat.functions.times import Instant, format_stored_time
from fleetbeat.operators import dashboard
from fleetbeat.sources.tables import VersionedTable
from fleetbeat.streaming.alerts import open_recent_alert_table
from fleetbeat.streaming.vehicles import open_position_table

# Indicators produced by each window type. Each type has its own writer and table.
WINDOW_INDICATORS = {
    "fleet": ["online_count", "avg_speed", "status"],
    "lines": ["top_lines"],
}


class LiveState:
    """The small serving tables under the live job's `out_dir`, readable from any session."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.positions = open_position_table(spark, out_dir)
        self.recent_alerts = open_recent_alert_table(spark, out_dir)
        schema = f"{schemas.STORE_WRITES_SCHEMA}, stored_at timestamp"
        self._last_writes = {
            name: VersionedTable(spark, f"{out_dir}/current_indicators/{name}", schema)
            for name in (*WINDOW_INDICATORS, "clock")
        }

    def record_windows(self, window_type: str, windows: DataFrame) -> None:
        self._record(
            window_type,
            dashboard.build_store_writes(windows, WINDOW_INDICATORS[window_type]),
        )

    def record_clock(self, pings: DataFrame) -> None:
        writes = pings.select(
            "seq",
            F.col("ingest_time").alias("written_at"),
            F.lit(dashboard.STORE_KEYS["latest_time"]).alias("store_key"),
            format_stored_time(F.col("gps_time")).alias("payload"),
        )
        self._record("clock", writes)

    def current_indicators(
        self,
        as_of: Instant | None = None,
        lifetime_seconds: int = dashboard.TTL_SECONDS,
    ) -> DataFrame:
        """Return the indicators and data clock unexpired at `as_of` (default: current feed time)."""
        writes = reduce(
            DataFrame.unionByName, map(VersionedTable.read, self._last_writes.values())
        )
        as_of = as_of or writes.agg(_feed_time().cast("string")).first()[0]
        return dashboard.current_indicators(writes, as_of, lifetime_seconds)

    def current_dashboard(self, fleet_size: int = FLEET_SIZE) -> DataFrame:
        """Return one row of dashboard values, using defaults for expired indicators."""
        payloads = [
            F.max(F.when(F.col("store_key") == key, F.col("payload"))).alias(name)
            for name, key in dashboard.STORE_KEYS.items()
        ]
        snapshot = (
            self.current_indicators()
            .agg(*payloads)
            .withColumn("as_of", F.current_timestamp())
        )
        return dashboard.assemble_dashboard(snapshot, fleet_size)

    def _record(self, name: str, writes: DataFrame) -> None:
        timestamped = writes.withColumn("stored_at", F.current_timestamp())
        self._last_writes[name].upsert(timestamped, ["store_key"])


def _feed_time() -> Column:
    """Return the latest `written_at` plus the time since it was stored, so replays work too."""
    latest_write = F.max(F.struct("written_at", "stored_at"))
    return latest_write["written_at"] + (
        F.current_timestamp() - latest_write["stored_at"]
    )
