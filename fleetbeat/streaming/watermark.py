"""Advance a query's watermark on new pings, on idle heartbeats or at the end of input."""

import json
import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetbeat.functions.times import timestamp_literal
from fleetbeat.sources.filesystem import AtomicFolder
from fleetbeat.sources.tables import AppendTable

END_OF_TIME = "9999-12-01"


class Watermark:
    """The watermark of one query, driven by pings and a table of synthetic heartbeat rows (ticks).

    It lags the maximum event time by `delay_seconds`. `window_seconds` is the maximum window
    duration.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        delay_seconds: int,
        window_seconds: int,
    ):
        self._spark = spark
        self._checkpoint = AtomicFolder(spark, checkpoint_dir)
        self._ticks = AppendTable(spark, f"{checkpoint_dir}_ticks", "tick timestamp")
        self._delay_seconds = delay_seconds
        self._window_seconds = window_seconds
        self._last_tick: str | None = None
        self._newest_ping = self._heard_at = self._feed_time = 0.0

    def apply(self, stream: DataFrame, time_column: str) -> DataFrame:
        ticks = self._ticks.stream().withColumn(time_column, F.col("tick"))
        with_ticks = stream.unionByName(ticks, allowMissingColumns=True)
        # The filter must reference the event-time column, or it may be pushed below the watermark.
        is_tick = F.col(time_column).eqNullSafe(F.col("tick"))
        return with_ticks.withWatermark(
            time_column, f"{self._delay_seconds} seconds"
        ).filter(~is_tick)

    def closed_before(self, batch_id: int) -> Column:
        """Return the late-data cutoff: the previous batch's watermark, from the offset log."""
        if batch_id == 0:
            return F.timestamp_millis(F.lit(0))
        metadata = self._checkpoint.read_text(f"offsets/{batch_id - 1}").splitlines()[1]
        return F.timestamp_millis(F.lit(json.loads(metadata)["batchWatermarkMs"]))

    def close_all(self) -> None:
        self._tick(timestamp_literal(END_OF_TIME), "end")

    def beat(self, idle_query: StreamingQuery, interval_seconds: float) -> None:
        """Emit ticks that advance event time with the wall clock until all windows have closed."""
        progress = idle_query.lastProgress
        watermark_iso = progress.eventTime.get("watermark") if progress else None
        watermark = (
            datetime.fromisoformat(watermark_iso.replace("Z", "+00:00")).timestamp()
            if watermark_iso
            else 0
        )
        lead_seconds = round(watermark + self._delay_seconds - self._feed_time, 2)
        if not watermark or lead_seconds < 0:
            return
        if lead_seconds > 0:
            self._newest_ping = self._feed_time = watermark + self._delay_seconds
            self._heard_at = time.monotonic()
        tick_time = self._newest_ping + time.monotonic() - self._heard_at
        all_closed = watermark > self._newest_ping + self._window_seconds
        if tick_time >= self._feed_time + interval_seconds and not all_closed:
            # The query has already consumed the previous tick, so it is safe to remove.
            self._ticks.withdraw(self._last_tick)
            self._last_tick, self._feed_time = (
                self._tick(F.timestamp_seconds(F.lit(tick_time))),
                tick_time,
            )

    def _tick(self, timestamp: Column, batch: str | None = None) -> str:
        tick_df = self._spark.range(1, numPartitions=1).select(timestamp.alias("tick"))
        return self._ticks.append(tick_df, batch)
