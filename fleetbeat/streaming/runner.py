"""Lifecycle management for a job's streaming queries."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetbeat.session import temporary_settings
from fleetbeat.streaming.settings import get_query_settings
from fleetbeat.streaming.watermark import Watermark

MAX_OUT_OF_ORDER_SECONDS = 5
HEARTBEAT_SECONDS = 10

BatchHandler = Callable[[DataFrame, str], object]


class StreamRunner:
    """Context manager that runs a job's queries, each with a checkpoint under `progress_dir`.

    Without a trigger `interval`, queries process the available data and stop. With one, such as
    `"6 seconds"`, they run until one fails or the process is interrupted. In both cases, a later
    run with the same directory resumes from the checkpoints.

    Windows stay open for an extra `disorder_seconds` to tolerate out-of-order ingestion times
    across batches. While running queries are idle, a heartbeat every `heartbeat_seconds` advances
    their watermarks with the wall clock so that windows still close.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress_dir: str,
        interval: str | None = None,
        disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
        heartbeat_seconds: float = HEARTBEAT_SECONDS,
    ):
        self.spark = spark
        self._progress_dir = progress_dir
        self._interval = interval
        self._disorder_seconds = disorder_seconds
        self._heartbeat_seconds = heartbeat_seconds
        self._settings = get_query_settings(spark, progress_dir)
        self._running: dict[str, StreamingQuery] = {}
        self._watermarks: dict[str, Watermark] = {}
        self._feed_ends = False

    def __enter__(self) -> "StreamRunner":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            while exc_value is None and self._running:
                self.poll()
        finally:
            self.stop()

    def start(self, name: str, stream: DataFrame, handle_batch: BatchHandler) -> None:
        """Call `handle_batch(batch_df, batch_name)` per micro-batch; retries reuse the name."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handle_batch(batch_df, f"{query_id}-{batch_id:012d}")

        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with temporary_settings(self.spark, self._settings):
            self._running[name] = writer.start(
                checkpointLocation=f"{self._progress_dir}/{name}"
            )

    def watermark(
        self, name: str, window_seconds: int, delay_seconds: int = 0
    ) -> Watermark:
        """Create and register the watermark for query `name`, before the query starts."""
        total_delay = delay_seconds + self._disorder_seconds
        watermark = Watermark(
            self.spark, f"{self._progress_dir}/{name}", total_delay, window_seconds
        )
        if self._feed_ends:
            watermark.close_all()
        self._watermarks[name] = watermark
        return watermark

    def end_feed(self) -> None:
        """Signal end of input: queries started after this read a final batch and close all windows.

        If a source limits its batch size, run the job until it has caught up before calling this.
        """
        self._feed_ends = True

    def catch_up(self) -> None:
        """Wait for started queries to finish before the next stage. No-op with a trigger interval."""
        while not self._interval and self._running:
            self.poll()

    def poll(self) -> None:
        """Wait briefly for each query, raising any failure, and send heartbeats if all are idle."""
        for name, query in list(self._running.items()):
            if query.awaitTermination(0.25):
                del self._running[name]
        data_available = (
            query.status["isDataAvailable"] for query in self._running.values()
        )
        if self._interval and not any(data_available):
            for name in self._running.keys() & self._watermarks.keys():
                self._watermarks[name].beat(
                    self._running[name], self._heartbeat_seconds
                )

    def is_done(self) -> bool:
        return not self._running

    def consumed_before(self, names: Iterable[str]) -> float:
        """Return a Unix time cutoff: the named running queries have committed all older files."""
        return min(map(self._consumed_before, names))

    def stop(self) -> None:
        for query in self._running.values():
            query.stop()

    def _consumed_before(self, name: str) -> float:
        if name not in self._running:
            return 0
        # Skip the first batch of a run, which may be a retry of one planned long ago.
        batches = self._running[name].recentProgress[1:]
        start_times = [batch.timestamp.replace("Z", "+00:00") for batch in batches]
        return datetime.fromisoformat(start_times[-1]).timestamp() if start_times else 0


def parse_batch_id(batch_name: str) -> int:
    return int(batch_name.rpartition("-")[2])
