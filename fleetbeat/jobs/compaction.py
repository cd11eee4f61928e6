"""Compaction of small streaming batches into a ping history with a few files per date partition."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import stage_as_parquet
from fleetbeat.sources.tables import AppendTable, PartitionedTable, Snapshot


class PingHistory:
    """Compacted pings of one landing table, stored at `path` and partitioned by `service_date`.

    `service_date` is derived from `gps_time`. The commit that adds a batch's rows also marks the
    batch as compacted, so even if a run fails, each ping is either in the history or in a pending
    batch. Files of compacted batches are no longer read. The landing job still owns them, so
    cleanup is left to its retention policy.
    """

    def __init__(self, landed: AppendTable, path: str):
        self.landed = landed
        self._date = F.to_date("gps_time")
        self._days = PartitionedTable(
            landed.spark, path, landed.schema, "service_date", self._date
        )

    def compact(self) -> None:
        """Merge pending batches into the history, rewriting only the affected date partitions."""
        batches = self.landed.batches()
        snapshot = self._days.snapshot()
        if not set(batches).issubset(snapshot.sources):
            self._days.merge(
                snapshot, self._waiting(batches, snapshot), sources=batches
            )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return each landed ping once, compacted or not, pruning history partitions to `dates`."""
        # List batches first, so a batch compacted and deleted concurrently is in the snapshot.
        batches = self.landed.batches()
        snapshot = self._days.snapshot()
        pings = self._days.read(snapshot, dates).unionByName(
            self._waiting(batches, snapshot)
        )
        dated_pings = pings.withColumn("service_date", self._date)
        return (
            dated_pings
            if dates is None
            else dated_pings.filter(self._date.isin(list(dates)))
        )

    def spent_batches(self) -> list[str]:
        """Return the compacted batches that are safe to delete.

        The latest batch is excluded because the writer uses it to track progress.
        """
        return sorted(
            set(self.landed.batches()[:-1]).intersection(self._days.snapshot().sources)
        )

    def _waiting(self, batches: list[str], snapshot: Snapshot) -> DataFrame:
        return self.landed.read_batches(
            sorted(set(batches).difference(snapshot.sources))
        )


def land_and_compact(pings: DataFrame, history: PingHistory) -> None:
    """Land stored pings in hourly batches by `ingest_time`, compacting after each ingest date."""
    staged_pings = stage_as_parquet(
        pings.withColumn("ingest_date", F.to_date("ingest_time")), "ingest_date"
    )
    ingest_hour = F.date_format("ingest_time", "yyyy-MM-dd-HH")
    for (ingest_date,) in (
        staged_pings.select("ingest_date")
        .distinct()
        .sort("ingest_date")
        .toLocalIterator()
    ):
        history.landed.append_each(
            staged_pings.filter(F.col("ingest_date") == ingest_date), ingest_hour
        )
        history.compact()
