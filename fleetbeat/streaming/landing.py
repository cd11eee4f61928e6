"""Ingest the raw ping topic into validated ping tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.operators.feed import PING_KEYS, deduplicate_pings
from fleetbeat.operators.messages import (
    get_accepted_pings,
    decode_pings,
    get_rejected_messages,
)
from fleetbeat.plans.reuse import broadcast_if_small, cached
from fleetbeat.plans.tasks import ensure_min_partitions
from fleetbeat.sources.tables import AppendTable, RollingTable
from fleetbeat.sources.topics import assign_sequence_numbers
from fleetbeat.streaming.runner import BatchHandler, StreamRunner


@dataclass(frozen=True)
class LandingTables:
    pings: AppendTable | RollingTable
    quarantine: AppendTable


def consume_pings(
    runner: StreamRunner, messages: DataFrame, out_dir: str, handle_pings: BatchHandler
) -> AppendTable:
    """Decode messages, pass valid pings to `handle_pings` and return the quarantine table."""
    quarantine = AppendTable(
        runner.spark, f"{out_dir}/ping_quarantine", schemas.REJECTED_MESSAGES_SCHEMA
    )

    def route_batch(batch_messages: DataFrame, batch: str) -> None:
        with cached(
            decode_pings(ensure_min_partitions(assign_sequence_numbers(batch_messages)))
        ) as decoded:
            quarantine.append(get_rejected_messages(decoded, "pings"), batch)
            handle_pings(get_accepted_pings(decoded), batch)

    runner.start("decode_pings", messages, route_batch)
    return quarantine


def land_pings(
    runner: StreamRunner, messages: DataFrame, out_dir: str
) -> LandingTables:
    """Write each message exactly once, to either the typed ping table or the quarantine table."""
    pings = AppendTable(runner.spark, f"{out_dir}/pings", schemas.PINGS_SCHEMA)
    return LandingTables(pings, consume_pings(runner, messages, out_dir, pings.append))


def land_distinct_pings(
    runner: StreamRunner, pings: DataFrame, out_dir: str
) -> AppendTable:
    """Deduplicate pings into a date-partitioned table, keeping the first per vehicle and GPS time.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Instead,
    each batch looks up its keys in the affected date partitions of the target table.
    """
    schema = f"{schemas.PINGS_SCHEMA}, service_date date"
    table = AppendTable(
        runner.spark, f"{out_dir}/distinct_pings", schema, ["service_date"]
    )

    def append_new_pings(batch_pings: DataFrame, batch: str) -> None:
        dated_pings = batch_pings.withColumn("service_date", F.to_date("gps_time"))
        if not table.has_batches():
            table.append(deduplicate_pings(dated_pings), batch)
            return
        with cached(deduplicate_pings(dated_pings)) as deduplicated:
            keys = broadcast_if_small(deduplicated.select(*PING_KEYS))
            existing = table.read_partitions_of(deduplicated).join(
                keys, list(PING_KEYS), "semi"
            )
            table.append(deduplicated.join(existing, list(PING_KEYS), "anti"), batch)

    runner.start("distinct_pings", pings, append_new_pings)
    return table
