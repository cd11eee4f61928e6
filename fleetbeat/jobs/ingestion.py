"""Incremental ingestion of CSV exports into the ping table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat import schemas
from fleetbeat.operators.archive import split_archive
from fleetbeat.plans.reuse import broadcast_if_small, materialize
from fleetbeat.plans.tasks import run_concurrently
from fleetbeat.sources.exports import (
    list_exports,
    read_exports,
    find_unreadable_file_names,
)
from fleetbeat.sources.tables import AppendTable

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "file_path string, file_size bigint, modified_at timestamp, redelivered boolean"
)


@dataclass(frozen=True)
class IngestionResult:
    """Output tables of an ingestion run. `unread` names the files that could not be read."""

    pings: AppendTable
    quarantine: AppendTable
    manifest: AppendTable
    unread: list[str]


def ingest_exports(
    spark: SparkSession,
    exports_dir: str,
    table_path: str,
    quarantine_path: str,
    encoded_names: bool = False,
) -> IngestionResult:
    """Load CSV exports into a date-partitioned ping table and quarantine invalid records.

    A manifest next to the table tracks each file's path, size and modification time, so only new
    or changed files are read. For a changed file, only records not yet loaded from it are appended.

    Each run first registers its files as a manifest batch, then writes that batch to the ping and
    quarantine tables. If a run is interrupted, the next one completes the batch.
    """
    export_files = list_exports(spark, exports_dir)
    tables = IngestionResult(
        AppendTable(
            spark,
            table_path,
            schemas.INGESTED_PINGS_SCHEMA,
            partition_by=["service_date"],
        ),
        AppendTable(spark, quarantine_path, schemas.REJECTED_RECORDS_SCHEMA),
        AppendTable(spark, f"{str(table_path).rstrip('/')}_manifest", MANIFEST_SCHEMA),
        find_unreadable_file_names(spark, exports_dir),
    )
    _register_new_files(export_files, tables.manifest)
    loaded_batches = set(tables.pings.batches()) & set(tables.quarantine.batches())
    for batch in tables.manifest.batches():
        if batch not in loaded_batches:
            files = tables.manifest.read(batch)
            records = read_exports(
                spark, exports_dir, only=files, encoded_names=encoded_names
            )
            _load_batch(records, files.filter("redelivered"), tables, batch)
    return tables


def _register_new_files(files: DataFrame, manifest: AppendTable) -> None:
    batch_count = len(manifest.batches())
    new_files = files.withColumn("redelivered", F.lit(False))
    if batch_count:
        registered_files = manifest.read()
        seen_paths = registered_files.select(
            "file_path", F.lit(True).alias("redelivered")
        ).distinct()
        new_files = files.join(registered_files, files.columns, "anti").join(
            seen_paths, "file_path", "left"
        )
        new_files = materialize(new_files.fillna({"redelivered": False}))
        file_count, changed_count = new_files.agg(
            F.count("*"), F.count_if("redelivered")
        ).first()
        log.info(
            "%d exports are new and %d have changed",
            file_count - changed_count,
            changed_count,
        )
        if not file_count:
            return
    manifest.append(new_files.hint("rebalance"), f"load-{batch_count:09d}")


def _load_batch(
    records: DataFrame,
    redelivered_files: DataFrame,
    tables: IngestionResult,
    batch: str,
) -> None:
    valid_df, rejected_df = split_archive(records)
    valid_df = valid_df.withColumn("service_date", F.to_date("gps_time"))
    if not redelivered_files.isEmpty():
        file_paths = broadcast_if_small(redelivered_files.select("file_path"))
        valid_df = _exclude_stored_rows(valid_df, tables.pings, file_paths)
        rejected_df = _exclude_stored_rows(rejected_df, tables.quarantine, file_paths)
    # Rebalance to avoid writing many small files.
    run_concurrently(
        records.sparkSession,
        lambda: tables.quarantine.append(rejected_df.hint("rebalance"), batch),
        lambda: tables.pings.append(valid_df.hint("rebalance", "service_date"), batch),
    )


def _exclude_stored_rows(
    df: DataFrame, table: AppendTable, file_paths: DataFrame
) -> DataFrame:
    existing_df = table.read().join(file_paths, "file_path", "semi")
    return df.select(existing_df.columns).exceptAll(existing_df)
