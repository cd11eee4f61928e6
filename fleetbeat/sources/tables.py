"""Tables stored as plain Parquet folders, with writes that are safe to retry after any failure.

Every write is committed atomically to a new subfolder, so readers never see partial output and
data from earlier runs is never overwritten. Each table supports a single writer at a time.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.reuse import cached
from fleetbeat.sources.filesystem import AtomicFolder, literal
from fleetbeat.sources.inputs import read_parquet, stream_parquet

# How long a superseded version is retained so that in-flight reads can finish.
RETENTION_SECONDS = 900


class Sink(Protocol):
    def append(self, df: DataFrame, batch: str | None = None) -> object:
        """Append rows. `batch` is an idempotency key for sinks that can detect retries."""


class AppendTable:
    """A table appended to in named batches, stored as `<path>/batch=<name>/`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = _to_struct_type(schema)
        self._folder = AtomicFolder(spark, path)
        self._partition_by = list(partition_by)
        if any(self._folder.children("*.parquet")):
            # Spark's readers would silently skip top-level files once batch subfolders exist.
            raise ValueError(
                f"move the files in {path} into a subfolder such as batch=initial"
            )

    def append(self, df: DataFrame, batch: str | None = None) -> str:
        """Append rows and return the batch name. This is a no-op if the batch already exists."""
        batch = batch or uuid.uuid4().hex
        writer = _conform_to_schema(df, self.schema).write.partitionBy(
            self._partition_by
        )
        self._folder.publish(f"batch={batch}", writer.parquet)
        return batch

    def append_each(self, df: DataFrame, batch: Column) -> None:
        """Append one batch per distinct value of `batch`, in a single pass over `df`."""
        batched = df.select(*self.schema.names, batch.alias("batch")).hint(
            "rebalance", "batch"
        )
        writer = batched.to(self._schema_with_batch()).write.partitionBy(
            "batch", *self._partition_by
        )
        self._folder.publish_each("batch=*", writer.parquet)

    def has_batches(self) -> bool:
        return any(self._folder.children("batch=*"))

    def batches(self) -> list[str]:
        return sorted(
            name.removeprefix("batch=") for name in self._folder.children("batch=*")
        )

    def withdraw(self, batch: str) -> None:
        """Delete a batch only if this instance appended it."""
        self._folder.withdraw(f"batch={batch}")

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        path = (
            self._folder.path if batch is None else f"{self._folder.path}/batch={batch}"
        )
        return read_parquet(self.spark, path, self.schema).select(self.schema.names)

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Read the given batches without partition discovery, so partition columns are null."""
        paths = [f"{self._folder.path}/batch={batch}" for batch in batches]
        return _read_folders(self.spark, paths, self.schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows whose partition values, such as dates, appear in `df`."""
        existing = self.read()
        for name in self._partition_by:
            partition_values = df.select(F.collect_set(name)).scalar()
            existing = existing.filter(F.array_contains(partition_values, F.col(name)))
        return existing

    def read_with_batch(self) -> DataFrame:
        """Read all rows, with a `batch` column holding each row's batch name."""
        schema = self._schema_with_batch()
        return read_parquet(self.spark, self._folder.path, schema).select(schema.names)

    def stream(self) -> DataFrame:
        """Stream an unpartitioned table in whole batches, starting from the first."""
        return stream_parquet(self.spark, self._folder.path, self.schema)

    def _schema_with_batch(self) -> StructType:
        return StructType(list(self.schema)).add("batch", "string")


class RollingTable:
    """An append-only table whose recent batches can be streamed at a constant cost as it grows.

    Batches are named in ascending order and written to `<path>_recent`. `compact` merges them into
    one batch of the date-partitioned archive at `path`, which streams never need to list.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time_column: str
    ):
        self._recent = AppendTable(spark, f"{path}_recent", schema)
        archive_schema = StructType(list(self._recent.schema)).add("date", "date")
        self._archive = AppendTable(spark, path, archive_schema, ["date"])
        self._date = F.to_date(time_column)
        self._appended_at: dict[str, float] = {}

    def append(self, df: DataFrame, batch: str) -> None:
        self._recent.append(df, batch)
        self._appended_at[batch] = time.time()

    def waiting_batches(self) -> int:
        """Return the number of batches this instance has appended but not yet compacted."""
        return len(self._appended_at)

    def stream(self) -> DataFrame:
        return self._recent.stream()

    def read(self) -> DataFrame:
        recent = self._recent.read_batches(self._not_archived())
        return self._archive.read().drop("date").unionByName(recent)

    def compact(self, consumed_before: float = math.inf) -> None:
        """Archive the batches appended before the Unix time `consumed_before`.

        All streams must have read up to that time. The compacted batch is named after its last
        input batch, so no batch is archived twice.
        """
        pending = self._not_archived()
        batches = [
            name for name in pending if self._appended_at.get(name, 0) < consumed_before
        ]
        if batches:
            df = self._recent.read_batches(batches).withColumn("date", self._date)
            self._archive.append(df.hint("rebalance", "date"), batches[-1])
        for name in batches:
            self._recent.withdraw(name)
            self._appended_at.pop(name, None)

    def _not_archived(self) -> list[str]:
        last_archived = max(self._archive.batches(), default="")
        return [name for name in self._recent.batches() if name > last_archived]


class VersionedTable:
    """A table fully replaced on each write; the highest `<path>/version=<n>/` is current.

    A long-running writer deletes its own versions `RETENTION_SECONDS` after they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = _to_struct_type(schema)
        self._folder = AtomicFolder(spark, path)
        self._format = file_format

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        if (version := _get_latest_version(self._folder)) is None:
            return self.spark.range(0).to(self.schema)
        version_path = literal(f"{self._folder.path}/{version}")
        return self.spark.read.load(version_path, self._format, self.schema)

    def replace(self, df: DataFrame, **write_options) -> None:
        version = _get_next_version(_get_latest_version(self._folder))
        writer = (
            _conform_to_schema(df, self.schema)
            .write.format(self._format)
            .options(**write_options)
        )
        if not self._folder.publish(version, writer.save):
            raise RuntimeError(f"another job is writing {self._folder.path}")
        self._folder.retire_all_but([version], RETENTION_SECONDS)

    def upsert(self, df: DataFrame, keys: Sequence[str], order: str = "seq") -> None:
        """Like `KeyedTable.upsert`, but rewrite the whole table. Intended for small tables."""
        value_columns = [name for name in self.schema.names if name not in keys]
        self.replace(
            get_last_per_group(self.read().unionByName(df), keys, order, value_columns)
        )


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a `PartitionedTable`.

    `partitions` maps each partition value to the version that stores its rows. `sources` lists
    the inputs that the writer recorded as included.
    """

    version: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    sources: Sequence[str] = ()


class PartitionedTable:
    """A table where each write atomically replaces only the affected partitions.

    `<path>/version=<n>/` stores those partitions, as `<name>=<value>/`, along with the `Snapshot`.
    The `partition` expression must evaluate to a non-null number or date for every row.
    """

    _MANIFEST = "_snapshot.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        name: str,
        partition: Column,
    ):
        self.spark = spark
        self.schema = _to_struct_type(schema)
        self._folder = AtomicFolder(spark, path)
        self._name = name
        self._partition = partition

    def snapshot(self) -> Snapshot:
        if (version := _get_latest_version(self._folder)) is None:
            return Snapshot()
        return Snapshot(
            **json.loads(self._folder.read_text(f"{version}/{self._MANIFEST}"))
        )

    def read(
        self, snapshot: Snapshot, values: Iterable[object] | None = None
    ) -> DataFrame:
        """Read all or selected partitions of a snapshot, without listing any other partition."""
        versions = snapshot.partitions
        selected = sorted(
            versions if values is None else versions.keys() & map(str, values)
        )
        paths = [
            f"{self._folder.path}/{versions[value]}/{self._name}={value}"
            for value in selected
        ]
        return _read_folders(self.spark, paths, self.schema)

    def merge(
        self,
        base: Snapshot,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        sources: Sequence[str] = (),
    ) -> None:
        """Merge `updates` into `base` and commit the result as the next version.

        `merge_fn` is applied to the union of `updates` and the affected partitions' existing rows.
        `updates` is evaluated twice. Output files are sized independently for each partition.
        """
        partition_values = updates.select(self._partition.cast("string")).distinct()
        affected = [value for (value,) in partition_values.collect()]
        if not affected and set(sources) == set(base.sources):
            return
        version = _get_next_version(base.version)
        snapshot = Snapshot(
            version, base.partitions | dict.fromkeys(affected, version), sources
        )
        merged = merge_fn(
            self.read(base, affected).unionByName(
                _conform_to_schema(updates, self.schema)
            )
        )
        partitioned = merged.withColumn(self._name, self._partition).hint(
            "rebalance", self._name
        )

        def write_version(path: str) -> None:
            partitioned.write.partitionBy(self._name).parquet(path)
            self._folder.write_text(
                f"{path}/{self._MANIFEST}", json.dumps(asdict(snapshot))
            )

        if not self._folder.publish(version, write_version):
            raise RuntimeError(f"another job is writing {self._folder.path}")
        self._folder.retire_all_but(
            {version, *snapshot.partitions.values()}, RETENTION_SECONDS
        )


class KeyedTable:
    """A bucketed table with one row per key, where an upsert rewrites only the affected buckets.

    Rows are bucketed by a hash of the keys by default. To colocate rows that are updated together,
    pass an integer expression over the keys as `locality`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        buckets: int = 16,
        locality: Column | None = None,
    ):
        self.schema = _to_struct_type(schema)
        self._keys = list(keys)
        bucket = F.pmod(F.hash(*keys) if locality is None else locality, F.lit(buckets))
        self._buckets = PartitionedTable(spark, path, self.schema, "bucket", bucket)

    def read(self) -> DataFrame:
        return self._buckets.read(self._buckets.snapshot())

    def upsert(self, df: DataFrame, order: str = "seq") -> None:
        """Upsert rows, keeping the existing or new row with the highest `order` for each key.

        Upserts are therefore idempotent, and batches can be applied in any order.
        """
        value_columns = [name for name in self.schema.names if name not in self._keys]

        def deduplicate(combined: DataFrame) -> DataFrame:
            return get_last_per_group(combined, self._keys, order, value_columns)

        with cached(_conform_to_schema(df, self.schema)) as updates:
            self._buckets.merge(self._buckets.snapshot(), updates, deduplicate)


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", **write_options
) -> DataFrame:
    """Write `df` as the next version of the table at `path` and return the stored copy."""
    table = VersionedTable(df.sparkSession, path, df.schema, file_format)
    table.replace(df, **write_options)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a Parquet table written by `publish`, such as a saved model."""
    if (version := _get_latest_version(AtomicFolder(spark, path))) is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(literal(f"{path}/{version}"))


def _get_latest_version(folder: AtomicFolder) -> str | None:
    return max(folder.children("version=*"), default=None)


def _get_next_version(version: str | None) -> str:
    return f"version={int(version.removeprefix('version=')) + 1 if version else 1:012d}"


def _read_folders(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    if not paths:
        return spark.range(0).to(schema)
    return spark.read.schema(schema).parquet(
        *map(literal, paths), recursiveFileLookup=True
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`.

    Selecting first raises on a missing column; `to` alone would fill it with nulls.
    """
    return df.select(schema.names).to(schema)
