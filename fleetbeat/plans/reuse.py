"""Helpers to avoid recomputation: checkpoints, caching, pushdown barriers and broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.session import is_local, temporary_settings
from fleetbeat.sources.filesystem import literal

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so that downstream reads can be pruned."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(literal(path))
        .select(rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block that writes several outputs from it.

    The cache is read only a few times, so compressing it would cost more than it saves.
    """
    uncompressed_conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with temporary_settings(rows.sparkSession, uncompressed_conf):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown so expensive expressions run only once.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would parse every message once per predicate. Filters on generator output are not pushed down.
    """
    passthrough = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *passthrough, F.inline(F.array(F.struct(*columns)))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size limit.

    A larger DataFrame gets no hint and uses a shuffle join, where adaptive query execution handles
    skew. The size estimate is conservative, as JSON text is longer than Spark's binary rows.
    """
    rows = materialize(rows)
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    size_bytes = rows.agg(F.sum(F.octet_length(row_json))).first()[0] or 0
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def _create_temp_folder() -> str:
    """Create a temporary directory for a local session, removed when the process exits."""
    path = tempfile.mkdtemp(prefix="fleetbeat-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path
