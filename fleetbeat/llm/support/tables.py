"""Helpers to materialize intermediate tables in shared storage and join them back to documents."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import BROADCAST_LIMIT_BYTES, new_scratch_path
from fleetbeat.sources.inputs import read_parquet

# Each numeric value takes about 16 bytes, including amortized row overhead.
MAX_BROADCAST_VALUES = BROADCAST_LIMIT_BYTES // 16
NULL_ID_RANK = 2**63 - 1

Materializer = Callable[[DataFrame], DataFrame]


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    rows.write.parquet(path)
    return read_parquet(spark, path, rows.schema)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes to a new temporary directory, deleted on exit."""
    temp_dir = new_scratch_path(spark, "working")
    try:
        yield lambda rows: store(rows, temp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(
    table: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it fits `MAX_BROADCAST_VALUES`.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys. For
    tables with array columns, `values_per_row` must give the number of values in each row.
    """
    row_size = F.lit(len(table.columns)) if values_per_row is None else values_per_row
    total_values = table.agg(F.sum(row_size)).first()[0] or 0
    return F.broadcast(table) if total_values <= MAX_BROADCAST_VALUES else table


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows with distinct keys, selecting the same keys under any partitioning.

    Rows are prefiltered to about twice `size` to keep merging the per-partition results cheap.
    """
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(2**53)) / 2**53
    candidates = rows.filter(hash_fraction * rows.count() < 2 * size + 100)
    return candidates.dropDuplicates([key]).orderBy(hash_fraction, key).limit(size)


def document_key() -> Column:
    """Build a join and sort key that handles duplicate and null `doc_id` values. Nulls sort last.

    Rows with the same id and text are treated as the same document.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return F.struct(rank.alias("rank"), F.xxhash64("text").alias("text_hash"))


def join_on_document_key(
    docs: DataFrame, table: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `docs` to `table` on its `key`, adding the matching row as the struct column `name`."""
    struct_df = table.select(F.struct("*").alias(name))
    return docs.join(struct_df, document_key() == F.col(name)["key"], how)
