"""Readers for the telemetry input tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetbeat import schemas
from fleetbeat.plans.tasks import ensure_min_partitions
from fleetbeat.session import use_utc
from fleetbeat.sources.filesystem import literal

INPUT_SCHEMAS = {
    "pings": schemas.PINGS_SCHEMA,
    "ping_messages": schemas.BINARY_MESSAGES_SCHEMA,
    "gps_archive": schemas.ARCHIVE_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "alert_messages": schemas.TEXT_MESSAGES_SCHEMA,
    "alert_history": schemas.ALERT_HISTORY_SCHEMA,
    "position_writes": schemas.STORE_WRITES_SCHEMA,
    "indicator_writes": schemas.STORE_WRITES_SCHEMA,
    "snapshot_requests": schemas.SNAPSHOT_REQUESTS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Also sets the session time zone to UTC."""
    use_utc(spark)
    return read_parquet(spark, f"{data_dir}/{table}.parquet", INPUT_SCHEMAS[table])


def read_raw_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw text table with a minimum partition count, as it is small but costly to parse."""
    return ensure_min_partitions(read_input(spark, data_dir, table))


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like `read_input`, but return a streaming DataFrame."""
    use_utc(spark)
    return stream_parquet(spark, f"{data_dir}/{table}.parquet", INPUT_SCHEMAS[table])


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal(path))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file, or all files under a folder, as a stream.

    Each micro-batch reads all new files, because files written together have no defined order.
    """
    parent, separator, name = literal(path).rstrip("/").rpartition("/")
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{parent}{separator}{{{name.replace(',', '[,]')}}}"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(pattern)
    )
