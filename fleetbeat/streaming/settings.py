"""Spark settings applied when starting streaming queries."""

from pyspark.sql import SparkSession

from fleetbeat.session import is_local
from fleetbeat.sources.filesystem import AtomicFolder

_PREFIX = "spark.sql.streaming"
_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Processing a backlog opens all of its windows at once, so state must be able to spill to disk.
ROCKSDB_STATE_SETTINGS = {
    f"{_PREFIX}.stateStore.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted filesystem, Hadoop's default API forks a process for each rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    f"{_PREFIX}.checkpointFileManagerClass": (
        f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_query_settings(spark: SparkSession, progress_dir: str) -> dict[str, str]:
    """Return a job's default query settings, omitting any already set on the session."""
    settings = {f"{_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true"}
    settings |= ROCKSDB_STATE_SETTINGS
    if is_local(spark):
        # State partitions are never coalesced, and the default count is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if AtomicFolder(spark, progress_dir).is_mounted():
        settings |= MOUNTED_CHECKPOINT_SETTINGS
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
