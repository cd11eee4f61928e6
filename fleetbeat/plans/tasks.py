"""Helpers for distributing work to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input would use at most half of the cores.

    Useful before expensive parsing. A large source has enough partitions and isn't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, raising any failure after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def self_contained(function: Callable) -> Callable:
    """Pickle a function's module by value, so executors don't need this package installed.

    The function may use its own module's helpers and constants, and third-party packages.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
