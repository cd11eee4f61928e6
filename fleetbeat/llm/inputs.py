"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.sources.filesystem import literal


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet`: documents, labels, pages, conversations or embeddings."""
    return spark.read.parquet(literal(f"{data_dir}/{table}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.

    The file is only read on the driver; operators send its contents to the executors.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
