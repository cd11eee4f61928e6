"""Vectorized text processing in Arrow slices of a few MB, regardless of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
T = TypeVar("T")


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of text, excluding each slice's last row.

    For list columns, each element counts as one byte.
    """
    for batch in filter(len, batches):
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_func(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(offsets))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **slice_options
) -> DataFrame:
    """Apply `func` to each slice of rows with a `text` column. It may return any number of rows."""
    _set_default_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, **slice_options):
            yield pa.record_batch(func(batch), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column
) -> DataFrame:
    """Add or replace the columns computed by `func(text, *extra_cols)`.

    The remaining columns never leave the JVM, so they may have any name and type.
    """
    _set_default_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), column=0
        ):
            yield pa.record_batch(
                func(*batch.columns), schema=output_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in every filter on its result.
    result = F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.struct(text, *extra_cols)
    )
    temp_col = unique_column_name(df)
    output_cols = {name: F.col(temp_col)[name] for name in output_schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def filter_by(
    docs: DataFrame, score_func: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter `docs` by a `condition` on the columns that `score_func` derives from `text`.

    The original columns are temporarily nested in a struct so `score_func` can't overwrite them.
    """
    scored = score_func(docs.select(F.struct("*").alias("document"), "text"))
    return scored.where(condition).select("document.*")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Memoize `factory` in each Python worker across consecutive tasks of a job.

    Workers retain broadcast values between tasks and release them with the job, so an empty
    broadcast list serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since the JVM and each worker buffer several batches."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
