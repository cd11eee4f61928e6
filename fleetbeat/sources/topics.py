"""Message topics, exposed to jobs as rows of `seq`, `ingest_time` and a JSON `payload`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetbeat.plans.reuse import materialize
from fleetbeat.plans.series import Series, with_row_number
from fleetbeat.schemas import TEXT_MESSAGES_SCHEMA
from fleetbeat.sources.tables import AppendTable, Sink

_KAFKA_ORDER = Series(keys=(), order=("timestamp", "partition", "offset"))


class Topic(Sink, Protocol):
    def stream(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


def open_folder_topic(spark: SparkSession, path: str) -> AppendTable:
    """Open a file-backed topic with exactly-once delivery, starting at the earliest message."""
    return AppendTable(spark, path, TEXT_MESSAGES_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `starting_offsets` applies until a stream has a checkpoint: use `latest` for a live dashboard
    and `earliest` to consume every message. `options` are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        writer = to_kafka_records(df).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(),
            subscribe=self.name,
            startingOffsets=self.starting_offsets,
        )
        return from_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Key and repartition messages by vehicle so one task sends each vehicle's messages in order.

    Kafka only preserves order within a partition, and routes equal keys to the same partition.
    """
    vehicle = F.coalesce(
        *(F.get_json_object("payload", f"$.{key}") for key in ("chehao", "plate"))
    )
    keyed = (
        messages.withColumn("key", vehicle)
        .repartition("key")
        .sortWithinPartitions("seq")
    )
    return keyed.selectExpr("key", "payload AS value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with a (timestamp, partition, offset) sort key in `seq`.

    `ingest_time` is the processing time. Unlike the broker timestamp, it can't move backwards
    when one partition lags behind the others.
    """
    return records.select(
        F.struct(*_KAFKA_ORDER.order).alias("seq"),
        F.current_timestamp().alias("ingest_time"),
        F.col("value").alias("payload"),
    )


def assign_sequence_numbers(batch_messages: DataFrame) -> DataFrame:
    """Return a micro-batch from any topic with the integer `seq` that tables store.

    Kafka messages are numbered in order, offset by the batch timestamp in nanoseconds, so
    sequence numbers increase across batches and are stable across retries.
    """
    if not isinstance(batch_messages.schema["seq"].dataType, StructType):
        return batch_messages
    flattened = materialize(batch_messages.select("seq.*", "ingest_time", "payload"))
    seq = F.unix_micros("ingest_time") * 1000 + F.col("position")
    numbered = with_row_number(flattened, _KAFKA_ORDER, "position")
    return numbered.select(seq.alias("seq"), "ingest_time", "payload")
