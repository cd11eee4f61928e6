"""JDBC sink for appending to a relational table, such as the alert history in MySQL."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC sink with at-least-once delivery. The database's JDBC driver JAR must be deployed.

    `options`, such as credentials or `batchsize`, are passed to Spark's JDBC writer.
    """

    url: str
    table: str
    max_connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        properties = {"numPartitions": str(self.max_connections), **self.options}
        df.write.jdbc(self.url, self.table, mode="append", properties=properties)
