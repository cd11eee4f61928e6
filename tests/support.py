"""Test helpers for building small tables, inspecting query plans and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetbeat import schemas
from fleetbeat.sources.inputs import INPUT_SCHEMAS

START_TIME = datetime(2022, 5, 7, 7, 30)


def time_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_ping(
    seq: int, vehicle_id: str = "101", seconds: float = 0, **overrides
) -> dict:
    """Build a ping `seconds` after `START_TIME` with no ingestion delay, then apply `overrides`."""
    return {
        "seq": seq,
        "vehicle_id": vehicle_id,
        "gps_time": time_at(seconds),
        "lat": 31.0,
        "lng": 110.0,
        "speed": 30.0,
        "line": "1路",
        "station": "未知",
        "ingest_time": time_at(seconds),
        **overrides,
    }


def create_pings_df(spark, pings: list[dict]) -> DataFrame:
    return create_df(spark, pings, schemas.PINGS_SCHEMA)


def create_df(spark, rows: list, schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame so that reading it does not start Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_arrow_table(rows: list[dict] | list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def list_data_files(table_path: Path) -> list[Path]:
    """List the non-empty data files in a table's latest version, sorted by path."""
    files = max(table_path.glob("version=*")).glob("part-*")
    return sorted(file for file in files if file.stat().st_size)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return its total uncompressed shuffle size in bytes."""
    shuffles = _find_executed_nodes(df, "Exchange")
    return sum(step.metrics().apply("dataSize").value() for step in shuffles)


def measure_max_sort_rows(df: DataFrame) -> int:
    """Run a query and return the largest input row count of any Sort node."""
    return max(map(_get_row_count, _find_executed_nodes(df, "Sort")), default=0)


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)
        for table in tables
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert _close(got, wanted), f"\n     got {got}\nexpected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _find_executed_nodes(df: DataFrame, node_name: str) -> list:
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for step in nodes:
        nodes += _get_child_nodes(step)
    return [step for step in nodes if step.nodeName() == node_name]


def _get_child_nodes(step) -> list:
    if step.nodeName() == "AdaptiveSparkPlan":
        return [step.executedPlan()]
    if step.nodeName().endswith("QueryStage"):
        return [step.plan()]
    return [step.children().apply(index) for index in range(step.children().size())]


def _get_row_count(step) -> int:
    for metric in ("numOutputRows", "shuffleRecordsWritten"):
        if step.metrics().contains(metric):
            return step.metrics().apply(metric).value()
    return sum(map(_get_row_count, _get_child_nodes(step)))


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
