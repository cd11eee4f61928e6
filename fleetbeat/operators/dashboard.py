"""Build and query the write log of the dashboard's key-value store.

Each indicator has its own key and expires independently, so the dashboard can mix values
written at different times and shows a default for any expired key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions import parsing
from fleetbeat.functions.rules import FLEET_SIZE, FREE_FLOWING, STATUSES
from fleetbeat.functions.times import (
    DAY,
    MINUTE,
    Instant,
    floor_time,
    timestamp_literal,
    seconds_between,
    add_seconds,
    format_stored_time,
    timestamp_sequence,
)
from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.reuse import with_pushdown_barrier

TTL_SECONDS = 120

# The store key of each indicator.
STORE_KEYS = {
    "online_count": "bus:indicators:online_count",
    "top_lines": "bus:indicators:top5_lines",
    "avg_speed": "bus:indicators:avg_speed",
    "status": "bus:indicators:status_dist",
    "latest_time": "bus:latest_time",
}
TOP_LINES_SCHEMA = "array<struct<line:string,count:bigint>>"


def build_store_writes(windows: DataFrame, indicators: list[str]) -> DataFrame:
    """Serialize the given indicators as store writes at each `window_end`, skipping null values."""
    payloads = {
        "online_count": F.expr("string(online_count)"),
        "top_lines": F.to_json(F.col("top_lines").cast(TOP_LINES_SCHEMA)),
        "avg_speed": F.expr("string(avg_speed) || '|' || traffic_status"),
        "status": F.when(F.col("moving").isNotNull(), F.to_json(F.struct(*STATUSES))),
        "latest_time": format_stored_time(F.col("latest_time")),
    }
    stack_args = [
        arg for name in indicators for arg in (F.lit(STORE_KEYS[name]), payloads[name])
    ]
    return windows.select(
        F.unix_micros("window_end").alias("seq"),
        F.col("window_end").alias("written_at"),
        F.stack(F.lit(len(indicators)), *stack_args).alias("store_key", "payload"),
    ).filter(F.col("payload").isNotNull())


def current_indicators(
    writes: DataFrame, as_of: Instant | None = None, lifetime_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Return a snapshot of the store at `as_of`, which defaults to the latest write time."""
    snapshot_time = (
        writes.select(F.max("written_at")).scalar()
        if as_of is None
        else timestamp_literal(as_of)
    )
    written_at = F.col("written_at")
    unexpired_writes = writes.filter(
        (written_at > add_seconds(snapshot_time, -lifetime_seconds))
        & (written_at <= snapshot_time)
    )
    return get_last_per_group(
        unexpired_writes, ["store_key"], "seq", ["payload", "written_at"]
    ).select(
        "store_key",
        "payload",
        written_at.alias("updated_at"),
        add_seconds(written_at, lifetime_seconds).alias("expires_at"),
    )


def get_unexpired_payloads(
    writes: DataFrame, lifetime_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Pivot the latest payloads by indicator for each minute (`as_of`) with an unexpired write."""
    expires_at = add_seconds(F.col("written_at"), lifetime_seconds)
    minutes = timestamp_sequence(F.col("written_at"), expires_at, MINUTE)
    latest_payloads = [
        F.expr(f"max_by(payload, IF(store_key = '{key}', seq, NULL))").alias(name)
        for name, key in STORE_KEYS.items()
    ]
    return (
        writes.filter(F.col("store_key").isin(*STORE_KEYS.values()))
        .withColumn("as_of", F.explode(minutes))
        .filter(F.col("as_of") < expires_at)
        .groupBy("as_of")
        .agg(*latest_payloads)
    )


def build_minute_grid(writes: DataFrame) -> DataFrame:
    """Return one `as_of` row per minute for every date with at least one write."""
    days = writes.select(
        floor_time(F.col("written_at"), DAY).alias("midnight")
    ).distinct()
    minutes = timestamp_sequence(
        F.col("midnight"), add_seconds(F.col("midnight"), DAY - MINUTE), MINUTE
    )
    return days.select(F.explode(minutes).alias("as_of"))


def assemble_dashboard(payloads: DataFrame, fleet_size: int = FLEET_SIZE) -> DataFrame:
    """Decode `get_unexpired_payloads` output, using defaults for missing or malformed payloads."""
    decoded = with_pushdown_barrier(
        payloads,
        {
            "online_count": parsing.parse_integer(F.col("online_count")),
            "top_lines": parsing.parse_json(F.col("top_lines"), TOP_LINES_SCHEMA),
            "speed": parsing.parse_number(F.substring_index("avg_speed", "|", 1)),
            "level": F.get(F.split("avg_speed", r"\|", 2), 1),
        },
    )
    top_lines = F.expr(
        "IF(forall(top_lines, top -> top.line IS NOT NULL AND top.count IS NOT NULL), "
        "top_lines, array())"
    )
    return _with_status_counts(decoded, "status").select(
        "as_of",
        F.expr("coalesce(online_count, 0) AS online_count"),
        top_lines.cast("array<struct<line:string,vehicle_count:bigint>>").alias(
            "top_lines"
        ),
        F.expr("coalesce(speed, 0) AS avg_speed"),
        F.expr(
            f"coalesce(IF(speed IS NULL, NULL, level), '{FREE_FLOWING}') AS traffic_status"
        ),
        F.expr("coalesce(counts.moving, 0) AS moving"),
        F.expr("coalesce(counts.parking, 0) AS parking"),
        F.coalesce("counts.offline", F.lit(fleet_size)).alias("offline"),
        F.expr("coalesce(substring_index(latest_time, '.', 1), '') AS latest_time"),
    )


def compute_dashboard_indicators(
    writes: DataFrame, lifetime_seconds: int = TTL_SECONDS, fleet_size: int = FLEET_SIZE
) -> DataFrame:
    """Reconstruct the dashboard indicators for every minute of each date in the write log."""
    payloads = get_unexpired_payloads(writes, lifetime_seconds)
    return assemble_dashboard(
        build_minute_grid(writes).join(payloads, "as_of", "left"), fleet_size
    )


def compute_status_shares(writes: DataFrame) -> DataFrame:
    """Return each valid status distribution with its total and percentages to one decimal place."""
    distributions = (
        _with_status_counts(
            writes.filter(F.col("store_key") == STORE_KEYS["status"]), "payload"
        )
        .select("seq", "written_at", "counts.*")
        .withColumn("total", F.expr("try_add(try_add(moving, parking), offline)"))
        .filter(F.col("total").isNotNull())
    )
    # Use decimal division, since floating-point error can round an exact half the wrong way.
    percentage_sql = (
        "IF(total > 0, double(round(CAST({} AS decimal(19)) * 100 / total, 1)), 0)"
    )
    return distributions.withColumns(
        {f"{status}_pct": F.expr(percentage_sql.format(status)) for status in STATUSES}
    )


def detect_indicator_outages(
    writes: DataFrame, lifetime_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Return the periods between a key's expiry and its next write.

    An outage cannot fit within a time bucket of one TTL, so each bucket is pre-aggregated to its
    first and last write. This bounds the number of rows sorted per day, even for hot keys.
    """
    time_bucket = floor_time(F.col("written_at"), lifetime_seconds)
    bucket_bounds = writes.groupBy("store_key", time_bucket).agg(
        F.min("written_at").alias("restored_at"),
        F.max("written_at").alias("last_write"),
    )
    previous_write = F.lag("last_write").over(
        Window.partitionBy("store_key").orderBy("last_write")
    )
    return (
        bucket_bounds.withColumn(
            "expired_at", add_seconds(previous_write, lifetime_seconds)
        )
        .filter(F.col("expired_at") < F.col("restored_at"))
        .select("store_key", "expired_at", "restored_at")
        .withColumn(
            "outage_seconds", seconds_between(F.col("expired_at"), F.col("restored_at"))
        )
    )


def _with_status_counts(df: DataFrame, payload_col: str) -> DataFrame:
    """Add a `counts` struct, or null unless the payload is a JSON object with integer counts."""
    schema_fields = ", ".join(f"{status}:bigint" for status in STATUSES)
    parsed = with_pushdown_barrier(
        df,
        {
            "_texts": parsing.parse_json_map(F.col(payload_col)),
            "_numbers": parsing.parse_json(
                F.col(payload_col), f"struct<{schema_fields}>"
            ),
        },
    )
    has_valid_types = " AND ".join(
        f"(_texts.{status} IS NULL OR _numbers.{status} IS NOT NULL)"
        for status in STATUSES
    )
    count_exprs = ", ".join(
        f"coalesce(_numbers.{status}, 0) AS {status}" for status in STATUSES
    )
    valid_counts = F.expr(
        f"IF(_texts IS NOT NULL AND {has_valid_types}, struct({count_exprs}), NULL)"
    )
    return parsed.withColumn("counts", valid_counts).drop("_texts", "_numbers")
