"""Batch jobs that build the serving layer for the dashboard and the map."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.rules import FLEET_SIZE, STATUSES
from fleetbeat.functions.times import format_time
from fleetbeat.operators import dashboard, positions
from fleetbeat.operators.snapshots import resolve_requests
from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.reuse import materialize, stage_as_parquet
from fleetbeat.sources.tables import KeyedTable, publish
from fleetbeat.streaming.live_state import LiveState

log = logging.getLogger(__name__)

POSITION_STORE_SCHEMA = (
    "store_key string, seq bigint, written_at timestamp, payload string"
)


def export_dashboards(indicator_writes: DataFrame, path: str) -> DataFrame:
    """Write per-minute dashboards as JSON Lines and return them as a DataFrame."""
    dashboards = materialize(dashboard.compute_dashboard_indicators(indicator_writes))
    _write_dashboards(dashboards, path)
    return dashboards


def export_live_view(
    live_state: LiveState, out_dir: str, fleet_size: int = FLEET_SIZE
) -> None:
    """Export the live job's current state: `dashboard` and `alerts` as JSON, `map` as GeoJSON.

    Alerts are sorted newest first. The map is a single FeatureCollection with a feature count,
    and is written even if no pings have arrived yet.
    """
    current_dashboard = materialize(live_state.current_dashboard(fleet_size))
    _write_dashboards(current_dashboard, f"{out_dir}/dashboard")
    recent_alerts = (
        live_state.recent_alerts.read()
        .coalesce(1)
        .sortWithinPartitions("list_position")
    )
    publish(recent_alerts, f"{out_dir}/alerts", "json")
    as_of_df = current_dashboard.select("as_of")
    markers = positions.build_position_markers(live_state.positions.read()).withColumn(
        "as_of", as_of_df.scalar()
    )
    fragments = positions.build_collection_fragments(as_of_df, materialize(markers))
    publish(fragments, f"{out_dir}/map", "text", lineSep=" ")


def export_map_layer(position_writes: DataFrame, path: str) -> DataFrame:
    """Write the live map as one GeoJSON file per bus line and page, and return its markers."""
    markers = materialize(positions.decode_stored_markers(position_writes))
    _write_geojson_files(
        positions.build_paged_feature_collections(markers, ["line"]), path
    )
    return positions.with_feature_json(markers)


def export_line_collections(pings: DataFrame, path: str) -> DataFrame:
    """Write and return the fleet's latest positions as one GeoJSON document per bus line."""
    markers = positions.build_position_markers(positions.latest_positions(pings))
    collections = materialize(positions.build_feature_collections(markers, ["line"]))
    _write_geojson_files(collections, path)
    return collections


def merge_position_writes(position_writes: DataFrame, path: str) -> KeyedTable:
    """Upsert position writes into a table keyed by `store_key`, committing one date at a time.

    The latest write per key and date is staged in date partitions, so each commit reads only its
    own partition.
    """
    table = KeyedTable(
        position_writes.sparkSession, path, POSITION_STORE_SCHEMA, ["store_key"]
    )
    dated_writes = position_writes.withColumn("date", F.to_date("written_at"))
    value_columns = ["seq", "written_at", "payload"]
    staged_writes = stage_as_parquet(
        get_last_per_group(dated_writes, ["date", "store_key"], "seq", value_columns),
        "date",
    )
    for (batch_date,) in (
        staged_writes.select("date").distinct().orderBy("date").toLocalIterator()
    ):
        table.upsert(staged_writes.filter(F.col("date").eqNullSafe(batch_date)))
    return table


def validate_requests(
    requests: DataFrame, endpoints: Sequence[str], report_path: str
) -> DataFrame:
    """Return the `request_id` and `frame_time` of valid requests to the given endpoints.

    Requests with an invalid time are written to `report_path`.
    """
    resolved_df = resolve_requests(requests.filter(F.col("endpoint").isin(*endpoints)))
    invalid_df = publish(
        resolved_df.filter("frame_time IS NULL").drop("frame_time"), report_path
    )
    log.info(
        "%d requests have an invalid time, see %s", invalid_df.count(), report_path
    )
    return resolved_df.filter("frame_time IS NOT NULL").select(
        "request_id", "frame_time"
    )


def _write_dashboards(dashboards: DataFrame, path: str) -> None:
    documents = dashboards.select(
        format_time(F.col("as_of")).alias("as_of"),
        "online_count",
        F.col("top_lines").cast(dashboard.TOP_LINES_SCHEMA).alias("top5_lines"),
        "avg_speed",
        "traffic_status",
        F.struct(*STATUSES).alias("status_dist"),
        "latest_time",
    )
    publish(documents, path, "json")


def _write_geojson_files(collections: DataFrame, path: str) -> None:
    publish(
        collections.select(F.col("geojson").alias("value")),
        path,
        "text",
        maxRecordsPerFile=1,
    )
