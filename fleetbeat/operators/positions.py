"""Vehicle positions, map markers and their GeoJSON serialization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbeat.functions import parsing, rules
from fleetbeat.functions.times import TimeWindows, window_bounds
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.operators.indicators import MINUTE_WINDOWS
from fleetbeat.plans.ranking import get_last_per_group
from fleetbeat.plans.reuse import broadcast_if_small, with_pushdown_barrier

POSITION_KEY_PREFIX = "bus:latest:"
MARKER_COLUMNS = ("plate", "lng", "lat", "speed", "line", "color")
FEATURES_PER_PAGE = 50_000

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def get_last_ping_per_window(
    pings: DataFrame, windows: TimeWindows = MINUTE_WINDOWS, order: Column | str = "seq"
) -> DataFrame:
    """Downsample to the last ping per window and vehicle, using arrival order by default."""
    columns = ["seq", "gps_time", "lat", "lng", "speed", "line"]
    windowed = pings.withColumn("window", windows.column())
    last_pings = get_last_per_group(windowed, ["window", "vehicle_id"], order, columns)
    return last_pings.select(*window_bounds(), "vehicle_id", *columns)


def build_position_updates(pings: DataFrame) -> DataFrame:
    """Convert each ping to a map position with a JSON `payload` to store. Supports streaming."""
    updates = _to_map_positions(
        pings.select("seq", "vehicle_id", "lng", "lat", "speed", "line")
    )
    payload = F.struct(
        F.col("vehicle_id").alias("chehao"), "lat", "lng", "speed", "line", "status"
    )
    return updates.withColumn("payload", F.to_json(payload))


def latest_positions(pings: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Return the latest map position for each vehicle, using arrival order by default."""
    columns = ["seq", "gps_time", "lng", "lat", "speed", "line"]
    return _to_map_positions(get_last_per_group(pings, ["vehicle_id"], order, columns))


def build_position_markers(positions: DataFrame) -> DataFrame:
    """Build map markers from `latest_positions` output, filling nulls with defaults."""
    is_moving = F.col("status") == rules.MOVING
    return (
        positions.fillna({"lng": 0.0, "lat": 0.0, "speed": 0.0, "line": rules.UNKNOWN})
        .withColumns(
            {"plate": F.col("vehicle_id"), "color": rules.marker_color(is_moving)}
        )
        .select(*MARKER_COLUMNS)
    )


def decode_stored_markers(position_writes: DataFrame) -> DataFrame:
    """Decode the latest position store write for each `store_key` into a map marker.

    Keys whose latest payload cannot be parsed are dropped. Missing fields use defaults.
    """

    def get_field(name: str, default: str | float) -> Column:
        text = F.col("members")[name]
        value = text if isinstance(default, str) else parsing.parse_number(text)
        return F.when(F.map_contains_key("members", name), value).otherwise(default)

    writes = position_writes.filter(F.col("store_key").startswith(POSITION_KEY_PREFIX))
    entries = get_last_per_group(writes, ["store_key"], "seq", ["payload"])
    entries = with_pushdown_barrier(
        entries, {"members": parsing.parse_json_map(F.col("payload"))}
    )
    return entries.filter(F.col("members").isNotNull()).select(
        "store_key",
        get_field("chehao", "").alias("plate"),
        *[get_field(name, 0.0).alias(name) for name in ("lng", "lat", "speed")],
        get_field("line", rules.UNKNOWN).alias("line"),
        rules.marker_color(get_field("status", "") == rules.MOVING).alias("color"),
    )


def with_feature_json(markers: DataFrame) -> DataFrame:
    """Add a `feature` column with each marker serialized as GeoJSON."""
    return markers.withColumn(
        "feature", F.to_json(_feature_struct(), _KEEP_NULLS_OPTIONS)
    )


def build_feature_collections(
    markers: DataFrame, keys: Sequence[str], labelled: bool = False
) -> DataFrame:
    """Build one GeoJSON FeatureCollection per group, as `feature_count`, `plates` and `geojson`.

    Features are sorted by plate. If `labelled` is true, the document includes the grouping keys.
    """
    entries = F.array_sort(
        F.collect_list(F.struct("plate", _feature_struct().alias("feature")))
    )
    document = F.struct(
        F.lit("FeatureCollection").alias("type"),
        *(keys if labelled else ()),
        F.size("entries").alias("count"),
        F.col("entries.feature").alias("features"),
    )
    return (
        markers.groupBy(*keys)
        .agg(entries.alias("entries"))
        .select(
            *keys,
            F.size("entries").cast("bigint").alias("feature_count"),
            F.col("entries.plate").alias("plates"),
            F.to_json(document, _KEEP_NULLS_OPTIONS).alias("geojson"),
        )
    )


def build_paged_feature_collections(
    markers: DataFrame, keys: Sequence[str], page_size: int = FEATURES_PER_PAGE
) -> DataFrame:
    """Like `build_feature_collections`, but with at most `page_size` features per document.

    Groups larger than one page are sharded by hash so that no single task has to number all their
    rows. `markers` is read twice; materialize it if it is expensive to compute.
    """
    num_shards = F.col("shards")
    group_key = F.struct(*keys).alias("group")
    shard_counts = markers.groupBy(group_key).agg(
        F.ceil(F.count("*") / page_size).alias("shards")
    )
    joined = markers.select("*", group_key).join(
        broadcast_if_small(shard_counts), "group"
    )
    sharded = joined.withColumn(
        "shard", F.pmod(F.xxhash64(*markers.columns), num_shards)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "shard").orderBy("plate")
    )
    page = F.floor((row_number - 1) / page_size) * num_shards + F.col("shard") + 1
    return build_feature_collections(
        sharded.withColumn("page", page), [*keys, "page"], labelled=True
    )


def build_collection_fragments(groups: DataFrame, markers: DataFrame) -> DataFrame:
    """Build text fragments that concatenate, in order, to one FeatureCollection per `groups` row.

    Each collection includes its grouping keys and total feature count (possibly 0) and ends with
    a newline. A fragment holds at most one feature, so collections of any size can stream through
    a sort.
    """
    ordered_window = Window.partitionBy(groups.columns).orderBy("plate")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(ordered_window)
    count = F.count("feature").over(full_window)
    metadata = F.struct(
        F.lit("FeatureCollection").alias("type"), *groups.columns, "count"
    )
    header = F.regexp_replace(
        F.to_json(metadata, _KEEP_NULLS_OPTIONS), r"\}\z", ',"features":['
    )
    fragment = F.concat_ws(
        "",
        F.when(F.col("position") == 1, header).otherwise(","),
        "feature",
        F.when(F.col("position") >= F.col("count"), "]}\n"),
    )
    features = with_feature_json(markers).select(*groups.columns, "plate", "feature")
    joined = groups.join(features, groups.columns, "left")
    numbered = joined.withColumns({"position": row_number, "count": count})
    return numbered.select(fragment.alias("value"))


def _to_map_positions(pings: DataFrame) -> DataFrame:
    return wgs84_to_bd09(pings).withColumn(
        "status", rules.vehicle_status(F.col("speed"))
    )


def _feature_struct() -> Column:
    return F.expr(
        "struct('Feature' AS type, "
        "struct('Point' AS type, array(lng, lat) AS coordinates) AS geometry, "
        "struct(plate, speed, line, color) AS properties)"
    )
