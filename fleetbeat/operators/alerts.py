"""Generate speed alerts from pings and build reports on current and historical alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.geo import grid_cell, is_valid_coordinate
from fleetbeat.functions.parsing import is_blank
from fleetbeat.functions.rules import DEFAULT_LIMITS, UNKNOWN, SpeedLimits, fill_unknown
from fleetbeat.operators.coordinates import wgs84_to_bd09
from fleetbeat.operators.feed import TRACK_SERIES, time_order
from fleetbeat.operators.messages import ALERT_COLUMNS
from fleetbeat.plans.nearest import find_nearest_site
from fleetbeat.plans.ranking import get_last_per_group, with_rank_by_count
from fleetbeat.plans.regions import label_regions
from fleetbeat.plans.reuse import materialize, stage_as_parquet
from fleetbeat.plans.series import Series, collapse_runs, with_row_number

RECENT_ALERT_COUNT = 50
ALERT_KEYS = ("plate", "alert_time", "alert_type")
HOTSPOT_CELLS_PER_DEGREE = 1000


def speed_alerts(
    pings: DataFrame,
    limits: SpeedLimits = DEFAULT_LIMITS,
    carry: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Return one alert, in BD-09 coordinates, per ping that violates `limits`. Supports streaming.

    The ping columns listed in `carry` are passed through alongside the alert columns.
    """
    alerts = pings.filter(limits.violated(F.col("speed"))).withColumns(
        {
            "plate": F.col("vehicle_id"),
            "alert_type": limits.alert_type(F.col("speed")),
            "alert_time": F.col("gps_time"),
        }
    )
    return wgs84_to_bd09(alerts.select(*carry, *ALERT_COLUMNS))


def recent_alerts(
    pings: DataFrame,
    max_alerts: int = RECENT_ALERT_COUNT,
    limits: SpeedLimits = DEFAULT_LIMITS,
    earlier_list: DataFrame | None = None,
) -> DataFrame:
    """Return the latest alerts by arrival order, with `list_position` 1 for the newest.

    If `earlier_list` is given, it is merged with the new alerts and duplicates are removed.
    """
    alerts = speed_alerts(pings, limits).orderBy(F.desc("seq")).limit(max_alerts)
    if earlier_list is not None:
        alerts = alerts.unionByName(earlier_list.drop("list_position"))
    newest_first = F.sort_array(
        F.collect_set(F.struct("seq", *ALERT_COLUMNS)), asc=False
    )
    latest_alerts = alerts.agg(F.slice(newest_first, 1, max_alerts).alias("ticker"))
    return latest_alerts.select(F.posexplode("ticker")).selectExpr(
        "pos + 1L AS list_position", "col.*"
    )


def detect_alert_episodes(
    pings: DataFrame, limits: SpeedLimits = DEFAULT_LIMITS, max_gap_seconds: float = 60
) -> DataFrame:
    """Group each vehicle's consecutive pings with the same alert type into episodes."""
    episodes = collapse_runs(
        pings.withColumn("alert_type", limits.alert_type(F.col("speed"))),
        TRACK_SERIES,
        same=["alert_type"],
        max_gap_seconds=max_gap_seconds,
        keep=F.col("alert_type").isNotNull(),
        measures={
            "start": (F.min, time_order()),
            "ended_at": (F.max, F.col("gps_time")),
            "alert_count": (F.sum, F.lit(1)),
            "min_speed": (F.min, F.col("speed")),
            "max_speed": (F.max, F.col("speed")),
        },
    )
    return episodes.selectExpr(
        "start.seq AS first_seq",
        "vehicle_id",
        "alert_type",
        "start.gps_time AS started_at",
        "ended_at",
        "alert_count",
        "min_speed",
        "max_speed",
    )


def filter_new_alerts(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate alerts on `ALERT_KEYS`, keeping the first, and drop those found in `history`."""
    value_cols = [name for name in ALERT_COLUMNS if name not in ALERT_KEYS]
    deduplicated = get_last_per_group(
        alerts, ALERT_KEYS, F.bitwise_not("seq"), value_cols
    )
    min_alert_time = alerts.select(F.min("alert_time")).scalar()
    existing_keys = (
        history.filter(F.col("alert_time") >= min_alert_time)
        .select(*ALERT_KEYS)
        .distinct()
    )
    return deduplicated.join(existing_keys, list(ALERT_KEYS), "anti").select(
        *ALERT_COLUMNS
    )


def roll_up_alert_history(history: DataFrame) -> DataFrame:
    """Aggregate alerts by date, line and type, with subtotals. Duplicate rows are counted once."""
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'date_line_type' WHEN 1 THEN 'date_line' "
        "WHEN 3 THEN 'date' ELSE 'all' END"
    )
    group_cols = ["alert_date", "line", "alert_type"]
    per_vehicle = (
        history.distinct()
        .withColumn("alert_date", F.to_date("alert_time"))
        .groupBy(*group_cols, "plate")
        .agg(
            F.count("*").alias("alerts"),
            F.min("speed").alias("low"),
            F.max("speed").alias("high"),
        )
    )
    report = per_vehicle.rollup(*group_cols).agg(
        grain.alias("grain"),
        F.sum("alerts").alias("alert_count"),
        F.count_distinct("plate").alias("vehicle_count"),
        F.min("low").alias("min_speed"),
        F.max("high").alias("max_speed"),
    )
    return report.select(
        "grain", *group_cols, "alert_count", "vehicle_count", "min_speed", "max_speed"
    )


def build_driver_alert_report(
    pings: DataFrame, limits: SpeedLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rank bus drivers by daily overspeed ping count. The `driver` column holds the staff code."""
    speed = F.col("speed")
    staff_code = F.col("driver")
    daily_counts = pings.groupBy(
        F.to_date("gps_time").alias("service_date"),
        F.when(is_blank(staff_code), UNKNOWN).otherwise(staff_code).alias("driver"),
    ).agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.count_if(speed > 0).alias("moving_pings"),
        F.count_if(limits.too_fast(speed)).alias("overspeed_count"),
        F.count_if(limits.too_slow(speed)).alias("low_speed_count"),
    )
    report = daily_counts.withColumn(
        "overspeed_share", F.try_divide("overspeed_count", "moving_pings")
    )
    return with_rank_by_count(
        materialize(report), ["service_date"], "overspeed_count", "driver_rank"
    )


def count_alerts_by_station(
    history: DataFrame, stations: DataFrame, radius_m: float = 300
) -> DataFrame:
    """Count stored alerts by type and nearest station (`UNKNOWN` if none is within `radius_m`).

    `stations` has `station` and WGS-84 `lng` and `lat` columns. Ties are broken by ascending name.
    Names can be very long, so their sorted row number is used as the join and grouping key.
    """
    stations = materialize(
        stations.withColumn("station", fill_unknown(F.col("station")))
    )
    by_name = Series(keys=(), order=("station",))
    station_ids = materialize(
        with_row_number(stations.select("station").distinct(), by_name, "site")
    )
    # Deduplicate stations by coordinates: only the first by name can win the tie-break.
    sites = (
        wgs84_to_bd09(stations.join(station_ids, "station"))
        .groupBy(F.col("lng").alias("site_lng"), F.col("lat").alias("site_lat"))
        .agg(F.min("site").alias("site"))
    )
    location_counts = history.groupBy("lng", "lat", "plate", "alert_type").count()
    has_valid_coords = is_valid_coordinate(F.col("lng"), F.col("lat"))
    # Staging gives Spark size statistics, so it broadcasts the sites when they are small enough.
    matched = find_nearest_site(
        location_counts.filter(has_valid_coords), stage_as_parquet(sites), radius_m
    )
    unknown_site = (
        station_ids.filter(F.col("station") == UNKNOWN).select("site").scalar()
    )
    counts = (
        matched.unionByName(
            location_counts.filter(~has_valid_coords), allowMissingColumns=True
        )
        .withColumn("site", F.coalesce("site", unknown_site))
        .groupBy("site", "alert_type")
        .agg(
            F.sum("count").alias("alert_count"),
            F.count_distinct("plate").alias("vehicle_count"),
        )
    )
    return counts.join(station_ids, "site", "left").select(
        fill_unknown(F.col("station")).alias("station"),
        "alert_type",
        "alert_count",
        "vehicle_count",
    )


def detect_alert_hotspots(
    history: DataFrame, min_alerts_per_cell: int = 5
) -> DataFrame:
    """Find connected regions of 100-metre grid cells with high alert density, per alert type.

    Each region is identified by its minimum cell. Duplicate rows are counted once.
    """
    cell_keys = ["alert_type", "cell_x", "cell_y"]
    per_vehicle = materialize(
        history.filter(is_valid_coordinate(F.col("lng"), F.col("lat")))
        .distinct()
        .withColumns(grid_cell(HOTSPOT_CELLS_PER_DEGREE))
        .groupBy(*cell_keys, "plate")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("lng").alias("lngs"),
            F.sum("lat").alias("lats"),
        )
    )
    per_cell = per_vehicle.groupBy(cell_keys).agg(F.sum("alerts").alias("alerts"))
    dense_cells = per_cell.filter(F.col("alerts") >= min_alerts_per_cell).select(
        cell_keys
    )
    return (
        per_vehicle.join(label_regions(dense_cells, "alert_type"), cell_keys)
        .groupBy("alert_type", "region_x", "region_y")
        .agg(
            F.count_distinct("cell_x", "cell_y").alias("cell_count"),
            F.sum("alerts").alias("alert_count"),
            F.count_distinct("plate").alias("vehicle_count"),
            (F.sum("lngs") / F.sum("alerts")).alias("center_lng"),
            (F.sum("lats") / F.sum("alerts")).alias("center_lat"),
        )
        .withColumnsRenamed({"region_x": "cell_x", "region_y": "cell_y"})
    )
