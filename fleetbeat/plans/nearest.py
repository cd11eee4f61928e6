"""Exact nearest-neighbour search within a radius, as an equi-join on grid cells.

Cells are cubes in earth-centred coordinates, so the poles and the date line need no special
handling. In dense cells, a search with a smaller radius runs first and matches the probes that
have a close neighbour; the radius then doubles, up to the limit, for those still unmatched.
Probe-site pairs are partially aggregated right after the join, so sort, shuffle and spill sizes
scale with the number of probes and sites, not with their product.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.functions.geo import EARTH_RADIUS_M, distance_m
from fleetbeat.plans.reuse import broadcast_if_small, materialize

CROWDED_CELL_SITES = 256
RADIUS_SHRINK_FACTOR = 8
MIN_RADIUS_M = 0.01
CELL_WIDTH_IN_RADII = 4

# Prefilters widen the radius by this factor, so floating-point error can't drop a valid pair.
_SAFETY_FACTOR = 1.001
# Two computations of the same distance, possibly on different machines, differ by less than this.
_ROUNDING_TOLERANCE_M = 1e-6
_UNIT_VECTOR = {
    "_x": "cos(radians({lat})) * cos(radians({lng}))",
    "_y": "cos(radians({lat})) * sin(radians({lng}))",
    "_z": "sin(radians({lat}))",
}


def find_nearest_site(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    scope: Sequence[str] = (),
    pair_filter: Column | None = None,
) -> DataFrame:
    """Add each probe's nearest `site` and `distance_m`; both are null if none is within the radius.

    Probes must be distinct, null-free rows with `lng` and `lat`. Sites need `site` (the tiebreaker),
    `site_lng` and `site_lat`, and only a few may share the same coordinates. A pair must match
    on the `scope` columns and satisfy `pair_filter`. Both inputs are read more than once.
    """
    cell_keys = [*scope, *_UNIT_VECTOR]
    probe_cells = _with_grid_cell(probes, radius_m)
    site_cells = _explode_to_overlapping_cells(sites, radius_m)
    dense_cells = (
        site_cells.groupBy(*cell_keys)
        .count()
        .filter(F.col("count") > CROWDED_CELL_SITES)
    )
    dense_cells = materialize(dense_cells)
    if radius_m <= MIN_RADIUS_M or dense_cells.isEmpty():
        return _find_nearest_within_radius(probes, sites, radius_m, scope, pair_filter)

    dense_cells = broadcast_if_small(dense_cells)
    dense_sites = materialize(
        site_cells.join(dense_cells, cell_keys, "semi").select(sites.columns).distinct()
    )
    dense_probes = probe_cells.join(dense_cells, cell_keys, "semi").select(
        probes.columns
    )
    sparse_probes = probe_cells.join(dense_cells, cell_keys, "anti").select(
        probes.columns
    )
    results = [
        _find_nearest_within_radius(sparse_probes, sites, radius_m, scope, pair_filter)
    ]
    search_radius_m = radius_m / RADIUS_SHRINK_FACTOR
    nearest = find_nearest_site(
        dense_probes, dense_sites, search_radius_m, scope, pair_filter
    )
    while search_radius_m < radius_m:
        nearest = materialize(nearest)
        results.append(nearest.filter(F.col("site").isNotNull()))
        unmatched = nearest.filter(F.col("site").isNull()).select(probes.columns)
        search_radius_m = min(2 * search_radius_m, radius_m)
        nearest = _find_nearest_within_radius(
            unmatched, dense_sites, search_radius_m, scope, pair_filter
        )
    return reduce(DataFrame.unionByName, [*results, nearest])


def _find_nearest_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    scope: Sequence[str],
    pair_filter: Column | None,
) -> DataFrame:
    """Find each probe's minimum distance, then the first site at that distance.

    Spark uses hash aggregation for a numeric `min`, but sort aggregation for a struct `min`.
    Computing the distance and the site in one pass would therefore sort every pair in the radius.
    """
    distance = distance_m(*map(F.col, ["lng", "lat", "site_lng", "site_lat"]))
    site_key_names = {name: f"site_{name}" for name in [*scope, *_UNIT_VECTOR]}
    candidates = _explode_to_overlapping_cells(sites, radius_m).withColumnsRenamed(
        site_key_names
    )

    def join_sites(df: DataFrame, max_distance_m: Column) -> DataFrame:
        band_degrees = max_distance_m * math.degrees(_SAFETY_FACTOR / EARTH_RADIUS_M)
        in_latitude_band = F.abs(F.col("lat") - F.col("site_lat")) <= band_degrees
        conditions = [
            F.col(name) == F.col(site_name)
            for name, site_name in site_key_names.items()
        ]
        conditions += [in_latitude_band, distance <= max_distance_m]
        if pair_filter is not None:
            conditions.append(pair_filter)
        return _with_grid_cell(df, radius_m).join(candidates, conditions, "left")

    min_distances = (
        join_sites(probes, F.lit(radius_m))
        .groupBy(*probes.columns)
        .agg(F.min(distance).alias("distance_m"))
    )
    return (
        join_sites(min_distances, F.col("distance_m") + _ROUNDING_TOLERANCE_M)
        .groupBy(*min_distances.columns)
        .agg(F.min(F.struct(distance, "site")).alias("_nearest"))
        .select(*probes.columns, "_nearest.site", "distance_m")
    )


def _grid_coordinate_exprs(lng: str, lat: str, radius_m: float) -> dict[str, str]:
    cells_per_unit = EARTH_RADIUS_M / (CELL_WIDTH_IN_RADII * radius_m)
    return {
        axis: f"{cells_per_unit}D * {formula.format(lng=lng, lat=lat)}"
        for axis, formula in _UNIT_VECTOR.items()
    }


def _with_grid_cell(probes: DataFrame, radius_m: float) -> DataFrame:
    axes = _grid_coordinate_exprs("lng", "lat", radius_m)
    return probes.withColumns(
        {axis: F.expr(f"floor({value})") for axis, value in axes.items()}
    )


def _explode_to_overlapping_cells(sites: DataFrame, radius_m: float) -> DataFrame:
    """Explode each site into one row per cell its radius overlaps: 3.4 on average, at most 8."""
    radius_in_cells = _SAFETY_FACTOR / CELL_WIDTH_IN_RADII
    for axis, value in _grid_coordinate_exprs("site_lng", "site_lat", radius_m).items():
        cell_range = f"sequence(floor({value} - {radius_in_cells}D), floor({value} + {radius_in_cells}D))"
        sites = sites.withColumn(axis, F.explode(F.expr(cell_range)))
    return sites
