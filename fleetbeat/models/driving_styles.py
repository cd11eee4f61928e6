"""K-means clustering of vehicles into driving styles by their speed and alert behaviour.

MLlib's k-means uses random initial centroids that depend on how rows are partitioned. Here Lloyd's
algorithm is initialized from equal-sized buckets by mean speed, so the same pings always give the
same styles, and the result is never worse than that baseline split.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetbeat.functions.rules import DEFAULT_LIMITS, SpeedLimits
from fleetbeat.models.effects import deterministic_sum
from fleetbeat.operators.feed import filter_moving_pings
from fleetbeat.plans.reuse import materialize
from fleetbeat.plans.series import Series, with_row_number
from fleetbeat.sources.tables import publish

log = logging.getLogger(__name__)

FEATURES = ("mean_speed", "overspeed_share", "low_speed_share")
STYLE_COUNT = 3
MIN_MOVING_PINGS = 20
MAX_ITERATIONS = 300

# Converged once no centroid coordinate shifts by more than this many standard deviations.
TOLERANCE = 0.005

Point = list[float]


@dataclass(frozen=True)
class FeatureScaler:
    means: Point
    deviations: Point

    def point(self) -> Column:
        """Return a vehicle's standardized feature vector. Zero-variance features map to 0."""
        scaled = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]
        return F.array(scaled)


def vehicle_features(
    pings: DataFrame, limits: SpeedLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute `FEATURES` for each vehicle with at least `MIN_MOVING_PINGS` moving pings."""
    speed, ping_count = F.col("speed"), F.count("*")
    return (
        filter_moving_pings(pings)
        .groupBy("vehicle_id")
        .agg(
            ping_count.alias("ping_count"),
            F.avg(speed).alias("mean_speed"),
            (F.count_if(limits.too_fast(speed)) / ping_count).alias("overspeed_share"),
            (F.count_if(limits.too_slow(speed)) / ping_count).alias("low_speed_share"),
        )
        .filter(F.col("ping_count") >= MIN_MOVING_PINGS)
        .drop("ping_count")
    )


def train(vehicles: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Fit a one-row model: feature `means` and `deviations`, `centres` and their `styles`.

    `converged` indicates whether k-means converged within `max_iterations`.
    """
    vehicle_count = vehicles.count()
    scaler = _fit_scaling(vehicles)
    points = vehicles.withColumn("point", scaler.point())
    ranked = with_row_number(
        points, Series(keys=(), order=("mean_speed", "vehicle_id")), "rank"
    )
    speed_bucket = F.expr(f"(rank - 1) * {STYLE_COUNT} DIV {max(vehicle_count, 1)}")
    initial_centroids = list(_group_means(ranked, speed_bucket).values())
    centroids, means, converged = _run_kmeans(points, initial_centroids, max_iterations)
    if not converged:
        log.warning(
            "driving styles were still moving after %d iterations", max_iterations
        )

    clusters_by_speed = sorted(means, key=means.get)
    model = Row(
        means=scaler.means,
        deviations=scaler.deviations,
        centres=[centroids[cluster] for cluster in means],
        styles=[clusters_by_speed.index(cluster) for cluster in means],
        converged=converged,
    )
    schema = (
        "means array<double>, deviations array<double>, "
        "centres array<array<double>>, styles array<int>, converged boolean"
    )
    return vehicles.sparkSession.createDataFrame([model], schema)


def predict(vehicles: DataFrame, model: DataFrame) -> DataFrame:
    """Add each vehicle's `style`, numbered from 0 (slowest) in order of mean speed."""
    params = model.first()
    points = vehicles.withColumn(
        "point", FeatureScaler(params.means, params.deviations).point()
    )
    style = F.get(
        F.lit(params.styles).cast("array<int>"), _nearest_centroid(params.centres)
    )
    return points.select(*vehicles.columns, style.alias("style"))


def cluster_vehicles(
    pings: DataFrame, model_path: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train and save a driving style model, then label vehicles using the saved model."""
    vehicles = materialize(vehicle_features(pings))
    return predict(vehicles, publish(train(vehicles, max_iterations), model_path))


def _fit_scaling(vehicles: DataFrame) -> FeatureScaler:
    """Fit the scaler. Single precision suffices and hides row-order-dependent rounding error."""
    means = [f"float(coalesce(avg({name}), 0))" for name in FEATURES]
    stddevs = [
        f"float(IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURES
    ]
    array_exprs = [f"array({', '.join(exprs)})" for exprs in (means, stddevs)]
    return FeatureScaler(*vehicles.selectExpr(*array_exprs).first())


def _run_kmeans(
    points: DataFrame, centroids: list[Point], max_iterations: int
) -> tuple[list[Point], dict[int, Point], bool]:
    """Run Lloyd's algorithm and return the centroids, cluster means and whether it converged."""
    means = _group_means(points, _nearest_centroid(centroids))
    for _ in range(max_iterations):
        updated = list(means.values())
        if len(updated) < STYLE_COUNT:
            updated += _reseed_empty_cluster(points, centroids)
        if (
            len(means) == len(updated) == len(centroids)
            and _max_centroid_shift(centroids, updated) <= TOLERANCE
        ):
            return centroids, means, True
        centroids = updated
        means = _group_means(points, _nearest_centroid(updated))
    return centroids, means, False


def _group_means(points: DataFrame, group_key: Column) -> dict[int, Point]:
    means = [
        deterministic_sum(F.col("point")[axis]) / F.count("*")
        for axis in range(len(FEATURES))
    ]
    return dict(sorted(points.groupBy(group_key).agg(F.array(means)).collect()))


def _reseed_empty_cluster(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Pick a new seed: the point farthest from its centroid in any cluster that can be split."""
    candidate = F.struct(
        F.array_min(_squared_distances(centroids)).alias("distance"), "point"
    )
    clusters = points.groupBy(_nearest_centroid(centroids)).agg(
        F.max(candidate).alias("misfit"),
        (F.min("point") != F.max("point")).alias("divisible"),
    )
    farthest = clusters.filter("divisible").orderBy(F.desc("misfit")).take(1)
    return [cluster.misfit.point for cluster in farthest]


def _max_centroid_shift(
    old_centroids: list[Point], new_centroids: list[Point]
) -> float:
    pairs = zip(sum(old_centroids, []), sum(new_centroids, []), strict=True)
    return max((abs(before - after) for before, after in pairs), default=0.0)


def _squared_distances(centroids: list[Point]) -> Column:
    distances = [
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"CAST(array({', '.join(distances)}) AS array<double>)")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
