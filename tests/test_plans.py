"""Test the distributed algorithms against brute-force reference implementations."""

import heapq
import math
import random
import statistics
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from fleetbeat.plans import nearest, ranking, reuse
from fleetbeat.plans.paths import find_shortest_paths
from fleetbeat.plans.periods import interval_join
from fleetbeat.plans.regions import label_regions
from tests.support import (
    time_at,
    create_df,
    measure_max_sort_rows,
    get_physical_plan,
    collect_sorted,
)


def haversine(a: tuple, b: tuple) -> float:
    lng_a, lat_a, lng_b, lat_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


@pytest.mark.parametrize("crowd", [8, 10_000])
def test_nearest_site_handles_dense_cells_pole_and_antimeridian(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(nearest, "CROWDED_CELL_SITES", crowd)
    rng = random.Random(5)
    points = [
        (110 + rng.gauss(0, sigma), 31 + rng.gauss(0, sigma))
        for sigma in (2e-5, 1e-3, 1e-2) * 60
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.995, 90)) for _ in range(20)]
    points += [(179.9995, -5.0), (-179.9995, -5.0), (20.0, 20.0)]
    rows = [(index, index > 10, *point) for index, point in enumerate(points)]
    probes = create_df(spark, rows, "id bigint, layer boolean, lng double, lat double")
    sites = probes.toDF("site", "layer", "site_lng", "site_lat")

    expected = []
    for probe in rows:
        candidates = [
            site for site in rows if site is not probe and site[1] == probe[1]
        ]
        distance_m, site = min(
            (haversine(probe[2:], site[2:]), site[0]) for site in candidates
        )
        expected.append((probe[0], site if distance_m <= 200 else None))
    matches = nearest.find_nearest_site(
        probes, sites, 200, ["layer"], F.col("site") != F.col("id")
    )
    assert collect_sorted(matches, "id", "site") == expected


def test_nearest_site_does_not_sort_candidate_pairs(spark, no_auto_broadcast):
    probe_rows = [(index, 110.0, 31 + index * 1e-6) for index in range(1000)]
    probes = create_df(spark, probe_rows, "id bigint, lng double, lat double")
    site_rows = [
        (index, 110.0001, 31 + (10 * index + 4.5) * 1e-6) for index in range(100)
    ]
    sites = create_df(spark, site_rows, "site bigint, site_lng double, site_lat double")
    matches = nearest.find_nearest_site(probes, sites, 200)
    assert collect_sorted(matches, "id", "site") == [
        (index, index // 10) for index in range(1000)
    ]
    assert measure_max_sort_rows(matches) == len(probe_rows)


def test_connected_regions_span_tile_boundaries_and_zero_coordinates(spark):
    rng = random.Random(7)
    cells = {("chain", x, x // 3 - 40) for x in range(-700, 1500)}
    cells |= {("chain", 32_760 + x, 0) for x in range(20)}
    cells |= {
        ("blots", rng.randrange(490, 540), rng.randrange(-25, 25)) for _ in range(1100)
    }
    expected, visited = [], set()
    for min_cell in sorted(cells):
        frontier = [min_cell]
        while frontier:
            layer, x, y = cell = frontier.pop()
            if cell in cells and cell not in visited:
                visited.add(cell)
                expected.append((*cell, *min_cell[1:]))
                frontier += [
                    (layer, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                ]

    cells_df = create_df(
        spark, list(cells), "kind string, cell_x bigint, cell_y bigint"
    )
    assert collect_sorted(label_regions(cells_df, "kind")) == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", [0, reuse.BROADCAST_LIMIT_BYTES])
def test_shortest_paths_match_dijkstra(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(reuse, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(11)
    edge_costs = {
        tuple(rng.sample(range(40), 2)): rng.choice([2, 9, 20, 21]) for _ in range(25)
    }
    edge_costs |= {(node, node + 1): 1 for node in range(20, 60)}
    expected = []
    for source in range(61):
        queue, visited = [(0, 0, source)], set()
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in visited and cost <= 20:
                visited.add(node)
                expected += [(source, node, cost, hops)] * (node != source)
                for (start, end), edge_cost in edge_costs.items():
                    if start == node:
                        heapq.heappush(queue, (cost + edge_cost, hops + 1, end))

    rows = [(*edge, cost) for edge, cost in edge_costs.items()]
    paths = find_shortest_paths(
        create_df(spark, rows, "source int, target int, cost bigint"), max_cost=20
    )
    assert collect_sorted(paths) == sorted(expected)


def test_medians_are_exact_with_low_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 20)
    rng = random.Random(13)
    sizes = [*range(1, 60), 999, 20_000]
    groups = {size: [rng.expovariate(1) for _ in range(size)] for size in sizes}
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = create_df(spark, rows, "size int, value double").repartition(7)
    expected = [
        (size, pytest.approx(statistics.median(groups[size]), 1e-12)) for size in sizes
    ]
    assert (
        collect_sorted(ranking.compute_exact_medians(df, ["size"], ["value"]))
        == expected
    )


def test_interval_join_matches_each_containing_period_once(spark):
    event_rows = [("a", time_at(second)) for second in range(0, 400, 10)]
    events = create_df(spark, event_rows, "k string, t timestamp")
    period_rows = [
        ("a", time_at(50), time_at(250)),
        ("a", time_at(250), time_at(250)),
        ("b", time_at(0), time_at(400)),
    ]
    periods = create_df(
        spark, period_rows, "k string, period_start timestamp, period_end timestamp"
    )
    matches = interval_join(events, "t", periods, ["k"], slot_seconds=60)
    expected = [(time_at(second),) for second in [*range(50, 251, 10), 250]]
    assert collect_sorted(matches, "t") == expected


def test_broadcast_if_small_respects_size_limit(spark, monkeypatch, no_auto_broadcast):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    for limit, is_broadcast in ((200_000, True), (50_000, False)):
        monkeypatch.setattr(reuse, "BROADCAST_LIMIT_BYTES", limit)
        joined = spark.range(10).join(reuse.broadcast_if_small(lookup_df), "id")
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    spark = MagicMock(conf={})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        reuse.get_shared_folder(spark)
    spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    reuse.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
