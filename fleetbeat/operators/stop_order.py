"""Infer each line's stop order from observed triples of consecutive stops.

No complete trip needs to be observed, and each direction is inferred from its own observations.
"""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetbeat.plans.tasks import self_contained

# A transition is treated as noise if its count is below this share of the stop's most frequent one.
MIN_TRANSITION_SHARE = 0.3

STOP_SEQUENCES_SCHEMA = "line string, direction int, stops array<string>"


def order_stops(passages: DataFrame) -> DataFrame:
    """Return the ordered `stops` of each line and direction. A loop ends with its first stop.

    `passages` holds the number of `passes` per (`line`, `before`, `station`, `after`) and flags
    layover stations, so a line's row count scales with its stops rather than its pings.
    Direction 0 starts at the terminal whose name sorts first, or is the busier direction of a loop.
    """
    return passages.groupBy("line").applyInArrow(
        _order_line_stops, STOP_SEQUENCES_SCHEMA
    )


@self_contained
def _order_line_stops(passages: pa.Table) -> pa.Table:
    routes = _LineGraph(passages.to_pylist()).routes()
    first_direction = int(routes[0][0] > routes[0][-1]) if routes else 0
    columns = {
        "line": pa.repeat(passages["line"][0], len(routes)),
        "direction": pa.array(
            [first_direction, 1 - first_direction][: len(routes)], pa.int32()
        ),
        "stops": pa.array(routes, pa.list_(pa.string())),
    }
    return pa.table(columns)


class _LineGraph:
    def __init__(self, passages: list[dict]):
        self._layovers = {row["station"] for row in passages if row["is_layover"]}
        self._rides: Counter[tuple[str, str]] = Counter()
        self._forwards = defaultdict(list)
        self._backwards = defaultdict(list)
        for row in passages:
            self._forwards[row["station"]].append(
                (row["before"], row["after"], row["passes"])
            )
            self._backwards[row["station"]].append(
                (row["after"], row["before"], row["passes"])
            )
            if row["after"] is not None:
                self._rides[row["station"], row["after"]] += row["passes"]

    def routes(self) -> list[list[str]]:
        """Return the routes through the most frequent ride and the most frequent opposing ride.

        A much shorter return route is treated as a short turn rather than a direction.
        """
        rides = sorted(self._rides, key=lambda ride: (-self._rides[ride], ride))
        if not rides:
            return []
        route = self._route_of(rides[0])
        stop_index = {stop: index for index, stop in enumerate(route)}
        for start, end in rides:
            is_reverse = stop_index.get(start, -1) > stop_index.get(end, len(route))
            if is_reverse or start == route[-1] or end == route[0]:
                return_route = self._route_of((start, end))
                is_distinct = (
                    2 * len(set(pairwise(return_route)) & set(pairwise(route)))
                    < len(return_route) - 1
                )
                if is_distinct and len(return_route) >= MIN_TRANSITION_SHARE * len(
                    route
                ):
                    return [route, return_route]
        return [route]

    def _route_of(self, ride: tuple[str, str]) -> list[str]:
        forward_route = self._extended(list(ride), self._forwards)
        return self._extended(forward_route[::-1], self._backwards)[::-1]

    def _extended(self, route: list[str], transitions: dict) -> list[str]:
        while route[-1] not in self._layovers and route[-1] != route[0]:
            if (stop := self._next_stop(route, transitions)) is None:
                break
            route.append(stop)
        return route

    def _next_stop(self, route: list[str], transitions: dict) -> str | None:
        """Choose the next stop from buses that arrived along the route, falling back to all buses.

        Buses often pass a stop between two pings, so candidates that follow another one rank last.
        """
        current_stop = route[-1]
        outgoing = [
            entry for entry in transitions[current_stop] if entry[1] is not None
        ]
        counts: Counter[str] = Counter()
        for _, stop, passes in [
            entry for entry in outgoing if entry[0] in route
        ] or outgoing:
            counts[stop] += passes
        min_count = MIN_TRANSITION_SHARE * max(counts.values(), default=0)
        visited = route[1:] if len(route) > 2 else route
        candidates = {
            stop for stop in counts if counts[stop] >= min_count and stop not in visited
        }
        successors = {
            after
            for stop in candidates
            for before, after, _ in transitions[stop]
            if before == current_stop
        }
        return min(
            candidates,
            key=lambda stop: (stop in successors, -counts[stop], stop),
            default=None,
        )
