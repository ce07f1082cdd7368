"""Free vehicles, same routes and thinned traces against brute force, on trips made up for these tests."""

from __future__ import annotations

import json
import math
import random
from functools import lru_cache

import numpy as np
import pytest

from triplens.operators.dispatch import nearest_free_taxis
from triplens.operators.routes import same_route_trips, shape_samples, simplify_traces, visited_cells
from triplens.sources.trip_log import TRIP_LOG_SCHEMA

DAY = 86400


def metres(p, q) -> float:
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, x)) for x in (p, q))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(half))


def trip_log(spark, trips, caller=lambda i: None):
    """A raw log of (taxi, start, trace) trips, where a trace is a list of places or a text."""
    rows = [
        (i // 2 * 2 if i % 10 == 1 else i, "A", caller(i), None, taxi, start, "A", False,
         trace if trace is None or isinstance(trace, str) else json.dumps(trace))
        for i, (taxi, start, trace) in enumerate(trips)
    ]
    return spark.createDataFrame(rows, TRIP_LOG_SCHEMA)


def brute_nearest(trips, k=5, max_idle=3600):
    ends = [(t.taxi_id, t.start_epoch, t.start_epoch + 15 * (len(t.polyline) - 1), t.polyline[-1]) for t in trips if t.polyline]
    found = []
    for booking in trips:
        if booking.caller_id is None or not booking.polyline:
            continue
        at, free = booking.start_epoch, []
        for taxi in {e[0] for e in ends}:
            own = [e for e in ends if e[0] == taxi and e[1] < at]
            latest = max((e[2] for e in own), default=-1)
            if own and at - max_idle <= latest <= at:
                free.append((min(metres(booking.polyline[0], e[3]) for e in own if e[2] == latest), taxi))
        found += [(booking.trip_id, rank, taxi, round(m, 3)) for rank, (m, taxi) in enumerate(sorted(free)[:k], 1)]
    return sorted(found)


def frechet(a, b) -> float:
    @lru_cache(maxsize=None)
    def reached(i, j):
        own = metres(a[i], b[j])
        if i == j == 0:
            return own
        ways = [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
        return max(own, min(reached(*way) for way in ways if min(way) >= 0))

    return reached(len(a) - 1, len(b) - 1)


def test_cells_tell_detours_apart_and_keep_every_trace_nearby():
    rng = np.random.default_rng(3)
    for lon, lat in ((-8.6, 41.1), (179.999, -16.8), (20.0, 89.999)):
        street = np.radians([[lon + 0.0015 * i, lat] for i in range(12)])
        detour = street + np.radians([[0, -0.005 * (3 < i < 8)] for i in range(12)])
        close = [street + rng.uniform(-5e-6, 5e-6, street.shape) for _ in range(20)]
        traces = [street, detour, *close]
        cells = visited_cells(*np.concatenate(traces).T, np.full(len(traces), 12), 50.0)
        own, near = np.split(cells, 2, axis=1)
        among = lambda i, j: not (own[i] & ~near[j]).any()
        assert all(among(0, i) and among(i, 0) for i in range(2, len(traces)))
        assert not (among(0, 1) and among(1, 0))


def from_segment(p, a, b) -> float:
    (px, py), (ax, ay), (bx, by) = p, a, b
    square = (bx - ax) ** 2 + (by - ay) ** 2
    along = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / square)) if square else 0
    return math.hypot(px - ax - along * (bx - ax), py - ay - along * (by - ay))


@pytest.mark.parametrize("n", [2, 20_000])
def test_long_standstills_are_thinned_to_their_ends(n):
    assert shape_samples(np.full(n, -8.6), np.full(n, 41.1), 10.0).tolist() == [0, n - 1]
