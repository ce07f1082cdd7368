"""Hot spots against brute force, on pick-ups made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from tests.test_dispatch_and_routes import metres, trip_log
from triplens.operators.hot_spots import connected, on_plane, pickup_hot_spots, weight_near


def brute_spots(places, radius=50, one_in=500):
    near = {p: {i for i, q in enumerate(places) if metres(p, q) <= radius} for p in set(places)}
    dense = {p for p, found in near.items() if len(found) * one_in >= len(places)}
    spots, left = [], set(dense)
    while left:
        spot, waiting = set(), [left.pop()]
        while waiting:
            at = waiting.pop()
            spot.add(at)
            linked = {places[i] for i in near[at]} & left
            left -= linked
            waiting += linked
        peak = min(spot, key=lambda p: (-len(near[p]), p))
        spots.append((*peak, len(near[peak]), len(set().union(*(near[p] for p in spot)))))
    return sorted(spots)


def test_hot_spots_match_brute_force(spark):
    rnd = random.Random(6)
    places = []
    for _ in range(5):
        lon, lat = -8.6 + rnd.uniform(-0.01, 0.01), 41.1 + rnd.uniform(-0.01, 0.01)
        places += [(round(rnd.gauss(lon, 0.0003), 5), round(rnd.gauss(lat, 0.0002), 5)) for _ in range(60)]
    # A street full of pick-ups, two spots at the date line, and scattered ones.
    places += [(round(-8.7 + i * 0.00005, 6), 41.2) for i in range(200)]
    places += [(180.0, 0.0), (-180.0, 0.0)] * 10
    places += [(round(rnd.uniform(-9, -8), 6), round(rnd.uniform(41, 42), 6)) for _ in range(80)]
    log = trip_log(spark, [(1, i, [list(p), [0.0, 0.0]]) for i, p in enumerate(places)] + [(1, 0, "[]"), (1, 0, None)])
    for one_in in (100, 40, 500):
        expected = brute_spots(places, one_in=one_in)
        assert len(expected) > 3
        got = pickup_hot_spots(log, one_in=one_in)
        assert got.columns == ["lon", "lat", "peak_pickups", "pickups"]
        assert sorted(map(tuple, got.collect())) == expected
    assert pickup_hot_spots(log.limit(0)).count() == 0


def test_connected_follows_chains():
    found = connected([(1, 2), (3, 4), (2, 3), (7, 7), (8, 9)])
    assert len({found[x] for x in (1, 2, 3, 4)}) == 1
    assert len({found[x] for x in (1, 7, 8)}) == 3


def test_places_near_are_counted_exactly_in_a_crowd():
    rnd = np.random.default_rng(4)
    places = pd.DataFrame({"lon": rnd.uniform(-8.601, -8.599, 20_000), "lat": rnd.uniform(41.099, 41.101, 20_000), "n": 2})
    places["x"], places["y"] = on_plane(places["lon"].to_numpy(), places["lat"].to_numpy())
    found = weight_near(places, places, 50.0)
    for i in range(0, len(places), 4000):
        at = places.iloc[i]
        near = [metres((at.lon, at.lat), q) <= 50 for q in zip(places["lon"], places["lat"], strict=True)]
        assert found[i] == 2 * sum(near)
