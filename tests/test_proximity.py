"""Vehicles that met, against a comparison of every sample with every other, on made-up traces."""

from __future__ import annotations

import math
import random

import pytest

from tests.test_dispatch_and_routes import metres, trip_log
from triplens.operators import proximity as P


@pytest.fixture(scope="module")
def trips():
    """(vehicle, start, trace): slow drives round a few corners, one of them on the date line."""
    rnd = random.Random(3)
    trips = []
    for taxi in range(60):
        for _ in range(3):
            lon, lat = rnd.choice([(-8.6, 41.1), (-8.61, 41.12), (179.99999, 0.0)])
            trace = []
            for _ in range(rnd.choice([1, 5, 45])):
                lon, lat = lon + rnd.gauss(0, 0.00003), lat + rnd.gauss(0, 0.00003)
                trace.append([round(lon - 360 if lon > 180 else lon, 6), round(lat, 6)])
            trips.append((taxi // 2, 1_750_000_000 + rnd.randrange(1200), trace))
    return trips + trips[:5]


def met(trips, is_near):
    samples = [(taxi, start, start + 15 * i, p) for taxi, start, trace in trips for i, p in enumerate(trace)]
    return {(a[0], b[0]) for a in samples for b in samples if a[0] < b[0] and is_near(a, b)}


def test_encounters_match_brute_force(spark, trips):
    log = trip_log(spark, trips)
    for meters, seconds in ((5, 5), (2, 0), (12, 20)):
        expected = met(trips, lambda a, b: abs(a[2] - b[2]) <= seconds and metres(a[3], b[3]) <= meters)
        got = P.taxi_encounters(log, meters, seconds).collect()
        assert len(expected) > 5 and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_start_bucket_pairs_match_brute_force(spark, trips):
    near = lambda a, b: a[1] // 15 == b[1] // 15 and math.dist(a[3], b[3]) <= 5 / 111000
    expected = met(trips, near)
    got = P.taxi_pairs_by_start_bucket(trip_log(spark, trips)).collect()
    assert len(expected) > 5 and len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("query", [P.taxi_encounters, P.taxi_pairs_by_start_bucket])
def test_only_traces_and_pairs_are_shuffled(spark, trips, query):
    plan = query(trip_log(spark, trips))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2 and "Join" not in plan


def test_more_trips_are_compared_in_more_parts(spark, trips, monkeypatch):
    log = trip_log(spark, trips)
    expected = set(map(tuple, P.taxi_pairs_by_start_bucket(log).collect()))
    monkeypatch.setattr(P, "TRIPS_PER_TASK", 10)
    for query in (P.taxi_encounters, P.taxi_pairs_by_start_bucket):
        pairs = query(log)
        assert f", {len(trips) // 10})" in pairs._jdf.queryExecution().executedPlan().toString()
    assert set(map(tuple, pairs.collect())) == expected
