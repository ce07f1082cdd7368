"""Eight hand-made records whose answers were worked out by hand.

The records are made up for the test: they pin tie-breaks, empty traces,
repeated records, derived call types and the two proximity rules.
"""

from __future__ import annotations

import pytest

from triplens.operators import analytics as A
from triplens.operators import proximity as P
from triplens.sources.trip_log import TRIP_LOG_SCHEMA

ROWS = [
    (101, "A", 2002, None, 1, 1372636800, "A", False, "[[-8.62911,41.15794],[-8.62911,41.16294],[-8.62911,41.16794]]"),
    (102, "B", None, 15, 1, 1372636820, "A", False, "[[-8.6,41.15],[-8.61,41.15],[-8.6,41.15]]"),
    (103, "C", None, None, 1, 1372637400, "A", False, "[]"),
    (104, "B", None, None, 1, 1372723180, "A", False, "[[-8.5,41.1],[-8.5,41.11],[-8.5,41.12]]"),
    (201, "C", None, None, 2, 1372636814, "A", False, "[[-8.62911,41.16794]]"),
    (301, "A", 2002, 7, 3, 1372636815, "A", False, "[[-8.62911,41.16294],[-8.62911,41.15889]]"),
    (201, "C", None, None, 2, 1372636814, "A", False, "[[-8.62911,41.16794]]"),
    (401, "C", None, None, 4, 1387972800, "B", True, "[]"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, TRIP_LOG_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], TRIP_LOG_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fleet_counts(log):
    assert rows(A.fleet_counts(log)) == [(8, 4, 9)]


def test_avg_trips(log):
    assert rows(A.avg_trips_per_taxi(log)) == [(2.0,)]


def test_top_taxis_tie_break(log):
    assert rows(A.top_taxis_by_trips(log)) == [(1, 4), (2, 2), (3, 1), (4, 1)]


def test_top_call_type(log):
    assert sorted(rows(A.top_call_type_per_taxi(log))) == [(1, "C", 2), (2, "C", 2), (3, "A", 1), (4, "C", 1)]


def test_call_type_profile(log):
    assert rows(A.call_type_profile(log)) == [
        ("Call", 0.38, 0.78, 100.0, 0.0, 0.0, 0.0),
        ("Stand", 0.5, 0.0, 100.0, 0.0, 0.0, 0.0),
        ("Street", 0.17, 0.74, 66.67, 0.0, 0.0, 33.33),
    ]


def test_hours_and_distance(log):
    assert rows(A.taxi_hours_and_distance(log)) == [(1, 0.03, 3.34), (2, 0.0, 0.0), (3, 0.0, 0.45)]


def test_near_point(log):
    assert rows(A.trips_near_point(log)) == [(101,)]


def test_invalid_count(log):
    assert rows(A.invalid_trip_count(log)) == [(5,)]


def test_start_bucket_pairs(log):
    assert rows(P.taxi_pairs_by_start_bucket(log)) == [(1, 2)]


def test_encounters(log):
    assert rows(P.taxi_encounters(log)) == [(1, 3)]


def test_midnight(log):
    assert rows(A.midnight_crossers(log)) == [(104,)]


def test_circular(log):
    assert rows(A.circular_trips(log)) == [(102,), (201,), (201,)]
