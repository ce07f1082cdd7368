"""Every job with reference SQL returns the same rows as DuckDB does, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches
from triplens import jobs
from triplens.operators.reference_sql import reference_sql

# Results whose order is part of their definition.
ORDERED = {
    "trips_per_taxi",
    "top_taxis_by_trips",
    "call_type_profile",
    "taxi_hours_and_distance",
    "trips_near_point",
    "midnight_crossers",
    "circular_trips",
    "taxi_idle_summary",
    "top_idle_taxis",
    "frequent_callers",
    "start_time_density",
}
# Means of doubles rounded to 2 decimals may round either way at a boundary.
ROUNDED_FLOATS = {"call_type_profile", "taxi_hours_and_distance"}

NAMES = sorted(reference_sql())


def _check(spark, folder, name):
    tol = 0.0100001 if name in ROUNDED_FLOATS else 1e-6
    if name == "start_time_density":
        tol = 1e-15
    df = getattr(jobs, name)(spark, folder)
    assert_matches(df, folder, reference_sql()[name], tol=tol, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)
