"""Round trips, replays and other laws of the jobs that have no single fixed answer."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from triplens.functions.geo import wgs84_geodesic_m
from triplens.functions.rounding import round_ratio
from triplens.operators import analytics as A
from triplens.operators import proximity as P
from triplens.operators.activity import longest_standstill, stuck_devices
from triplens.operators.gps import remove_gps_jumps, traffic_speed_by_area
from triplens.operators.ids import with_dense_id
from triplens.operators.profile import preview_trips
from triplens.operators.store import reassemble_trips_from_store, reconcile_log_with_store, store_constraint_audit
from triplens.plans import files, report
from triplens.plans.append import append_trip_batch
from triplens.plans.profile import profile_trip_log
from triplens.plans.repair import repair_trip_store
from triplens.plans.validate import InvalidRecordsError, validate_trip_records
from triplens.sources.trip_log import TRIP_LOG_SCHEMA, read_trip_log, read_trips_csv, write_trips_csv


def _log(spark, folder):
    return read_trip_log(spark, os.path.join(folder, "trip_log.parquet"))


def _key(v):
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    return (0, "") if v is None else (1, str(v))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_dense_ids_match_row_number(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(data, "k int, s string").repartition(7)
    got = with_dense_id(df, ["k", "s"], "id", F.floor(F.col("k") / 3), offset=10)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("k", "s")) + 10)
    assert _bag(got.select("k", "s", "id")) == _bag(want.select("k", "s", "id"))


class Stopped(Exception):
    pass


def _stop(*_args, **_kwargs):
    raise Stopped


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = [None, "", " a ", "b\nc", 'say "x", y', "\t", "[[1.0, 2.0],\n[1.0, 2.0]]"]
    rows = [(i, t, None, 3, 5, i, t, None, t) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, TRIP_LOG_SCHEMA)
    write_trips_csv(log, os.path.join(scratch_dir, "csv"), rows_per_file=2)
    assert _bag(read_trips_csv(spark, os.path.join(scratch_dir, "csv"))) == _bag(log)


def test_ratios_round_exactly_for_large_divisors(spark):
    rnd = random.Random(4)
    pairs = [(10000, 2000001), (4975, 1000), (-4975, 1000), (5, 0), (2**62, 3)]
    pairs += [(rnd.randrange(-(10**12), 10**12), rnd.randrange(1, 10**10)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for n, d, got in df.select("n", "d", round_ratio(F.col("n"), F.col("d"))).collect():
        want = None if d == 0 else (1 if n >= 0 else -1) * ((200 * abs(n) + d) // (2 * d)) / 100
        assert got == want, (n, d)


def test_distances_between_nearly_opposite_points(spark):
    ends = [(0.0, 0.0, 179.5, 0.5, 19936288.579), (0.0, 0.0, 179.7, 0.5, 19944127.421), (0.0, 0.0, 180.0, 0.0, 20003931.459)]
    ends += [(30.0, 90.0, 0.0, -90.0, 20003931.459), (1.0, 2.0, 1.0, 2.0, 0.0)]
    df = spark.createDataFrame(ends, "a double, b double, c double, d double, m double")
    for want, got in df.select("m", wgs84_geodesic_m(*[F.col(c) for c in "abcd"])).collect():
        assert got == pytest.approx(want, abs=0.01)


def test_clean_short_trips_round_trip(spark, odd, scratch_dir):
    log = _log(spark, odd)
    kept = files.clean_short_trips_file(spark, log, os.path.join(scratch_dir, "one"))
    assert _bag(kept) == _bag(files.drop_short_trips(log))
    twice = files.clean_short_trips_file(spark, kept, os.path.join(scratch_dir, "two"))
    assert _bag(twice) == _bag(kept)


def test_geodesic_reference_line(spark):
    # Flinders Peak to Buninyong, the standard test line of Vincenty's paper: 54972.271 m.
    df = spark.createDataFrame([(144.42486788888888, -37.95103341666667, 143.92649552777777, -37.65282113888889)], "a double, b double, c double, d double")
    got = df.select(wgs84_geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(got - 54972.271) < 1e-3


def test_approx_counts_within_five_percent(spark, sf001):
    log = _log(spark, sf001)
    exact = A.fleet_counts(log).first()
    approx = A.approx_fleet_counts(log.repartition(5)).first()
    assert approx.trips == exact.trips
    assert abs(approx.taxis - exact.taxis) <= 0.05 * exact.taxis
    assert abs(approx.points - exact.points) <= 0.05 * exact.points


def test_fleet_report_rows(spark, sf0001, scratch_dir):
    log = _log(spark, sf0001)
    got = dict(_bag(report.fleet_report(spark, log, scratch_dir)))
    for name, build in report.fleet_analyses(log).items():
        assert got[name] == build().count(), name


def test_validate_strict_fails(spark, odd, scratch_dir):
    log = _log(spark, odd)
    bad = validate_trip_records(log, os.path.join(scratch_dir, "q"))
    assert bad.count() > 0
    with pytest.raises(InvalidRecordsError):
        validate_trip_records(log, strict=True)


def test_csv_lenient_and_strict(spark, scratch_dir):
    # Made-up raw CSV lines covering blank, decimal and malformed values.
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w") as fh:
        fh.write("TRIP_ID,CALL_TYPE,ORIGIN_CALL,ORIGIN_STAND,TAXI_ID,TIMESTAMP,DAY_TYPE,MISSING_DATA,POLYLINE\n")
        fh.write('1,A,2002.0,,7,100,A, true ,"[[1,2]]"\n')
        fh.write('2,B,,3,7,200,A,yes,"[[1,2],[3"\n')
    lenient = read_trips_csv(spark, path).orderBy("trip_id").collect()
    assert lenient[0].origin_call == 2002 and lenient[0].origin_stand is None and lenient[0].missing_data is True
    assert lenient[1].missing_data is None and lenient[1].polyline == "[[1,2],[3"
    with pytest.raises(Exception):
        read_trips_csv(spark, path, mode="strict").collect()


def test_proximity_plans_have_no_cartesian_join(spark, sf0001):
    log = _log(spark, sf0001)
    for df in [P.taxi_pairs_by_start_bucket(log), P.taxi_encounters(log)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = A.trips_per_taxi(_log(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<taxi_id:bigint>" in plan


def test_standstills_in_long_traces():
    rng = np.random.default_rng(8)
    for spread, moves in [(0, 0), (1e-5, 0), (1e-5, 0.01), (2e-5, 0.05), (0, 0.02)]:
        lon, lat = rng.normal(0, spread, (2, 600)) + np.cumsum(rng.random(600) < moves) * 1e-3
        alone = longest_standstill(lon, lat, 5.4)
        # Followed all together for as long as the trace lasts, no sample is skipped.
        assert alone == longest_standstill(lon, lat, 5.4, together=600)
    still = np.zeros(200_000)
    assert longest_standstill(still, still, 5.4) == 199_999


def test_standstills_against_trying_every_start(spark, sf0001):
    def brute_force(trace, radius):
        lengths = [0]
        for i, (lon, lat) in enumerate(trace):
            j = i
            while j + 1 < len(trace) and math.dist((lon, lat), trace[j + 1]) * 111_195 <= radius:
                j += 1
            lengths.append(j - i)
        return max(lengths)

    rnd = random.Random(9)
    # Along the equator a degree is as long in every direction.
    walk = lambda: [(k * 1e-5 * rnd.randint(0, 3), rnd.randint(-3, 3) * 1e-5) for k in range(rnd.randrange(60))]
    for trace in [walk() for _ in range(50)] + [[], [(1.0, 0.0)], [(1.0, 0.0)] * 30]:
        lon, lat = np.array(trace).reshape(-1, 2).T
        assert longest_standstill(lon, lat, 5.4) == brute_force(trace, 5.4)
        assert longest_standstill(lon, lat, 5.4, together=1) == brute_force(trace, 5.4)
    found = stuck_devices(_log(spark, sf0001)).collect()
    assert all(r.longest_seconds >= 600 and r.stuck_traces >= 1 for r in found)
