"""Working days, waits at stands and detours against brute force, on trips made up for these tests."""

from __future__ import annotations

import json
import os
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime

from tests.test_dispatch_and_routes import metres
from triplens.operators.detours import detour_trips, median_per_group
from triplens.operators.shifts import shift_patterns, stand_queue_lengths, stand_queue_times
from triplens.sources.trip_log import TRIP_LOG_SCHEMA
from triplens.streaming.trips import read_trip_stream, stream_vehicles_on_duty, vehicles_on_duty

REST = 8 * 3600
STANDS = {1: [-8.6, 41.1], 2: [-8.61, 41.1], 3: [-8.6, 41.1005]}


def wall(epoch):
    return None if epoch is None else datetime.fromtimestamp(epoch, UTC).replace(tzinfo=None)


def log_of(spark, trips):
    rows = [
        (i, "A", None, stand, taxi, start, "A", False, trace if isinstance(trace, (str, type(None))) else json.dumps(trace))
        for i, (taxi, start, stand, trace) in enumerate(trips)
    ]
    return spark.createDataFrame(rows, TRIP_LOG_SCHEMA)


def fleet(rnd):
    """Vehicles that drive from stand to stand, with rests, overlaps, repeats and traces without samples."""
    trips = []
    for taxi in range(6):
        now = 1_372_600_000 + rnd.randrange(86400)
        for _ in range(60):
            stand, goal = rnd.choice([None, 1, 2, 3]), STANDS[rnd.choice([1, 2, 3])]
            trace = [STANDS[stand or 1]] + [goal] * rnd.randrange(1, 60)
            trips.append((taxi, now, stand, rnd.choice([trace] * 8 + ["[]", None, "[[1]]"])))
            # Exactly a rest, just under one, back to back, overlapping, or some minutes.
            last = now + 15 * (len(trace) - 1)
            now = rnd.choice([last + REST, last + REST - 1, last, now, now + 30] + [last + rnd.randrange(1, 9000)] * 6)
    return trips + rnd.sample(trips, 40)


def brute_breaks(trips):
    """Per vehicle: its trips as (start, end, stand, trace) and its breaks as (since, until)."""
    own = defaultdict(list)
    for taxi, start, stand, trace in trips:
        samples = trace if isinstance(trace, list) else []
        own[taxi].append((start, start + 15 * max(len(samples) - 1, 0), stand, samples))
    for taxi, found in own.items():
        starts = sorted({t[0] for t in found})
        latest = [max(t[1] for t in found if t[0] <= s) for s in starts]
        yield taxi, found, [(a, b) for a, b in zip(latest, starts[1:]) if b > a]


def test_working_days_match_brute_force(spark):
    trips = fleet(random.Random(1))
    expected = []
    for taxi, found, breaks in brute_breaks(trips):
        cuts = [b for b in breaks if b[1] - b[0] >= REST]
        begins = [min(t[0] for t in found)] + [b[1] for b in cuts]
        ends = [b[0] for b in cuts] + [max(t[1] for t in found)]
        for begin, end in zip(begins, ends):
            longest = min(((a - b, a) for a, b in breaks if begin <= a and b <= end and b - a < REST), default=(0, None))
            expected.append((taxi, wall(begin), wall(end), -longest[0], wall(longest[1])))
    assert len(expected) > 20
    assert sorted(map(tuple, shift_patterns(log_of(spark, trips)).collect())) == sorted(expected)
    assert shift_patterns(log_of(spark, trips).limit(0)).count() == 0


def test_waits_at_stands_match_brute_force(spark):
    trips = fleet(random.Random(2))
    waits = set()
    for taxi, found, breaks in brute_breaks(trips):
        for since, until in breaks:
            for stand in STANDS:
                ends = [t[3][-1] for t in found if t[1] == since and t[3]]
                begins = [t[3][0] for t in found if t[0] == until and t[2] == stand and t[3]]
                if until - since < REST and any(metres(p, q) <= 100 for p in ends for q in begins):
                    waits.add((stand, taxi, since, until))
    lengths = defaultdict(list)
    for stand, _, since, until in waits:
        lengths[stand, since % 86400 // 3600].append((until - since) / 60)
    log = log_of(spark, trips)
    got = {(r.stand_id, r.hour): (r.waits, round(r.mean_minutes, 9), round(r.median_minutes, 9)) for r in stand_queue_times(log).collect()}
    assert got == {k: (len(v), round(statistics.mean(v), 9), round(statistics.median(v), 9)) for k, v in lengths.items()}

    hours = defaultdict(lambda: defaultdict(int))
    for stand, _, since, until in waits:
        for second in range(since, until):
            hours[stand, wall(second // 3600 * 3600)][second] += 1
    got = {(r.stand_id, r.hour_start): (r.most_waiting, r.waited_seconds) for r in stand_queue_lengths(log).collect()}
    assert len(got) > 20 and max(most for most, _ in got.values()) > 1
    assert got == {k: (max(v.values()), sum(v.values())) for k, v in hours.items()}


def test_median_per_group_is_exact(spark):
    rnd = random.Random(5)
    groups = {k: [rnd.choice([0.0, 1.25, 1.5, 7.0, rnd.uniform(0, 9)]) for _ in range(rnd.randrange(1, 40))] for k in range(40)}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double")
    got = dict(map(tuple, median_per_group(rows, ["k"], "v", min_rows=3).collect()))
    assert got == {k: statistics.median(v) for k, v in groups.items() if len(v) >= 3}


def test_board_of_vehicles_on_duty_survives_stops_and_late_records(spark, scratch_dir):
    trips = fleet(random.Random(4))
    random.Random(5).shuffle(trips)
    source, checkpoint, output = (os.path.join(scratch_dir, name) for name in ("log", "checkpoint", "board"))
    now, seen = 0, []
    for part in (trips[:30], trips[30:200], trips[200:]):
        seen += part
        log_of(spark, part).repartition(2).write.mode("append").parquet(source)
        # One file a batch; each start goes on from where the last one stopped.
        stream = read_trip_stream(spark, source, bytes_per_batch=1)
        stream_vehicles_on_duty(spark, stream, checkpoint, output).awaitTermination()
        now = max(start for _, start, _, _ in seen)
        expected = []
        for taxi, found, breaks in brute_breaks(seen):
            since = max([b for a, b in breaks if b - a >= REST], default=min(t[0] for t in found))
            end = max(t[1] for t in found)
            expected += [(taxi, wall(since), wall(end))] * (now - end < REST)
        assert sorted(map(tuple, vehicles_on_duty(spark, output).collect())) == sorted(expected)
