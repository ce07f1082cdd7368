"""Fleet analyses over the raw trip log or the canonical trips table.

Analyses that return no surrogate id read a parsed raw log directly (no
numbering sort). Aggregates are one ``groupBy`` each, so Spark combines
partial aggregates inside every task before the shuffle; hot vehicles or
callers therefore cost one partial row per task, not one row per trip.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.calltype import call_type_name, derived_call_type
from triplens.functions.geo import EARTH_RADIUS_M, haversine_m
from triplens.functions.rounding import round_double, round_ratio
from triplens.functions.timecols import epoch_day, epoch_hour, epoch_to_ntz
from triplens.operators.measures import SAMPLE_SECONDS, parsed_log, trip_facts
from triplens.operators.normalize import log_coordinates

# Landmark and radius of the "trips near a point" question.
LANDMARK_LON = -8.62911
LANDMARK_LAT = 41.15794


def fleet_counts(log: DataFrame) -> DataFrame:
    """One row: records, distinct vehicles and distinct sampled coordinates."""
    points = log_coordinates(log).distinct().agg(F.count(F.lit(1)))
    return log.agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("taxi_id").alias("taxis"),
    ).withColumn("points", F.coalesce(points.scalar(), F.lit(0)).cast("long"))


def approx_fleet_counts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records; HyperLogLog estimates of distinct vehicles and coordinates.

    ``rsd`` is the relative standard deviation of each sketch. Sketches merge
    by register-wise maximum, so the estimate does not depend on how the input
    is partitioned, and nothing is shuffled but one sketch per task.
    Coordinates enter the sketch as one 64-bit hash of the pair.
    """
    points = log_coordinates(log).agg(F.approx_count_distinct(F.xxhash64("latitude", "longitude"), rsd))
    return log.agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("taxi_id", rsd).alias("taxis"),
    ).withColumn("points", F.coalesce(points.scalar(), F.lit(0)).cast("long"))


def avg_trips_per_taxi(log: DataFrame) -> DataFrame:
    """Records per distinct vehicle, exactly rounded to 2 decimals; null on empty input."""
    return log.agg(round_ratio(F.count(F.lit(1)), F.countDistinct("taxi_id")).alias("avg_trips_per_taxi"))


def trips_per_taxi(log: DataFrame) -> DataFrame:
    """Records per vehicle, busiest first, then by vehicle id."""
    return (
        log.groupBy("taxi_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc("taxi_id"))
    )


def top_taxis_by_trips(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest vehicles (a top-k report)."""
    return trips_per_taxi(log).limit(k)


def top_call_type_per_taxi(log: DataFrame) -> DataFrame:
    """Each vehicle's most frequent derived call type; ties go to the earlier letter."""
    per_type = log.groupBy("taxi_id", derived_call_type(F.col("origin_call"), F.col("origin_stand")).alias("ct")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per_type.groupBy("taxi_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("ct"))).alias("b"))
    return best.select(
        "taxi_id", F.col("b.ct").alias("call_type"), (-F.col("b.neg")).cast("long").alias("call_count")
    )


def _bands(hour):
    return [
        ("pct_00_06", (hour >= 0) & (hour < 6)),
        ("pct_06_12", (hour >= 6) & (hour < 12)),
        ("pct_12_18", (hour >= 12) & (hour < 18)),
        ("pct_18_24", (hour >= 18) & (hour < 24)),
    ]


def call_type_profile(log: DataFrame) -> DataFrame:
    """Per derived call type, over trips with samples: mean minutes, mean km, start-hour shares."""
    facts = trip_facts(parsed_log(log)).filter(F.col("n_samples") >= 1)
    hour = epoch_hour(F.col("timestamp"))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.sum("duration_s").alias("_dur"),
        F.avg("distance_m").alias("_dist"),
    ] + [F.count_if(cond).alias(name) for name, cond in _bands(hour)]
    grouped = facts.groupBy(call_type_name(F.col("derived_call_type")).alias("call_type")).agg(*aggs)
    return grouped.select(
        "call_type",
        round_ratio(F.col("_dur"), F.col("_n") * 60).alias("avg_minutes"),
        round_double(F.col("_dist") / 1000.0).alias("avg_km"),
        *[round_ratio(F.col(name) * 100, F.col("_n")).alias(name) for name, _ in _bands(hour)],
    ).orderBy("call_type")


def taxi_hours_and_distance(log: DataFrame) -> DataFrame:
    """Per vehicle, over trips with samples: total hours and total start-to-end km."""
    facts = trip_facts(parsed_log(log)).filter(F.col("n_samples") >= 1)
    return (
        facts.groupBy("taxi_id")
        .agg(F.sum("duration_s").alias("_dur"), F.sum("distance_m").alias("_dist"))
        .select(
            "taxi_id",
            round_ratio(F.col("_dur"), F.lit(3600)).alias("total_hours"),
            round_double(F.col("_dist") / 1000.0).alias("total_km"),
        )
        .orderBy(F.desc("total_hours"), F.asc("taxi_id"))
    )


def _near(p, lon: float, lat: float, radius_m: float):
    """Bounding box that contains the circle, then the exact haversine test."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01
    top = min(90.0, abs(lat) + dlat)
    box = (p["lat"] >= lat - dlat) & (p["lat"] <= lat + dlat)
    if top < 90.0:
        dlon = dlat / math.cos(math.radians(top))
        box = box & (F.abs(p["lon"] - lon) <= dlon)
    return box & (haversine_m(p["lon"], p["lat"], F.lit(lon), F.lit(lat)) <= radius_m)


def trips_near_point(
    log: DataFrame, lon: float = LANDMARK_LON, lat: float = LANDMARK_LAT, radius_m: float = 100.0
) -> DataFrame:
    """Distinct source ids of trips with a sample within ``radius_m`` of (lon, lat), ascending."""
    hit = parsed_log(log).filter(F.exists("trace", lambda p: _near(p, lon, lat, radius_m)))
    return hit.select(F.col("trip_id").alias("original_trip_id")).distinct().orderBy("original_trip_id")


def invalid_trip_count(log: DataFrame, min_points: int = 3) -> DataFrame:
    """Records with fewer than ``min_points`` samples, unreadable traces included."""
    return parsed_log(log).agg(F.count_if(F.col("n_samples") < min_points).cast("long").alias("invalid_trips"))


def midnight_crossers(log: DataFrame) -> DataFrame:
    """Source ids of trips with samples whose UTC start and end dates differ, ascending."""
    facts = trip_facts(parsed_log(log)).filter(F.col("n_samples") >= 1)
    return (
        facts.filter(epoch_day(F.col("timestamp")) != epoch_day(F.col("end_epoch")))
        .select(F.col("trip_id").alias("original_trip_id"))
        .orderBy("original_trip_id")
    )


def circular_trips(log: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Source ids of trips with samples that end strictly under ``radius_m`` from their start."""
    facts = trip_facts(parsed_log(log)).filter(F.col("n_samples") >= 1)
    return (
        facts.filter(F.col("distance_m") < radius_m)
        .select(F.col("trip_id").alias("original_trip_id"))
        .orderBy("original_trip_id")
    )


def idle_gaps(trips: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """For every trip followed by another of the same vehicle: its end, the next start and the gap.

    Trips of a vehicle are ordered by (start, trip_id). A vehicle may hold a
    large share of all trips, so the ``lead`` runs per (vehicle, time chunk)
    rather than per vehicle; the last trip of a chunk takes the first trip of
    the vehicle's next non-empty chunk, found on a table of one row per
    (vehicle, chunk). The gap is null after a trip without samples and
    negative when trips overlap.
    """
    n = F.col("n_samples") if "n_samples" in trips.columns else F.size("polyline")
    t = trips.select(
        "trip_id",
        "taxi_id",
        "start_epoch",
        F.when(n >= 1, F.col("start_epoch") + (n - 1) * SAMPLE_SECONDS).alias("end_epoch"),
        F.floor(F.col("start_epoch") / F.lit(chunk_seconds)).alias("_chunk"),
    )
    key = F.struct(F.col("start_epoch").alias("s"), F.col("trip_id").alias("id"))
    in_chunk = Window.partitionBy("taxi_id", "_chunk").orderBy("start_epoch", "trip_id")
    t = t.withColumn("_next", F.lead(key).over(in_chunk))
    firsts = t.groupBy("taxi_id", "_chunk").agg(F.min(key).alias("_first"))
    by_chunk = Window.partitionBy("taxi_id").orderBy("_chunk")
    following = firsts.select("taxi_id", "_chunk", F.lead("_first").over(by_chunk).alias("_later"))
    nxt = F.coalesce(F.col("_next"), F.col("_later"))
    return (
        t.join(following, ["taxi_id", "_chunk"], "left")
        .withColumn("_nx", nxt)
        .filter(F.col("_nx").isNotNull())
        .select(
            "trip_id",
            "taxi_id",
            epoch_to_ntz(F.col("end_epoch")).alias("end_time"),
            epoch_to_ntz(F.col("_nx.s")).alias("next_start_time"),
            (F.col("_nx.s") - F.col("end_epoch")).cast("long").alias("gap_seconds"),
        )
    )


def taxi_idle_summary(gaps: DataFrame) -> DataFrame:
    """Per vehicle with two or more trips: mean non-null gap in minutes and number of gaps."""
    return (
        gaps.groupBy("taxi_id")
        .agg(
            F.count(F.lit(1)).alias("idle_periods"),
            F.sum("gap_seconds").alias("_sum"),
            F.count("gap_seconds").alias("_n"),
        )
        .select("taxi_id", round_ratio(F.col("_sum"), F.col("_n") * 60).alias("avg_idle_minutes"), "idle_periods")
        .orderBy(F.desc_nulls_last("avg_idle_minutes"), F.asc("taxi_id"))
    )


def top_idle_taxis(gaps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with the longest mean idle time (a top-k report)."""
    return taxi_idle_summary(gaps).limit(k)
