"""Which vehicles were free, and near, when a booking came in."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.geo import EARTH_RADIUS_M, globe_cells, haversine_m
from triplens.operators.measures import SAMPLE_SECONDS
from triplens.operators.normalize import build_trips_table
from triplens.operators.shifts import timeline
from triplens.plans.workspace import stored

#: Vehicles and bookings meet in slots of time, so that only those of about the same hour are compared.
SLOT_SECONDS = 900


def trip_ends(log: DataFrame) -> DataFrame:
    """When and where each trip with samples began and ended."""
    trips = build_trips_table(log).where(F.size("polyline") > 0)
    end = F.col("start_epoch") + (F.size("polyline") - 1) * SAMPLE_SECONDS
    first, last = F.element_at("polyline", 1), F.element_at("polyline", -1)
    return trips.select(
        "trip_id", "taxi_id", "caller_id", F.col("start_epoch").alias("start"), end.alias("end"), first.alias("from"), last.alias("to")
    )


def free_spells(ends: DataFrame, max_idle_seconds: int = 3600) -> DataFrame:
    """When each vehicle was free and where it stood: ``taxi_id``, ``free_from``, ``free_until``, ``lon``, ``lat``.

    Both times belong to the spell. It begins when all trips that started earlier
    are over, and ends after ``max_idle_seconds``, or when the next trip starts. If
    several trips ended last, there is a row for each of their places.
    """
    spells = (
        timeline(ends)
        .select(
            "taxi_id",
            F.col("start").alias("last_start"),
            F.col("latest").alias("end"),
            F.greatest(F.col("latest"), F.col("start") + 1).alias("free_from"),
            F.least("next", F.col("latest") + max_idle_seconds).alias("free_until"),
        )
        .where(F.col("free_from") <= F.col("free_until"))
    )
    return (
        spells.join(ends.select("taxi_id", "end", "start", "to"), ["taxi_id", "end"])
        .where(F.col("start") <= F.col("last_start"))
        .select("taxi_id", "free_from", "free_until", "to.lon", "to.lat")
        .distinct()
    )


def nearest_free_taxis(
    log: DataFrame, k: int = 5, max_idle_seconds: int = 3600, first_radius_m: float = 500.0, growth: float = 8.0
) -> DataFrame:
    """The ``k`` nearest free vehicles of every phone booking, by distance and then vehicle.

    Bookings look around themselves in a ring that grows: first within
    ``first_radius_m``; those that find fewer than ``k`` vehicles look again,
    ``growth`` times as far, and then by the square of the last step each time, until
    they have ``k`` or have seen the whole globe. A booking is compared only with vehicles free at about its time, in the cells of a
    grid that its ring touches.
    """
    ends = stored(trip_ends(log), "trip-ends")
    free = stored(free_spells(ends, max_idle_seconds), "free-spells")
    slots = F.explode(F.sequence(F.floor(F.col("free_from") / SLOT_SECONDS), F.floor(F.col("free_until") / SLOT_SECONDS)))
    free = free.withColumn("slot", slots)
    waiting = ends.where(F.col("caller_id").isNotNull()).select(
        F.col("trip_id").alias("booking"), F.col("start").alias("at"), F.col("from.lon").alias("b_lon"), F.col("from.lat").alias("b_lat")
    )
    farthest, radius, found = math.pi * EARTH_RADIUS_M, first_radius_m, None
    while True:
        # Where the ring goes round the globe, one cell holds everything.
        width = 2 * radius if radius < farthest else 8 * EARTH_RADIUS_M
        seekers = waiting.select(
            "*",
            F.floor(F.col("at") / SLOT_SECONDS).alias("b_slot"),
            F.explode(F.array_distinct(globe_cells(F.col("b_lon"), F.col("b_lat"), width, radius * (1 + 1e-6)))).alias("b_cell"),
        )
        placed = free.withColumn("cell", F.get(globe_cells(F.col("lon"), F.col("lat"), width), 0))
        distance = haversine_m(F.col("b_lon"), F.col("b_lat"), F.col("lon"), F.col("lat"))
        meets = (
            (F.col("b_slot") == F.col("slot"))
            & (F.col("b_cell") == F.col("cell"))
            & F.col("at").between(F.col("free_from"), F.col("free_until"))
        )
        near = (
            seekers.join(placed.hint("merge"), meets)
            .select("booking", "taxi_id", distance.alias("distance_m"))
            .where(F.col("distance_m") <= radius if radius < farthest else F.lit(True))
            .groupBy("booking", "taxi_id")
            .agg(F.min("distance_m").alias("distance_m"))
        )
        order = Window.partitionBy("booking").orderBy("distance_m", "taxi_id")
        near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if radius < farthest:
            near = near.withColumn("known", F.count("*").over(Window.partitionBy("booking"))).where(F.col("known") == k)
        near = stored(near.select("booking", "rank", "taxi_id", "distance_m"), "nearest-vehicles")
        found = near if found is None else found.unionByName(near)
        waiting = stored(waiting.join(near.where("rank = 1"), "booking", "left_anti"), "waiting-bookings")
        if radius >= farthest or waiting.isEmpty():
            return found.withColumnRenamed("booking", "trip_id")
        radius, growth = min(radius * growth, farthest), growth**2
