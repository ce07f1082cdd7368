"""Vehicles' working days, the breaks in them, and how long they wait at taxi stands.

A break runs from the end of a vehicle's trip, when no other trip of it is under
way, to its next later start of one. Long breaks part working days, which may
cross midnight; a short one is a wait if the vehicle stays at a stand for it.
Repeated records change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.geo import haversine_m
from triplens.functions.timecols import SECONDS_PER_DAY, epoch_hour, epoch_to_ntz
from triplens.operators.measures import SAMPLE_SECONDS, parsed_log
from triplens.plans.workspace import stored


def trip_spans(log: DataFrame) -> DataFrame:
    """When and where every record's trip began and ended; one without samples ends at its start, nowhere."""
    seconds = F.greatest(F.col("n_samples") - 1, F.lit(0)) * SAMPLE_SECONDS
    return parsed_log(log).select(
        "taxi_id",
        F.col("timestamp").alias("start"),
        (F.col("timestamp") + seconds).alias("end"),
        F.col("origin_stand").alias("stand_id"),
        F.try_element_at("trace", F.lit(1)).alias("from"),
        F.try_element_at("trace", F.lit(-1)).alias("to"),
    )


def timeline(trips: DataFrame) -> DataFrame:
    """For each ``start`` of a vehicle: the ``latest`` end of its trips up to then, and its ``next`` start, if any.

    Both are worked out within a day, and over days, so no task has to sort all
    trips of a vehicle.
    """
    starts = trips.groupBy("taxi_id", "start").agg(F.max("end").alias("end"))
    starts = starts.withColumn("day", F.floor(F.col("start") / SECONDS_PER_DAY))
    of_vehicle, of_day = Window.partitionBy("taxi_id").orderBy("day"), Window.partitionBy("taxi_id", "day").orderBy("start")
    days = starts.groupBy("taxi_id", "day").agg(F.max("end").alias("end"), F.min("start").alias("start"))
    days = days.select(
        "taxi_id",
        "day",
        F.max("end").over(of_vehicle.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_end"),
        F.lead("start").over(of_vehicle).alias("later_start"),
    )
    return (
        starts.withColumn("latest", F.max("end").over(of_day))
        .withColumn("next", F.lead("start").over(of_day))
        .join(days, ["taxi_id", "day"])
        .select(
            "taxi_id",
            "start",
            F.greatest("latest", "earlier_end").alias("latest"),
            F.coalesce("next", "later_start").alias("next"),
        )
    )


def working_days(trips: DataFrame, rest_seconds: int) -> DataFrame:
    """Each vehicle's working days: ``start``, ``end`` and the ``longest`` break in them as (seconds, -beginning).

    Trips that start in the same stretch of ``rest_seconds`` belong to one day, since
    no rest fits between them. So a vehicle's stretches are put together, not its
    trips. Working days given as trips stay as they are, unless others join them.
    """
    pause = F.col("next") - F.col("latest")
    inside = F.when((pause > 0) & (pause < rest_seconds), F.struct(pause.alias("seconds"), (-F.col("latest")).alias("since")))
    of_vehicle = Window.partitionBy("taxi_id").orderBy("stretch")
    return (
        timeline(trips)
        .groupBy("taxi_id", F.floor(F.col("start") / rest_seconds).alias("stretch"))
        .agg(F.min("start").alias("start"), F.max("latest").alias("end"), F.max(inside).alias("longest"))
        .withColumn("rested", F.col("start") - F.lag("end").over(of_vehicle) >= rest_seconds)
        .withColumn("day", F.count_if("rested").over(of_vehicle))
        .groupBy("taxi_id", "day")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("longest").alias("longest"))
        .drop("day")
    )


def shift_patterns(log: DataFrame, rest_hours: int = 8) -> DataFrame:
    """When each vehicle's working days begin and end, and their longest break, the earliest of equals."""
    return working_days(trip_spans(log), rest_hours * 3600).select(
        "taxi_id",
        epoch_to_ntz(F.col("start")).alias("day_start"),
        epoch_to_ntz(F.col("end")).alias("day_end"),
        F.coalesce("longest.seconds", F.lit(0)).cast("long").alias("longest_break_seconds"),
        epoch_to_ntz(-F.col("longest.since")).alias("break_start"),
    )


def stand_waits(log: DataFrame, radius_m: float = 100.0, rest_hours: int = 8) -> DataFrame:
    """Single waits: ``stand_id``, ``taxi_id``, ``since`` and ``until``.

    A vehicle waited at a stand if its next trip began from that stand, at most
    ``radius_m`` from where the last one ended, after less than ``rest_hours``.
    """
    trips = stored(trip_spans(log), "trip-spans")
    length = F.col("until") - F.col("since")
    breaks = timeline(trips).select("taxi_id", F.col("latest").alias("since"), F.col("next").alias("until"))
    breaks = breaks.where((length > 0) & (length < rest_hours * 3600))
    arrivals = trips.where(F.col("to").isNotNull()).select("taxi_id", F.col("end").alias("since"), "to").distinct()
    departures = trips.where(F.col("stand_id").isNotNull() & F.col("from").isNotNull())
    departures = departures.select("taxi_id", F.col("start").alias("until"), "stand_id", "from").distinct()
    return (
        breaks.join(departures, ["taxi_id", "until"])
        .join(arrivals, ["taxi_id", "since"])
        .where(haversine_m(F.col("to.lon"), F.col("to.lat"), F.col("from.lon"), F.col("from.lat")) <= radius_m)
        .select("stand_id", "taxi_id", "since", "until")
        .distinct()
    )


def stand_queue_times(log: DataFrame, radius_m: float = 100.0, rest_hours: int = 8) -> DataFrame:
    """Waits per stand and UTC hour of day in which they began, with their mean and median minutes."""
    seconds = F.col("until") - F.col("since")
    return (
        stand_waits(log, radius_m, rest_hours)
        .groupBy("stand_id", epoch_hour(F.col("since")).alias("hour"))
        .agg(
            F.count("*").alias("waits"),
            (F.avg(seconds) / 60).alias("mean_minutes"),
            (F.median(seconds) / 60).alias("median_minutes"),
        )
    )


def stand_queue_lengths(log: DataFrame, radius_m: float = 100.0, rest_hours: int = 8) -> DataFrame:
    """Most vehicles that waited at once, and seconds waited, per stand and clock hour.

    Waits are cut at full hours. Within an hour, arrivals and departures are summed
    up per second, so a running count goes over 3600 rows at most, however busy the stand.
    """
    hours = F.sequence(F.floor(F.col("since") / 3600), F.floor((F.col("until") - 1) / 3600))
    parts = stand_waits(log, radius_m, rest_hours).select("stand_id", "since", "until", F.explode(hours).alias("hour"))
    since = F.greatest("since", F.col("hour") * 3600)
    until = F.least("until", (F.col("hour") + 1) * 3600)
    changes = F.inline(F.array(F.struct(since.alias("at"), F.lit(1).alias("more")), F.struct(until.alias("at"), F.lit(-1).alias("more"))))
    waiting = F.sum("more").over(Window.partitionBy("stand_id", "hour").orderBy("at"))
    return (
        parts.select("stand_id", "hour", changes)
        .groupBy("stand_id", "hour", "at")
        .agg(F.sum("more").alias("more"))
        .withColumn("waiting", waiting)
        .groupBy("stand_id", "hour")
        .agg(F.max("waiting").alias("most_waiting"), (-F.sum(F.col("at") * F.col("more"))).cast("long").alias("waited_seconds"))
        .select("stand_id", epoch_to_ntz(F.col("hour") * 3600).alias("hour_start"), "most_waiting", "waited_seconds")
    )
