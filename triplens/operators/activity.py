"""Where, when and by whom the fleet is used, and which devices and records to distrust."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.geo import EARTH_RADIUS_M
from triplens.functions.rounding import round_ratio
from triplens.functions.timecols import epoch_date, epoch_to_ntz
from triplens.operators.ids import with_dense_id
from triplens.operators.measures import SAMPLE_SECONDS, parsed_log


def _mean_minutes(samples: Column) -> Column:
    """Mean trip duration in minutes over the trips of a group that have samples."""
    seconds = F.when(samples >= 1, (samples - 1) * SAMPLE_SECONDS).cast("long")
    return round_ratio(F.sum(seconds), F.count(seconds) * 60)


def stand_activity(log: DataFrame) -> DataFrame:
    """Trips and their mean minutes per taxi stand and UTC hour of day."""
    hour = F.floor(F.pmod("timestamp", F.lit(86400)) / 3600).cast("int")
    return (
        parsed_log(log.filter(F.col("origin_stand").isNotNull()))
        .groupBy(F.col("origin_stand").alias("stand_id"), hour.alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), _mean_minutes(F.col("n_samples")).alias("avg_minutes"))
    )


def caller_concentration(log: DataFrame) -> DataFrame:
    """Callers ranked by bookings, with the share that each and all before it hold.

    Callers with equally many bookings follow each other, so the bookings up to
    a rank come from one running sum over the distinct numbers of bookings.
    """
    callers = (
        log.filter(F.col("origin_call").isNotNull())
        .groupBy(F.col("origin_call").alias("caller_id"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    band = F.shiftright(F.col("caller_id").cast("long"), 12) - F.col("bookings") * 2**21
    ranked = with_dense_id(callers, [F.desc("bookings"), F.asc("caller_id")], "caller_rank", band)
    busier = Window.orderBy(F.desc("bookings")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("bookings")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.col("bookings") * F.col("callers")
    levels = (
        callers.groupBy("bookings")
        .agg(F.count(F.lit(1)).alias("callers"))
        .select(
            "bookings",
            F.coalesce(F.sum("callers").over(busier), F.lit(0)).alias("_callers"),
            F.coalesce(F.sum(held).over(busier), F.lit(0)).alias("_held"),
            F.sum(held).over(every).alias("_all"),
        )
    )
    up_to = F.col("_held") + F.col("bookings") * (F.col("caller_rank") - F.col("_callers"))
    return ranked.join(levels, "bookings").select(
        "caller_id",
        "caller_rank",
        "bookings",
        (F.col("bookings") / F.col("_all")).alias("share"),
        (up_to / F.col("_all")).alias("cumulative_share"),
    )


def area_of(degrees: Column, cell: int) -> Column:
    """Number of the strip, ``cell`` millionths of a degree wide, that a coordinate is in."""
    return F.floor(F.round(degrees * 1_000_000) / cell).cast("long")


def origin_destination_flows(log: DataFrame, cell: int = 10_000) -> DataFrame:
    """Trips and mean minutes between areas of ``cell`` millionths of a degree."""
    trips = parsed_log(log).filter(F.col("n_samples") >= 1)
    first, last = F.element_at("trace", 1), F.element_at("trace", -1)
    ends = {
        "from_x": area_of(first["lon"], cell),
        "from_y": area_of(first["lat"], cell),
        "to_x": area_of(last["lon"], cell),
        "to_y": area_of(last["lat"], cell),
    }
    return trips.groupBy(*[c.alias(name) for name, c in ends.items()]).agg(
        F.count(F.lit(1)).alias("trips"), _mean_minutes(F.col("n_samples")).alias("avg_minutes")
    )


def fleet_activity_by_hour(log: DataFrame) -> DataFrame:
    """Vehicles on a trip and seconds driven in every clock hour; time that a vehicle's trips share counts once.

    Trips are cut at full hours first. Overlaps are then found among the parts
    of one vehicle in one hour, so no vehicle's trips meet in a single task.
    """
    start, end = F.col("timestamp"), F.col("timestamp") + (F.col("n_samples") - 1) * SAMPLE_SECONDS
    hours = F.sequence(F.floor(start / 3600), F.floor((end - 1) / 3600))
    trips = parsed_log(log).filter(F.col("n_samples") >= 2)
    parts = trips.select("taxi_id", start.alias("start"), end.alias("end"), F.explode(hours).alias("hour")).select(
        "taxi_id",
        "hour",
        F.greatest("start", F.col("hour") * 3600).alias("start"),
        F.least("end", (F.col("hour") + 1) * 3600).alias("end"),
    )
    before = Window.partitionBy("taxi_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start"))))
    return (
        parts.distinct()
        .withColumn("seconds", new)
        .groupBy("hour", "taxi_id")
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("active_taxis"), F.sum("seconds").cast("long").alias("driven_seconds"))
        .select(epoch_to_ntz(F.col("hour") * 3600).alias("hour_start"), "active_taxis", "driven_seconds")
    )


def late_records(arrivals: DataFrame) -> DataFrame:
    """Per day of arrival: records, and how many came after a record that starts later, and by how much.

    The latest start seen before a second is a running maximum over seconds
    within a day, and over days, so its tables grow with the time span only.
    """
    known = arrivals.filter(F.col("arrived_at").isNotNull())
    seconds = known.groupBy("arrived_at").agg(F.max("timestamp").alias("latest"))
    seconds = seconds.withColumn("day", F.floor(F.col("arrived_at") / 86400))
    before = (Window.unboundedPreceding, -1)
    days = seconds.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*before)).alias("_days"))
    same_day = Window.partitionBy("day").orderBy("arrived_at").rowsBetween(*before)
    seen = (
        seconds.withColumn("_seconds", F.max("latest").over(same_day))
        .join(days, "day")
        .select("arrived_at", F.greatest("_seconds", "_days").alias("seen"))
    )
    late = F.when(F.col("seen") > F.col("timestamp"), F.col("seen") - F.col("timestamp"))
    return (
        known.join(seen, "arrived_at")
        .groupBy(epoch_date(F.col("arrived_at")).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(late).alias("late_records"),
            F.max(late).alias("max_late_seconds"),
        )
    )


def longest_standstill(lon: np.ndarray, lat: np.ndarray, radius_m: float, together: int = 32) -> int:
    """Most steps that follow a sample without leaving the circle of ``radius_m`` around it.

    All samples are followed for the first ``together`` steps at once, which
    leaves none of most traces. Those left are followed one by one, without the
    ones that cannot get farther than the best so far.
    """
    lon, lat, size = np.radians(lon), np.radians(lat), len(lon)

    def near(a, b):
        half = np.sin((lat[b] - lat[a]) / 2) ** 2
        half += np.cos(lat[b]) * np.cos(lat[a]) * np.sin((lon[b] - lon[a]) / 2) ** 2
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(half)) <= radius_m

    still, steps = np.arange(size), 0
    while steps < together:
        still = still[still + steps + 1 < size]
        still = still[near(still, still + steps + 1)]
        if not len(still):
            return steps
        steps += 1
    while len(still):
        start = still[0]
        end, ahead = start + together + 1, together
        while end < size:
            there = np.arange(end, min(end + ahead, size))
            away = np.flatnonzero(~near(start, there))
            if len(away):
                end = there[away[0]]
                break
            end, ahead = end + len(there), 2 * ahead
        steps = max(steps, int(end - start - 1))
        still = still[1:]
        still = still[still + steps + 1 < size]
        # Samples before the end that are not near it get no farther either.
        inside = np.searchsorted(still, end)
        still = np.r_[still[:inside][near(still[:inside], end)], still[inside:]] if inside else still
    return steps


def stuck_devices(log: DataFrame, radius_m: float = 5.0, min_seconds: int = 600) -> DataFrame:
    """Vehicles and days with traces that stand still for ``min_seconds`` or more."""

    @F.pandas_udf("long")
    def standstill(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([longest_standstill(x, y, radius_m) for x, y in zip(lon, lat, strict=True)], dtype="int64")

    traces = parsed_log(log).filter((F.col("n_samples") - 1) * SAMPLE_SECONDS >= min_seconds)
    return (
        traces.select("taxi_id", "timestamp", (standstill("trace.lon", "trace.lat") * SAMPLE_SECONDS).alias("seconds"))
        .filter(F.col("seconds") >= min_seconds)
        .groupBy("taxi_id", epoch_date(F.col("timestamp")).alias("start_date"))
        .agg(F.count(F.lit(1)).alias("stuck_traces"), F.max("seconds").alias("longest_seconds"))
    )
