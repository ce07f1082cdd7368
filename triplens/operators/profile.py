"""Profiling of the raw trip log: duplicates, categories, holidays, callers, flags, density and nulls.

Each profile is one small aggregate over the whole log; nothing is pulled to
the driver, and what a chart would draw is returned as a table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.calltype import derived_call_type
from triplens.functions.geo import wgs84_geodesic_m
from triplens.functions.timecols import epoch_date, epoch_to_ntz
from triplens.functions.trace import lenient_trace
from triplens.operators.measures import SAMPLE_SECONDS
from triplens.operators.normalize import TRIP_ORDER, build_trips_table
from triplens.sources.trip_log import RAW_COLUMNS

# Fixed holiday dates as (month, day), checked on the UTC start date in any year.
HOLIDAYS = [(1, 1), (4, 25), (5, 1), (6, 10), (8, 15), (10, 5), (11, 1), (12, 1), (12, 8), (12, 24), (12, 25), (12, 31)]


def preview_trips(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` trips with the smallest ids, with profiling end time and ellipsoid distance.

    The first ``n`` records in the order of the ids are taken before they are
    numbered and parsed.
    """
    size = F.size("polyline")
    first = F.try_element_at(F.col("polyline"), F.lit(1))
    last = F.try_element_at(F.col("polyline"), F.lit(-1))
    order = [F.col(c if c != "original_trip_id" else "trip_id").asc_nulls_first() for c in TRIP_ORDER]
    head = build_trips_table(log.orderBy(*order).limit(n))
    return head.select(
        "trip_id",
        "original_trip_id",
        "taxi_id",
        F.col("raw_call_type").alias("call_type"),
        "start_time",
        size.cast("int").alias("n_samples"),
        epoch_to_ntz(F.col("start_epoch") + size * SAMPLE_SECONDS).alias("end_time"),
        wgs84_geodesic_m(first["lon"], first["lat"], last["lon"], last["lat"]).alias("geodesic_m"),
    )


def trip_id_uniqueness(log: DataFrame) -> DataFrame:
    """Records against distinct source trip ids."""
    return log.agg(F.count(F.lit(1)).alias("records"), F.countDistinct("trip_id").alias("distinct_trip_ids"))


def record_copies(log: DataFrame) -> DataFrame:
    """Each distinct record (all nine columns, nulls equal) with its number of copies."""
    return log.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeated_trip_ids(log: DataFrame) -> DataFrame:
    """Source ids held by several records, with how many distinct records share each.

    Traces are compared by their SHA-256, so their texts stay where they are read.
    """
    return (
        record_copies(log.withColumn("polyline", F.sha2("polyline", 256)))
        .groupBy("trip_id")
        .agg(F.sum("copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_records"))
        .filter(F.col("occurrences") > 1)
        .select("trip_id", F.col("occurrences").cast("long"), F.col("distinct_records").cast("long"))
    )


def duplicate_records(log: DataFrame) -> DataFrame:
    """Records delivered more than once, identical in every column, with their copies."""
    return record_copies(log).filter(F.col("copies") > 1)


def call_type_counts(log: DataFrame) -> DataFrame:
    """Records per logged call type, exact text."""
    return log.groupBy("call_type").agg(F.count(F.lit(1)).alias("trips"))


def call_type_mismatches(log: DataFrame) -> DataFrame:
    """Logged against derived call types, with the number of records of each pair."""
    derived = derived_call_type(F.col("origin_call"), F.col("origin_stand"))
    return log.groupBy(F.col("call_type").alias("raw_call_type"), derived.alias("derived_call_type")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def day_type_counts(log: DataFrame) -> DataFrame:
    """Records per logged day code."""
    return log.groupBy("day_type").agg(F.count(F.lit(1)).alias("trips"))


def holiday_counts(log: DataFrame) -> DataFrame:
    """Records that started on one of the fixed holiday dates against all others."""
    d = epoch_date(F.col("timestamp"))
    key = F.month(d) * 100 + F.dayofmonth(d)
    is_holiday = F.coalesce(key.isin([m * 100 + day for m, day in HOLIDAYS]), F.lit(False))
    return log.groupBy(is_holiday.alias("is_holiday")).agg(F.count(F.lit(1)).alias("trips"))


def frequent_callers(log: DataFrame, min_calls: int = 50) -> DataFrame:
    """Caller accounts with strictly more than ``min_calls`` records, busiest first."""
    return (
        log.filter(F.col("origin_call").isNotNull())
        .groupBy(F.col("origin_call").alias("caller_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .filter(F.col("trips") > min_calls)
        .orderBy(F.desc("trips"), F.asc("caller_id"))
    )


def frequent_caller_count(log: DataFrame, min_calls: int = 50) -> DataFrame:
    """Number of caller accounts with strictly more than ``min_calls`` records."""
    callers = (
        log.filter(F.col("origin_call").isNotNull())
        .groupBy("origin_call")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return callers.agg(F.count_if(F.col("trips") > min_calls).cast("long").alias("frequent_callers"))


def missing_data_trips(log: DataFrame) -> DataFrame:
    """Records whose device flagged the trace incomplete (flag true, not null)."""
    return log.filter(F.col("missing_data") == F.lit(True)).select(*RAW_COLUMNS)


def first_missing_trace(log: DataFrame) -> DataFrame:
    """Ordered samples of the first flagged trip in trip-id order.

    The first trip is the smallest record in trip-id order (the nine columns,
    nulls first), found with one ``min`` over a struct of them -- an
    aggregate, not a sort of the log.
    """
    order = F.struct(*[F.col(c if c != "original_trip_id" else "trip_id").alias(c) for c in TRIP_ORDER])
    first = log.filter(F.col("missing_data") == F.lit(True)).agg(F.min(order).alias("r"))
    return first.select(F.posexplode(lenient_trace(F.col("r.polyline"))).alias("idx", "p")).select(
        F.col("idx").cast("int").alias("idx"), F.col("p.lon").alias("longitude"), F.col("p.lat").alias("latitude")
    )


def start_time_density(log: DataFrame, grid_points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of start times on an evenly spaced grid, per second.

    Bandwidth is Scott's rule, ``s * N^(-1/5)``; the grid runs from ``cut``
    bandwidths below the first start to ``cut`` above the last. Equal
    timestamps are grouped first, so the work is bounded by the number of
    distinct seconds, not the number of trips; each task sums its partial
    density per grid point before the shuffle.
    """
    stats = log.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col("timestamp").cast("double")).alias("s"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    bw = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).select(
        F.struct(
            F.col("n").alias("n"),
            bw.alias("h"),
            (F.col("lo") - cut * bw).alias("x0"),
            ((F.col("hi") - F.col("lo") + 2 * cut * bw) / F.lit(grid_points - 1)).alias("dx"),
        ).alias("k")
    )
    counts = log.groupBy("timestamp").agg(F.count(F.lit(1)).alias("c"))
    k = F.col("k")
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    contrib = (
        counts.withColumn("k", params.scalar())
        .filter(k.isNotNull())
        .select("k", "c", "timestamp", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"))
        .select(
            "k",
            "grid_index",
            (F.col("c") * F.exp(-F.pow((k["x0"] + F.col("grid_index") * k["dx"]) - F.col("timestamp"), 2) / (2 * F.pow(k["h"], 2)))).alias("w"),
        )
    )
    return (
        contrib.groupBy("grid_index")
        .agg(F.sum("w").alias("w"), F.first("k").alias("k"))
        .select(
            F.col("grid_index").cast("int").alias("grid_index"),
            (k["x0"] + F.col("grid_index") * k["dx"]).alias("start_epoch"),
            (F.col("w") * norm / (k["n"] * k["h"])).alias("density"),
        )
        .orderBy("grid_index")
    )


def null_counts(log: DataFrame) -> DataFrame:
    """Null count of every raw column, one row per column, zeros included."""
    counts = log.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in RAW_COLUMNS])
    return counts.unpivot([], RAW_COLUMNS, "column_name", "nulls")
