"""Per-trip measures over the canonical trips table (or a parsed raw log).

Samples carry no time of their own: sample ``idx`` is taken ``15 * idx``
seconds after the trip's start. A trip's duration is ``(n - 1) * 15`` s; the
profiling rule counts the last sample too, ``n * 15`` s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.functions.calltype import call_type_name, derived_call_type
from triplens.functions.geo import haversine_m, wgs84_geodesic_m
from triplens.functions.timecols import epoch_to_ntz
from triplens.functions.bind import with_columns_once
from triplens.functions.trace import lenient_trace

SAMPLE_SECONDS = 15


def parsed_log(log: DataFrame) -> DataFrame:
    """Raw records with their lenient trace as ``trace`` and its length ``n_samples``.

    Used by the analyses that need no surrogate id, so they skip the sort
    that numbering requires. A log that is parsed already stays as it is.
    """
    if "trace" in log.columns:
        return log
    return with_columns_once(log, {"trace": lenient_trace(F.col("polyline"))}).withColumn(
        "n_samples", F.size("trace")
    )


def _with_ends(df: DataFrame, trace_col: str) -> DataFrame:
    first = F.try_element_at(F.col(trace_col), F.lit(1))
    last = F.try_element_at(F.col(trace_col), F.lit(-1))
    return df.withColumns(
        {
            "start_lon": first["lon"],
            "start_lat": first["lat"],
            "end_lon": last["lon"],
            "end_lat": last["lat"],
        }
    )


def trip_facts(df: DataFrame, trace_col: str = "trace", epoch_col: str = "timestamp") -> DataFrame:
    """Add n_samples, duration_s, end_epoch, both ends, distance_m and derived call_type.

    Works on a parsed raw log (``trace``, ``timestamp``, ``origin_*``) or on the
    trips table (``polyline``, ``start_epoch``, ``caller_id``/``stand_id``).
    Ends and distance are null for a trip without samples, and so are its
    duration and end.
    """
    caller = "origin_call" if "origin_call" in df.columns else "caller_id"
    stand = "origin_stand" if "origin_stand" in df.columns else "stand_id"
    n = F.size(F.col(trace_col))
    duration = F.when(n >= 1, ((n - 1) * SAMPLE_SECONDS).cast("long"))
    out = _with_ends(df.withColumn("n_samples", n), trace_col)
    return out.withColumns(
        {
            "duration_s": duration,
            "end_epoch": F.col(epoch_col) + duration,
            "distance_m": haversine_m(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat")),
            "derived_call_type": derived_call_type(F.col(caller), F.col(stand)),
        }
    )


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """First and last coordinate of every trip with at least one sample."""
    return (
        _with_ends(trips, "polyline")
        .filter(F.size("polyline") >= 1)
        .select("trip_id", "start_lon", "start_lat", "end_lon", "end_lat")
    )


def trip_end_times(trips: DataFrame) -> DataFrame:
    """Sample count, duration ``(n - 1) * 15`` s and end time; null for a trip without samples."""
    n = F.size("polyline")
    duration = F.when(n >= 1, ((n - 1) * SAMPLE_SECONDS).cast("long"))
    return trips.select(
        "trip_id",
        "start_time",
        n.cast("int").alias("n_samples"),
        duration.alias("duration_s"),
        epoch_to_ntz(F.col("start_epoch") + duration).alias("end_time"),
    )


def trip_end_times_profiling(trips: DataFrame) -> DataFrame:
    """Duration ``n * 15`` s and end time, counting the last sample too; never null."""
    n = F.size("polyline")
    duration = (n * SAMPLE_SECONDS).cast("long")
    return trips.select(
        "trip_id",
        "start_time",
        n.cast("int").alias("n_samples"),
        duration.alias("duration_s"),
        epoch_to_ntz(F.col("start_epoch") + duration).alias("end_time"),
    )


def trip_haversine(trips: DataFrame) -> DataFrame:
    """Great-circle metres from first to last sample of every trip with samples."""
    ends = trip_endpoints(trips)
    return ends.select(
        "trip_id",
        haversine_m(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat")).alias("distance_m"),
    )


def trip_geodesic(trips: DataFrame) -> DataFrame:
    """WGS-84 metres from first to last sample; null for a trip without samples."""
    ends = _with_ends(trips, "polyline")
    return ends.select(
        "trip_id",
        wgs84_geodesic_m(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat")).alias(
            "geodesic_m"
        ),
    )


def trip_call_types(trips: DataFrame) -> DataFrame:
    """Derived call type (A/B/C) and its name (Call/Stand/Street) of every trip."""
    code = derived_call_type(F.col("caller_id"), F.col("stand_id"))
    return trips.select("trip_id", code.alias("call_type"), call_type_name(code).alias("call_type_name"))


def trip_measures(trips: DataFrame) -> DataFrame:
    """All per-trip measures in one row per trip, for reuse by fleet analyses."""
    facts = trip_facts(trips, trace_col="polyline", epoch_col="start_epoch")
    return facts.select(
        "trip_id",
        "original_trip_id",
        "taxi_id",
        "start_time",
        F.col("n_samples").cast("int").alias("n_samples"),
        "duration_s",
        epoch_to_ntz(F.col("end_epoch")).alias("end_time"),
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
        "distance_m",
        F.col("derived_call_type").alias("call_type"),
    )


def sample_times(trips: DataFrame) -> DataFrame:
    """One row per sample with its vehicle, own time ``start + 15 * idx`` and coordinate."""
    exploded = trips.select("trip_id", "taxi_id", "start_epoch", F.posexplode("polyline").alias("idx", "p"))
    epoch = F.col("start_epoch") + F.col("idx") * SAMPLE_SECONDS
    return exploded.select(
        "trip_id",
        "taxi_id",
        F.col("idx").cast("int").alias("idx"),
        epoch.alias("sample_epoch"),
        epoch_to_ntz(epoch).alias("sample_time"),
        F.col("p.lon").alias("longitude"),
        F.col("p.lat").alias("latitude"),
    )


def trace_length_m(trace_col: str = "polyline") -> Column:
    """Length driven along a trace: the sum of great-circle steps between consecutive samples.

    0 for a trace of one sample, null for an empty one.
    """
    tr = F.col(trace_col)
    n = F.size(tr)
    steps = F.arrays_zip(F.slice(tr, 1, n - 1).alias("a"), F.slice(tr, 2, n - 1).alias("b"))
    total = F.aggregate(
        steps,
        F.lit(0.0),
        lambda acc, s: acc + haversine_m(s["a"]["lon"], s["a"]["lat"], s["b"]["lon"], s["b"]["lat"]),
    )
    return F.when(n >= 2, total).when(n == 1, F.lit(0.0))


def trip_path_length(trips: DataFrame) -> DataFrame:
    """Per trip: the length driven along its trace and the straight start-to-end distance, in metres."""
    first = F.try_element_at(F.col("polyline"), F.lit(1))
    last = F.try_element_at(F.col("polyline"), F.lit(-1))
    return trips.select(
        "trip_id",
        "taxi_id",
        F.size("polyline").cast("int").alias("n_samples"),
        trace_length_m("polyline").alias("path_m"),
        haversine_m(first["lon"], first["lat"], last["lon"], last["lat"]).alias("distance_m"),
    )
