"""Pairs of vehicles that came close to each other.

Both questions compare every GPS sample with every other one near it. Near
samples are close in time too, so only traces are shuffled, by their time:
parts of a few minutes, or whole traces by the time bucket they started in.
All that follows happens where a time's traces have met:

* samples are put in the cells of a grid, ``cell_factor`` radii wide. Those
  near a cell's border are in the next one too: in every cell within half the
  radius. Two samples within the radius then share the cell that lies midway;
* cells that only one vehicle visited, nearly all of them, are dropped;
* in the others, samples are compared exactly.

No sample ever meets a sample outside its cell, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.geo import degree_distance, globe_cells, haversine_m
from triplens.operators.measures import SAMPLE_SECONDS, parsed_log

DEGREES_PER_METRE = 1 / 111000
#: Trips whose samples one task compares, about a million samples, so that sorting them fits its memory.
TRIPS_PER_TASK = 20_000


def _traces(log: DataFrame) -> DataFrame:
    """``(taxi_id, timestamp, lon, lat)`` of every record that can pair, with the coordinates as two arrays."""
    known = parsed_log(log.where("taxi_id is not null and timestamp is not null"))
    return known.where("n_samples > 0").select(
        "taxi_id", "timestamp", F.col("trace.lon").alias("lon"), F.col("trace.lat").alias("lat")
    )


def _gathered(traces: DataFrame, log: DataFrame, time: str) -> DataFrame:
    """``traces`` partitioned by ``time``, into more parts the more trips ``log`` has."""
    tasks = log.count() // TRIPS_PER_TASK
    usual = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return traces.repartition(tasks, time) if tasks > usual else traces.repartition(time)


def _steps(value: Column, width: float, reach: float) -> Column:
    """Numbers of the intervals of ``width`` that lie within ``reach`` of ``value``."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def _pairs(samples: DataFrame, period: str, is_near: Callable[[Column, Column], Column]) -> DataFrame:
    """Distinct vehicles with near samples in one ``cell`` of a ``period``, by which ``samples`` are partitioned."""
    place = Window.partitionBy(period, "cell")
    visitors = {"_first": F.min("taxi_id").over(place), "_last": F.max("taxi_id").over(place)}
    shared = samples.withColumns(visitors).where("_first < _last").drop("_first", "_last")
    sample = F.struct(*[c for c in samples.columns if c not in (period, "cell")])
    met = shared.groupBy(period, "cell").agg(F.collect_set(sample).alias("here"))

    def with_others(a: Column) -> Column:
        others = F.filter("here", lambda b: (a["taxi_id"] < b["taxi_id"]) & is_near(a, b))
        return F.transform(others, lambda b: F.struct(a["taxi_id"].alias("taxi_a"), b["taxi_id"].alias("taxi_b")))

    return met.select(F.inline(F.flatten(F.transform("here", with_others)))).distinct()


def taxi_pairs_by_start_bucket(
    log: DataFrame, meters: float = 5.0, bucket_seconds: int = 15, cell_factor: float = 10.0
) -> DataFrame:
    """Distinct vehicle pairs with samples within ``meters / 111000`` degrees in one start bucket.

    Every sample carries its trip's start bucket ``floor(timestamp / 15)``,
    not its own time, and distance is planar Euclidean in degrees.
    """
    r = meters * DEGREES_PER_METRE
    x, y = (_steps(F.col(axis), cell_factor * r, r * (1 + 1e-6) / 2) for axis in ("lon", "lat"))
    bucket = F.floor(F.col("timestamp") / bucket_seconds).alias("bucket")
    samples = (
        _gathered(_traces(log).select("taxi_id", bucket, "lon", "lat"), log, "bucket")
        .select("taxi_id", "bucket", F.inline(F.arrays_zip("lon", "lat")))
        .withColumn("cell", F.explode(F.flatten(F.transform(x, lambda a: F.transform(y, lambda b: F.xxhash64(a, b))))))
    )
    return _pairs(samples, "bucket", lambda a, b: degree_distance(a["lon"], a["lat"], b["lon"], b["lat"]) <= r)


def taxi_encounters(log: DataFrame, meters: float = 5.0, seconds: int = 5, cell_factor: float = 10.0) -> DataFrame:
    """Distinct vehicle pairs with samples at most ``meters`` and ``seconds`` apart.

    Sample ``idx`` of a record is at ``timestamp + 15 * idx``. Space is keyed
    on a 3-D grid over Cartesian coordinates, which needs no special case at
    the poles or the date line: two samples within ``meters`` of arc are
    within ``meters`` of chord, hence at most so far apart along each axis.
    """
    period, reach = max(300, 60 * seconds), seconds / 2
    # The part of a trace that lies in a period, or within reach of it, from one sample to another.
    start = F.col("timestamp")
    end = start + (F.size("lon") - 1) * SAMPLE_SECONDS
    first = F.greatest(F.ceil((F.col("period") * period - reach - start) / SAMPLE_SECONDS), F.lit(0)).cast("int")
    last = F.floor(((F.col("period") + 1) * period + reach - start) / SAMPLE_SECONDS).cast("int")
    part = lambda axis: F.slice(axis, F.col("first") + 1, F.greatest(last - F.col("first") + 1, F.lit(0))).alias(axis)
    periods = F.sequence(F.floor((start - reach) / period), F.floor((end + reach) / period))
    time = F.col("timestamp") + F.col("idx") * SAMPLE_SECONDS
    parts = (
        _traces(log)
        .withColumn("period", F.explode(periods))
        .withColumn("first", first)
        .select("taxi_id", "period", (start + F.col("first") * SAMPLE_SECONDS).alias("timestamp"), part("lon"), part("lat"))
    )
    samples = (
        _gathered(parts, log, "period")
        .select("taxi_id", "period", "timestamp", F.posexplode(F.arrays_zip("lon", "lat")).alias("idx", "at"))
        .select("taxi_id", "period", time.alias("t"), "at.lon", "at.lat")
        .withColumn("moment", F.explode(_steps(F.col("t"), max(1, cell_factor * seconds / 2), reach)))
        .withColumn("cube", F.explode(globe_cells(F.col("lon"), F.col("lat"), cell_factor * meters, meters * (1 + 1e-6) / 2)))
        .select("taxi_id", "period", "t", "lon", "lat", F.xxhash64("moment", "cube").alias("cell"))
    )

    def is_near(a: Column, b: Column) -> Column:
        return (F.abs(a["t"] - b["t"]) <= seconds) & (haversine_m(a["lon"], a["lat"], b["lon"], b["lat"]) <= meters)

    return _pairs(samples, "period", is_near)
