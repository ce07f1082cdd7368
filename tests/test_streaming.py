"""Streaming jobs: a stop and restart loses and repeats nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from triplens import jobs
from triplens.operators import analytics as A
from triplens.sources.trip_log import read_trip_log
from triplens.streaming import trips as S


def _split_log(spark, folder, target, parts):
    """Write the log as ``parts`` Parquet files, each arriving later than the last."""
    log = read_trip_log(spark, os.path.join(folder, "trip_log.parquet")).withColumn("_p", F.pmod(F.col("timestamp"), F.lit(parts)))
    for i in range(parts):
        log.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    return log.drop("_p")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(source, staged, i):
    os.rename(os.path.join(staged, f"part{i}"), os.path.join(source, f"part{i}"))


def test_running_counts_survive_restart(spark, sf0001, scratch_dir):
    staged, source = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "source")
    os.makedirs(source)
    log = _split_log(spark, sf0001, staged, 3)
    ckpt, out = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    for i in range(3):
        _stage(source, staged, i)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
        S.stream_trips_per_taxi(spark, stream, ckpt, out).awaitTermination()
    assert _bag(spark.read.parquet(out)) == _bag(A.trips_per_taxi(log))


@pytest.mark.parametrize("kind", ["file", "folder", "no callers", "empty"])
def test_stream_jobs_read_any_log(spark, sf0001, scratch_dir, kind):
    log = read_trip_log(spark, os.path.join(sf0001, "trip_log.parquet")).limit(60)
    if kind == "no callers":
        log = log.withColumn("origin_call", F.lit(None).cast("int"))
    path = os.path.join(scratch_dir, "trip_log.parquet")
    log.limit(0 if kind == "empty" else 60).repartition(3).write.parquet(path)
    if kind == "file":
        [part] = glob.glob(os.path.join(_one_part(spark, path, scratch_dir), "part-*.parquet"))
        folder = os.path.join(scratch_dir, "single")
        os.makedirs(folder)
        os.rename(part, os.path.join(folder, "trip_log.parquet"))
        scratch_dir = folder
    counts = jobs.stream_trips_per_taxi(spark, scratch_dir)
    assert _bag(counts) == _bag(jobs.trips_per_taxi(spark, scratch_dir))
    assert _bag(jobs.stream_ingest_trips(spark, scratch_dir)) == _bag(jobs.load_trip_store(spark, scratch_dir))


def _one_part(spark, path, scratch_dir):
    target = os.path.join(scratch_dir, "one")
    spark.read.parquet(path).coalesce(1).write.parquet(target)
    return target
