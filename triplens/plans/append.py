"""Appending batches of raw records to an existing store, safely after any stop.

A record is already stored when a stored trip has the same source id,
vehicle and start time. Every other record, each occurrence counted,
becomes a new trip numbered above the largest stored id; each new distinct
coordinate gets one new point id above the largest stored one, and a known
coordinate keeps its smallest stored id.

The original tables are only read. Each batch is written to folders of its own
beside them, one per table, and listed in a small commit table last. Readers
take the listed batches only, so what a stopped run leaves behind is never
seen: running the same batch again, or another one, starts from the last commit.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.functions.timecols import epoch_to_ntz
from triplens.operators import normalize as N
from triplens.sources.store import OWN_LAYOUT, STORE_SCHEMAS, STORE_TABLES, read_store

APPEND_ORDER = ["point", "path", "origin_call", "origin_stand", "trip"]
COMMITS = "commits"
COMMIT_SCHEMA = "batch string, table_name string, added_rows long"


def _max_id(df: DataFrame, col: str):
    return F.coalesce(df.agg(F.max(col)).scalar(), F.lit(0)).cast("long")


def new_records(log: DataFrame, stored_trip: DataFrame) -> DataFrame:
    """Raw records that no stored trip matches on (source id, vehicle, start time)."""
    keyed = log.withColumn("_start", epoch_to_ntz(F.col("timestamp")))
    stored = stored_trip.select(
        F.col("original_trip_id").alias("trip_id"), "taxi_id", F.col("start_time").alias("_start")
    )
    return keyed.join(stored, ["trip_id", "taxi_id", "_start"], "left_anti").drop("_start")


def committed_batches(spark: SparkSession, batches_root: str) -> DataFrame:
    """``(batch, table_name, added_rows)`` of every finished append under ``batches_root``."""
    folder = os.path.join(batches_root, COMMITS)
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(folder)
    return spark.read.schema(COMMIT_SCHEMA).parquet(folder)


def read_appended_store(
    spark: SparkSession, store_root: str, batches_root: str, layout: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The store's five tables with the rows of all committed batches."""
    store = read_store(spark, store_root, layout or OWN_LAYOUT)
    batches = [r["batch"] for r in committed_batches(spark, batches_root).select("batch").distinct().collect()]
    if not batches:
        return store
    added = {
        name: spark.read.schema(STORE_SCHEMAS[name]).parquet(*[os.path.join(batches_root, b, name) for b in batches])
        for name in STORE_TABLES
    }
    return {name: store[name].unionByName(added[name]) for name in STORE_TABLES}


def append_trip_batch(
    spark: SparkSession,
    log: DataFrame,
    store_root: str,
    batches_root: str,
    layout: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``log`` to a store as one batch under ``batches_root``; returns ``(table_name, added_rows)``."""
    store = read_appended_store(spark, store_root, batches_root, layout)
    batch = uuid.uuid4().hex
    folder = os.path.join(batches_root, batch)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    trips = N.build_trips_table(new_records(log, store["trip"]), offset=_max_id(store["trip"], "trip_id"))
    trips = written(trips, "parsed")
    samples = N.trip_samples(trips)
    placed = written(N.place_points(samples, store["point"]), "placed")
    numbered = N.number_new_points(placed, offset=_max_id(store["point"], "point_id"))
    points = written(N.point_table(numbered.where("is_new")), "point")
    tables = {
        "path": N.path_table(samples, numbered),
        "origin_call": N.origin_call_table(trips),
        "origin_stand": N.origin_stand_table(trips),
        "trip": N.trip_header_table(trips),
    }
    added = {"point": points.count()}
    for name in APPEND_ORDER[1:]:
        added[name] = written(tables[name].select(STORE_SCHEMAS[name].names), name).count()
    rows = [(batch, name, added[name]) for name in STORE_TABLES]
    # One file, so that either all of the commit is there or none of it.
    commit = spark.createDataFrame(rows, COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(os.path.join(batches_root, COMMITS))
    return commit.select("table_name", "added_rows")
