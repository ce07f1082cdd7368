"""Mending a store after interrupted or repeated loads, written to a new location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.sources.store import STORE_TABLES, read_store, write_store_table


def repair_trip_store(spark: SparkSession, store: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write the store to ``out_root`` so that its declared keys hold.

    Path rows without their trip or point go, and origins without their trip.
    Of path rows for the same place in a trip the one with the smallest point
    id stays. Points with equal coordinates become the one with the smallest
    id. Returns ``(table_name, removed_rows, changed_rows, remaining_rows)``.
    """
    point, path, trip = store["point"], store["path"], store["trip"].select("trip_id")
    first = point.groupBy("latitude", "longitude").agg(F.min("point_id").alias("first_id"))
    renamed = point.join(first, ["latitude", "longitude"]).select("point_id", "first_id")
    one_per_place = (
        path.join(trip, "trip_id", "left_semi")
        .join(point, "point_id", "left_semi")
        .groupBy("trip_id", "idx")
        .agg(F.min("point_id").alias("point_id"))
        .join(renamed, "point_id")
    )
    joined = os.path.join(out_root, "renamed_path")
    one_per_place.write.parquet(joined)
    one_per_place = spark.read.parquet(joined)
    repaired = {
        "trip": store["trip"],
        "point": first.select(F.col("first_id").alias("point_id"), "latitude", "longitude"),
        "path": one_per_place.select("trip_id", F.col("first_id").alias("point_id"), "idx"),
        "origin_call": store["origin_call"].join(trip, "trip_id", "left_semi"),
        "origin_stand": store["origin_stand"].join(trip, "trip_id", "left_semi"),
    }
    for name, df in repaired.items():
        write_store_table(df, out_root, name)
    after = read_store(spark, out_root)
    changed = one_per_place.filter("point_id != first_id").count()
    rows = []
    for name in STORE_TABLES:
        remaining = after[name].count()
        removed = store[name].count() - remaining
        rows.append((f"stored_{name}", removed, changed if name == "path" else 0, remaining))
    return spark.createDataFrame(rows, "table_name string, removed_rows long, changed_rows long, remaining_rows long")
