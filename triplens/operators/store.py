"""Checks and reads over the normalised five-table store.

``store`` arguments are dicts of DataFrames keyed ``trip``, ``point``,
``path``, ``origin_call`` and ``origin_stand`` (see ``sources.read_store``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.trace import TRACE_TYPE

# Declared keys of the store: primary keys, the unique coordinate and foreign keys.
PRIMARY_KEYS = {
    "trip": ("pk_trip_id", ["trip_id"]),
    "point": ("pk_point_id", ["point_id"]),
    "path": ("pk_trip_id_idx", ["trip_id", "idx"]),
    "origin_call": ("pk_trip_id", ["trip_id"]),
    "origin_stand": ("pk_trip_id", ["trip_id"]),
}
UNIQUE_KEYS = {"point": ("unique_coordinate", ["latitude", "longitude"])}
FOREIGN_KEYS = [
    ("path", "fk_trip", "trip_id", "trip", "trip_id"),
    ("path", "fk_point", "point_id", "point", "point_id"),
    ("origin_call", "fk_trip", "trip_id", "trip", "trip_id"),
    ("origin_stand", "fk_trip", "trip_id", "trip", "trip_id"),
]


def store_constraint_audit(store: dict[str, DataFrame], prefix: str = "stored_") -> DataFrame:
    """Violations of every declared key, unique, not-null and foreign-key rule, one row per rule.

    Key and unique rules count rows minus distinct key values among rows
    whose key has no null; not-null rules count null cells; foreign keys
    count rows whose non-null value has no parent. One aggregate per table
    plus one anti join per foreign key.
    """
    parts = []
    for name, df in store.items():
        rules: list[tuple[str, object]] = []
        for key_rules in (PRIMARY_KEYS, UNIQUE_KEYS):
            if name in key_rules:
                rule, cols = key_rules[name]
                filled = reduce(and_, [F.col(c).isNotNull() for c in cols])
                rules.append((rule, F.count_if(filled) - F.countDistinct(*[F.col(c) for c in cols])))
        for c in df.columns:
            rules.append((f"not_null_{c}", F.count_if(F.col(c).isNull())))
        agg = df.agg(*[expr.cast("long").alias(rule) for rule, expr in rules])
        parts.append(
            agg.unpivot([], [r for r, _ in rules], "rule", "violations").select(
                F.lit(prefix + name).alias("table_name"), "rule", "violations"
            )
        )
    for child, rule, col, parent, pcol in FOREIGN_KEYS:
        orphans = (
            store[child]
            .filter(F.col(col).isNotNull())
            .join(store[parent].select(F.col(pcol).alias(col)), col, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        parts.append(orphans.select(F.lit(prefix + child).alias("table_name"), F.lit(rule).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_fleet_counts(store: dict[str, DataFrame]) -> DataFrame:
    """Stored trips, distinct stored vehicles and dictionary rows as stored."""
    points = store["point"].agg(F.count(F.lit(1)))
    return store["trip"].agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("taxi_id").alias("taxis")
    ).withColumn("points", F.coalesce(points.scalar(), F.lit(0)).cast("long"))


def _located_samples(store: dict[str, DataFrame]) -> DataFrame:
    """Path rows whose point exists, with that point's coordinate."""
    return store["path"].join(store["point"], "point_id")


def store_trip_endpoints(store: dict[str, DataFrame]) -> DataFrame:
    """First and last located sample of each stored trip; ties on idx go to the smallest point_id."""
    located = _located_samples(store)
    ends = located.groupBy("trip_id").agg(
        F.min(F.struct("idx", "point_id", "latitude", "longitude")).alias("f"),
        F.max(F.struct(F.col("idx"), (-F.col("point_id")).alias("neg"), "latitude", "longitude")).alias("l"),
    )
    return store["trip"].select("trip_id").join(ends, "trip_id").select(
        "trip_id",
        F.col("f.idx").alias("first_idx"),
        F.col("l.idx").alias("last_idx"),
        F.col("f.latitude").alias("start_lat"),
        F.col("f.longitude").alias("start_lon"),
        F.col("l.latitude").alias("end_lat"),
        F.col("l.longitude").alias("end_lon"),
    )


def reassemble_trips_from_store(store: dict[str, DataFrame]) -> DataFrame:
    """One row per stored trip with its origins and ordered trace rebuilt from the store.

    Path rows without a point are dropped; of several rows on one (trip, idx)
    the smallest point_id wins; idx gaps close up. A trace is one trip's
    samples, so collecting it is bounded by the longest trace.
    """
    located = _located_samples(store)
    one_per_idx = located.groupBy("trip_id", "idx").agg(
        F.min(F.struct("point_id", "longitude", "latitude")).alias("s")
    )
    traces = one_per_idx.groupBy("trip_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", F.col("s.longitude").alias("lon"), F.col("s.latitude").alias("lat")))).alias("_t")
    )
    trace = F.coalesce(
        F.transform(F.col("_t"), lambda e: F.struct(e["lon"].alias("lon"), e["lat"].alias("lat"))),
        F.array().cast(TRACE_TYPE),
    ).cast(TRACE_TYPE)
    return (
        store["trip"]
        .join(store["origin_call"], "trip_id", "left")
        .join(store["origin_stand"], "trip_id", "left")
        .join(traces, "trip_id", "left")
        .select(
            "trip_id",
            "original_trip_id",
            "taxi_id",
            "start_time",
            "day_type",
            "missing_data",
            "caller_id",
            "stand_id",
            trace.alias("polyline"),
        )
        .withColumn("n_samples", F.size("polyline").cast("int"))
    )


def reconcile_log_with_store(trips: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """Every trip that the log or the store holds, how often each does, and whether their traces agree.

    A trip is known by source id, vehicle and start. Each side is first reduced
    to its different traces, with their numbers, so repeated records don't
    multiply each other.
    """
    identity = ["original_trip_id", "taxi_id", "start_time"]

    def traces(df: DataFrame, count: str) -> DataFrame:
        return df.groupBy(*identity, F.col("polyline").alias("trace")).agg(F.count(F.lit(1)).alias(count))

    both = traces(trips, "log").join(traces(reassemble_trips_from_store(store), "stored"), [*identity, "trace"], "full")
    log, stored = F.coalesce(F.sum("log"), F.lit(0)), F.coalesce(F.sum("stored"), F.lit(0))
    agree = F.every(F.col("stored").isNull() | F.col("log").isNotNull())
    return both.groupBy(*identity).agg(
        log.alias("log_records"),
        stored.alias("stored_trips"),
        F.when((log > 0) & (stored > 0), agree).alias("trace_agrees"),
    )


def invalid_stored_trips(store: dict[str, DataFrame], min_points: int = 3) -> DataFrame:
    """Ids of stored trips with fewer than ``min_points`` distinct path idx values."""
    per_trip = store["path"].select("trip_id", "idx").distinct().groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        store["trip"]
        .select("trip_id")
        .join(per_trip, "trip_id", "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) < min_points)
        .select("trip_id")
    )


def purge_trips(store: dict[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """The store without the ``doomed`` trips and their path and origin rows (cascade).

    Rows of other trips, orphans included, and the point dictionary are kept.
    """
    out = {}
    for name, df in store.items():
        out[name] = df if name == "point" else df.join(doomed, "trip_id", "left_anti")
    return out


def purge_summary(before: dict[str, DataFrame], after: dict[str, DataFrame], prefix: str = "stored_") -> DataFrame:
    """``(table_name, removed_rows, remaining_rows)`` comparing a store with its purged copy."""
    parts = []
    for name in before:
        b = before[name].agg(F.count(F.lit(1)).alias("b"))
        parts.append(
            after[name]
            .agg(F.count(F.lit(1)).alias("remaining_rows"))
            .select(
                F.lit(prefix + name).alias("table_name"),
                (F.coalesce(b.scalar(), F.lit(0)) - F.col("remaining_rows")).cast("long").alias("removed_rows"),
                F.col("remaining_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
