"""Running the fleet analyses and saving every full result under its own name."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.operators import analytics as A
from triplens.operators import normalize as N
from triplens.operators import proximity as P
from triplens.operators.measures import parsed_log
from triplens.plans.workspace import stored
from triplens.sources.results import write_result


def fleet_analyses(log: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The fleet analyses with default parameters, by name."""
    trips = N.number_trips(parsed_log(log).drop("trace")).withColumnRenamed("timestamp", "start_epoch")
    return {
        "fleet_counts": lambda: A.fleet_counts(log),
        "avg_trips_per_taxi": lambda: A.avg_trips_per_taxi(log),
        "top_taxis_by_trips": lambda: A.top_taxis_by_trips(log),
        "top_call_type_per_taxi": lambda: A.top_call_type_per_taxi(log),
        "call_type_profile": lambda: A.call_type_profile(log),
        "taxi_hours_and_distance": lambda: A.taxi_hours_and_distance(log),
        "trips_near_point": lambda: A.trips_near_point(log),
        "invalid_trip_count": lambda: A.invalid_trip_count(log),
        "taxi_pairs_by_start_bucket": lambda: P.taxi_pairs_by_start_bucket(log),
        "taxi_encounters": lambda: P.taxi_encounters(log),
        "midnight_crossers": lambda: A.midnight_crossers(log),
        "circular_trips": lambda: A.circular_trips(log),
        "top_idle_taxis": lambda: A.top_idle_taxis(A.idle_gaps(trips)),
    }


def fleet_report(spark: SparkSession, log: DataFrame, results_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write every analysis in full to ``results_dir/<name>``, overwriting; return ``(analysis, rows)``."""
    # The traces are parsed once, and every analysis reads the columns that it needs.
    # Their texts are kept only where the order of trips depends on them.
    text = F.when(F.col("told_by_trace"), F.col("polyline"))
    log = stored(parsed_log(N.is_told_by_trace(log)).withColumn("polyline", text).drop("told_by_trace"), "parsed-log")
    parts = []
    for name, build in fleet_analyses(log).items():
        folder = write_result(build(), results_dir, name, fmt)
        reader = spark.read.option("header", True).csv if fmt == "csv" else spark.read.parquet
        parts.append(reader(folder).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_folder(root: str) -> str:
    """The results folder under a job root."""
    return os.path.join(root, "results")
