"""Raw-layout file jobs: dropping short trips and writing the rest back as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.functions.trace import lenient_trace
from triplens.sources.trip_log import RAW_COLUMNS, read_trips_csv, write_trips_csv


def drop_short_trips(log: DataFrame, min_points: int = 3) -> DataFrame:
    """Records whose lenient trace has at least ``min_points`` samples, unchanged, repeats kept."""
    return log.filter(F.size(lenient_trace(F.col("polyline"))) >= min_points).select(*RAW_COLUMNS)


def clean_short_trips_file(spark: SparkSession, log: DataFrame, out_path: str, min_points: int = 3) -> DataFrame:
    """Write the records with at least ``min_points`` samples as raw-layout CSV; return them as read back."""
    write_trips_csv(drop_short_trips(log, min_points), out_path)
    return read_trips_csv(spark, out_path)
