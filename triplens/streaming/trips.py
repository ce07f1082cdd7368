"""Streaming counts and streaming ingestion of the trip log.

The log is read as a file stream with the fixed raw schema. Progress (and,
for the counts, the aggregation state) lives in a checkpoint folder, so a
stopped query restarts where it left off. Nothing is dropped for lateness:
neither job sets a watermark, and the per-vehicle state is bounded by the
number of vehicles, not by the number of records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.timecols import epoch_to_ntz
from triplens.operators import normalize as N
from triplens.operators.shifts import trip_spans, working_days
from triplens.plans.workspace import stored
from triplens.sources.store import STORE_SCHEMAS, STORE_TABLES
from triplens.sources.trip_log import RAW_COLUMNS, TRIP_LOG_SCHEMA

# Per-batch record of the largest trip and point ids stored so far.
ID_TABLE = "largest_ids"
ID_SCHEMA = T.StructType([T.StructField("max_trip_id", T.LongType()), T.StructField("max_point_id", T.LongType())])
# Working days seen so far, with the latest start of all trips, and the board made from them.
DAYS_TABLE, BOARD_TABLE = "working_days", "on_duty"
DAYS_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("taxi_id", "start", "end", "now")])
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("on_duty_since", T.TimestampNTZType()),
        T.StructField("last_trip_end", T.TimestampNTZType()),
    ]
)
COUNT_SCHEMA = T.StructType([T.StructField("taxi_id", T.LongType()), T.StructField("trips", T.LongType())])


def read_trip_stream(spark: SparkSession, path: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The Parquet file at ``path``, or all files of the folder there, as a stream."""
    reader = spark.readStream.schema(TRIP_LOG_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
    # A plain path has to be a folder; a pattern that matches only this name may be either.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _with_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, which is made empty if there is none yet."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_trips_per_taxi(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
):
    """Keep a running count of records per vehicle and publish it to ``output_dir``.

    Each micro-batch replaces the published table with the full current
    counts (``complete`` mode). While it does, readers may find the table
    incomplete; read it between batches, or once the query has stopped.
    Returns the started query; with ``available_now`` it stops by itself
    once every file present at start has been read.
    """
    published_counts(spark, output_dir)
    counts = stream.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("trips"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest counts; none before the first record has arrived."""
    return _with_folder(spark, output_dir, COUNT_SCHEMA)


def _read_batches(spark: SparkSession, store_root: str, name: str, schema: T.StructType) -> DataFrame:
    """All batches of one table with their ``batch_id``; no rows before the first batch."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(os.path.join(store_root, name))


def _write_batch(df: DataFrame, store_root: str, name: str, batch_id: int) -> None:
    """Write one batch of a table; a replayed batch replaces only its own earlier output."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("batch_id")
        .parquet(os.path.join(store_root, name))
    )


def _start_tables(spark: SparkSession, store_root: str, names: list[str]) -> None:
    """Let tables that no batch has written to yet be read as empty ones."""
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("_", T.LongType())])
    for name in names:
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(os.path.join(store_root, name))


def _batch_tables(spark: SparkSession, batch: DataFrame, batch_id: int, store_root: str):
    """Store rows for one micro-batch, numbered above everything earlier batches stored.

    Returns the tables and the trip and point id offsets they start from.
    """

    def earlier(name: str, schema: T.StructType) -> DataFrame:
        return _read_batches(spark, store_root, name, schema).filter(F.col("batch_id") < batch_id)

    ids = earlier(ID_TABLE, ID_SCHEMA)
    trip_offset = F.coalesce(ids.agg(F.max("max_trip_id")).scalar(), F.lit(0))
    point_offset = F.coalesce(ids.agg(F.max("max_point_id")).scalar(), F.lit(0))
    trip_offset, point_offset = trip_offset.cast("long"), point_offset.cast("long")
    trips = N.build_trips_table(batch.select(*RAW_COLUMNS), offset=trip_offset)
    trips = stored(trips, "batch-trips")
    samples = N.trip_samples(trips)
    placed = stored(N.place_points(samples, earlier("point", STORE_SCHEMAS["point"])), "placed-points")
    points = N.number_new_points(placed, offset=point_offset)
    return {
        "point": N.point_table(points.where("is_new")),
        "path": N.path_table(samples, points),
        "origin_call": N.origin_call_table(trips),
        "origin_stand": N.origin_stand_table(trips),
        "trip": N.trip_header_table(trips),
    }, trip_offset, point_offset


def stream_ingest_trips(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint_dir: str,
    store_root: str,
    available_now: bool = True,
):
    """Add every micro-batch of raw records to the five store tables, exactly once.

    Each table is partitioned by ``batch_id`` and a batch overwrites only its
    own partition (dynamic partition overwrite), so a batch replayed after a
    stop replaces its earlier partial output instead of adding to it. Ids
    continue from what earlier batches stored; a coordinate keeps the id it
    got when first stored. Returns the started query.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        tables, trip_offset, point_offset = _batch_tables(spark, batch, batch_id, store_root)
        for name in ["point", "path", "origin_call", "origin_stand", "trip"]:
            _write_batch(tables[name], store_root, name, batch_id)
        # The largest ids so far, so that the next batch continues numbering without scanning the tables.
        marker = spark.range(1).select(
            F.coalesce(tables["trip"].agg(F.max("trip_id")).scalar(), trip_offset).cast("long").alias("max_trip_id"),
            F.coalesce(tables["point"].agg(F.max("point_id")).scalar(), point_offset).cast("long").alias("max_point_id"),
        )
        _write_batch(marker, store_root, ID_TABLE, batch_id)

    _start_tables(spark, store_root, [*STORE_TABLES, ID_TABLE])
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_store(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """The five tables written by ``stream_ingest_trips``, without the batch column."""
    return {
        name: _read_batches(spark, store_root, name, schema).drop("batch_id") for name, schema in STORE_SCHEMAS.items()
    }


def store_row_counts(store: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` of a store."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in store.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_vehicles_on_duty(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    rest_hours: int = 8,
    available_now: bool = True,
):
    """Keep a board of the vehicles on duty and since when; read it with ``vehicles_on_duty``.

    The state, kept beside the progress in ``checkpoint_dir``, is every vehicle's
    working days, a few a day however many trips it makes. New trips extend them,
    and a late one may join two, so none is dropped for lateness. A vehicle leaves
    the board once it has rested for ``rest_hours``, as of the latest start seen.

    Each batch reads the state that the one before it left and writes a new version,
    so one replayed after a stop gives the same. Only the newest versions of the state
    and the board are read again; older ones may be deleted. Returns the started query.
    """
    rest = rest_hours * 3600

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def version(number: int) -> DataFrame:
            return _read_batches(session, checkpoint_dir, DAYS_TABLE, DAYS_SCHEMA).where(F.col("batch_id") == number)

        known = version(batch_id - 1)
        now = F.greatest(batch.agg(F.max("timestamp")).scalar(), known.agg(F.max("now")).scalar())
        span = ["taxi_id", "start", "end"]
        days = working_days(trip_spans(batch).select(span).unionByName(known.select(span)), rest)
        _write_batch(days.select(*span, now.alias("now")), checkpoint_dir, DAYS_TABLE, batch_id)

        last = F.max(F.struct("start", "end", "now")).alias("last")
        board = version(batch_id).groupBy("taxi_id").agg(last).select("taxi_id", "last.*")
        board = board.where(F.col("now") - F.col("end") < rest).select(
            "taxi_id", epoch_to_ntz(F.col("start")).alias("on_duty_since"), epoch_to_ntz(F.col("end")).alias("last_trip_end")
        )
        _write_batch(board, output_dir, BOARD_TABLE, batch_id)

    _start_tables(spark, checkpoint_dir, [DAYS_TABLE])
    _start_tables(spark, output_dir, [BOARD_TABLE])
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def vehicles_on_duty(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest board; nobody is on it before the first record has arrived."""
    boards = _read_batches(spark, output_dir, BOARD_TABLE, BOARD_SCHEMA)
    return boards.where(F.col("batch_id") == boards.agg(F.max("batch_id")).scalar()).drop("batch_id")
