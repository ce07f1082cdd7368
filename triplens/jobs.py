"""Ready-to-run jobs: each takes a SparkSession and a folder holding the tables.

A data folder holds the raw log as ``trip_log.parquet`` and, optionally, a
store from an earlier load as ``stored_<table>.parquet``. Every job reads
whole tables and returns a lazy DataFrame; jobs that write put their
output in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triplens.operators import activity as AC
from triplens.operators import analytics as A
from triplens.operators import detours as DT
from triplens.operators import dispatch as D
from triplens.operators import gps as GPS
from triplens.operators import hot_spots as H
from triplens.operators import measures as M
from triplens.operators import normalize as N
from triplens.operators import profile as PR
from triplens.operators import proximity as PX
from triplens.operators import routes as R
from triplens.operators import shifts as SH
from triplens.operators import store as ST
from triplens.plans import append, files, load, purge, repair, report, validate
from triplens.plans.profile import profile_trip_log as _profile
from triplens.plans.workspace import scratch_path
from triplens.sources.store import STORED_LAYOUT, read_store
from triplens.sources.trip_log import read_trip_log
from triplens.streaming import trips as S

TRIP_LOG_FILE = "trip_log.parquet"
DUTY_LOG_FILE = "duty_log.parquet"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_log(spark, os.path.join(data_dir, TRIP_LOG_FILE))


def _duty_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_log(spark, os.path.join(data_dir, DUTY_LOG_FILE))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_trips_table(_log(spark, data_dir))


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.trip_headers(_log(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_store(spark, data_dir, STORED_LAYOUT)


# Fleet analyses over the raw log.
def fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fleet_counts(_log(spark, data_dir))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_fleet_counts(_log(spark, data_dir))


def avg_trips_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_trips_per_taxi(_log(spark, data_dir))


def trips_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_per_taxi(_log(spark, data_dir))


def top_taxis_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_taxis_by_trips(_log(spark, data_dir))


def top_call_type_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_call_type_per_taxi(_log(spark, data_dir))


def call_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.call_type_profile(_log(spark, data_dir))


def taxi_hours_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.taxi_hours_and_distance(_log(spark, data_dir))


def trips_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_near_point(_log(spark, data_dir))


def invalid_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.invalid_trip_count(_log(spark, data_dir))


def taxi_pairs_by_start_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return PX.taxi_pairs_by_start_bucket(_log(spark, data_dir))


def taxi_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return PX.taxi_encounters(_log(spark, data_dir))


def midnight_crossers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.midnight_crossers(_log(spark, data_dir))


def circular_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.circular_trips(_log(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.idle_gaps(_trips(spark, data_dir))


def taxi_idle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.taxi_idle_summary(A.idle_gaps(_trips(spark, data_dir)))


def top_idle_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_idle_taxis(A.idle_gaps(_trips(spark, data_dir)))


# Use of the fleet, and devices and records to distrust.
def stand_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.stand_activity(_log(spark, data_dir))


def caller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.caller_concentration(_log(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.origin_destination_flows(_log(spark, data_dir))


def fleet_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.fleet_activity_by_hour(_log(spark, data_dir))


def stuck_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.stuck_devices(_log(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.late_records(spark.read.parquet(os.path.join(data_dir, "trip_arrival.parquet")))


def remove_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return GPS.remove_gps_jumps(_trips(spark, data_dir))


def simplify_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.simplify_traces(_trips(spark, data_dir))


def same_route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.same_route_trips(_trips(spark, data_dir))


def shift_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shift_patterns(_duty_log(spark, data_dir))


def stand_queue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.stand_queue_times(_duty_log(spark, data_dir))


def stand_queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.stand_queue_lengths(_duty_log(spark, data_dir))


def detour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.detour_trips(N.build_trips_table(_duty_log(spark, data_dir)))


def nearest_free_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.nearest_free_taxis(_duty_log(spark, data_dir))


def pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.pickup_hot_spots(_log(spark, data_dir))


def traffic_speed_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return GPS.traffic_speed_by_area(N.trips_without_ids(_log(spark, data_dir)))


# Canonical table, normalised tables and per-trip measures.
def build_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "trips")
    return spark.read.parquet(load.write_trips_table(_log(spark, data_dir), root))


def cleanse_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.cleanse_trip_records(_log(spark, data_dir))


def trip_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.trip_header_table(_headers(spark, data_dir))


def origin_call_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.origin_call_table(_headers(spark, data_dir))


def origin_stand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.origin_stand_table(_headers(spark, data_dir))


def trip_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.trip_samples(_trips(spark, data_dir))


def point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.point_table(N.log_coordinates(_log(spark, data_dir)))


def path_table(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    samples = N.trip_samples(N.build_trips_table(log))
    return N.path_table(samples, N.point_table(N.log_coordinates(log)))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_endpoints(_trips(spark, data_dir))


def trip_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_end_times(_trips(spark, data_dir))


def trip_end_times_profiling(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_end_times_profiling(_trips(spark, data_dir))


def trip_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_haversine(_trips(spark, data_dir))


def trip_geodesic(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_geodesic(_trips(spark, data_dir))


def trip_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_call_types(_headers(spark, data_dir))


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_measures(_trips(spark, data_dir))


def sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sample_times(_trips(spark, data_dir))


# Profiling.
def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.preview_trips(_log(spark, data_dir))


def trip_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.trip_id_uniqueness(_log(spark, data_dir))


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.repeated_trip_ids(_log(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.duplicate_records(_log(spark, data_dir))


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.call_type_counts(_log(spark, data_dir))


def call_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.call_type_mismatches(_log(spark, data_dir))


def day_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.day_type_counts(_log(spark, data_dir))


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.holiday_counts(_log(spark, data_dir))


def frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.frequent_callers(_log(spark, data_dir))


def frequent_caller_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.frequent_caller_count(_log(spark, data_dir))


def missing_data_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missing_data_trips(_log(spark, data_dir))


def first_missing_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.first_missing_trace(_log(spark, data_dir))


def start_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.start_time_density(_log(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.null_counts(_log(spark, data_dir))


def profile_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(_log(spark, data_dir))


# Jobs that write.
def load_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_trip_store(spark, _log(spark, data_dir), scratch_path(spark, "store"))


def legacy_load_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.legacy_load_trip_store(spark, _log(spark, data_dir), scratch_path(spark, "legacy-store"))


def append_trip_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = scratch_path(spark, "batches")
    return append.append_trip_batch(spark, _log(spark, data_dir), data_dir, batches, STORED_LAYOUT)


def validate_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    target = os.path.join(scratch_path(spark, "quarantine"), "quarantine")
    return validate.validate_trip_records(_log(spark, data_dir), target)


def clean_short_trips_file(spark: SparkSession, data_dir: str) -> DataFrame:
    target = os.path.join(scratch_path(spark, "clean"), "trips_csv")
    return files.clean_short_trips_file(spark, _log(spark, data_dir), target)


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.fleet_report(spark, _log(spark, data_dir), report.results_folder(scratch_path(spark, "report")))


def stream_trips_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-counts")
    stream = S.read_trip_stream(spark, os.path.join(data_dir, TRIP_LOG_FILE))
    query = S.stream_trips_per_taxi(spark, stream, os.path.join(root, "checkpoint"), os.path.join(root, "counts"))
    query.awaitTermination()
    return S.published_counts(spark, os.path.join(root, "counts"))


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-store")
    stream = S.read_trip_stream(spark, os.path.join(data_dir, TRIP_LOG_FILE))
    store_root = os.path.join(root, "store")
    query = S.stream_ingest_trips(spark, stream, os.path.join(root, "checkpoint"), store_root)
    query.awaitTermination()
    return S.store_row_counts(S.ingested_store(spark, store_root))


def stream_vehicles_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-duty")
    stream = S.read_trip_stream(spark, os.path.join(data_dir, DUTY_LOG_FILE))
    S.stream_vehicles_on_duty(spark, stream, os.path.join(root, "checkpoint"), root).awaitTermination()
    return S.vehicles_on_duty(spark, root)


# Store checks and reads.
def reassemble_trips_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.reassemble_trips_from_store(_stored(spark, data_dir))


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.store_constraint_audit(_stored(spark, data_dir))


def reconcile_log_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.reconcile_log_with_store(N.trips_without_ids(_log(spark, data_dir)), _stored(spark, data_dir))


def repair_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_trip_store(spark, _stored(spark, data_dir), scratch_path(spark, "repaired-store"))


def store_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.store_fleet_counts(_stored(spark, data_dir))


def store_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.store_trip_endpoints(_stored(spark, data_dir))


def purge_invalid_trips_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge.purge_invalid_trips(spark, _stored(spark, data_dir), scratch_path(spark, "purged-store"))


def trip_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trip_path_length(_trips(spark, data_dir))
