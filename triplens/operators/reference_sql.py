"""Reference SQL (DuckDB dialect) stating what the queries return, for tests.

Each constant is a complete query over the raw tables registered as views
under their own names (``trip_log``, ``stored_trip`` and so on). They are
written relationally -- regular expressions for trace validity, window
functions for ids, brute-force self-joins for the proximity pairs -- so they
share no code with the DataFrame implementation.
"""

from __future__ import annotations

# A JSON number, and a valid polyline text: a JSON array of [number, number] pairs.
_NUM = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_PAIR = rf"\[\s*{_NUM}\s*,\s*{_NUM}\s*\]"
VALID_POLYLINE_RE = rf"\s*\[\s*({_PAIR}\s*(,\s*{_PAIR}\s*)*)?\]\s*"

_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "timestamp",
        "trip_id",
        "taxi_id",
        "call_type",
        "origin_call",
        "origin_stand",
        "day_type",
        "missing_data",
        "polyline",
    ]
)

# Raw records with the lenient trace `tr` (list of [lon, lat]), its validity `ok`,
# sample count `n`, surrogate id `sid`, UTC start `st` and derived call type `dct`.
TRIPS_CTE = f"""
parsed AS (
  SELECT *,
    coalesce(polyline IS NOT NULL AND regexp_full_match(polyline, '{VALID_POLYLINE_RE}'), false) AS ok
  FROM trip_log
),
trips AS (
  SELECT *,
    CASE WHEN ok THEN CAST(CAST(polyline AS JSON) AS DOUBLE[][]) ELSE CAST([] AS DOUBLE[][]) END AS tr,
    row_number() OVER (ORDER BY {_ORDER}) AS sid,
    make_timestamp(timestamp * 1000000) AS st,
    CASE WHEN origin_call IS NOT NULL THEN 'A' WHEN origin_stand IS NOT NULL THEN 'B' ELSE 'C' END AS dct
  FROM parsed
),
facts AS (
  SELECT *, len(tr) AS n,
    CASE WHEN len(tr) >= 1 THEN (len(tr) - 1) * 15 END AS dur,
    tr[1][1] AS lon1, tr[1][2] AS lat1, tr[len(tr)][1] AS lon2, tr[len(tr)][2] AS lat2
  FROM trips
),
measured AS (
  SELECT *,
    2 * 6371000 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) AS dist
  FROM facts
),
samples AS (
  SELECT sid, taxi_id, timestamp, trip_id, i - 1 AS idx, tr[i][1] AS lon, tr[i][2] AS lat
  FROM (SELECT *, generate_subscripts(tr, 1) AS i FROM trips)
)
"""


def _with(body: str) -> str:
    return "WITH " + TRIPS_CTE.strip() + "\n" + body.strip()


def _ratio(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding of num/den to 2 decimals."""
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({num}) * ((200 * abs(CAST({num} AS HUGEINT)) + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT))) / 100.0 END"
    )


FLEET_COUNTS_SQL = _with(
    """
SELECT (SELECT count(*) FROM trip_log) AS trips,
       (SELECT count(DISTINCT taxi_id) FROM trip_log) AS taxis,
       (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM samples)) AS points
"""
)

AVG_TRIPS_PER_TAXI_SQL = f"""
SELECT {_ratio("count(*)", "count(DISTINCT taxi_id)")} AS avg_trips_per_taxi FROM trip_log
"""

TRIPS_PER_TAXI_SQL = """
SELECT taxi_id, count(*) AS trips FROM trip_log GROUP BY taxi_id ORDER BY trips DESC, taxi_id
"""

TOP_TAXIS_BY_TRIPS_SQL = TRIPS_PER_TAXI_SQL.strip() + " LIMIT 20"

TOP_CALL_TYPE_PER_TAXI_SQL = """
SELECT taxi_id, call_type, call_count FROM (
  SELECT taxi_id, ct AS call_type, count(*) AS call_count,
         row_number() OVER (PARTITION BY taxi_id ORDER BY count(*) DESC, ct) AS r
  FROM (SELECT taxi_id, CASE WHEN origin_call IS NOT NULL THEN 'A'
                             WHEN origin_stand IS NOT NULL THEN 'B' ELSE 'C' END AS ct FROM trip_log)
  GROUP BY taxi_id, ct)
WHERE r = 1
"""

CALL_TYPE_PROFILE_SQL = _with(
    f"""
SELECT call_type,
  {_ratio("sum(dur)", "60 * count(*)")} AS avg_minutes,
  round(avg(dist) / 1000, 2) AS avg_km,
  {_ratio("100 * count(*) FILTER (WHERE hour(st) < 6)", "count(*)")} AS pct_00_06,
  {_ratio("100 * count(*) FILTER (WHERE hour(st) >= 6 AND hour(st) < 12)", "count(*)")} AS pct_06_12,
  {_ratio("100 * count(*) FILTER (WHERE hour(st) >= 12 AND hour(st) < 18)", "count(*)")} AS pct_12_18,
  {_ratio("100 * count(*) FILTER (WHERE hour(st) >= 18)", "count(*)")} AS pct_18_24
FROM (SELECT * EXCLUDE (call_type), CASE dct WHEN 'A' THEN 'Call' WHEN 'B' THEN 'Stand' ELSE 'Street' END AS call_type
      FROM measured WHERE n >= 1)
GROUP BY call_type ORDER BY call_type
"""
)

TAXI_HOURS_AND_DISTANCE_SQL = _with(
    f"""
SELECT taxi_id, {_ratio("sum(dur)", "3600")} AS total_hours, round(sum(dist) / 1000, 2) AS total_km
FROM measured WHERE n >= 1 GROUP BY taxi_id ORDER BY total_hours DESC, taxi_id
"""
)

TRIPS_NEAR_POINT_SQL = _with(
    """
SELECT DISTINCT trip_id AS original_trip_id FROM samples
WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(41.15794 - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(41.15794)) * pow(sin(radians(-8.62911 - lon) / 2), 2))) <= 100
ORDER BY original_trip_id
"""
)

INVALID_TRIP_COUNT_SQL = _with("SELECT count(*) FILTER (WHERE n < 3) AS invalid_trips FROM facts")

TAXI_PAIRS_BY_START_BUCKET_SQL = _with(
    """
, s AS (SELECT DISTINCT taxi_id, floor(timestamp / 15) AS b, lon, lat FROM samples)
SELECT DISTINCT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b
FROM s a JOIN s b ON a.b = b.b AND a.taxi_id < b.taxi_id
WHERE sqrt(pow(a.lon - b.lon, 2) + pow(a.lat - b.lat, 2)) <= 5 / 111000
"""
)

TAXI_ENCOUNTERS_SQL = _with(
    """
, s AS (SELECT DISTINCT taxi_id, timestamp + 15 * idx AS t, lon, lat FROM samples)
SELECT DISTINCT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b
FROM s a JOIN s b ON b.t BETWEEN a.t - 5 AND a.t + 5 AND a.taxi_id < b.taxi_id
WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 5
"""
)

MIDNIGHT_CROSSERS_SQL = _with(
    """
SELECT trip_id AS original_trip_id FROM facts
WHERE n >= 1 AND CAST(st AS DATE) <> CAST(st + to_seconds(dur) AS DATE)
ORDER BY original_trip_id
"""
)

CIRCULAR_TRIPS_SQL = _with(
    "SELECT trip_id AS original_trip_id FROM measured WHERE n >= 1 AND dist < 50 ORDER BY original_trip_id"
)

_GAPS = """
, g AS (
  SELECT sid AS trip_id, taxi_id,
    CASE WHEN n >= 1 THEN timestamp + dur END AS e,
    lead(timestamp) OVER (PARTITION BY taxi_id ORDER BY timestamp, sid) AS nx
  FROM facts)
"""

IDLE_GAPS_SQL = _with(
    _GAPS
    + """
SELECT trip_id, taxi_id, make_timestamp(e * 1000000) AS end_time, make_timestamp(nx * 1000000) AS next_start_time,
       nx - e AS gap_seconds
FROM g WHERE nx IS NOT NULL
"""
)

TAXI_IDLE_SUMMARY_SQL = _with(
    _GAPS
    + f"""
SELECT taxi_id, {_ratio("sum(nx - e)", "60 * count(nx - e)")} AS avg_idle_minutes, count(*) AS idle_periods
FROM g WHERE nx IS NOT NULL GROUP BY taxi_id
ORDER BY avg_idle_minutes DESC NULLS LAST, taxi_id
"""
)

TOP_IDLE_TAXIS_SQL = TAXI_IDLE_SUMMARY_SQL + " LIMIT 20"

CLEANSE_TRIP_RECORDS_SQL = _with(
    """
SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, timestamp, day_type, missing_data,
       list_transform(tr, lambda p: {'lon': p[1], 'lat': p[2]}) AS trace, ok AS trace_ok
FROM trips
"""
)

BUILD_TRIPS_TABLE_SQL = _with(
    """
SELECT sid AS trip_id, trip_id AS original_trip_id, taxi_id, timestamp AS start_epoch, st AS start_time,
       call_type AS raw_call_type, origin_call AS caller_id, origin_stand AS stand_id, day_type, missing_data,
       list_transform(tr, lambda p: {'lon': p[1], 'lat': p[2]}) AS polyline
FROM trips
"""
)

TRIP_HEADER_TABLE_SQL = _with(
    "SELECT sid AS trip_id, trip_id AS original_trip_id, taxi_id, st AS start_time, day_type, missing_data FROM trips"
)

ORIGIN_CALL_TABLE_SQL = _with("SELECT sid AS trip_id, origin_call AS caller_id FROM trips WHERE origin_call IS NOT NULL")

ORIGIN_STAND_TABLE_SQL = _with(
    "SELECT sid AS trip_id, origin_stand AS stand_id FROM trips WHERE origin_stand IS NOT NULL"
)

TRIP_SAMPLES_SQL = _with("SELECT sid AS trip_id, idx, lat AS latitude, lon AS longitude FROM samples")

_POINTS = """
, pts AS (
  SELECT row_number() OVER (ORDER BY lat, lon) AS point_id, lat AS latitude, lon AS longitude
  FROM (SELECT DISTINCT lat, lon FROM samples))
"""

POINT_TABLE_SQL = _with(_POINTS + "SELECT point_id, latitude, longitude FROM pts")

PATH_TABLE_SQL = _with(
    _POINTS
    + "SELECT s.sid AS trip_id, p.point_id, s.idx FROM samples s JOIN pts p ON s.lat = p.latitude AND s.lon = p.longitude"
)

TRIP_ENDPOINTS_SQL = _with(
    "SELECT sid AS trip_id, lon1 AS start_lon, lat1 AS start_lat, lon2 AS end_lon, lat2 AS end_lat FROM facts WHERE n >= 1"
)

TRIP_END_TIMES_SQL = _with(
    "SELECT sid AS trip_id, st AS start_time, n AS n_samples, dur AS duration_s, st + to_seconds(dur) AS end_time FROM facts"
)

TRIP_END_TIMES_PROFILING_SQL = _with(
    "SELECT sid AS trip_id, st AS start_time, n AS n_samples, n * 15 AS duration_s, st + to_seconds(n * 15) AS end_time FROM facts"
)

TRIP_HAVERSINE_SQL = _with("SELECT sid AS trip_id, dist AS distance_m FROM measured WHERE n >= 1")

TRIP_CALL_TYPES_SQL = _with(
    """
SELECT sid AS trip_id, dct AS call_type,
       CASE dct WHEN 'A' THEN 'Call' WHEN 'B' THEN 'Stand' ELSE 'Street' END AS call_type_name
FROM trips
"""
)

TRIP_MEASURES_SQL = _with(
    """
SELECT sid AS trip_id, trip_id AS original_trip_id, taxi_id, st AS start_time, n AS n_samples, dur AS duration_s,
       st + to_seconds(dur) AS end_time, lon1 AS start_lon, lat1 AS start_lat, lon2 AS end_lon, lat2 AS end_lat,
       dist AS distance_m, dct AS call_type
FROM measured
"""
)

SAMPLE_TIMES_SQL = _with(
    """
SELECT sid AS trip_id, taxi_id, idx, timestamp + 15 * idx AS sample_epoch,
       make_timestamp((timestamp + 15 * idx) * 1000000) AS sample_time, lon AS longitude, lat AS latitude
FROM samples
"""
)

TRIP_ID_UNIQUENESS_SQL = "SELECT count(*) AS records, count(DISTINCT trip_id) AS distinct_trip_ids FROM trip_log"

_RECORDS = """
WITH rec AS (
  SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, timestamp, day_type, missing_data, polyline,
         count(*) AS copies
  FROM trip_log
  GROUP BY ALL)
"""

REPEATED_TRIP_IDS_SQL = (
    _RECORDS
    + """
SELECT trip_id, sum(copies) AS occurrences, count(*) AS distinct_records FROM rec
GROUP BY trip_id HAVING sum(copies) > 1
"""
)

DUPLICATE_RECORDS_SQL = _RECORDS + "SELECT * FROM rec WHERE copies > 1"

CALL_TYPE_COUNTS_SQL = "SELECT call_type, count(*) AS trips FROM trip_log GROUP BY call_type"

CALL_TYPE_MISMATCHES_SQL = """
SELECT call_type AS raw_call_type,
       CASE WHEN origin_call IS NOT NULL THEN 'A' WHEN origin_stand IS NOT NULL THEN 'B' ELSE 'C' END AS derived_call_type,
       count(*) AS trips
FROM trip_log GROUP BY ALL
"""

DAY_TYPE_COUNTS_SQL = "SELECT day_type, count(*) AS trips FROM trip_log GROUP BY day_type"

HOLIDAY_COUNTS_SQL = """
SELECT strftime(make_timestamp(timestamp * 1000000), '%m-%d') IN
       ('01-01', '04-25', '05-01', '06-10', '08-15', '10-05', '11-01', '12-01', '12-08', '12-24', '12-25', '12-31')
       AS is_holiday,
       count(*) AS trips
FROM trip_log GROUP BY is_holiday
"""

FREQUENT_CALLERS_SQL = """
SELECT origin_call AS caller_id, count(*) AS trips FROM trip_log WHERE origin_call IS NOT NULL
GROUP BY origin_call HAVING count(*) > 50 ORDER BY trips DESC, caller_id
"""

FREQUENT_CALLER_COUNT_SQL = f"SELECT count(*) AS frequent_callers FROM ({FREQUENT_CALLERS_SQL})"

MISSING_DATA_TRIPS_SQL = """
SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, timestamp, day_type, missing_data, polyline
FROM trip_log WHERE missing_data
"""

FIRST_MISSING_TRACE_SQL = _with(
    """
SELECT idx, lon AS longitude, lat AS latitude FROM samples
WHERE sid = (SELECT min(sid) FROM trips WHERE missing_data)
"""
)

START_TIME_DENSITY_SQL = """
WITH k AS (
  SELECT count(*) AS n, stddev_samp(timestamp) * pow(count(*), -0.2) AS h, min(timestamp) AS lo, max(timestamp) AS hi
  FROM trip_log HAVING count(*) >= 2 AND stddev_samp(timestamp) > 0),
grid AS (
  SELECT i AS grid_index, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x, n, h
  FROM k, range(200) r(i))
SELECT CAST(grid_index AS INTEGER) AS grid_index, x AS start_epoch,
       sum(exp(-pow(x - timestamp, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, trip_log
GROUP BY grid_index, x, n, h ORDER BY grid_index
"""

NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) FILTER (WHERE trip_id IS NULL) AS trip_id,
         count(*) FILTER (WHERE call_type IS NULL) AS call_type,
         count(*) FILTER (WHERE origin_call IS NULL) AS origin_call,
         count(*) FILTER (WHERE origin_stand IS NULL) AS origin_stand,
         count(*) FILTER (WHERE taxi_id IS NULL) AS taxi_id,
         count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
         count(*) FILTER (WHERE day_type IS NULL) AS day_type,
         count(*) FILTER (WHERE missing_data IS NULL) AS missing_data,
         count(*) FILTER (WHERE polyline IS NULL) AS polyline
  FROM trip_log)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

VALIDATE_TRIP_RECORDS_SQL = f"""
WITH rec AS (
  SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, timestamp, day_type, missing_data, polyline,
         count(*) AS copies
  FROM trip_log GROUP BY ALL)
SELECT * EXCLUDE (copies), 'polyline_invalid' AS rule, copies FROM rec
WHERE NOT coalesce(polyline IS NOT NULL AND regexp_full_match(polyline, '{VALID_POLYLINE_RE}'), false)
UNION ALL
SELECT * EXCLUDE (copies), 'missing_flag_null' AS rule, copies FROM rec WHERE missing_data IS NULL
"""

CLEAN_SHORT_TRIPS_FILE_SQL = _with(
    """
SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, timestamp, day_type, missing_data, polyline
FROM facts WHERE n >= 3
"""
)

STORE_FLEET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM stored_trip) AS trips, (SELECT count(DISTINCT taxi_id) FROM stored_trip) AS taxis,
       (SELECT count(*) FROM stored_point) AS points
"""

STORE_TRIP_ENDPOINTS_SQL = """
WITH located AS (SELECT p.trip_id, p.idx, p.point_id, q.latitude, q.longitude
                 FROM stored_path p JOIN stored_point q USING (point_id)),
f AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY idx, point_id) AS r1,
                row_number() OVER (PARTITION BY trip_id ORDER BY idx DESC, point_id) AS r2 FROM located)
SELECT a.trip_id, a.idx AS first_idx, b.idx AS last_idx, a.latitude AS start_lat, a.longitude AS start_lon,
       b.latitude AS end_lat, b.longitude AS end_lon
FROM f a JOIN f b ON a.trip_id = b.trip_id AND a.r1 = 1 AND b.r2 = 1
WHERE a.trip_id IN (SELECT trip_id FROM stored_trip)
"""

REASSEMBLE_TRIPS_FROM_STORE_SQL = """
WITH located AS (SELECT p.trip_id, p.idx, p.point_id, q.latitude, q.longitude
                 FROM stored_path p JOIN stored_point q USING (point_id)),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, idx ORDER BY point_id) AS r FROM located)
        WHERE r = 1),
tr AS (SELECT trip_id, list({'lon': longitude, 'lat': latitude} ORDER BY idx) AS polyline FROM one GROUP BY trip_id)
SELECT t.trip_id, t.original_trip_id, t.taxi_id, t.start_time, t.day_type, t.missing_data, c.caller_id, s.stand_id,
       coalesce(tr.polyline, []) AS polyline, len(coalesce(tr.polyline, [])) AS n_samples
FROM stored_trip t
LEFT JOIN stored_origin_call c USING (trip_id)
LEFT JOIN stored_origin_stand s USING (trip_id)
LEFT JOIN tr USING (trip_id)
"""

_STORE_COLUMNS = {
    "stored_trip": ["trip_id", "original_trip_id", "taxi_id", "start_time", "day_type", "missing_data"],
    "stored_point": ["point_id", "latitude", "longitude"],
    "stored_path": ["trip_id", "point_id", "idx"],
    "stored_origin_call": ["trip_id", "caller_id"],
    "stored_origin_stand": ["trip_id", "stand_id"],
}


def _key_rule(table: str, rule: str, cols: list[str]) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} "
        f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)})) AS violations"
    )


def _fk_rule(table: str, rule: str, col: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations FROM {table} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    )


STORE_CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _key_rule("stored_trip", "pk_trip_id", ["trip_id"]),
        _key_rule("stored_point", "pk_point_id", ["point_id"]),
        _key_rule("stored_point", "unique_coordinate", ["latitude", "longitude"]),
        _key_rule("stored_path", "pk_trip_id_idx", ["trip_id", "idx"]),
        _fk_rule("stored_path", "fk_trip", "trip_id", "stored_trip", "trip_id"),
        _fk_rule("stored_path", "fk_point", "point_id", "stored_point", "point_id"),
        _key_rule("stored_origin_call", "pk_trip_id", ["trip_id"]),
        _fk_rule("stored_origin_call", "fk_trip", "trip_id", "stored_trip", "trip_id"),
        _key_rule("stored_origin_stand", "pk_trip_id", ["trip_id"]),
        _fk_rule("stored_origin_stand", "fk_trip", "trip_id", "stored_trip", "trip_id"),
    ]
    + [
        f"SELECT '{t}' AS table_name, 'not_null_{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
        for t, cols in _STORE_COLUMNS.items()
        for c in cols
    ]
)


_MEAN_MINUTES = "floor((200 * sum(dur) + count(dur) * 60) / (2 * count(dur) * 60)) / 100"

STAND_ACTIVITY_SQL = _with(
    f"""
SELECT origin_stand AS stand_id, CAST(hour(st) AS INT) AS start_hour, count(*) AS trips,
       CASE WHEN count(dur) > 0 THEN {_MEAN_MINUTES} END AS avg_minutes
FROM facts WHERE origin_stand IS NOT NULL GROUP BY ALL
"""
)

CALLER_CONCENTRATION_SQL = """
WITH c AS (SELECT origin_call AS caller_id, count(*) AS bookings FROM trip_log WHERE origin_call IS NOT NULL GROUP BY 1)
SELECT caller_id, row_number() OVER w AS caller_rank, bookings, bookings / sum(bookings) OVER () AS share,
       sum(bookings) OVER w / sum(bookings) OVER () AS cumulative_share
FROM c WINDOW w AS (ORDER BY bookings DESC, caller_id ROWS UNBOUNDED PRECEDING)
"""

ORIGIN_DESTINATION_FLOWS_SQL = _with(
    f"""
SELECT CAST(floor(round(lon1 * 1e6) / 10000) AS BIGINT) AS from_x, CAST(floor(round(lat1 * 1e6) / 10000) AS BIGINT) AS from_y,
       CAST(floor(round(lon2 * 1e6) / 10000) AS BIGINT) AS to_x, CAST(floor(round(lat2 * 1e6) / 10000) AS BIGINT) AS to_y,
       count(*) AS trips, {_MEAN_MINUTES} AS avg_minutes
FROM facts WHERE n >= 1 GROUP BY ALL
"""
)

# Every second that a vehicle drove, once.
FLEET_ACTIVITY_BY_HOUR_SQL = _with(
    """
SELECT make_timestamp(s // 3600 * 3600 * 1000000) AS hour_start, count(DISTINCT taxi_id) AS active_taxis, count(*) AS driven_seconds
FROM (SELECT DISTINCT taxi_id, unnest(range(timestamp, timestamp + dur)) AS s FROM facts WHERE n >= 2)
GROUP BY 1
"""
)

LATE_RECORDS_SQL = """
WITH a AS (
  SELECT *, max(timestamp) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM trip_arrival WHERE arrived_at IS NOT NULL
)
SELECT CAST(make_timestamp(arrived_at * 1000000) AS DATE) AS arrival_date, count(*) AS records,
       count(*) FILTER (WHERE seen > timestamp) AS late_records,
       max(seen - timestamp) FILTER (WHERE seen > timestamp) AS max_late_seconds
FROM a GROUP BY 1
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "fleet_counts": FLEET_COUNTS_SQL,
        "avg_trips_per_taxi": AVG_TRIPS_PER_TAXI_SQL,
        "trips_per_taxi": TRIPS_PER_TAXI_SQL,
        "top_taxis_by_trips": TOP_TAXIS_BY_TRIPS_SQL,
        "top_call_type_per_taxi": TOP_CALL_TYPE_PER_TAXI_SQL,
        "call_type_profile": CALL_TYPE_PROFILE_SQL,
        "taxi_hours_and_distance": TAXI_HOURS_AND_DISTANCE_SQL,
        "trips_near_point": TRIPS_NEAR_POINT_SQL,
        "invalid_trip_count": INVALID_TRIP_COUNT_SQL,
        "taxi_pairs_by_start_bucket": TAXI_PAIRS_BY_START_BUCKET_SQL,
        "taxi_encounters": TAXI_ENCOUNTERS_SQL,
        "midnight_crossers": MIDNIGHT_CROSSERS_SQL,
        "circular_trips": CIRCULAR_TRIPS_SQL,
        "idle_gaps": IDLE_GAPS_SQL,
        "taxi_idle_summary": TAXI_IDLE_SUMMARY_SQL,
        "top_idle_taxis": TOP_IDLE_TAXIS_SQL,
        "cleanse_trip_records": CLEANSE_TRIP_RECORDS_SQL,
        "build_trips_table": BUILD_TRIPS_TABLE_SQL,
        "trip_header_table": TRIP_HEADER_TABLE_SQL,
        "origin_call_table": ORIGIN_CALL_TABLE_SQL,
        "origin_stand_table": ORIGIN_STAND_TABLE_SQL,
        "trip_samples": TRIP_SAMPLES_SQL,
        "point_table": POINT_TABLE_SQL,
        "path_table": PATH_TABLE_SQL,
        "trip_endpoints": TRIP_ENDPOINTS_SQL,
        "trip_end_times": TRIP_END_TIMES_SQL,
        "trip_end_times_profiling": TRIP_END_TIMES_PROFILING_SQL,
        "trip_haversine": TRIP_HAVERSINE_SQL,
        "trip_call_types": TRIP_CALL_TYPES_SQL,
        "trip_measures": TRIP_MEASURES_SQL,
        "sample_times": SAMPLE_TIMES_SQL,
        "trip_id_uniqueness": TRIP_ID_UNIQUENESS_SQL,
        "repeated_trip_ids": REPEATED_TRIP_IDS_SQL,
        "duplicate_records": DUPLICATE_RECORDS_SQL,
        "call_type_counts": CALL_TYPE_COUNTS_SQL,
        "call_type_mismatches": CALL_TYPE_MISMATCHES_SQL,
        "day_type_counts": DAY_TYPE_COUNTS_SQL,
        "holiday_counts": HOLIDAY_COUNTS_SQL,
        "frequent_callers": FREQUENT_CALLERS_SQL,
        "frequent_caller_count": FREQUENT_CALLER_COUNT_SQL,
        "missing_data_trips": MISSING_DATA_TRIPS_SQL,
        "first_missing_trace": FIRST_MISSING_TRACE_SQL,
        "start_time_density": START_TIME_DENSITY_SQL,
        "null_counts": NULL_COUNTS_SQL,
        "validate_trip_records": VALIDATE_TRIP_RECORDS_SQL,
        "clean_short_trips_file": CLEAN_SHORT_TRIPS_FILE_SQL,
        "store_fleet_counts": STORE_FLEET_COUNTS_SQL,
        "store_trip_endpoints": STORE_TRIP_ENDPOINTS_SQL,
        "reassemble_trips_from_store": REASSEMBLE_TRIPS_FROM_STORE_SQL,
        "store_constraint_audit": STORE_CONSTRAINT_AUDIT_SQL,
        "stand_activity": STAND_ACTIVITY_SQL,
        "caller_concentration": CALLER_CONCENTRATION_SQL,
        "origin_destination_flows": ORIGIN_DESTINATION_FLOWS_SQL,
        "fleet_activity_by_hour": FLEET_ACTIVITY_BY_HOUR_SQL,
        "late_records": LATE_RECORDS_SQL,
    }
