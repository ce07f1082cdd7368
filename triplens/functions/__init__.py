"""Column expressions shared by the jobs: trace parsing, geometry, time and rounding."""

from triplens.functions.calltype import call_type_name, derived_call_type
from triplens.functions.geo import (
    EARTH_RADIUS_M,
    degree_distance,
    haversine_m,
    wgs84_geodesic_m,
)
from triplens.functions.rounding import round_double, round_ratio
from triplens.functions.timecols import EPOCH_NTZ_SQL, epoch_to_ntz, epoch_day, epoch_hour
from triplens.functions.trace import TRACE_TYPE, lenient_trace, parse_polyline, strict_trace, trace_is_valid

__all__ = [
    "EARTH_RADIUS_M",
    "EPOCH_NTZ_SQL",
    "TRACE_TYPE",
    "call_type_name",
    "degree_distance",
    "derived_call_type",
    "epoch_day",
    "epoch_hour",
    "epoch_to_ntz",
    "haversine_m",
    "lenient_trace",
    "parse_polyline",
    "strict_trace",
    "round_double",
    "round_ratio",
    "trace_is_valid",
    "wgs84_geodesic_m",
]
