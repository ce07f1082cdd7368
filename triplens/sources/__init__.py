"""Readers and writers: the raw trip log, the normalised store and result folders."""
from triplens.sources.trip_log import (
    RAW_COLUMNS,
    TRIP_LOG_SCHEMA,
    read_trip_log,
    read_trips_csv,
    write_trips_csv,
)
from triplens.sources.results import write_result

__all__ = [
    "RAW_COLUMNS",
    "TRIP_LOG_SCHEMA",
    "read_trip_log",
    "read_trips_csv",
    "write_result",
    "write_trips_csv",
]
