"""Checking raw records against the load rules and quarantining those that break one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.trace import trace_is_valid
from triplens.sources.trip_log import RAW_COLUMNS

# Load rules: name and the condition under which a record breaks it.
RULES = {
    "polyline_invalid": lambda: ~trace_is_valid(F.col("polyline")),
    "missing_flag_null": lambda: F.col("missing_data").isNull(),
}


class InvalidRecordsError(ValueError):
    """Raised in strict mode when records break a load rule."""


def broken_rules(log: DataFrame) -> DataFrame:
    """One row per distinct record and broken rule, with the record's number of copies."""
    rules = F.filter(
        F.array(*[F.when(cond(), F.lit(name)) for name, cond in RULES.items()]), lambda r: r.isNotNull()
    )
    # Tested before they are compared, so that only bad records move.
    bad = log.select(*RAW_COLUMNS, F.explode(rules).alias("rule"))
    return bad.groupBy(*RAW_COLUMNS, "rule").agg(F.count(F.lit(1)).alias("copies"))


def validate_trip_records(log: DataFrame, quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Quarantine records that break a rule; in strict mode fail when there is any.

    With ``quarantine_path`` the quarantined rows are written there (Parquet,
    overwrite) and the written table is returned.
    """
    bad = broken_rules(log)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
        bad = log.sparkSession.read.parquet(quarantine_path)
    if strict and not bad.isEmpty():
        raise InvalidRecordsError("raw records break the load rules; see the quarantine table")
    return bad
