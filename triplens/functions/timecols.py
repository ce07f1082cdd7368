"""Unix seconds to UTC wall-clock values, independent of the session time zone.

The start of a trip is Unix seconds. Converting through Spark's zoned
``TIMESTAMP`` would apply ``spark.sql.session.timeZone``; adding seconds to a
``TIMESTAMP_NTZ`` 1970-01-01 does not, so results are the same in every zone.
Day and hour are integer arithmetic on the epoch for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

SECONDS_PER_DAY = 86400


def epoch_to_ntz(epoch: Column) -> Column:
    """UTC wall clock of Unix seconds as ``timestamp_ntz``; null stays null."""
    return F.timestamp_add("SECOND", epoch, F.expr(EPOCH_NTZ_SQL))


def epoch_day(epoch: Column) -> Column:
    """Days since 1970-01-01 (UTC) of Unix seconds, floor division."""
    return F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("long")


def epoch_hour(epoch: Column) -> Column:
    """UTC hour of day 0-23 of Unix seconds."""
    return F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def epoch_date(epoch: Column) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(epoch_day(epoch).cast("int"))
