"""Dense 1..N surrogate ids in a given order, without a single-partition window.

Rows are put in buckets that follow the order, such as the minute of a start
time. They are numbered inside each bucket, and a bucket's first number comes
from the row counts of the buckets before it. The counts need no column but
the bucket, their number grows with the range of values and not with the rows,
and nothing is sampled. Rows that are equal on the whole key are
interchangeable, so any order among them gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets whose counts are summed up together.
_GROUP = 1000


def with_dense_id(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    bucket: Column,
    offset: Column | int = 0,
) -> DataFrame:
    """Add ``id_col`` = offset + 1..N following ``order`` (ascending, nulls first).

    ``bucket`` is an integer that never falls along ``order``; null counts as
    the lowest. It decides which rows one task sorts, so it should be fine
    enough for a bucket to fit. ``offset`` may be a literal or a scalar column
    (for example the largest id already stored).
    """
    keyed = df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(2**62))))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_group", F.floor(F.col("_bucket") / _GROUP))
    before = (Window.unboundedPreceding, -1)
    groups = counts.groupBy("_group").agg(F.sum("_rows").alias("_rows"))
    groups = groups.select("_group", F.sum("_rows").over(Window.orderBy("_group").rowsBetween(*before)).alias("_earlier"))
    inside = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(*before)
    starts = (
        counts.withColumn("_start", F.sum("_rows").over(inside))
        .join(groups, "_group")
        .select("_bucket", (F.coalesce("_start", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_start"))
    )
    base = offset if isinstance(offset, Column) else F.lit(offset)
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        keyed.withColumn("_position", position)
        .join(starts, "_bucket")
        .withColumn(id_col, (base + F.col("_start") + F.col("_position")).cast("long"))
        .drop("_bucket", "_start", "_position")
    )
