"""Trips that drove much farther than others between the same two areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.operators.activity import area_of
from triplens.operators.gps import with_true_samples
from triplens.operators.measures import trace_length_m
from triplens.plans.workspace import stored


def median_per_group(values: DataFrame, keys: list[str], value: str, min_rows: int = 1) -> DataFrame:
    """Exact median of the non-negative ``value`` for groups of ``min_rows`` or more, as ``keys`` and ``median``.

    Rows are counted per whole unit of the value first. Only the units that hold a
    group's middle are then put in order, so no task sorts a large group.
    """
    unit, before = F.floor(value).alias("unit"), (Window.unboundedPreceding, -1)
    single = values.groupBy(*keys, unit, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    units = (
        values.groupBy(*keys, unit)
        .agg(F.count("*").alias("in_unit"))
        .withColumn("rows", F.sum("in_unit").over(group))
        .withColumn("below", F.coalesce(F.sum("in_unit").over(group.orderBy("unit").rowsBetween(*before)), F.lit(0)))
        .where((F.col("rows") >= min_rows) & (F.col("below") < high) & (F.col("below") + F.col("in_unit") >= low))
    )
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "unit").orderBy(value))
    return (
        single.join(units, [*keys, "unit"])
        .withColumn("up_to", up_to)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("up_to") >= low, F.col(value))).alias("low"),
            F.min(F.when(F.col("up_to") >= high, F.col(value))).alias("high"),
        )
        .select(*keys, ((F.col("low") + F.col("high")) / 2).alias("median"))
    )


def detour_trips(trips: DataFrame, cell: int = 10_000, min_trips: int = 10, factor: float = 2.0) -> DataFrame:
    """Trips longer than ``factor`` times the median of all from the same area to the same other one.

    Lengths are driven along the trace, without false positions. Areas are ``cell``
    millionths of a degree wide; a pair of them needs ``min_trips`` trips in that direction.
    """
    areas = ["from_x", "from_y", "to_x", "to_y"]
    first, last = F.element_at("trace", 1), F.element_at("trace", -1)
    ends = [area_of(end[axis], cell) for end in (first, last) for axis in ("lon", "lat")]
    driven = (
        with_true_samples(trips)
        .where(F.size("trace") >= 2)
        .select("trip_id", "taxi_id", *[end.alias(name) for name, end in zip(areas, ends)], trace_length_m("trace").alias("length_m"))
    )
    driven = stored(driven, "driven-lengths").where("from_x != to_x or from_y != to_y")
    usual = median_per_group(driven, areas, "length_m", min_trips)
    return (
        driven.join(usual, areas)
        .where(F.col("length_m") > factor * F.col("median"))
        .select("trip_id", "taxi_id", "length_m", F.col("median").alias("usual_m"))
    )
