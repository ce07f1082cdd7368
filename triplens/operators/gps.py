"""False GPS positions, and the speed of traffic from what is left without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.functions.bind import with_columns_once
from triplens.functions.geo import haversine_m
from triplens.operators.activity import area_of
from triplens.operators.measures import SAMPLE_SECONDS

KEPT_TRACE = "array<struct<idx:int,lon:double,lat:double>>"


def _metres(a: Column, b: Column) -> Column:
    return haversine_m(a["lon"], a["lat"], b["lon"], b["lat"])


def with_true_samples(trips: DataFrame, max_step_m: float = 1000.0) -> DataFrame:
    """Trips with ``trace``, their polyline without false positions.

    A step of more than ``max_step_m`` is a jump. A sample between two jumps is
    false, and so is one at an end whose step is a jump while the next one
    inwards is not. ``idx`` keeps a sample's place in the original trace.
    """
    trace = F.col("polyline")
    # The step into each sample; there is none into the first.
    jumps = F.transform(trace, lambda p, i: F.when(i > 0, _metres(F.get(trace, i - 1), p) > max_step_m))
    judged = with_columns_once(trips, {"_jumps": jumps})
    samples = F.transform(
        trace, lambda p, i: F.struct(i.cast("int").alias("idx"), p["lon"].alias("lon"), p["lat"].alias("lat"))
    )

    def is_true(sample: Column) -> Column:
        i = sample["idx"]
        into, out = F.get("_jumps", i), F.get("_jumps", i + 1)
        first = (i == 0) & out & ~F.get("_jumps", i + 2)
        last = (i == F.size(trace) - 1) & into & ~F.get("_jumps", i - 1)
        return ~F.coalesce((into & out) | first | last, F.lit(False))

    return with_columns_once(judged, {"trace": F.filter(samples, is_true).cast(KEPT_TRACE)}).drop("_jumps")


def remove_gps_jumps(trips: DataFrame, max_step_m: float = 1000.0) -> DataFrame:
    """Every trip's trace without false positions, and how many there were."""
    removed = (F.size("polyline") - F.size("trace")).cast("int").alias("removed_samples")
    return with_true_samples(trips, max_step_m).select("trip_id", "taxi_id", removed, "trace")


def traffic_speed_by_area(trips: DataFrame, cell: int = 10_000) -> DataFrame:
    """Steps and mean km/h per area and UTC hour of day, each step where and when it begins."""
    trace = F.col("trace")
    steps = F.transform(trace, lambda p, i: F.struct(p.alias("at"), F.get(trace, i + 1).alias("next")))
    steps = with_true_samples(trips).select("start_epoch", F.explode(steps).alias("step"))
    at, after = F.col("step.at"), F.col("step.next")
    hour = F.floor(F.pmod(F.col("start_epoch") + at["idx"] * SAMPLE_SECONDS, F.lit(86400)) / 3600)
    return (
        steps.filter(after["idx"] == at["idx"] + 1)
        .groupBy(
            area_of(at["lon"], cell).alias("cell_x"), area_of(at["lat"], cell).alias("cell_y"), hour.cast("int").alias("hour")
        )
        .agg(F.count(F.lit(1)).alias("steps"), F.sum(_metres(at, after)).alias("metres"))
        .select(
            "cell_x", "cell_y", "hour", "steps", (F.col("metres") / (F.col("steps") * SAMPLE_SECONDS) * 3.6).alias("mean_kmh")
        )
    )
