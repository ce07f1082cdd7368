"""The shape of traces: what is needed to draw them, and which trips drove the same way."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.geo import EARTH_RADIUS_M, globe_cells, haversine_m
from triplens.plans.workspace import stored

METRES_PER_DEGREE = EARTH_RADIUS_M * np.pi / 180
#: Numbers of 64 bits that tell which cells a trace visits.
CELL_WORDS = 8


def shape_samples(lon: np.ndarray, lat: np.ndarray, max_error_m: float) -> np.ndarray:
    """Places of the samples that keep a line's shape, the first and the last among them.

    Between two kept samples, the one farthest from the segment that joins them is
    kept too if it is more than ``max_error_m`` away, and both halves are judged anew.
    """
    if not len(lon):
        return np.zeros(0, np.int32)
    x = EARTH_RADIUS_M * np.radians(lon) * np.cos(np.radians(lat[0]))
    y = EARTH_RADIUS_M * np.radians(lat)
    kept, open_parts = {0, len(lon) - 1}, [(0, len(lon) - 1)]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < 2:
            continue
        dx, dy = x[last] - x[first], y[last] - y[first]
        px, py = x[first + 1 : last] - x[first], y[first + 1 : last] - y[first]
        square = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / square, 0, 1) if square else 0.0
        apart = np.hypot(px - along * dx, py - along * dy)
        farthest = int(apart.argmax())
        if apart[farthest] > max_error_m:
            middle = first + 1 + farthest
            kept.add(middle)
            open_parts += [(first, middle), (middle, last)]
    return np.array(sorted(kept), np.int32)


def simplify_traces(trips: DataFrame, max_error_m: float = 10.0) -> DataFrame:
    """Every trip's trace thinned to samples that keep its shape within ``max_error_m``.

    ``idx`` is a sample's place in the original trace. A trip without samples has an
    empty trace.
    """

    @F.pandas_udf("array<int>")
    def kept(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([shape_samples(x, y, max_error_m) for x, y in zip(lon, lat, strict=True)], dtype=object)

    places = trips.select(
        "trip_id", "polyline", kept(F.col("polyline.lon"), F.col("polyline.lat")).alias("places")
    )
    sample = lambda i: F.struct(
        i.alias("idx"), F.get("polyline", i)["lon"].alias("lon"), F.get("polyline", i)["lat"].alias("lat")
    )
    return places.select("trip_id", F.size("polyline").alias("samples"), F.transform("places", sample).alias("trace"))


def walking_distance(a: np.ndarray, b: np.ndarray, max_m: float) -> float:
    """The least distance within which two traces can be walked together, or infinity above ``max_m``.

    ``a`` and ``b`` hold radians in rows of (lon, lat). This is the discrete Fréchet
    distance. Pairs of samples are visited by the sum of their places, so memory grows
    with the length of the traces and not with their product.
    """
    n, m = len(a), len(b)
    before, last = np.full(n + 1, np.inf), np.full(n + 1, np.inf)
    for total in range(n + m - 1):
        low, high = max(0, total - m + 1), min(n - 1, total)
        i = np.arange(low, high + 1)
        own, other = a[i], b[total - i]
        half = np.sin((other[:, 1] - own[:, 1]) / 2) ** 2
        half += np.cos(own[:, 1]) * np.cos(other[:, 1]) * np.sin((other[:, 0] - own[:, 0]) / 2) ** 2
        apart = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(half))
        # Places are shifted by one, so that there is something before the first sample.
        reached = np.minimum(np.minimum(last[i], last[i + 1]), before[i]) if total else np.zeros(1)
        now = np.full(n + 1, np.inf)
        now[i + 1] = np.where(apart <= max_m, np.maximum(apart, reached), np.inf)
        before, last = last, now
        if np.isinf(before).all() and np.isinf(last).all():
            return float("inf")
    return float(last[n])


def visited_cells(lon: np.ndarray, lat: np.ndarray, sizes: np.ndarray, max_m: float) -> np.ndarray:
    """``CELL_WORDS`` numbers for each trace with bits for its samples' cells, and as many for all cells within ``max_m``.

    ``lon`` and ``lat`` hold the samples of all traces in radians, ``sizes`` how many
    each has, at least one. If every sample of a trace is within ``max_m`` of another
    trace, its first bits are all among the other's second ones. Cells are cubes in
    space, so they have no edge at the date line or the poles.
    """
    place = EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    factors = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

    def bit(places: np.ndarray) -> np.ndarray:
        cells = np.floor(places / (3 * max_m)).astype(np.int64).view(np.uint64)
        return ((cells * factors).sum(axis=1, dtype=np.uint64) >> np.uint64(32)) % np.uint64(64 * CELL_WORDS)

    trace = np.repeat(np.arange(len(sizes)), sizes)
    own, near = np.zeros((2, len(sizes), 64 * CELL_WORDS), bool)
    own[trace, bit(place)] = True
    for corner in product((-max_m, max_m), repeat=3):
        near[trace, bit(place + np.array(corner))] = True
    return np.packbits(np.concatenate([own, near], axis=1), axis=1).view(np.int64)


def same_route_trips(trips: DataFrame, max_m: float = 50.0, min_reach_m: float = 500.0) -> DataFrame:
    """Pairs of trips whose traces can be walked together without being more than ``max_m`` apart.

    Only trips that get farther than ``min_reach_m`` from their start count, and
    records with one source id never pair. Trips on the same route begin, end and turn
    within ``max_m`` of each other. So they are joined by the grid cells of both
    ends, and must agree in the cells they visit and in their northernmost and
    southernmost samples, before any trace is read. Traces are moved only for pairs
    that pass.
    """
    margin = max_m * (1 + 1e-6)

    words = [f"{kind}_{k}" for kind in ("visited", "near") for k in range(CELL_WORDS)]

    @F.pandas_udf(", ".join(f"{word} long" for word in words))
    def visited(lon: pd.Series, lat: pd.Series) -> pd.DataFrame:
        samples = (np.radians(np.concatenate([np.zeros(0), *column])) for column in (lon, lat))
        cells = visited_cells(*samples, lon.str.len().to_numpy(np.int64), margin)
        return pd.DataFrame(cells, columns=words)

    first, last = F.element_at("polyline", 1), F.element_at("polyline", -1)
    reach = lambda p: haversine_m(first["lon"], first["lat"], p["lon"], p["lat"]) > min_reach_m
    far = trips.where(F.exists("polyline", reach)).select("trip_id", "original_trip_id", "polyline")
    far = stored(far.withColumn("cells", visited(F.col("polyline.lon"), F.col("polyline.lat"))), "far-trips")
    marks = far.select(
        "trip_id",
        "original_trip_id",
        first.alias("from"),
        last.alias("to"),
        F.array_min("polyline.lat").alias("south"),
        F.array_max("polyline.lat").alias("north"),
        "cells.*",
    )
    cells = lambda place, reach: globe_cells(F.col(f"{place}.lon"), F.col(f"{place}.lat"), 6 * max_m, reach)
    home = marks.withColumns({"begins": F.get(cells("from", 0.0), 0), "ends": F.get(cells("to", 0.0), 0)})
    copies = marks.withColumn("begins", F.explode(cells("from", margin))).withColumn("ends", F.explode(cells("to", margin)))
    home, copies = (df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns]) for side, df in (("a", home), ("b", copies)))
    metres = lambda p, q: haversine_m(F.col(p)["lon"], F.col(p)["lat"], F.col(q)["lon"], F.col(q)["lat"])
    alike = [F.col("a_begins") == F.col("b_begins"), F.col("a_ends") == F.col("b_ends")]
    for one, other, k in product("ab", "ab", range(CELL_WORDS)):
        if one != other:
            alike.append(F.col(f"{one}_visited_{k}").bitwiseAND(F.bitwise_not(f"{other}_near_{k}")) == 0)
    alike += [F.abs(F.col(f"a_{edge}") - F.col(f"b_{edge}")) <= margin / METRES_PER_DEGREE for edge in ("south", "north")]
    alike += [metres("a_from", "b_from") <= max_m, metres("a_to", "b_to") <= max_m]
    alike += [F.col("a_trip_id") < F.col("b_trip_id"), F.col("a_original_trip_id") != F.col("b_original_trip_id")]
    pairs = home.join(copies.hint("merge"), alike).select(
        F.col("a_trip_id").alias("trip_a"), F.col("b_trip_id").alias("trip_b")
    )
    for side in ("a", "b"):
        traces = far.select(F.col("trip_id").alias(f"trip_{side}"), F.col("polyline").alias(f"trace_{side}"))
        pairs = pairs.join(traces.hint("merge"), f"trip_{side}")

    @F.pandas_udf("double")
    def apart(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pd.Series(
                [
                    walking_distance(np.radians(np.column_stack(row[:2])), np.radians(np.column_stack(row[2:])), max_m)
                    for row in rows
                ],
                dtype=float,
            )

    traces = [F.col(f"trace_{side}.{axis}") for side in ("a", "b") for axis in ("lon", "lat")]
    judged = pairs.select("trip_a", "trip_b", apart(*traces).alias("distance_m"))
    return judged.where(F.col("distance_m") <= max_m)
