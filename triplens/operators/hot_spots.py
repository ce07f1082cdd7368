"""Places where pick-ups crowd together, whatever their shape."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.geo import EARTH_RADIUS_M, globe_cells
from triplens.operators.measures import parsed_log
from triplens.plans.workspace import stored


def connected(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """For each end of a link, the same representative as for all that it is connected with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    return {x: root(x) for x in list(parent)}


def on_plane(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Metres east and north of the first place, on the plane that touches the Earth there."""
    lmb, phi = np.radians(lon) - np.radians(lon[0]), np.radians(lat)
    east = np.cos(phi) * np.sin(lmb)
    north = np.sin(phi) * np.cos(phi[0]) - np.cos(phi) * np.cos(lmb) * np.sin(phi[0])
    return EARTH_RADIUS_M * east, EARTH_RADIUS_M * north


def weight_near(at: pd.DataFrame, places: pd.DataFrame, radius_m: float) -> np.ndarray:
    """For each row of ``at``, the sum of ``n`` of all ``places`` within ``radius_m``.

    Both have ``lon``, ``lat`` and their metres ``x`` and ``y`` on a plane, and lie within
    a few radii of each other. Places are sorted by strips of the plane. In a strip, those
    near a row stand next to each other, so their sum is a difference of running sums. Only
    places about ``radius_m`` away are compared one by one.
    """
    # The more places, the narrower the strips: this balances searches and comparisons.
    height = radius_m * min(1.0, (160 / len(places)) ** 0.5)
    low, left = places["y"].min(), min(places["x"].min(), at["x"].min()) - 2 * radius_m
    row_length = max(places["x"].max(), at["x"].max()) + 2 * radius_m - left
    strip = np.floor((places["y"].to_numpy() - low) / height)
    key = strip * row_length + places["x"].to_numpy() - left
    order = np.argsort(key)
    key, lon, lat, n = key[order], *(places[c].to_numpy()[order] for c in ("lon", "lat", "n"))
    lmb, phi = np.radians(lon), np.radians(lat)
    sums = np.concatenate([[0], np.cumsum(n)])
    # Distances on the plane are shorter than on the globe, by less than this share.
    inner, outer = radius_m * (1 - 1e-6 - (8 * radius_m / EARTH_RADIUS_M) ** 2), radius_m * (1 + 1e-6)
    found, by_y = np.zeros(len(at), np.int64), np.argsort(at["y"].to_numpy())
    for first in range(0, len(at), 5000):
        part = at.iloc[by_y[first : first + 5000]]
        x, y = part["x"].to_numpy() - left, part["y"].to_numpy() - low
        own_lmb, own_phi = np.radians(part["lon"].to_numpy()), np.radians(part["lat"].to_numpy())
        total = np.zeros(len(part), np.int64)
        from_strip = max(0, int((y.min() - outer) // height))
        for s in range(from_strip, min(int(strip.max()), int((y.max() + outer) // height)) + 1):
            closest = np.maximum(0, np.maximum(s * height - y, y - (s + 1) * height))
            rows = np.flatnonzero(closest <= outer)
            farthest = np.maximum(np.abs(s * height - y), np.abs((s + 1) * height - y))[rows]
            wide = np.sqrt(outer**2 - closest[rows] ** 2) + 1e-6 * radius_m
            sure = np.sqrt(np.maximum(inner**2 - farthest**2, 0)) * (farthest < inner)
            middle = s * row_length + x[rows]
            a, b, c, d = (np.searchsorted(key, middle + w) for w in (-wide, -sure, sure, wide))
            total[rows] += sums[c] - sums[b]
            for start, end in ((a, b), (c, d)):
                size = end - start
                i = np.repeat(rows, size)
                j = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
                half = np.sin((phi[j] - own_phi[i]) / 2) ** 2
                half += np.cos(own_phi[i]) * np.cos(phi[j]) * np.sin((lmb[j] - own_lmb[i]) / 2) ** 2
                near = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(half)) <= radius_m
                total += np.bincount(i[near], n[j[near]], len(part)).astype(np.int64)
        found[by_y[first : first + 5000]] = total
    return found


def pickup_hot_spots(log: DataFrame, radius_m: float = 50.0, one_in: int = 500) -> DataFrame:
    """Hot spots: chains of dense pick-ups, each at most ``radius_m`` from the next.

    A pick-up is a trip's first sample. It is dense when at least one in ``one_in``
    of all pick-ups are within ``radius_m`` of it. Returns per hot spot the place of
    the dense pick-up with the most neighbours, their number, and how many pick-ups
    are neighbours of any dense one in it.

    Equal places are counted once with their number. Neighbours are then counted only
    in grid cells that hold enough pick-ups; as each takes a share of all, there are at
    most eight times ``one_in`` of them. Places in a cell are not compared in pairs
    (``weight_near``). Dense places in a cube whose diagonal is below the radius belong
    together, so spots are put together from cubes. They too are as many as ``one_in``
    allows, not as the trips, and Spark's driver connects them.
    """
    spark, margin = log.sparkSession, radius_m * (1 + 1e-6)
    first = F.element_at("trace", 1)
    pickups = parsed_log(log).where(F.col("n_samples") >= 1).select(first["lon"].alias("lon"), first["lat"].alias("lat"))
    places = stored(pickups.groupBy("lon", "lat").agg(F.count("*").alias("n")), "pickup-places")
    total = places.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_enough = lambda n: n * one_in >= total

    cells = lambda reach: globe_cells(F.col("lon"), F.col("lat"), 2 * radius_m, reach)
    around = places.withColumn("cell", F.explode(cells(margin)))
    crowded = around.groupBy("cell").agg(F.sum("n").alias("n")).where(is_enough(F.col("n"))).select("cell")
    crowded = stored(crowded, "crowded-cells")
    around = around.join(F.broadcast(crowded), "cell").withColumns(
        {"is_home": F.col("cell") == F.get(cells(0.0), 0), "cube": F.get(globe_cells(F.col("lon"), F.col("lat"), radius_m / 2), 0)}
    )

    def dense_and_reached(near: pd.DataFrame) -> pd.DataFrame:
        """A cell's dense places with their ``neighbours``, and without them the places near those of each cube."""
        near["x"], near["y"] = on_plane(near["lon"].to_numpy(), near["lat"].to_numpy())
        home = near[near["is_home"]]
        home = home.assign(neighbours=weight_near(home, near, radius_m))
        dense = home[is_enough(home["neighbours"])]
        parts = [dense]
        for cube, inside in dense.groupby("cube"):
            box = [near[c].between(inside[c].min() - margin, inside[c].max() + margin) for c in ("x", "y")]
            close = near[box[0] & box[1]]
            parts.append(close[weight_near(close, inside, radius_m) > 0].assign(cube=cube, neighbours=None))
        return pd.concat([p[["cube", "lon", "lat", "n", "neighbours"]].astype({"neighbours": "Int64"}) for p in parts])

    columns = "cube long, lon double, lat double, n long, neighbours long"
    found = stored(around.groupBy("cell").applyInPandas(dense_and_reached, columns), "dense-and-reached-places")
    dense = found.where("neighbours is not null")
    reached = found.where("neighbours is null").select(
        "cube", F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), F.col("n").alias("near_n")
    )
    other = dense.select(F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), F.col("cube").alias("near_cube"))
    reached = stored(reached.join(other, ["near_lon", "near_lat"], "left"), "reached-places")
    links = reached.where("near_cube is not null").select("cube", "near_cube").distinct().collect()
    spots = F.broadcast(spark.createDataFrame(list(connected(map(tuple, links)).items()), "cube long, spot long"))

    covered = (
        reached.join(spots, "cube")
        .select("spot", "near_lon", "near_lat", "near_n")
        .distinct()
        .groupBy("spot")
        .agg(F.sum("near_n").alias("pickups"))
    )
    best = F.min(F.struct((-F.col("neighbours")).alias("fewer"), "lon", "lat")).alias("best")
    return (
        dense.join(spots, "cube")
        .groupBy("spot")
        .agg(best)
        .join(covered, "spot")
        .select("best.lon", "best.lat", (-F.col("best.fewer")).alias("peak_pickups"), "pickups")
    )
