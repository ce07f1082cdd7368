"""Distances between coordinates, as Spark column expressions.

* ``haversine_m``: great-circle distance on a sphere (radius 6,371,000 m).
* ``degree_distance``: planar Euclidean distance in degrees.
* ``wgs84_geodesic_m``: shortest path on the WGS-84 ellipsoid by Vincenty's
  inverse formula, iterated inside ``aggregate``, and by a search between nearly
  opposite points, all in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplens.functions.bind import let

EARTH_RADIUS_M = 6371000.0

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (lon, lat) points in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def globe_cells(lon: Column, lat: Column, width: float, reach: float = 0.0) -> Column:
    """Numbers of the cubes of ``width`` metres that lie within ``reach`` of a place along each axis.

    The cubes form a grid through the Earth, so there is no special case at the
    poles or the date line. Places at most ``reach`` apart share a cube: the own
    one of either, which comes alone with a ``reach`` of 0.
    """
    phi, lmb, radius = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS_M)
    axes = [radius * F.cos(phi) * F.cos(lmb), radius * F.cos(phi) * F.sin(lmb), radius * F.sin(phi)]
    x, y, z = (F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width)) for at in axes)
    cells = F.transform(x, lambda a: F.flatten(F.transform(y, lambda b: F.transform(z, lambda c: F.xxhash64(a, b, c)))))
    return F.flatten(cells)


def degree_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Euclidean distance in degrees, treating (lon, lat) as plane coordinates."""
    return F.sqrt(F.pow(lon1 - lon2, 2) + F.pow(lat1 - lat2, 2))


def wgs84_geodesic_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Ellipsoidal distance in metres between two (lon, lat) points in degrees.

    Vincenty's method where it converges. Between points that are nearly
    opposite each other it does not; there, the distance is the least length
    of a path by way of a point a quarter round the globe, and for both halves
    the method does converge. The direction of that point is searched for:
    first every five degrees, then around the best direction so far in steps
    that halve each time. Null inputs give null.

    The straight path is the first one tried, with no direction, so that the
    method's large expression stands in the plan only once.
    """

    def point(lon: Column, lat: Column) -> Column:
        return F.struct(lon.alias("lon"), lat.alias("lat"))

    def quarter_away(degrees: Column) -> Column:
        theta, phi = F.radians(degrees), F.radians(lat1)
        lat = F.asin(F.cos(phi) * F.cos(theta))
        lon = F.radians(lon1) + F.atan2(F.sin(theta) * F.cos(phi), -F.sin(phi) * F.sin(lat))
        return point(F.degrees(lon), F.degrees(lat))

    def length(degrees: Column) -> Column:
        start, end = point(lon1, lat1), point(lon2, lat2)
        path = F.when(degrees.isNull(), F.array(start, end)).otherwise(F.array(start, quarter_away(degrees), end))
        legs = let(path, lambda p: F.arrays_zip(F.slice(p, 1, F.size(p) - 1).alias("a"), F.slice(p, 2, F.size(p) - 1).alias("b")))
        return F.aggregate(
            legs, F.lit(0.0), lambda m, leg: m + _vincenty_m(leg["a"]["lon"], leg["a"]["lat"], leg["b"]["lon"], leg["b"]["lat"])
        )

    def closer(found: Column, k: Column) -> Column:
        step = F.lit(10.0) / F.pow(F.lit(2.0), k)
        directions = (
            F.when(k == 0, F.array(F.lit(None).cast("double")))
            .when(k == 1, F.transform(F.sequence(F.lit(0), F.lit(71)), lambda i: i * F.lit(5.0)))
            .otherwise(F.array(found["at"] - step, found["at"], found["at"] + step))
        )
        lengths = F.transform(directions, lambda d: F.struct(length(d).alias("m"), d.alias("at")))
        is_direct = found["m"].isNotNull() & found["at"].isNull()
        return F.when(is_direct, found).otherwise(F.array_min(F.filter(lengths, lambda x: x["m"].isNotNull())))

    none = F.lit(None).cast("struct<m:double,at:double>")
    there = lon1.isNotNull() & lat1.isNotNull() & lon2.isNotNull() & lat2.isNotNull()
    return F.when(there, F.aggregate(F.sequence(F.lit(0), F.lit(19)), none, closer)["m"])


def _vincenty_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, iterations: int = 12) -> Column:
    """Ellipsoidal distance, or null where the method does not converge.

    Vincenty's inverse method. The longitude on the auxiliary sphere is
    refined a fixed number of times with ``aggregate(sequence(...))``; each
    step is the standard update, so a converged value stays put. Shared
    terms are bound once with ``let`` to keep the expression small. Identical
    points give 0; a null input gives null.
    """
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    u1 = F.atan((1 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan((1 - f) * F.tan(F.radians(lat2)))
    pre = F.struct(
        F.sin(u1).alias("su1"),
        F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"),
        F.cos(u2).alias("cu2"),
        F.atan2(F.sin(F.radians(lon2 - lon1)), F.cos(F.radians(lon2 - lon1))).alias("L"),
    )

    def terms(s: Column, lam: Column) -> Column:
        def from_trig(tr: Column) -> Column:
            sin_sigma = F.sqrt(
                F.pow(s["cu2"] * tr["sl"], 2) + F.pow(s["cu1"] * s["su2"] - s["su1"] * s["cu2"] * tr["cl"], 2)
            )
            cos_sigma = s["su1"] * s["su2"] + s["cu1"] * s["cu2"] * tr["cl"]
            return let(
                F.struct(sin_sigma.alias("ss"), cos_sigma.alias("cs")),
                lambda g: let(
                    F.struct(
                        g["ss"].alias("ss"),
                        g["cs"].alias("cs"),
                        F.atan2(g["ss"], g["cs"]).alias("sigma"),
                        F.when(g["ss"] == 0, F.lit(0.0))
                        .otherwise(s["cu1"] * s["cu2"] * tr["sl"] / g["ss"])
                        .alias("sa"),
                    ),
                    lambda h: let(
                        F.struct(
                            h["ss"].alias("ss"),
                            h["cs"].alias("cs"),
                            h["sigma"].alias("sigma"),
                            h["sa"].alias("sa"),
                            (1 - h["sa"] * h["sa"]).alias("c2a"),
                        ),
                        lambda k: F.struct(
                            k["ss"].alias("ss"),
                            k["cs"].alias("cs"),
                            k["sigma"].alias("sigma"),
                            k["sa"].alias("sa"),
                            k["c2a"].alias("c2a"),
                            F.when(k["c2a"] == 0, F.lit(0.0))
                            .otherwise(k["cs"] - 2 * s["su1"] * s["su2"] / k["c2a"])
                            .alias("c2m"),
                            (F.lit(f / 16) * k["c2a"] * (4 + f * (4 - 3 * k["c2a"]))).alias("C"),
                        ),
                    ),
                ),
            )

        return let(F.struct(F.sin(lam).alias("sl"), F.cos(lam).alias("cl")), from_trig)

    def step(s: Column, lam: Column) -> Column:
        return let(
            terms(s, lam),
            lambda t: s["L"]
            + (1 - t["C"])
            * f
            * t["sa"]
            * (t["sigma"] + t["C"] * t["ss"] * (t["c2m"] + t["C"] * t["cs"] * (-1 + 2 * t["c2m"] * t["c2m"]))),
        )

    def distance(s: Column, lam: Column) -> Column:
        def from_terms(t: Column) -> Column:
            u_sq = t["c2a"] * F.lit((a * a - b * b) / (b * b))
            big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
            big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
            c2m = t["c2m"]
            delta = big_b * t["ss"] * (
                c2m
                + big_b
                / 4
                * (
                    t["cs"] * (-1 + 2 * c2m * c2m)
                    - big_b / 6 * c2m * (-3 + 4 * t["ss"] * t["ss"]) * (-3 + 4 * c2m * c2m)
                )
            )
            dist = F.lit(b) * big_a * (t["sigma"] - delta)
            converged = (F.abs(step(s, lam) - lam) < F.lit(1e-12)) & (F.abs(lam) <= math.pi)
            return F.when(converged, dist)

        return let(terms(s, lam), from_terms)

    def solve(s: Column) -> Column:
        lam = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), s["L"], lambda acc, _i: step(s, acc))
        return let(lam, lambda v: distance(s, v))

    same = (lat1 == lat2) & (lon1 == lon2)
    return (
        F.when(lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull(), F.lit(None).cast("double"))
        .when(same, F.lit(0.0))
        .otherwise(let(pre, solve))
    )
