"""Evaluate an expression once and use its value several times.

Spark SQL has no ``let``. Wrapping a value in a one-element array and
mapping over it binds the value to a lambda variable, so a body that refers
to it many times stays small and evaluates it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once per row."""
    return F.get(F.transform(F.array(value), body), 0)


def with_columns_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add ``cols`` to ``df`` so that each is computed exactly once per row.

    Catalyst copies a projected expression into every filter or projection
    that refers to it. That is free for cheap expressions but not for parsing
    a long text. Producing the columns with a generator (``inline`` over a
    one-element array) stops the copying: later filters and projections can
    only refer to the generated values.
    """
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))
