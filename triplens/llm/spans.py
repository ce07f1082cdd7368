"""Spans found in texts: arrays of (start, kind_order, end, kind) in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,kind_order:int,end:bigint,kind:string>>"


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def span_digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the list of those spans that are of the given kinds."""
    return F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)
