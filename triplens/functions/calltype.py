"""Call type derived from a trip's origins instead of the logged code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALL_TYPE_NAMES = {"A": "Call", "B": "Stand", "C": "Street"}


def derived_call_type(caller: Column, stand: Column) -> Column:
    """``A`` when a caller is present, else ``B`` when a stand is, else ``C``."""
    return F.when(caller.isNotNull(), F.lit("A")).when(stand.isNotNull(), F.lit("B")).otherwise(F.lit("C"))


def call_type_name(code: Column) -> Column:
    """``Call``, ``Stand`` or ``Street`` for ``A``, ``B`` or ``C``."""
    out = None
    for k, v in CALL_TYPE_NAMES.items():
        out = F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v))
    return out
