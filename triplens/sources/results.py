"""Saving query results under a results folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_result(df: DataFrame, results_dir: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` in full to ``results_dir/name``, replacing what was there.

    ``fmt`` is ``parquet`` or ``csv`` (with a header). Returns the folder.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"fmt must be 'parquet' or 'csv', not {fmt!r}")
    target = os.path.join(results_dir, name)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.parquet(target)
    return target
