"""Deleting short stored trips with their dependent rows, written to a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplens.operators import store as ST
from triplens.plans.workspace import materialise
from triplens.sources.store import read_store, write_store_table


def purge_invalid_trips(
    spark: SparkSession, store: dict[str, DataFrame], out_root: str, min_points: int = 3
) -> DataFrame:
    """Write the store without trips of fewer than ``min_points`` samples to ``out_root``.

    The cascade follows the declared keys: path and origin rows of a removed
    trip go with it; orphan rows and the point dictionary stay. Tables are
    written to a new location, never over the tables being read. Returns
    ``(table_name, removed_rows, remaining_rows)``.
    """
    # Found once, then taken out of each table.
    kept = ST.purge_trips(store, materialise(ST.invalid_stored_trips(store, min_points)))
    for name, df in kept.items():
        write_store_table(df, out_root, name)
    return ST.purge_summary(store, read_store(spark, out_root))
