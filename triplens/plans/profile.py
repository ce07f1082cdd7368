"""The end-to-end profile of a raw trip log as one long table.

Rows are ``(section, item, value)`` as text: the schema, the first ten trips,
record and id counts, logged call and day types, holiday split, frequent
callers, flagged traces, duplicates, the start-time density at every grid
point and null counts. Its size does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.operators import profile as PR


def _rows(df: DataFrame, section: str, item, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.coalesce(item.cast("string"), F.lit("NULL")).alias("item"),
        value.cast("string").alias("value"),
    )


def profile_trip_log(log: DataFrame) -> DataFrame:
    """Profile every column and count of a raw trip log; see the module doc for the sections."""
    spark = log.sparkSession
    schema = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in log.schema.fields], "name string, type string"
    )
    uniq = PR.trip_id_uniqueness(log)
    density = PR.start_time_density(log)
    preview = PR.preview_trips(log)
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in preview.columns]))
    preview = preview.select("trip_id", fields.alias("field"))
    dups = PR.duplicate_records(log).agg(F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"))
    flagged = PR.missing_data_trips(log).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        _rows(schema, "schema", F.col("name"), F.col("type")),
        _rows(preview, "preview", F.concat_ws(".", "trip_id", "field.name"), F.col("field.value")),
        _rows(uniq, "records", F.lit("records"), F.col("records")),
        _rows(uniq, "records", F.lit("distinct_trip_ids"), F.col("distinct_trip_ids")),
        _rows(dups, "duplicates", F.lit("duplicated_records"), F.col("records")),
        _rows(dups, "duplicates", F.lit("rows_in_duplicates"), F.col("rows")),
        _rows(PR.call_type_counts(log), "call_type", F.col("call_type"), F.col("trips")),
        _rows(PR.day_type_counts(log), "day_type", F.col("day_type"), F.col("trips")),
        _rows(PR.holiday_counts(log), "holiday", F.col("is_holiday"), F.col("trips")),
        _rows(PR.frequent_caller_count(log), "callers", F.lit("frequent_callers"), F.col("frequent_callers")),
        _rows(flagged, "missing_data", F.lit("flagged_trips"), F.col("n")),
        _rows(density, "start_density", F.col("start_epoch"), F.col("density")),
        _rows(PR.null_counts(log), "nulls", F.col("column_name"), F.col("nulls")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
