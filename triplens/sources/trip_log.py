"""The raw trip log: nine columns, one row per delivered trip record.

Parquet and CSV readers both apply a fixed schema, so nothing is inferred
and a 19-digit trip id never passes through a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("origin_call", T.IntegerType()),
        T.StructField("origin_stand", T.IntegerType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("missing_data", T.BooleanType()),
        T.StructField("polyline", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in TRIP_LOG_SCHEMA.fields]

# Header of the raw CSV layout, in column order.
CSV_HEADER = [
    "TRIP_ID",
    "CALL_TYPE",
    "ORIGIN_CALL",
    "ORIGIN_STAND",
    "TAXI_ID",
    "TIMESTAMP",
    "DAY_TYPE",
    "MISSING_DATA",
    "POLYLINE",
]


def read_trip_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet trip log with the fixed nine-column schema."""
    return spark.read.schema(TRIP_LOG_SCHEMA).parquet(path)


def read_trips_csv(spark: SparkSession, path: str, mode: str = "lenient") -> DataFrame:
    """Read a headered, quoted CSV in the raw layout into the nine typed columns.

    ``lenient``: blank or unreadable origins become null; ``MISSING_DATA`` is
    true or false when its trimmed text is ``true``/``false`` in any case,
    otherwise null. ``strict``: an unreadable flag or a malformed row fails
    the read. The polyline text is kept as it is; see ``cleanse_trip_records``
    for typing it.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_HEADER])
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0001")
        .option("mode", "FAILFAST" if mode == "strict" else "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    flag_text = F.upper(F.trim(F.col("MISSING_DATA")))
    flag = F.when(flag_text == "TRUE", F.lit(True)).when(flag_text == "FALSE", F.lit(False))
    if mode == "strict":
        flag = flag.otherwise(F.raise_error(F.concat(F.lit("unreadable MISSING_DATA: "), F.coalesce(F.col("MISSING_DATA"), F.lit("NULL")))))
    return raw.select(
        F.expr("try_cast(trim(TRIP_ID) AS BIGINT)").alias("trip_id"),
        F.col("CALL_TYPE").alias("call_type"),
        F.expr("try_cast(try_cast(nullif(trim(ORIGIN_CALL), '') AS DECIMAL(38,6)) AS INT)").alias("origin_call"),
        F.expr("try_cast(try_cast(nullif(trim(ORIGIN_STAND), '') AS DECIMAL(38,6)) AS INT)").alias("origin_stand"),
        F.expr("try_cast(trim(TAXI_ID) AS BIGINT)").alias("taxi_id"),
        F.expr("try_cast(trim(TIMESTAMP) AS BIGINT)").alias("timestamp"),
        F.col("DAY_TYPE").alias("day_type"),
        flag.cast("boolean").alias("missing_data"),
        F.col("POLYLINE").alias("polyline"),
    )


def write_trips_csv(log: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write raw-layout rows as CSV with a header, in column order, no index column.

    Null values are written as empty fields and empty texts as quoted ones; all
    texts keep their blanks and line breaks. A file whose records may span
    lines is read by one task, so each holds ``rows_per_file`` at most.
    """
    out = log.select([F.col(c).alias(h) for c, h in zip(RAW_COLUMNS, CSV_HEADER)])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )
