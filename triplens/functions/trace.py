"""Lenient and strict reading of the polyline text.

A polyline is JSON text ``[[lon, lat], ...]``. A text is valid when it is a
JSON array whose every element is a pair of two non-null numbers; ``[]`` is
valid and means no samples. Anything else (null, blank, cut-off text,
``[[1]]``, ``[[1,2,3]]``, ``[[1,null]]``, ``{}``, Python tuples, trailing
junk) is invalid and, under the lenient rule, gives an empty trace.

Spark's JSON reader stops after the first complete value and ignores what
follows, so ``[[1,2]] junk`` would parse as an array. The text is therefore
parsed as the value of a one-field object, ``{"v": <text>}``: anything after
the array other than white space then breaks the object and the record
fails. A text holding a quote, a colon or a closing brace -- none of which a
polyline can contain -- could close or extend that object, so such texts
are invalid outright. This needs no regular expression over texts that can
be 100,000 characters long, and parses each text once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.bind import let

TRACE_TYPE = T.ArrayType(
    T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
    containsNull=False,
)

PARSED_TYPE = T.StructType([T.StructField("trace", TRACE_TYPE), T.StructField("ok", T.BooleanType())])

_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _wrapped_array(text: Column) -> Column:
    """The text parsed as the value of a one-field JSON object ``{"v": text}``."""
    doc = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.from_json(doc, "struct<v:array<array<double>>>", _JSON_OPTIONS)["v"]


def _no_object_syntax(text: Column) -> Column:
    """True when the text holds no quote, colon or closing brace, none of which a polyline uses."""
    return ~(text.contains('"') | text.contains(":") | text.contains("}"))


def parse_polyline(text: Column) -> Column:
    """``struct<trace, ok>``: the (lon, lat) samples in text order and whether the text was valid.

    ``trace`` is empty, never null, when the text is invalid. The JSON is
    parsed once per row.
    """
    empty = F.array().cast(TRACE_TYPE)
    clean = _no_object_syntax(text)

    def body(arr: Column) -> Column:
        pairs_ok = F.forall(arr, lambda p: (F.size(p) == 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
        pairs = F.transform(arr, lambda p: F.struct(F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat")))
        return let(
            F.coalesce(clean & arr.isNotNull() & pairs_ok, F.lit(False)),
            lambda ok: F.struct(F.when(ok, pairs).otherwise(empty).cast(TRACE_TYPE).alias("trace"), ok.alias("ok")),
        )

    return let(_wrapped_array(text), body).cast(PARSED_TYPE)


def lenient_trace(text: Column) -> Column:
    """The trace of ``text``, empty when it is not valid."""
    return parse_polyline(text)["trace"]


def trace_is_valid(text: Column) -> Column:
    """True when ``text`` is a JSON array of [lon, lat] pairs of two numbers; never null."""
    return parse_polyline(text)["ok"]


def strict_trace(text: Column) -> Column:
    """The trace of a valid text; the query fails on the first invalid one."""

    def body(parsed: Column) -> Column:
        bad = F.concat(F.lit("invalid polyline: "), F.substring(F.coalesce(text, F.lit("NULL")), 1, 80))
        return F.when(parsed["ok"], parsed["trace"]).otherwise(F.raise_error(bad).cast(TRACE_TYPE))

    return let(parse_polyline(text), body)
