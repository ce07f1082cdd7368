"""Find secrets in versioned texts, scanning each distinct content once per set of rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.spans import SPANS
from triplens.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """A pattern, and how long the match or one of its groups has to be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


ASSIGNED = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", ASSIGNED, 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
#: Formats that providers document for their own keys.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("payment", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)
RULES = BASE_RULES + PROVIDER_RULES


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scan_text(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """All matches, leftmost first and without overlap within a kind; too short ones are dropped."""
    found = []
    for order, (rule, pattern) in enumerate(rules):
        for match in pattern.finditer(text):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), order, match.end(), rule.kind))
    names = ("start", "kind_order", "end", "kind")
    return [dict(zip(names, span, strict=True)) for span in sorted(found)]


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans found in each (blob, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern)) for rule in rules]
        span = [("start", pa.int64()), ("kind_order", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]
        for batch in batches:
            spans = [scan_text(text.as_py(), compiled) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(spans, pa.list_(pa.struct(span)))]
            yield pa.RecordBatch.from_arrays(columns, ["blob", "spans"])

    return blobs.select("blob", "text").mapInArrow(scan, f"blob string, spans {SPANS}")


def scan_versions(
    versions: DataFrame,
    ledger: str,
    keys: list[str],
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Secrets in every version of every file, by way of a ledger of contents.

    ``versions`` has a text and the ``keys`` that name it, such as path and
    commit. A text's SHA-256 is its blob. The Parquet folder ``ledger`` holds
    the spans of each (blob, rules version) scanned so far, by any run; only
    contents that it lacks are scanned and appended, each once however many
    versions share it. A run that stops before the append leaves the ledger as
    it was. Returns one row per row of ``versions``: the keys, ``blob`` and
    ``spans``. A null text counts as empty; other columns are ignored.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = versions.select(F.struct(*keys).alias("key"), text.alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = written(texts.select("key", "blob"), "blob-paths")

    schema = f"blob string, rules string, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    scanned = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
    # One version stands for each unseen blob, so that copies of a text don't meet in one task.
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("key").alias("key"))
        .join(scanned.select("blob"), "blob", "left_anti")
    )
    new = texts.join(unseen.hint("shuffle_hash"), ["key", "blob"], "left_semi")
    found = scan_blobs(new, rules).withColumn("rules", F.lit(version))
    found.select("blob", "rules", "spans").write.mode("append").parquet(ledger)

    hits = (
        spark.read.schema(schema)
        .parquet(ledger)
        .where((F.col("rules") == version) & (F.size("spans") > 0))
        .dropDuplicates(["blob"])
        .select("blob", "spans")
    )
    return paths.join(hits, "blob", "left").select(
        "key.*", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )
