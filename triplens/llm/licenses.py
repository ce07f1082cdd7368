"""Find license notices: fixed phrases, and passages that contain most of a template's words."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import words_of, written

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by which works state their license.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files, to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the"
        " GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]
#: Words in a row that tell a label's notices from those of other licenses, as patterns.
MARKS = {
    "mit": r"mit\b|deal in the software\b",
    "apache-2": r"apache (software )?license (version )?v?2\b",
    "gpl-3": r"gnu general public license (version |v )?v?3\b|version 3 (0 )?of the gnu general public license\b",
    "gpl": r"gnu general public license\b",
    "bsd": r"source and binary forms\b",
    "mpl-2": r"mozilla public license (version |v )?v?2\b",
    "cc-by": r"creative commons attribution (?!non|share|no )\w",
    "cc-by-nc": r"cc by nc\b",
}


def phrase_starts(words: Column, phrase: str) -> Column:
    """Positions, from 0, where the words of ``phrase`` stand in a row."""
    own = phrase.split()
    target = F.array(*[F.lit(w) for w in own])
    there = F.size(F.array_intersect(words, target)) == len(set(own))
    last = F.size(words) - len(own)
    places = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
    starts = F.filter(places, lambda i: F.slice(words, i + 1, len(own)) == target)
    return F.when(there & (last >= 0), starts).otherwise(F.array().cast("array<int>"))


def template_prefixes(templates: DataFrame, frequency: DataFrame) -> DataFrame:
    """One row for each of the rarest tokens of each template: ``token``, and in ``tokens`` it and the more frequent ones.

    A passage with ``need`` of a template's ``size`` tokens has one at least of
    its rarest ``size - need + 1``, so only those are looked up. It is judged
    where its rarest one stands. There it has none of the rarer tokens, so it
    must have ``need`` of those from that place in the order on.
    """
    tokens = templates.select("template", F.explode("tokens").alias("token"))
    ordered = (
        tokens.join(frequency, "token", "left")
        .groupBy("template")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("order"))
        .select("template", F.col("order.token").alias("order"))
    )
    rarest = F.slice("order", F.lit(1), F.col("size") - F.col("need") + 1)
    placed = templates.drop("tokens").join(ordered, "template").select("*", F.posexplode(rarest).alias("place", "token"))
    return placed.withColumn("tokens", F.slice("order", F.col("place") + 1, F.col("size"))).drop("order", "place")


def most_common_words(around: Column, at: Column, tokens: Column, length: Column, mark: Column) -> Column:
    """The most of ``tokens`` in ``length`` words in a row that have word ``at`` and match ``mark``."""
    starts = F.sequence(F.greatest(at - length + 1, F.lit(0)), at)
    passages = F.transform(starts, lambda i: F.slice(around, i + 1, length))
    marked = F.filter(passages, lambda words: F.regexp_like(F.array_join(words, " "), mark))
    return F.array_max(F.transform(marked, lambda words: F.size(F.array_intersect(words, tokens))))


def scan_licenses(
    docs: DataFrame,
    containment: float = 0.8,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    marks: dict[str, str] = MARKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """License labels of every text, from phrases and from template notices.

    Returns per row of ``docs``: the id, ``n_words``, ``starts`` (word positions
    of all phrases, ascending), ``phrase_labels``, ``labels`` (those and the
    templates'; both sorted, distinct) and ``score``: 1 with a phrase, else the
    largest share of a template's distinct words that one passage has, if that is
    ``containment`` or more, else 0. A null text has no words. Repeated rows are
    returned each; other columns are ignored.

    A passage is a row of words, over line breaks too, that is longer than the
    template by as much as ``containment`` lets words be missing. It must also
    match the label's pattern in ``marks``, if there is one. Texts that have too
    few of each template's words are left out first. In the others, passages are
    joined with templates as token sets by a template's rarest tokens, and left
    out where too few tokens follow these in the order of frequency.
    """
    spark = docs.sparkSession
    text = F.col(text_column)
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key")
    rows = [(i, label, notice, marks.get(label, "")) for i, (label, notice) in enumerate(templates)]
    notices = spark.createDataFrame(rows, "template int, label string, notice string, mark string")
    need = F.ceil(F.size("tokens") * containment - 1e-9).cast("int")
    notices = (
        notices.withColumn("words", words_of(F.col("notice")))
        .withColumn("tokens", F.array_distinct("words"))
        .select(
            "template",
            "label",
            F.concat(F.lit(r"\b(?:"), "mark", F.lit(")")).alias("mark"),
            "tokens",
            F.size("tokens").alias("size"),
            need.alias("need"),
            F.ceil(F.size("words") / containment - 1e-9).cast("int").alias("length"),
        )
    )
    own = notices.select("tokens", "need", "length").collect()
    known = F.array(*[F.lit(t) for t in sorted(set(chain.from_iterable(r["tokens"] for r in own)))])
    longest = max((r["length"] for r in own), default=1)

    words = docs.select(key, words_of(text).alias("words"))
    places = F.array(
        *[
            F.struct(F.lit(label).alias("label"), phrase_starts(F.col("words"), phrase).alias("starts"))
            for phrase, label in phrases.items()
        ]
    ).cast("array<struct<label: string, starts: array<int>>>")
    there = F.array_intersect("words", known)
    enough = lambda there: F.exists(
        F.array(*[F.size(F.array_intersect(there, F.array(*map(F.lit, r["tokens"])))) >= r["need"] for r in own]),
        lambda found: found,
    )
    possible = F.get(F.transform(F.array(there), enough), F.lit(0)) if own else F.lit(False)
    base = words.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.filter(places, lambda p: F.size(p["starts"]) > 0).alias("places"),
        F.when(possible, F.col("words")).alias("words"),
    )
    base = written(base, "license-words")
    candidates = base.where("words is not null").select("key", "words")
    frequency = (
        candidates.select(F.explode(F.filter("words", lambda w: F.array_contains(known, w))).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )
    prefixes = written(template_prefixes(notices, frequency), "license-templates")
    rare = [r["token"] for r in prefixes.select("token").distinct().orderBy("token").collect()]
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    first = lambda i: F.greatest(i - (longest - 1), F.lit(0))
    around = F.transform(
        at,
        lambda i: F.struct(
            F.get("words", i).alias("token"),
            (i - first(i)).alias("at"),
            F.slice("words", first(i) + 1, F.lit(2 * longest - 1)).alias("around"),
        ),
    )
    # The templates are a parameter of a few rows, not data.
    met = candidates.select("key", F.inline(around)).join(F.broadcast(prefixes), "token")
    met = met.where(F.size(F.array_intersect("around", "tokens")) >= F.col("need"))
    common = most_common_words(*map(F.col, ("around", "at", "tokens", "length", "mark")))
    found = (
        met.withColumn("common", common)
        .where(F.col("common") >= F.col("need"))
        .groupBy("key")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("common") / F.col("size")).alias("share"))
    )
    none = F.array().cast("array<string>")
    phrase_labels = F.array_sort(F.array_distinct(F.col("places.label")))
    return base.join(found, "key", "left").select(
        F.col("key.id").alias(id_column),
        "n_words",
        F.array_sort(F.flatten(F.col("places.starts"))).alias("starts"),
        phrase_labels.alias("phrase_labels"),
        F.array_sort(F.array_union(phrase_labels, F.coalesce("found", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
