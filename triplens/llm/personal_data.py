"""Find personal data and the terms that give it away, and take both out of texts."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.llm.spans import SPANS
from triplens.llm.tables import perhaps_among, words_of, written

KINDS = ("email", "ip", "card", "phone")
#: Patterns of each kind. Starts inside a run that was tried from its beginning are skipped.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text has to contain for a kind to be looked for.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SMALL_NUMBER = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: What is part of a word, in either case.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _total_length(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total + F.length(part))


def evaluated_once(value: Column, use) -> Column:
    """``use(value)``, where functions inside ``use`` do not compute the value again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed_matches(text: Column, pattern: str, valid, kind: str, order: int) -> Column:
    """Spans of the matches that are valid; places come from the lengths of all that stands before."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ranks = F.filter(
        F.transform(matches, lambda m, i: F.when(valid(m), i)), lambda i: i.isNotNull()
    )
    between = F.split(text, pattern, -1)

    def span(i: Column) -> Column:
        start = _total_length(F.slice(between, F.lit(1), i + 1)) + _total_length(F.slice(matches, F.lit(1), i))
        return F.struct(
            start.alias("start"),
            F.lit(order).alias("kind_order"),
            (start + F.length(F.get(matches, i))).alias("end"),
            F.lit(kind).alias("kind"),
        )

    return F.transform(ranks, span).cast(SPANS)


def base_spans(text: Column) -> Column:
    """All valid matches of all kinds, by start."""
    found = []
    for order, kind in enumerate(KINDS):
        spans = placed_matches(text, PATTERNS[kind], lambda m, kind=kind: _is_valid(kind, m), kind, order)
        hint = text.contains(HINTS[kind]) if HINTS[kind] else F.lit(True)
        found.append(F.when(hint & text.rlike(PATTERNS[kind]), spans).otherwise(no_spans()))
    return F.array_sort(F.concat(*found))


def word_spans(text: Column, places: Column) -> Column:
    """Spans of the words at ``places``, which count from 0 and ascend."""
    gaps, words = F.split(text, f"{LETTER}++", -1), F.regexp_extract_all(text, F.lit(f"{LETTER}++"), F.lit(0))
    sizes = F.zip_with(
        gaps, words, lambda gap, word: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(word), F.lit(0)).alias("word"))
    )

    def spans(sizes: Column) -> Column:
        def add(done: Column, place: Column) -> Column:
            passed = F.slice(sizes, done["word"] + 1, place - done["word"])
            own = F.get(sizes, place)
            start = F.aggregate(passed, done["at"], lambda at, size: at + size["gap"] + size["word"]) + own["gap"]
            span = F.struct(start, F.lit(len(KINDS)), start + own["word"], F.lit("term"))
            return F.struct(
                (place + 1).alias("word"),
                (start + own["word"]).alias("at"),
                F.concat(done["spans"], F.array(span).cast(SPANS)).alias("spans"),
            )

        none = F.struct(F.lit(0).alias("word"), F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans"))
        return F.aggregate(places, none, add, lambda done: done["spans"])

    return evaluated_once(sizes, spans)


def least_share(part: Column, whole: Column, z: float = 1.96) -> Column:
    """Lower end of Wilson's 95 % interval for the share of which ``part`` in ``whole`` cases is a sample."""
    spread = F.sqrt(part * (whole - part) / whole + z * z / 4)
    return (part + z * z / 2 - z * spread) / (whole + z * z)


def bits_beyond_chance(part: Column, whole: Column, share: Column) -> Column:
    """Evidence, in bits, that ``part`` of ``whole`` cases are more than a chance of ``share`` each gives.

    Chance gives as many or more at most once in two to the power of the result.
    """
    rate = part / whole
    others = F.when(part < whole, (1 - rate) * F.log2((1 - rate) / (1 - share))).otherwise(0.0)
    return F.when((rate > share) & (share < 1), whole * (rate * F.log2(rate / share) + others)).otherwise(0.0)


def revealing_terms(texts: DataFrame, found: DataFrame, reveals) -> DataFrame:
    """The terms that reveal some value, given different texts and those with ``spans`` among them.

    ``reveals`` tells from the numbers of texts with both, with the value and
    with the term whether the term reveals the value. It must not turn false
    when the first number grows.
    """
    everywhere = (
        texts.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    value = lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))
    values = found.select("text_hash", F.explode(F.array_distinct(F.transform("spans", value))).alias("value"))
    # Values that stand in the same texts have the same terms, so one of them is enough.
    same_texts = [F.bit_xor(F.xxhash64("text_hash", F.lit(i))).alias(f"texts_{i}") for i in (0, 1)]
    judged = (
        values.groupBy("value")
        .agg(F.count("*").alias("n_value"), *same_texts)
        .groupBy("n_value", "texts_0", "texts_1")
        .agg(F.min("value").alias("value"))
        .select("value", "n_value")
    )
    terms = found.select("text_hash", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    values, terms = values.join(judged, "value"), terms.join(everywhere, "term")
    # Terms too frequent to reveal the value, even if they stood in all of its texts, are not paired with it.
    at_best = reveals(F.least("n_value", "n_term"), F.col("n_value"), F.col("n_term"))
    return (
        values.join(terms, "text_hash")
        .where(at_best)
        .groupBy("value", "n_value", "term", "n_term")
        .agg(F.count("*").alias("n_both"))
        .where(reveals(F.col("n_both"), F.col("n_value"), F.col("n_term")))
        .select("term")
        .distinct()
    )


def find_personal_data(
    docs: DataFrame,
    disclosure: float = 0.7,
    least_certain: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Spans of personal data in every text, and of terms that reveal it.

    E-mail and IP addresses, card and phone numbers are found by pattern. How
    much a term reveals one of them is the information they share, counted over
    the different texts of the collection, as a part of all the information that
    the protected value carries: 1 if the term stands in no text without it, 0
    if it is as frequent everywhere. The share of a term's texts that have the
    value is taken at the lower end of its 95 % interval, so that few texts count
    for less. Terms that share ``disclosure`` or more become spans of kind ``term``
    in all texts with the value. A term that stands in other texts too has to tell
    the value with certainty, whatever the size of the collection: the value is in
    ``least_certain`` or more of the term's texts, by the same interval, and chance
    would bring any of all the pairs of values and terms together as often in one
    collection out of a hundred. It is then marked wherever it stands. So texts
    without personal data keep words that only happen to be rare, while in a text
    with a value, words that no other text has count as revealing, names or not.
    Returns per row of ``docs`` the id, ``spans`` and
    ``text_hash``. A null text counts as empty; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key")
    texts = docs.select(key, text.alias("text"))
    found = texts.withColumn("spans", base_spans(F.col("text")))
    # The text is needed further only where something was found.
    found = written(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-data")

    copies = found.groupBy(F.col("key.text_hash").alias("copied")).agg(
        F.min("key.id").alias("first"), F.count("*").alias("n")
    )
    copies = written(copies.where("n > 1"), "repeated-texts")
    extra = copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    n_texts = F.lit(found.count() - extra)
    is_copy = (F.col("key.text_hash") == F.col("copied")) & (F.col("key.id") != F.col("first"))
    once = lambda rows: rows.join(copies, is_copy, "left_anti")

    with_values = once(found.where("text is not null")).select("key.text_hash", "text", "spans")
    n_values = with_values.agg(F.sum(F.size("spans"))).first()[0] or 0
    n_words = with_values.select(F.explode(words_of(F.col("text"))).alias("word")).agg(F.count_distinct("word")).first()[0]
    bits_needed = log2(max(1, n_values * n_words) * 100)

    def reveals(n_both: Column, n_value: Column, n_term: Column) -> Column:
        certain = least_share(n_both, n_term)
        carried = F.log2(n_texts / n_value)
        shares_enough = F.log2(certain * n_texts / n_value) >= carried * disclosure
        no_chance = bits_beyond_chance(n_both, n_value, n_term / n_texts) >= bits_needed
        return (carried > 0) & shares_enough & ((n_both == n_term) | ((certain >= least_certain) & no_chance))

    revealing = written(revealing_terms(once(texts), with_values, reveals), "revealing-terms")
    words = texts.select("key", F.posexplode(words_of(F.col("text"))).alias("place", "term"))
    told = (
        perhaps_among(words, revealing, "term")
        .join(revealing, "term")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    told = written(told, "texts-with-terms")
    # Only texts with such terms are moved to their places.
    placed = perhaps_among(texts, told, "key").join(told, "key").select("key", word_spans(F.col("text"), F.col("places")).alias("terms"))
    placed = placed.groupBy("key").agg(F.first("terms").alias("terms"))
    # Words inside a value go with it.
    inside = lambda term: F.exists("spans", lambda s: (s["start"] <= term["start"]) & (term["end"] <= s["end"]))
    terms = F.filter(F.coalesce("terms", no_spans()), lambda term: ~inside(term))
    return found.select("key", "spans").join(placed, "key", "left").select(
        F.col("key.id").alias(id_column),
        F.array_sort(F.concat("spans", terms)).alias("spans"),
        F.col("key.text_hash").alias("text_hash"),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span, or each run of overlapping ones, replaced by its kind in brackets."""

    def merge(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["start"], last["kind_order"], F.greatest(last["end"], span["end"]), last["kind"])
        joined = F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(longer).cast(SPANS))
        return F.when((F.size(runs) > 0) & (span["start"] < F.try_element_at(runs, F.lit(-1))["end"]), joined).otherwise(
            F.concat(runs, F.array(span))
        )

    runs = F.aggregate(spans, no_spans(), merge)

    def piece(span: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(runs, i - 1)["end"]).otherwise(0)
        return F.concat(
            F.substring(text, before + 1, span["start"] - before), F.lit("["), F.upper(span["kind"]), F.lit("]")
        )

    end = F.get(runs, F.size(runs) - 1)["end"]
    rest = F.substring(text, end + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(runs, piece), ""), rest)).otherwise(text)


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced in the text, all else as it is."""
    found = find_personal_data(docs, id_column=id_column, text_column=text_column, **options)
    found = found.where(F.size("spans") > 0).select(F.col(id_column).alias("_id"), "text_hash", "spans").distinct()
    text, spans = docs[text_column], found["spans"]
    same = docs[id_column].eqNullSafe(found["_id"]) & (F.xxhash64(F.coalesce(text, F.lit(""))) == found["text_hash"])
    replaced = F.when(spans.isNotNull(), replace_spans(text, spans)).otherwise(text).alias(text_column)
    return docs.join(found, same, "left").select([replaced if c == text_column else docs[c] for c in docs.columns])
