"""Finding personal data, and words that give it away, in DataFrame operations only.

Addresses and numbers are found by pattern. A word can reveal them too: if most documents that
hold the word also hold one address, leaving out the address alone hides nothing.
How much of an address's information a word gives is estimated from all documents, and words
above a threshold are marked like personal data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
#: In the order that spans with the same start are listed. Patterns can't backtrack, so that long
#: runs neither take quadratic time nor overflow the stack; ``\G`` lets a match follow another.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
SPAN = "struct<start:int,kind_order:int,kind:string,end:int,value:string>"

#: Characters on each side of an address or number in which words count as close to it.
NEAR = 80
#: A word must be with the same value in at least two contexts before it is judged: these differ then.
DIFFERENT = ("min(context) AS first_context", "max(context) AS last_context")
#: Share of a value's information content that a word may give away.
DISCLOSURE = 0.9
WORD_BREAK = r"[^\p{L}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """The pattern's matches with their places, which follow from the lengths of what lies between."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.slice(F.arrays_zip(F.split(text, pattern, -1), values), F.lit(1), F.size(values))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"), part["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(parts, begin, step, lambda done: done["spans"])


def personal_spans(text: Column) -> Column:
    """Email and IP addresses, card and phone numbers of a text, by start: start, kind, end and value.

    Per kind the matches are the leftmost ones that don't overlap, less those that can't be valid.
    Places count characters. A null or empty text has none.
    """
    may_hold = {"email": F.contains(text, F.lit("@")), "ip": F.rlike(text, F.lit(r"[0-9]\.[0-9]")),
                "card": F.rlike(text, F.lit(PATTERNS["card"])), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(may_hold[kind], F.filter(_located(text, F.lit(pattern), kind, order), lambda s: _valid(kind, s["value"]))).otherwise(none)
             for order, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*found))


def revealing_words(docs: DataFrame) -> DataFrame:
    """doc_id and ``words``: those words of each document that reveal personal data of this corpus.

    For a value v and a word w, P(v|w) is the share of the documents with w that have v too, and
    log2(P(v|w) / P(v)) the bits that w tells of v, of log2(1 / P(v)) in all. A word is revealing if
    that part reaches ``DISCLOSURE`` for any value that it was with in at least two different contexts;
    repeated passages count as one context. Words count wherever they are in a document, if they are
    with the value in so many that chance would not do that to one word; words close to a value
    count also within one document.
    """
    all_words = F.array_distinct(F.split(F.lower("text"), WORD_BREAK))
    spans = docs.where("text is not null").select("doc_id", "text", F.posexplode(personal_spans(F.col("text"))).alias("pos", "span"))
    start, end = F.col("span.start"), F.col("span.end")
    # one character more on each side tells whether the word there is cut
    before = F.substring("text", F.greatest(start - NEAR - 1, F.lit(0)) + 1, F.least(start, F.lit(NEAR + 1)))
    after = F.substring("text", end + 1, F.lit(NEAR + 1))
    before = F.when(start > NEAR, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.when(F.length(after) > NEAR, F.regexp_replace(after, r"(?<!\p{L})\p{L}++$", "")).otherwise(after)
    sides = spans.select("doc_id", F.when(F.col("pos") == 0, all_words).alias("all_words"), F.col("span.value").alias("value"), F.lower(before).alias("before"), F.lower(after).alias("after"))
    whole = F.concat(F.split("before", WORD_BREAK), F.split("after", WORD_BREAK))
    found = materialize(sides.select("doc_id", "value", F.xxhash64("before", "after").alias("context"), F.array_distinct(whole).alias("words"), "all_words"), "close-words")
    close = found.select("doc_id", "value", "context", F.explode("words").alias("word")).where("word != ''")
    values = materialize(found.groupBy("value").agg(F.count_distinct("doc_id").alias("with_value")), "values")
    total = docs.count()

    def told(with_word: str) -> Column:
        return F.log2(F.col("both") / F.col(with_word) * total / F.col("with_value")) / F.log2(F.lit(total) / F.col("with_value"))

    near = (close.groupBy("value", "word").agg(F.count_distinct("doc_id").alias("both"), *map(F.expr, DIFFERENT))
            .where("first_context != last_context")
            .join(values, "value").where(F.col("with_value") < total)
            # a word is in at least as many documents as have it close to any value, which rules out common words
            .join(close.groupBy("word").agg(F.count_distinct("doc_id").alias("close_to_any")), "word").where(told("close_to_any") >= DISCLOSURE))
    # documents with values that others have too, and their words but for those too common to reveal any
    shared = values.where((F.col("with_value") > 1) & (F.col("with_value") < total))
    held = (found.groupBy("doc_id", "value").agg(F.min("context").alias("context")).join(shared, "value")
            .groupBy("doc_id").agg(F.collect_list(F.struct("value", "context", "with_value")).alias("values")))
    held_words = found.where("all_words is not null").select("doc_id", "all_words").join(held.select("doc_id"), "doc_id")
    held_words = materialize(held_words.select("doc_id", F.explode("all_words").alias("word")).where("word != ''"), "held-words")
    most = shared.agg(F.max("with_value")).first()[0] or 1
    seldom = held_words.groupBy("word").agg(F.count("*").alias("in_held")).where(F.col("in_held").between(2, most ** DISCLOSURE * max(total, 1) ** (1 - DISCLOSURE) + 1))
    far = (held_words.join(seldom, "word").join(held, "doc_id").select("word", "in_held", F.inline("values"))
           .where(F.log2(total / F.greatest("in_held", "with_value")) >= DISCLOSURE * F.log2(total / F.col("with_value")) - 1e-9)
           .groupBy("value", "word", "with_value", "in_held").agg(F.count("*").alias("both"), *map(F.expr, DIFFERENT))
           .where("first_context != last_context").where(told("in_held") >= DISCLOSURE)
           .where(F.col("both") * F.log2(total / F.col("with_value")) >= F.log2(F.lit(total))))
    pairs = near.select("value", "word", "both", "with_value").union(far.select("value", "word", "both", "with_value"))
    pairs = materialize(pairs, "word-pairs")
    # words are counted before they meet the candidates, and documents looked through again only for the few left
    every = docs.select("doc_id", F.explode(all_words).alias("word"))
    counts = every.groupBy("word").agg(F.count("*").alias("with_word")).where(F.col("with_word") > 1)
    revealing = materialize(pairs.join(counts, "word").where(told("with_word") >= DISCLOSURE).select("word").distinct(), "revealing")
    return materialize(every.join(revealing, "word").groupBy("doc_id").agg(F.array_sort(F.collect_list("word")).alias("words")), "revealing-words")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``spans``: all personal data of each text, revealing words being of kind ``term``."""
    texts = docs.select("doc_id", "text")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("words").isNotNull(), _located(F.col("text"), pattern, "term", len(KINDS))).otherwise(F.array().cast(f"array<{SPAN}>"))
    return (texts.join(revealing_words(texts), "doc_id", "left")
            .select("doc_id", "text", F.coalesce(F.array_sort(F.concat(personal_spans(F.col("text")), terms)), F.array().cast(f"array<{SPAN}>")).alias("spans")))


def sanitised(found: DataFrame) -> DataFrame:
    """``with_personal_data``'s rows with each span of the text generalised to ``[kind]``."""
    def step(done: Column, span: Column) -> Column:
        free = span["start"] >= done["at"]
        part = F.concat(F.substring("text", done["at"] + 1, span["start"] - done["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(free, F.concat(done["text"], part)).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return found.withColumn("text", F.aggregate("spans", begin, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text")))))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many addresses and numbers of each kind its whole text holds, and where all
    personal data lies, as ``kind:start:end`` joined by commas; ``base_sha256`` is a digest of that
    list without revealing words."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = with_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
