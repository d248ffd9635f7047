"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, units and names become typed placeholders. All windows of
template words are joined by hash; short items and windows full of placeholders are compared by
their exact words. A match counts only if its slots are consistent: each value of
the item stands for one value in the document throughout, and the other way round. Column functions
and joins only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import broadcast_up_to, let, read, text_of

#: Words per hashed window.
WINDOW = 8
#: A window with fewer literal words than this says too little to match by its template. An item with
#: fewer words occurs in any text, so only a document of nothing else counts as its copy.
LITERALS = 4
#: Benchmark windows are broadcast up to this many (about 200 MB), and joined by shuffle beyond it.
BROADCAST_WINDOWS = 1_000_000
#: Placeholders, from Unicode's private area so that no text has them.
NUMBER, UNIT, NAME = "\ue001", "\ue002", "\ue003"
#: ASCII and common typographic signs, which templates leave out.
SIGNS = r"[\p{Punct}«»¿¡‐-‧]+"
UNITS = ("mm|cm|km|m|mg|kg|g|t|ml|cl|l|ms|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|inch|inches|"
         "feet|foot|ft|yards?|miles?|meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|pounds?|lbs?|ounces?|oz|"
         "liters?|litres?|gallons?|dollars?|euros?|cents?|percent|degrees?|watts?|volts?|mph|usd|eur")


def marked(text: Column) -> Column:
    """The text in lower case without signs, each number, unit and name led by its placeholder.

    A name is a capitalised word in mid-sentence.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}[\p{L}'-]*", f"{NAME}$0")
    numbered = F.regexp_replace(named, r"[+-]?\d+(?:[.,:/]\d+)*", f"{NUMBER}$0")
    measured = F.regexp_replace(numbered, rf"(?i)({NUMBER}\S*?\s?)({UNITS})\b", f"$1{UNIT}$2")
    return F.lower(F.regexp_replace(measured, SIGNS, ""))


def windows(text: Column, short: Iterable[int] = ()) -> Column:
    """``array<struct<hash, at, slots>>`` of a text's template windows, one from each word on.

    ``slots`` holds the words that placeholders stand for. For each number of words in ``short``,
    windows of so many exact words are added.
    """
    def cut(words: Column) -> Column:
        def exact(at: Column, size: int) -> Column:
            return F.xxhash64(F.translate(F.array_join(F.slice(words["marked"], at, size), " "), NUMBER + UNIT + NAME, ""))

        def window(at: Column) -> Column:
            return let(F.filter(F.slice(words["marked"], at, WINDOW), lambda w: w.between(NUMBER, NAME + "\uffff")), lambda slots: F.struct(
                F.when(F.size(slots) <= WINDOW - LITERALS, F.xxhash64(F.slice(words["template"], at, WINDOW))).otherwise(exact(at, WINDOW)).alias("hash"),
                at.alias("at"), slots.alias("slots")))

        def starts(size: int) -> Column:
            last = F.size(words["marked"]) - size + 1
            fits = last == 1 if size < LITERALS else last >= 1
            return F.when(fits, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))

        def of_size(size: int) -> Column:
            return F.transform(starts(size), lambda at: F.struct(
                exact(at, size).alias("hash"), at.alias("at"), F.array().cast("array<string>").alias("slots")))

        return F.concat(F.transform(starts(WINDOW), window), *[of_size(n) for n in short])

    return let(let(F.trim(marked(text)), lambda m: F.struct(
        F.split(m, r"\s+").alias("marked"),
        F.split(F.regexp_replace(m, rf"([{NUMBER}-{NAME}])[^\s{NUMBER}-{NAME}]+", "$1"), r"\s+").alias("template"))), cut)


def _item_windows(items: DataFrame, item_key: str, text: str) -> tuple[DataFrame, list[int]]:
    """Windows of the items, and the numbers of words of those that are shorter than a window.

    Inside a sentence an item's first word can read as a name, so its first window comes in both readings.
    """
    sized = items.select(F.col(item_key).alias("item"), text_of(text).alias("text")).withColumn("plain", F.trim(marked(F.col("text")))).where("plain != ''")
    sized = sized.withColumn("words", F.size(F.split("plain", r"\s+")))
    short = sorted(r["words"] for r in sized.where(F.col("words") < WINDOW).select("words").distinct().collect())
    inside = F.transform(F.slice(windows(F.concat(F.lit("a "), F.ltrim("text"))), 2, 1), lambda w: w.withField("at", F.lit(1)))
    all_windows = F.array_distinct(F.concat(windows(F.col("text")), inside))
    for n in short:
        all_windows = F.when(F.col("words") == n, F.slice(windows(F.col("text"), [n]), 1, 1)).otherwise(all_windows)
    known = sized.select("item", F.greatest(F.lit(1), F.col("words") - WINDOW + 1).alias("whole"), F.explode(all_windows).alias("w"))
    return known.select("item", "whole", "w.hash", F.col("w.at").alias("item_at"), F.col("w.slots").alias("item_slots")), short


def leaks(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text",
          least_words: int = WINDOW + 4) -> DataFrame:
    """Benchmark items found in documents: (doc key, item key, windows, reworded).

    A document holds an item if one stretch of it matches windows over at least ``least_words``
    words, or all of a shorter item, with consistent slots. ``windows`` counts the matched windows of
    the best stretch; ``reworded`` says that its slots hold other values than the item's. Null and
    empty texts match nothing, and columns besides the keys and texts are ignored.
    """
    known, short = _item_windows(items, item_key, text)
    found = (docs.select(F.col(doc_key).alias("doc"), F.explode(windows(text_of(text), short)).alias("w"))
             .select("doc", "w.hash", "w.at", "w.slots").join(broadcast_up_to(known, BROADCAST_WINDOWS), "hash"))
    slots = F.transform(F.arrays_zip("item_slots", "slots"), lambda s: F.struct(
        s["item_slots"].alias("item"), s["slots"].alias("doc")))
    stretches = found.groupBy("doc", "item", "whole", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.count(F.lit(1)).alias("windows"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    one_to_one = ((F.size(F.array_distinct(F.col("slots.item"))) == F.size("slots"))
                  & (F.size(F.array_distinct(F.col("slots.doc"))) == F.size("slots")))
    needed = F.least(F.lit(max(1, least_words - WINDOW + 1)), "whole")
    return (stretches.where(one_to_one & (F.col("windows") >= needed)).groupBy("doc", "item").agg(
        F.max_by(F.struct("windows", F.exists("slots", lambda s: s["item"] != s["doc"]).alias("reworded")), "windows").alias("best"))
            .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), "best.windows", "best.reworded"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item."""
    return leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
