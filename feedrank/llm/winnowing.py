"""Document fingerprints by winnowing, in Spark column functions only.

A text is read as pieces of words. Runs of ``gram`` pieces are hashed, and of every ``window``
neighbouring hashes the smallest is kept with its position; of equal ones the rightmost. Two texts
that share ``gram + window - 1`` pieces in a row therefore share a fingerprint, and no run shorter
than ``gram`` can match.

The hashes roll: a run's hash joins the hashes of two shorter runs, which its neighbours use as well,
so the work for a piece grows with the logarithm of ``gram``. Minima are found in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.common import let, read, text_of

#: Units of a text of any length: up to three characters of a word, or one where words have no spaces between them.
#: A text without words has one empty piece.
PIECE = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|\S{1,3}|^(?=\s*$)"
#: Low bits of a packed value that hold the position, counted down so that the rightmost tie is smallest.
POSITION_BITS = 28
LAST = (1 << POSITION_BITS) - 1


def rolled(values: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """One value for each run of ``length`` neighbours, joined from values of shorter runs.

    The two parts may overlap. An array that is shorter than a run gives one value for all of it.
    """
    def joined(parts: Column, step: int) -> Column:
        return let(parts, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), lambda x, y: join(x, y)))

    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = joined(values, step)
        reach += step
    return let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - length + 1, F.lit(1))))


def _packed(text: Column, gram: int, window: int) -> Column:
    """Selected hashes and positions, packed into one long each, in text order."""
    pieces = F.regexp_extract_all(F.lower(text), F.lit(PIECE), F.lit(0))
    placed = F.transform(rolled(pieces, gram, F.xxhash64), lambda h, i: F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS)
                         .bitwiseOR((F.lit(LAST) - i).cast("long")))
    return F.array_distinct(rolled(placed, window, F.least))


def fingerprint(text: Column, gram: int = 4, window: int = 4) -> Column:
    """``array<struct<hash: long, position: int>>`` of a text, in text order.

    Case and white space do not matter; positions count pieces from 0. Texts of up to ``gram``
    pieces have one fingerprint, and null and empty ones share theirs. Texts of any length are
    read whole.
    """
    if gram < 2:
        raise ValueError("gram must be at least 2")
    return F.transform(_packed(text_of(text), gram, window), lambda v: F.struct(
        F.shiftright(v, POSITION_BITS).alias("hash"), (F.lit(LAST) - v.bitwiseAND(F.lit(LAST))).cast("int").alias("position")))


def hashes_of(prints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(prints["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Shared part (0 to 1) of two arrays of distinct hashes."""
    return let(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))


def next_smaller(value: Column) -> Column:
    """``value`` of the row with the next smaller key, over rows from :func:`deal_ranges`."""
    return F.lead(value).over(Window.partitionBy("_range").orderBy("_guest", F.desc("_at")))


def _borders_up_to(value: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` are not above ``value``, by binary search."""
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda passed, step: F.when(
        F.get(F.lit(borders), passed + step - 1) <= value, passed + step).otherwise(passed))


def deal_ranges(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows into ranges of ``key``, so that :func:`next_smaller` sees each row's next one.

    There is about one range per shuffle partition. A copy of each range's first row joins the range
    before it, marked ``_guest``; the last range gets the very first row. Rows thus move once, and
    no task holds more than a range. A null key counts as the smallest.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_at", F.coalesce(F.col(key).cast("long"), F.lit(-2**63)))
    borders = keyed.agg(F.percentile_approx("_at", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    if borders is None:
        return keyed.select("*", F.lit(0).alias("_range"), F.lit(False).alias("_guest"))
    dealt = keyed.withColumn("_range", _borders_up_to(F.col("_at"), sorted(set(borders))))
    first = {r["_range"]: r["first"] for r in dealt.groupBy("_range").agg(F.max("_at").alias("first")).collect()}
    order = sorted(first, reverse=True)
    before = {first[after]: home for home, after in zip(order, order[1:] + order[:1], strict=True)}
    guests = dealt.where(F.col("_at").isin(list(before))).withColumn(
        "_range", F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_at")])
    return (dealt.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
            .repartition("_range"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edit replaces the last third of the characters with the beginning of the next document in
    descending order of id. ``near_edited`` and ``near_next`` are the likeness of the document's
    fingerprint to those of its edited copy and of the next document. Repeated rows each come back,
    an empty table gives an empty result, and other columns are ignored.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    printed = deal_ranges(docs, "doc_id").withColumn("prints", fingerprint(F.col("text")))
    following = next_smaller(F.struct("text", hashes_of(F.col("prints")).alias("hashes")))
    pairs = printed.withColumn("next", following).where(~F.col("_guest"))
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.left("text", n_chars - third), F.left("next.text", third)))
    both = edited.withColumn("edited_prints", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.md5(F.to_json("prints")).alias("fingerprint"), F.md5(F.to_json("edited_prints")).alias("edited_fingerprint"),
        likeness(hashes_of(F.col("prints")), hashes_of(F.col("edited_prints"))).alias("near_edited"),
        likeness(hashes_of(F.col("prints")), F.col("next.hashes")).alias("near_next"))
