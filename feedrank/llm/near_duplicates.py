"""Near-duplicate groups by min-max hashing, with every link confirmed on whole shingle sets.

Each permutation of a text's shingles gives two signature values, its minimum and its maximum, so a
signature costs half the hash evaluations. Signatures are cut into bands; texts that share a band
are candidates. Texts with equal sets count as one from the start, and a band's texts are first
compared with one of them only. Pairs that are still in different groups follow after that, so
large groups of copies never turn into all their pairs, yet no candidate pair is left out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import broadcast_up_to, read
from feedrank.session import cut, fresh_dir

#: Words per shingle, signature values per band, and the accepted chance to miss a link at the threshold.
WORDS, ROWS, MISS = 5, 8, 1e-5
#: Ids are broadcast up to this many (about 50 MB), and joined by shuffle beyond it.
BROADCAST_IDS = 1_000_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word runs.

    Words are cut at ASCII white space and A to Z are lower-cased. A text with fewer words than a
    run has one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    code = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        code = (code ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return np.unique(code)


def bands_for(similarity: float) -> int:
    """Bands so that a pair at ``similarity`` shares none with a chance of MISS."""
    return 2 * math.ceil(math.log(MISS) / math.log(1 - similarity ** ROWS) / 2)


def signature(codes: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band: the first half of the bands holds minima, the second half maxima."""
    seeds = np.random.default_rng(1).integers(1, 2 ** 63, size=(2, ROWS * bands // 2), dtype=np.uint64)
    low, high = np.full(seeds.shape[1], 2 ** 64 - 1, np.uint64), np.zeros(seeds.shape[1], np.uint64)
    for start in range(0, len(codes), 2048):
        permuted = (codes[start:start + 2048, None] ^ seeds[0]) * (seeds[1] | np.uint64(1))
        low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
    band = np.arange(bands, dtype=np.uint64)
    for column in np.concatenate([low, high]).reshape(bands, ROWS).T:
        band = (band ^ column) * np.uint64(0xD6E8FEB86659FD93)
        band ^= band >> np.uint64(32)
    return band.view(np.int64)


def _marks(bands: int):
    @F.pandas_udf("n long, same binary, bands array<long>")
    def marks(text: pd.Series) -> pd.DataFrame:
        sets = [shingles(t) for t in text]
        return pd.DataFrame({"n": [len(s) for s in sets], "same": [hashlib.md5(s.tobytes()).digest() for s in sets],
                             "bands": [signature(s, bands) for s in sets]})
    return marks


def _sets():
    @F.pandas_udf("array<long>")
    def sets(text: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in text])
    return sets


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of each node in ``edges`` (a, b): (node, root).

    Every round hangs a node's neighbours on its smallest neighbour, first the larger ones, then the
    others. Rows never outnumber the edges by more than the nodes, and rounds grow with the
    logarithm of the longest chain.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).where("a > b").distinct())
        new = cut(small)
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = new


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the texts named in ``ids``: (id, codes)."""
    ids = broadcast_up_to(cut(ids.distinct()), BROADCAST_IDS)
    return _stored(docs.join(ids, "id").select("id", _sets()("text").alias("codes")), "shingle-sets")


def _linked(x: str, y: str, percent: int) -> Column:
    """Whether two sets share ``percent`` of their union."""
    return 100 * F.size(F.array_intersect(x, y)) >= percent * F.size(F.array_union(x, y))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group texts that are linked by sharing ``percent`` of their united shingles: one row per text.

    Returns (key, n_shingles, component_id): the size of the text's set and the smallest key that
    links lead to, its own included. Texts without words are linked with nothing. Keys are distinct
    integers; rows with a null key come back ungrouped. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marks = _stored(docs.select("id", _marks(bands_for(percent / 100))("text").alias("m")).select("id", "m.*"), "signatures")
    filled = marks.where("n > 0 and id is not null")
    firsts = filled.groupBy("same").agg(F.min("id").alias("first"))
    members = cut(marks.select("id", "n", "same").join(firsts, "same", "left")
                  .select("id", "n", F.when(F.col("n") > 0, F.col("first")).alias("first")))
    banded = cut(filled.join(members.where("id = first").select("id"), "id").select("id", "n", F.explode("bands").alias("band")))
    pivots = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1")
    star = cut(banded.join(pivots, "band").where("id > pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    sets = _sets_of(docs, star.select(F.explode(F.array("a", "b")).alias("id")))
    links = cut(star.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(_linked("x", "y", percent)).select("a", "b"))
    roots = cut(components(links))

    grouped = banded.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split_bands = (grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("size"))
                   .where("low < high and size > 2").select("band"))
    rest = cut(grouped.join(split_bands, "band").join(sets, "id"))
    x, y = (rest.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "root", "codes")]) for side in "xy")
    # The sets are compared in the join's condition, so the join puts out links and no other pairs.
    more = x.join(y, [x["band"] == y["band"], F.col("id_x") > F.col("id_y"), F.col("root_x") != F.col("root_y"),
                      100 * F.least("n_x", "n_y") >= percent * F.greatest("n_x", "n_y"), _linked("codes_x", "codes_y", percent)])
    roots = components(links.unionByName(more.select(F.col("id_x").alias("a"), F.col("id_y").alias("b"))))
    return (members.join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "first", "id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Near-duplicate groups of all documents; the document with a group's smallest id is kept."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=percent).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
