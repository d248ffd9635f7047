"""Text corpus statistics: document frequency, vocabulary, IDF and TF-IDF weights.

Documents are token lists with a weight: how many documents share the list (one per showing, say).
Each document's distinct tokens are counted where it lies, so partial counts are shuffled and token
lists never are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators.indexing import dense_index

TOKENS = "preprocessed"
OOV_INDEX = -1


def _list_id(col: str = TOKENS):
    # Two independent hashes (64 + 32 bits) identify a distinct token list.
    return F.struct(F.xxhash64(F.col(col)).alias("h1"), F.hash(F.col(col)).alias("h2"))


def weighted_lists(docs: DataFrame, weight: str | None = None) -> DataFrame:
    """(tokens, w, lid) per document with a token list: its distinct tokens, weight (1 by default) and list id."""
    w = F.col(weight) if weight else F.lit(1)
    return (docs.where(F.col(TOKENS).isNotNull() & (w > 0))
            .select(F.array_distinct(F.col(TOKENS)).alias("tokens"), w.cast("long").alias("w"), _list_id().alias("lid")))


def document_frequency(lists: DataFrame) -> DataFrame:
    """(token, df): summed weight of the documents holding the token."""
    return lists.select("w", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("w").alias("df"))


def frequency_spectrum(lists: DataFrame) -> DataFrame:
    """(df, tokens): how many tokens occur in each number of documents."""
    return document_frequency(lists).groupBy("df").agg(F.count(F.lit(1)).alias("tokens"))


def vocabulary(lists: DataFrame, min_df: int = 16) -> DataFrame:
    """(token, df, token_index) for tokens with ``df >= min_df``, indexed in token order."""
    df = document_frequency(lists).where(F.col("df") >= min_df)
    return df.join(dense_index(df, "token", "token_index"), "token").select("token", "df", "token_index")


def rare_frequency(lists: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row ``df``: the weight of documents holding any token outside ``vocab`` (null if there is none).

    Equal lists hold the same tokens, so documents are matched by list id.
    """
    rare = (lists.select("lid", F.explode("tokens").alias("token"))
            .join(vocab.select("token"), "token", "left_anti").select("lid").distinct())
    weights = lists.groupBy("lid").agg(F.sum("w").alias("w"))
    return weights.join(rare, "lid", "left_semi").agg(F.sum("w").alias("df"))


def idf_table(lists: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """(token_index, df, idf = ln(N / df)) per vocabulary token, plus index -1 whose df is
    the weight of documents holding any out-of-vocabulary token (absent if there is none)."""
    rare = rare_frequency(lists, vocab).where(F.col("df").isNotNull()).select(F.lit(OOV_INDEX).alias("token_index"), "df")
    return vocab.select("token_index", "df").unionByName(rare).withColumn("idf", F.log(F.lit(float(n_docs)) / F.col("df")))


def tfidf(token_counts: DataFrame, lengths: DataFrame, vocab: DataFrame, rare_df: int | None, n_docs: int, key: str,
          min_distinct: int = 2) -> DataFrame:
    """(key, token, token_index, weight = count / length * ln(N / df)) per distinct token.

    ``token_counts``: (key, token, count); ``lengths``: (key, length). Keys with fewer than
    ``min_distinct`` distinct tokens are dropped. Out-of-vocabulary tokens share index -1 and the
    document frequency ``rare_df``.
    """
    enough = (token_counts.groupBy(key).agg(F.count(F.lit(1)).alias("_d"))
              .where(F.col("_d") >= min_distinct).select(key))
    out = (token_counts.join(enough, key, "left_semi").join(lengths, key)
           .join(vocab.select("token", "token_index", "df"), "token", "left"))
    idf = F.log(F.lit(float(n_docs)) / F.coalesce(F.col("df"), F.lit(rare_df).cast("long")))
    return out.select(key, "token", F.coalesce(F.col("token_index"), F.lit(OOV_INDEX)).cast("int").alias("token_index"),
                      (F.col("count") / F.col("length") * F.coalesce(idf, F.lit(0.0))).alias("weight"))


def token_counts(docs: DataFrame, key: str) -> DataFrame:
    """(key, token, count) and (key, length) of one token list per key."""
    counts = (docs.select(key, F.explode(F.col(TOKENS)).alias("token"))
              .groupBy(key, "token").agg(F.count(F.lit(1)).alias("count")))
    lengths = docs.select(key, F.size(F.col(TOKENS)).cast("long").alias("length"))
    return counts, lengths
