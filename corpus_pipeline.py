"""Builds a clean, tokenised training corpus from the ``documents`` table.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. It works on all that the stage
before it kept. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.byte_pairs import decoder, default_ranks, encoder
from feedrank.llm.common import broadcast_up_to, labelled_texts, long_rows, read, text_of
from feedrank.llm.decontamination import leaks
from feedrank.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from feedrank.llm.secrets import corpus_scanner, redacted
from feedrank.llm.toxicity import fit_toxicity, toxicity_of
from feedrank.session import cut, fresh_dir

#: Documents at or above this toxicity go.
TOXIC = 0.3
#: Labelled documents that the toxicity model is fitted on, at most about.
LABELLED = 8_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    return docs.join(broadcast_up_to(cut(ids.select("doc_id").distinct()), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    long_rows(spark)
    model = fit_toxicity(labelled_texts(spark, data_dir, "toxic", 2, LABELLED))
    return docs.where(toxicity_of(spark, model)("text") < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    long_rows(spark)
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, leaks(docs, read(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced and ``n_chars`` counted anew."""
    long_rows(spark)
    clean = docs.withColumn("text", redacted(spark, corpus_scanner(docs))("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    long_rows(spark)
    encode, decode = encoder(spark, default_ranks()), decoder(spark, default_ranks())
    coded = docs.select("doc_id", "lang", "source", text_of("text").alias("text")).withColumn("ids", encode("text"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                        (decode("ids") == F.col("text")).alias("reversible"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again.

    Null texts pass as empty ones and end without tokens; rows without a doc_id are never removed as copies or leaks; repeated
    rows are copies of each other. An empty table gives an empty result. Texts of any length are handled whole.
    """
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
