"""Readers and samples shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_of(col: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def crc_fold(key: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them when there are fewer.

    A row is kept by a hash of its key, so the same rows return on every read and in every
    partitioning. Meant for fitting models: the bound does not depend on the size of the data.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(buckets)) < int(buckets * rows / total))


def labelled_texts(spark: SparkSession, data_dir: str, label: str, held_out_fold: int, rows: int) -> DataFrame:
    """Texts with their 0/1 ``label`` from the ``labels`` table, for fitting: (text, label).

    Documents whose fold of four is ``held_out_fold`` never take part. Labels are narrow, so they
    are filtered and sampled before they meet the texts.
    """
    labels = (read(spark, data_dir, "labels")
              .where((crc_fold("doc_id", 4) != held_out_fold) & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label")))
    sample = bounded_sample(labels, "doc_id", rows)
    texts = read(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark copies an expression to every place that names it, inside a lambda even once per array
    element. Bound as the only element of an array, it is computed once.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else Spark picks the join."""
    return F.broadcast(df) if df.count() <= rows else df


def long_rows(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Python workers take ``rows`` rows at a time, as rows with whole texts are long.

    Spark's own default would hold ten times as many texts at once, on either side. A size that the session was given stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))
