"""Image class predictions and topic clusterings as per-key lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def image_classes_by_hash(classes: DataFrame, strip_dir: bool = True) -> DataFrame:
    """One (hash, clazz, score) row per image key.

    The key is the file name up to its first ``_``; with ``strip_dir`` the directory prefix
    is dropped first, otherwise it is kept (and the first ``_`` of the whole path counts).
    A missing class reads as -1 and a missing score as 0.0; the best-scoring row wins, ties
    to the smaller class.
    """
    path = F.col("path")
    name = F.substring_index(path, "/", -1) if strip_dir else path
    best = F.max(F.struct(F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
                          (-F.coalesce(F.col("clazz"), F.lit(-1))).alias("neg")))
    return (classes.select(F.substring_index(name, "_", 1).alias("hash"), "clazz", "score")
            .groupBy("hash").agg(best.alias("_b"))
            .select("hash", (-F.col("_b.neg")).cast("int").alias("clazz"), F.col("_b.score").alias("score")))


def cluster_map(topics: DataFrame, scheme: str) -> DataFrame:
    """One (objectId, cluster) row per post of one clustering; the smallest cluster wins."""
    return (topics.where(F.col("scheme") == F.lit(scheme))
            .groupBy("objectId").agg(F.min("cluster").alias("cluster")))


# Clustering names: the 70-cluster scheme and the one named 120.
SCHEME_70, SCHEME_120 = "k70", "k120"


def read_cluster_csv(spark, paths) -> DataFrame:
    """Headerless cluster files: the first field is the post, the last the cluster.

    Lines without both fields are skipped; one row per post, the smallest cluster winning.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = F.split(F.col("value"), ",")
    rows = spark.read.text(paths).select(F.try_element_at(parts, F.lit(1)).try_cast("long").alias("objectId"),
                                         F.try_element_at(parts, F.lit(-1)).try_cast("int").alias("cluster"))
    return (rows.where(F.col("objectId").isNotNull() & F.col("cluster").isNotNull() & (F.size(parts) >= 2))
            .groupBy("objectId").agg(F.min("cluster").alias("cluster")))


def read_image_class_tsv(spark, paths) -> DataFrame:
    """Headerless tab-separated class files ``path, class, score`` (the last two optional)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema("path string, clazz int, score double").option("sep", "\t")
            .option("header", "false").option("mode", "PERMISSIVE").csv(paths))
