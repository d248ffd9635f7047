"""Evaluation and ranking-output jobs over stand-in scores taken from the logged signals.

The stand-in scores keep these jobs exact and testable without a fitted model; the model
jobs feed the same operators with learned scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import has_reaction
from feedrank.operators import metrics, ranking
from feedrank.plans.common import OBJECT, TS, USER, table, train_rows
from feedrank.session import fresh_dir
from feedrank.sources import sinks


def per_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with liked and unliked labelled rows: ROC AUC of ``auditweights_svd_spark`` against likes."""
    rows = (train_rows(spark, data_dir).where(F.col("auditweights_svd_spark").isNotNull())
            .select(USER, "auditweights_svd_spark", has_reaction("Liked").cast("int").alias("y")))
    out = metrics.auc_by_group(rows, [USER], "auditweights_svd_spark", "y")
    return out.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(USER, "positives", "negatives", "auc")


PER_USER_AUC_SQL = """
WITH r AS (SELECT instanceId_userId, auditweights_svd_spark AS s,
             CASE WHEN coalesce(list_contains(feedback, 'Liked'), false) THEN 1 ELSE 0 END AS y
           FROM feed_shows WHERE split = 'train' AND auditweights_svd_spark IS NOT NULL),
k AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY instanceId_userId, s) - 1) / 2.0 AS rk FROM r
      WINDOW w AS (PARTITION BY instanceId_userId ORDER BY s)),
g AS (SELECT instanceId_userId, sum(y) AS p, count(*) - sum(y) AS q, sum(CASE WHEN y = 1 THEN rk ELSE 0 END) AS rs FROM k GROUP BY 1)
SELECT instanceId_userId, CAST(p AS BIGINT) AS positives, CAST(q AS BIGINT) AS negatives, (rs - p * (p + 1) / 2.0) / (p * q) AS auc
FROM g WHERE p > 0 AND q > 0
"""


def evaluate_model(spark: SparkSession, data_dir: str, cutoff_ms: int = 1521500000000) -> DataFrame:
    """Log loss and ROC AUC of a stand-in probability (clipped ``auditweights_ctr_high``) on the
    training and validation parts of the labelled rows."""
    p = F.least(F.greatest(F.col("auditweights_ctr_high"), F.lit(1e-15)), F.lit(1 - 1e-15))
    rows = (train_rows(spark, data_dir).where(F.col("auditweights_ctr_high").isNotNull())
            .select(F.when(F.col(TS) < cutoff_ms, "train").otherwise("valid").alias("part"), p.alias("p"),
                    has_reaction("Liked").cast("int").alias("y")))
    losses = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(metrics.log_loss(F.col("p"), F.col("y"))).alias("logloss"))
    aucs = metrics.auc_by_group(rows, ["part"], "p", "y").select("part", "auc")
    return losses.join(aucs, "part").select("part", "rows", "logloss", "auc")


EVALUATE_MODEL_SQL = """
WITH r AS (SELECT CASE WHEN audit_timestamp < 1521500000000 THEN 'train' ELSE 'valid' END AS part,
             least(greatest(auditweights_ctr_high, 1e-15), 1 - 1e-15) AS p,
             CASE WHEN coalesce(list_contains(feedback, 'Liked'), false) THEN 1 ELSE 0 END AS y
           FROM feed_shows WHERE split = 'train' AND auditweights_ctr_high IS NOT NULL),
k AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY part, p) - 1) / 2.0 AS rk FROM r WINDOW w AS (PARTITION BY part ORDER BY p)),
g AS (SELECT part, count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS logloss, sum(y) AS np, count(*) - sum(y) AS nq,
        sum(CASE WHEN y = 1 THEN rk ELSE 0 END) AS rs FROM k GROUP BY 1)
SELECT part, rows, logloss, CASE WHEN np > 0 AND nq > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nq) END AS auc FROM g
"""


def _test_rows(spark, data_dir):
    return table(spark, data_dir, "feed_shows").where(F.col("split") == "test")


def blended_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum three per-pair scores, keep pairs all three scored, rank each user's posts; also
    written as gzip CSV lines ``user,"[o1, o2]"``."""
    test = _test_rows(spark, data_dir)
    frames = [ranking.pair_scores(test, c) for c in
              ("auditweights_svd", "auditweights_svd_spark", "auditweights_ctr_high")]
    lists = ranking.ranked_lists(ranking.blend_scores(frames))
    path = fresh_dir(spark, "blended-lists")
    sinks.write_ranked_lists(lists, USER, "objects", path)
    return sinks.read_ranked_lists(spark, path)


BLENDED_RANKED_LISTS_SQL = """
WITH a AS (SELECT instanceId_userId, instanceId_objectId, max(auditweights_svd) AS s FROM feed_shows WHERE split = 'test' AND auditweights_svd IS NOT NULL GROUP BY 1, 2),
b AS (SELECT instanceId_userId, instanceId_objectId, max(auditweights_svd_spark) AS s FROM feed_shows WHERE split = 'test' AND auditweights_svd_spark IS NOT NULL GROUP BY 1, 2),
c AS (SELECT instanceId_userId, instanceId_objectId, max(auditweights_ctr_high) AS s FROM feed_shows WHERE split = 'test' AND auditweights_ctr_high IS NOT NULL GROUP BY 1, 2),
t AS (SELECT a.instanceId_userId, a.instanceId_objectId, a.s + b.s + c.s AS s FROM a JOIN b USING (instanceId_userId, instanceId_objectId) JOIN c USING (instanceId_userId, instanceId_objectId))
SELECT instanceId_userId, list(instanceId_objectId ORDER BY s DESC, instanceId_objectId) AS objects FROM t GROUP BY 1
"""


def prediction_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-impression predictions (stand-in: ``auditweights_svd_spark`` of test rows) as
    a table and as a headed gzip CSV of class and raw score, and read the table back."""
    preds = _test_rows(spark, data_dir).select(USER, OBJECT, F.col("auditweights_svd_spark").alias("prediction"))
    base = fresh_dir(spark, "predictions")
    sinks.write_table(preds, f"{base}/table")
    (preds.select(USER, OBJECT, (F.col("prediction") > 0).cast("int").alias("predicted_class"),
                  F.col("prediction").alias("raw_score"))
     .write.option("header", "true").option("compression", "gzip").csv(f"{base}/csv"))
    return spark.read.parquet(f"{base}/table")


PREDICTION_STORE_ROUND_TRIP_SQL = """
SELECT instanceId_userId, instanceId_objectId, auditweights_svd_spark AS prediction FROM feed_shows WHERE split = 'test'
"""
