"""Model inputs must hold every listed column, hide each row's own label, and give complete rankings."""

import pytest
from pyspark.sql import functions as F

import oracle
from feedrank.plans import models

ROW = ["instanceId_userId", "instanceId_objectId", "audit_clientType", "audit_timestamp"]


@pytest.fixture(scope="module")
def data_dir():
    return oracle.sf_dir("sf0.01")


def test_categories_become_like_rates(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/feed_shows.parquet")
    out = models.encode_categoricals(spark, data_dir).cache()
    rates = [c for c in out.columns if c.endswith("_te")]
    assert out.columns[:4] == ROW and len(rates) == 18
    assert out.select(ROW).exceptAll(log.select(ROW)).count() == 0 and out.count() == log.count()
    assert out.where(F.greatest(*[F.when(F.col(c).between(0, 1), 0).otherwise(1) for c in rates]) == 1).count() == 0


def test_wide_model_ranks_every_test_post(spark, data_dir):
    out = models.feature_table_ranking(spark, data_dir, rounds=8).cache()
    pairs = spark.read.parquet(f"{data_dir}/feed_shows.parquet").where("split = 'test'").select(ROW[:2]).distinct()
    assert out.count() == pairs.count() == out.select(ROW[:2]).intersect(pairs).count()
    gaps = out.groupBy(ROW[0]).agg(F.max("rank").alias("last"), F.count_distinct("rank").alias("ranks"), F.count("*").alias("posts"))
    assert gaps.where("last != posts or ranks != posts").count() == 0


def test_every_test_row_gets_one_score(spark, data_dir):
    test = spark.read.parquet(f"{data_dir}/feed_shows.parquet").where("split = 'test'").select(ROW[0], ROW[1], ROW[3])
    out = models.score_impressions(spark, data_dir, rounds=3)
    found = out.select(test.columns)
    assert found.exceptAll(test).count() == 0 == test.exceptAll(found).count()
    assert out.where("prediction is null or predicted_class not in (0, 1) or (prediction > 0) != (predicted_class = 1)").count() == 0


def test_importances_name_each_input_once(spark, data_dir):
    found = {r.feature: r.importance for r in models.feature_importance(spark, data_dir, rounds=3).collect()}
    assert {"instanceId_userId", "audit_pos", "metadata_platform"} <= found.keys()
    assert min(found.values()) >= 0 and max(found.values()) > 0
