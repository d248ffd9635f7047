"""Jobs without a closed-form result, checked against brute force, round trips or stated laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from feedrank.plans import collab, models
from feedrank.sources import sinks
from feedrank.streaming import owner_stats


@pytest.fixture(scope="module")
def sf01():
    return oracle.sf_dir("sf0.01")


def test_approx_audience_within_bound(spark, sf01):
    est = {r[0]: r[1] for r in collab.approx_object_audience(spark, sf01).collect()}
    _, exact = oracle.sql_rows(sf01, "SELECT instanceId_objectId, count(DISTINCT instanceId_userId) FROM feed_shows GROUP BY 1")
    assert len(est) == len(exact)
    for oid, n in exact:
        assert abs(est[oid] - n) <= max(1, 0.05 * n)


def test_ranked_lists_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, [3, 1, 2]), (2, [])], "instanceId_userId long, objects array<long>")
    sinks.write_ranked_lists(df, "instanceId_userId", "objects", str(tmp_path / "lists"))
    back = sorted((r.instanceId_userId, r.objects) for r in sinks.read_ranked_lists(spark, str(tmp_path / "lists")).collect())
    assert back == [(1, [3, 1, 2]), (2, [])]


def test_embedding_lines_round_trip_odd_values(spark, tmp_path):
    # Made-up vectors for the test: null vector, empty vector, null element, one-value vector.
    df = spark.createDataFrame([(1, None), (2, []), (3, [1.5, None, -0.1]), (4, [7.0]), (5, [1e-300, 3.141592653589793])],
                               "vec_id long, embedding array<double>")
    sinks.write_embeddings(df, "vec_id", "embedding", str(tmp_path / "emb"))
    back = sorted((r.vec_id, r.embedding) for r in sinks.read_embeddings(spark, str(tmp_path / "emb")).collect())
    assert back == sorted((r.vec_id, r.embedding) for r in df.collect())


def test_owner_merge_is_idempotent(spark, sf01, tmp_path):
    log = spark.read.parquet(os.path.join(sf01, "feed_shows.parquet"))
    days = sorted(r.day for r in log.select("day").distinct().collect())[:4]
    state = str(tmp_path / "owners")
    for d in days:
        assert owner_stats.merge_day(spark, log, d, state)
    before = sorted(owner_stats.owner_table(spark, state).collect())
    assert not owner_stats.merge_day(spark, log, days[1], state)
    assert sorted(owner_stats.owner_table(spark, state).collect()) == before
    expected = (log.where(F.col("day").isin(days)).groupBy("metadata_ownerId")
                .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("instanceId_userId").alias("u")).collect())
    assert sorted((r[0], r[1], r[2]) for r in expected) == sorted((r[0], r[1], r[2]) for r in before)


def test_sparse_lines_format(spark):
    df = spark.createDataFrame([(7, 0, 0.25), (7, -1, 0.1), (7, -1, 0.0), (8, 3, 2.0)], "id long, i int, w double")
    lines = sorted(r.value for r in sinks.sparse_lines(df, "id", "i", "w").collect())
    assert lines == ["7,-1|0.0,-1|0.1,0|0.25", "8,3|2.0"]


def test_cluster_csv_uses_first_and_last_fields(spark, tmp_path):
    from feedrank.sources.labels import read_cluster_csv
    p = tmp_path / "clusters.csv"
    p.write_text("7,0.5,42\n7,3\n8,x,9\nbad\n\n")
    got = sorted((r.objectId, r.cluster) for r in read_cluster_csv(spark, str(p)).collect())
    assert got == [(7, 3), (8, 9)]


def test_image_class_tsv_defaults(spark, tmp_path):
    from feedrank.sources.labels import image_classes_by_hash, read_image_class_tsv
    p = tmp_path / "classes.tsv"
    p.write_text("x/ab12_0.jpg\t3\t0.9\nab12_1.jpg\t5\t0.95\ncd_0.jpg\nef.jpg\t2\n")
    got = {r.hash: (r.clazz, r.score) for r in image_classes_by_hash(read_image_class_tsv(spark, str(p))).collect()}
    assert got == {"ab12": (5, 0.95), "cd": (-1, 0.0), "ef.jpg": (2, 0.0)}


def test_predictions_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 0.5), (1, 2, None), (3, 4, -1.0)], "instanceId_userId long, instanceId_objectId long, prediction double")
    sinks.write_predictions(df, str(tmp_path / "p"))
    assert sorted(sinks.read_predictions(spark, str(tmp_path / "p")).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_holdout_per_user_auc_beats_constant(spark, sf01):
    out = models.like_model_holdout_auc(spark, sf01, rounds=20)
    rows = out.collect()
    assert rows and all(0.0 <= r.auc <= 1.0 and r.positives > 0 and r.negatives > 0 for r in rows)
    assert sum(r.auc for r in rows) / len(rows) > 0.5


@pytest.mark.parametrize("name,keys", [
    ("collab_feature_table", ["instanceId_objectId", "metadata_ownerId", "instanceId_userId", "audit_clientType"]),
    ("image_feature_table", ["instanceId_objectId", "metadata_ownerId", "instanceId_userId", "audit_clientType"]),
    ("text_feature_table", ["instanceId_userId", "instanceId_objectId"]),
])
def test_feature_tables_have_one_row_per_collapsed_impression(spark, name, keys):
    from feedrank.plans import features
    df = getattr(features, name)(spark, os.path.join(oracle.data_root(), "odd")).cache()
    assert df.count() == df.select(*keys).distinct().count() > 0
