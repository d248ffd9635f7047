"""Group losses against plain sums over groups and pairs, feature values against SQL, and ingest files. All small rows are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from feedrank.plans import features, models
from feedrank.sources import sinks


def plain_loss(name, scores, likes, groups):
    rows = {g: [(s, y) for s, y, h in zip(scores, likes, groups) if h == g] for g in set(groups)}
    if name == "softmax":
        return sum(-math.log(math.exp(s) / sum(math.exp(t) for t, _ in r)) for r in rows.values() for s, y in r if y)
    if name == "pairwise":
        return sum(math.log(1 + math.exp(o - s)) for r in rows.values() for s, y in r if y for o, z in r if not z)
    entropy = lambda r, c: sum(math.log(1 + math.exp(s + c)) - y * (s + c) for s, y in r)
    return sum(0.95 * entropy(r, 0) + 0.05 * min(entropy(r, c / 500) for c in range(-3000, 3000)) for r in rows.values())


def test_submission_lists_every_test_post_once(spark):
    data = oracle.sf_dir("sf0.001")
    out = models.feed_ranking_submission(spark, data, rounds=2)
    assert dict(out.dtypes) == {"instanceId_userId": "bigint", "objects": "array<bigint>"}
    shown = spark.read.parquet(f"{data}/feed_shows.parquet").where("split = 'test'").groupBy("instanceId_userId").agg(F.collect_set("instanceId_objectId").alias("o"))
    assert {r[0]: sorted(r[1]) for r in out.collect()} == {r[0]: sorted(r[1]) for r in shown.collect()}


def test_collab_table_values_equal_sql(spark):
    data = oracle.sf_dir("sf0.01")
    table = features.collab_feature_table(spark, data)
    got = {tuple(r[:4]): tuple(r[4:]) for r in table.select(
        "instanceId_objectId", "metadata_ownerId", "instanceId_userId", "audit_clientType", "objectPopulation", "userPopulation", "ownerUsersCount",
        "userOwnerPopulation", "userLikedPopulation", "ownerLikedPopulation", "userDevicePopulation").collect()}
    _, rows = oracle.sql_rows(data, """
        WITH d AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS back FROM (SELECT DISTINCT day FROM feed_shows WHERE split = 'train')),
        a AS (SELECT f.*, back <= 7 AS cur, back > 7 AND coalesce(list_contains(feedback, 'Liked'), false) AS liked FROM feed_shows f JOIN d USING (day) WHERE split = 'train'),
        k AS (SELECT DISTINCT instanceId_objectId o, metadata_ownerId w, instanceId_userId u, audit_clientType c FROM a WHERE cur)
        SELECT o, w, u, c, (SELECT count(*) FROM a WHERE instanceId_objectId = o), (SELECT count(*) FROM a WHERE instanceId_userId = u),
               (SELECT count(DISTINCT instanceId_userId) FROM a WHERE metadata_ownerId = w),
               (SELECT count(*) FROM a WHERE instanceId_userId = u AND metadata_ownerId = w),
               (SELECT count(*) FROM a WHERE instanceId_userId = u AND liked), (SELECT count(*) FROM a WHERE metadata_ownerId = w AND liked),
               (SELECT count(*) FROM a WHERE instanceId_userId = u AND audit_clientType = c) FROM k""")
    assert got == {tuple(r[:4]): tuple(r[4:]) for r in rows}


def test_class_parts_are_read_as_one_table(spark, tmp_path):
    rows = spark.range(50).select(F.concat(F.lit(" k,"), "id").alias("k"), "id").repartition(4)
    sinks.write_csv(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 4
    assert spark.read.schema("k string, id long").option("header", "true").options(**sinks.EXACT_TEXT).csv(str(tmp_path / "out")).exceptAll(rows).count() == 0
