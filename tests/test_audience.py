"""Audience estimates against exact counts."""

from pyspark.sql import functions as F

import oracle
from feedrank.plans import collab


def test_audience_sketches_grow_with_the_audience(spark):
    data = oracle.sf_dir("sf0.001")
    found = collab.approx_object_audience(spark, data)
    exact = spark.read.parquet(f"{data}/feed_shows.parquet").groupBy("instanceId_objectId").agg(F.count_distinct("instanceId_userId").alias("n"))
    rows = found.join(exact, "instanceId_objectId").collect()
    assert len(rows) == exact.count() and all(abs(r.objectUsersApprox - r.n) <= max(1, 0.05 * r.n) for r in rows)
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
