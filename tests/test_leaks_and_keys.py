"""Feature tables must not see the labels they help to predict; keys and rows must come back whole."""

import os

import pytest
from pyspark.sql import functions as F

from feedrank.operators import  splits
from feedrank.plans import features
from feedrank.sources import sinks
from feedrank.sources.labels import image_classes_by_hash


def _tables(spark, *names):
    return [spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{n}.parquet")) for n in names]


@pytest.mark.parametrize("track", ["photo_shows", "note_shows"])
def test_current_reactions_do_not_reach_other_features(spark, track):
    log, collab, classes, texts, topics = _tables(spark, track, "feed_shows", "image_classes", "post_texts", "post_topics")
    current_days = splits.slices(log, "ForTest", submit_days=14)["current"].select("day").distinct()
    days = [r.day for r in current_days.collect()]
    silent = log.withColumn("feedback", F.when(F.col("day").isin(days), F.array().cast("array<string>")).otherwise(F.col("feedback")))

    def build(rows):
        table = (features.image_features(rows, collab, image_classes_by_hash(classes)) if track == "photo_shows"
                 else features.text_features(rows, collab, texts, topics))
        return table.select([c for c in table.columns if c.startswith(("user", "owner", "image", "object", "instanceId", "audit"))])

    assert build(log).exceptAll(build(silent)).count() == 0


def test_csv_keeps_white_space_and_empty_keys(spark, tmp_path):
    rows = [(" ab ", 1), ("", 2), (None, 3), ('q"x,', 4), ("c\\d", 5)]
    sinks.write_csv(spark.createDataFrame(rows, "k string, v int"), str(tmp_path / "out"))
    back = spark.read.schema("k string, v int").option("header", "true").options(**sinks.EXACT_TEXT).csv(str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows
