"""Ranks the photo and the note track's test posts with models on their own feature tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import metrics, models, ranking
from feedrank.plans.common import DEVICE, OBJECT, OWNER, TS, USER
from feedrank.plans.features import image_feature_table, text_feature_table
from feedrank.plans.models import prepare_inputs
from feedrank.session import fresh_dir, stored
from feedrank.sources import sinks

log = logging.getLogger(__name__)

TABLES = {"photo": image_feature_table, "note": text_feature_table}
#: Reactions of the row itself, which no input may hold.
REACTIONS = {"isLiked", "isDisLiked", "isClicked", "isReShared", "isUnLiked"}
DAY_MS = 86_400_000


def _inputs(table: DataFrame) -> tuple[list[str], list[str]]:
    """Categorical and numeric model inputs of a feature table."""
    categories = [c for c in (USER, OWNER, DEVICE, "textCat", "myCat", "userCat2", "ownerCat2") if c in table.columns]
    return categories, models.numeric_columns(table, {*categories, *REACTIONS, OBJECT, "label"})


def _forest_scores(fit: DataFrame, rows: DataFrame, trees: int) -> DataFrame:
    """``rows`` with the like probability that a forest fitted on ``fit`` gives them."""
    categories, numeric = _inputs(fit)
    fit, (rows,), _ = prepare_inputs(models.positive_weight(fit), [rows], categories, numeric)
    forest = models.like_forest(trees=trees).fit(stored(fit.select("label", "weight", "features"), "track-train"))
    return models.with_scores(forest, rows)


def rank_track(spark: SparkSession, data_dir: str, track: str, trees: int = 60) -> DataFrame:
    """(track, user, post, score, rank) of every test post of one track.

    The model is a forest: these tables have few likes, on which boosted trees soon fit noise. It is first fitted without
    the last training week and validated on it; the mean per-user ROC AUC is written to the shared folder. Then it is
    fitted on all training rows.
    """
    build = TABLES[track]
    train = stored(build(spark, data_dir, "ForTrainForSubmit").withColumn("label", F.col("isLiked")), f"{track}-train")
    test = build(spark, data_dir, "ForSubmit").withColumn("label", F.lit(0))
    week = (train.agg(F.max(TS)).first()[0] or 0) // DAY_MS * DAY_MS - 6 * DAY_MS
    early = train.where(F.col(TS) < week)
    if not early.isEmpty():
        late = _forest_scores(early, train.where(F.col(TS) >= week), trees)
        posts = late.groupBy(USER, OBJECT).agg(F.max("probability_1").alias("score"), F.max("label").alias("label"))
        report = metrics.auc_by_group(posts, [USER], "score", "label").agg(F.count("auc").alias("users"), F.avg("auc").alias("mean_user_auc"))
        log.info("%s validation: %s", track, stored(report, f"{track}-validation").first())
    scores = stored(ranking.pair_scores(_forest_scores(train, test, trees), "probability_1"), f"{track}-scores")
    sinks.write_ranked_lists(ranking.ranked_lists(scores), USER, "objects", fresh_dir(spark, f"{track}-lists"))
    return ranking.ranked_positions(scores).select(F.lit(track).alias("track"), USER, OBJECT, "score", "rank")


def photo_note_ranking(spark: SparkSession, data_dir: str, trees: int = 60) -> DataFrame:
    """Each test user's photo posts and note posts, ranked best first within each track."""
    return reduce(DataFrame.unionByName, [rank_track(spark, data_dir, track, trees) for track in TABLES])
