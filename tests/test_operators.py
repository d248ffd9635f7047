"""Hand-worked cases for operators: ties, nulls, defaults and the documented quirk decisions."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrank.functions.scalars import calendar_features
from feedrank.operators import categories, collapse, splits, stats, text
from feedrank.operators.indexing import dense_index
from feedrank.operators.ordering import SLICE, neighbor_values, running_sum, sliced
from rows import feed, photo


def test_collapse_collab_keeps_liked_row_and_ors_flags(spark):
    df = feed(spark, [{"audit_timestamp": 1, "feedback": ["Liked"]}, {"audit_timestamp": 2, "feedback": ["Disliked"]},
                      {"audit_timestamp": 3, "feedback": None}])
    r = collapse.collapse_collab(df).first()
    assert (r.isLiked, r.isDisLiked, r.isUnLiked, r.userObjectTimes, r.showAt) == (1, 1, 0, 3, 1)


def test_collapse_texts_takes_other_flags_from_first_row(spark):
    df = feed(spark, [{"audit_timestamp": 1}, {"audit_timestamp": 2, "feedback": ["Liked", "Clicked"]}])
    r = collapse.collapse_texts(df).first()
    assert (r.isLiked, r.isClicked, r.userObjectTimes, r.showAt) == (1, 0, 2, 1)


def test_collapse_images_first_image_prefers_smallest_among_tied_rows(spark):
    df = photo(spark, [{"audit_timestamp": 5, "ImageId": ["b", "a"]}, {"audit_timestamp": 5, "ImageId": ["a"]},
                       {"audit_timestamp": 5, "ImageId": None}, {"audit_timestamp": 9, "ImageId": ["0"]}])
    r = collapse.collapse_images(df).first()
    assert (r.showAt, r.firstImage, r.userObjectTimes) == (5, "a", 4)


def test_dedup_log_latest_row_greatest_feedback_null_lowest(spark):
    df = feed(spark, [{"audit_timestamp": 1, "feedback": ["Liked"]}, {"audit_timestamp": 2, "feedback": None},
                      {"audit_timestamp": 2, "feedback": []}])
    r = collapse.dedup_log(df).first()
    assert (r.audit_timestamp, r.feedback) == (2, [])


def test_signal_mean_counts_null_as_zero(spark):
    df = feed(spark, [{"auditweights_ctr_high": 2.0}, {"auditweights_ctr_high": None}, {"auditweights_ctr_high": 4.0}])
    r = stats.object_stats(df).first()
    assert r.objectMean_auditweights_ctr_high == 2.0


def test_membership_distinct_counts_null_once(spark):
    df = feed(spark, [{"membership_status": "A"}, {"membership_status": None}, {"membership_status": None}])
    assert stats.user_stats(df).first().userCounts_membership_status == 2


def test_object_age_truncates_toward_zero(spark):
    h = 3_600_000
    df = feed(spark, [{"audit_timestamp": -h}, {"audit_timestamp": 23 * h}, {"audit_timestamp": 24 * h}])
    got = sorted((r.ageDays, r.objectDayPopulation) for r in stats.object_age_counts(df).collect())
    assert got == [(0, 2), (1, 1)]


def test_owner_audience_shares_and_population_deviation(spark):
    df = feed(spark, [{"user_gender": g, "user_region": r, "auditweights_svd_spark": s}
                      for g, r, s in [(1, 5, 1.0), (1, 5, 1.0), (2, 5, 3.0), (2, 6, 3.0)]])
    r = stats.owner_audience(df).first()
    assert (r.ownerCollabGender, r.ownerCollabRegionSize) == (0.5, 0.75)
    assert (r.collab_auditweights_svd_spark, r.collab_auditweights_svd_sparkSTD) == (2.0, 1.0)


def test_dayparts_put_hour_zero_in_night(spark):
    h = 3_600_000
    # Local hours 0, 5, 9, 16, 20, 23 at UTC+3.
    df = feed(spark, [{"audit_timestamp": (hh - 3) * h + 24 * h, "instanceId_objectId": i}
                      for i, hh in enumerate([0, 5, 9, 16, 20, 23])])
    r = stats.daypart_counts(df, 3).first()
    assert (r.userNightObjects, r.userDeepNightObjects, r.userMorningObjects, r.userWorkObjects,
            r.userEveningObjects) == (2, 1, 1, 1, 1)


def test_image_class_profile_example(spark):
    classes = spark.createDataFrame([("h1", 1, 0.125), ("h2", 1, 0.125), ("h3", 2, 0.75)], "hash string, clazz int, score double")
    pairs = spark.createDataFrame([(7, "h1"), (7, "h2"), (7, "h3"), (7, "h4")], "metadata_ownerId long, hash string")
    r = categories.image_class_profile(pairs, classes, "metadata_ownerId", "owner", "n").first()
    assert (r.n, r.ownerCat, r.ownerCat2, r.ownerCatPercent2) == (3, 1, 2, 0.75)
    assert math.isclose(r.ownerCatPercent, 2 / 3)


def test_image_class_profile_without_scored_images(spark):
    classes = spark.createDataFrame([("h1", 3, 0.0)], "hash string, clazz int, score double")
    pairs = spark.createDataFrame([(7, "h1"), (7, "zz")], "metadata_ownerId long, hash string")
    r = categories.image_class_profile(pairs, classes, "metadata_ownerId", "owner", "n").first()
    assert (r.n, r.ownerCat, r.ownerCatPercent, r.ownerCat2, r.ownerCatPercent2) == (0, -1, 0.0, -1, 0.0)


def _values(spark, values):
    return spark.createDataFrame([(10, 1, 0, t, float(v)) for t, v in enumerate(values)],
                                 "instanceId_objectId long, sex int, instanceId_userId long, audit_timestamp long, v double") \
        .withColumn("audit_clientType", F.lit("MOB"))


def test_hot_key_within_one_day_spans_partitions(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("k"),
                                    (F.col("id") * 7919 % 3001).alias("t"), F.col("id").alias("v"))
    parts = sliced(rows, ["k"], ["t"], 8)
    assert parts.where("k = 1").select(SLICE).distinct().count() > 4
    found = running_sum(neighbor_values(parts, ["k"], ["t"], ["v"]), ["k"], ["t"], "v", "total").drop(SLICE)
    w = Window.partitionBy("k").orderBy("t")
    expected = rows.withColumn("_next_v", F.lead("v").over(w)).withColumn("total", F.sum("v").over(w))
    assert found.select(expected.columns).exceptAll(expected).count() == 0 and found.count() == 3000


def test_calendar_example(spark):
    df = feed(spark, [{"audit_timestamp": 1521500000000, "metadata_createdAt": 1521500000000}])
    r = calendar_features(df, 3).first()
    assert (r.showAtHour, r.showAtWeekDay, r.createdAtHour, r.createdAtWeekDay) == (1, 2, 1, 2)


def test_mode_ranges_clamp_and_cover():
    r = splits.mode_ranges("ForTrain", 42)
    assert (r["history"], r["current"], r["all"]) == (splits.Range(0, 28), splits.Range(28, 35), splits.Range(0, 35))
    r = splits.mode_ranges("ForTrainForSubmit2", 20)
    assert r["history"] == splits.Range(0, 0) and r["all"].with_test


def test_split_summary_counts_days_present(spark):
    days = [dt.date(2018, 1, d) for d in (1, 2, 5)]
    df = feed(spark, [{"day": d} for d in days] + [{"day": dt.date(2018, 1, 9), "split": "test"}])
    got = {(r.mode, r.slice): (r.rows, r.first_day, r.last_day) for r in splits.split_summary(df).collect()}
    assert got[("ForSubmit", "current")] == (1, dt.date(2018, 1, 9), dt.date(2018, 1, 9))
    assert got[("ForTest", "history")] == (0, None, None)
    assert got[("ForTest", "all")] == (3, days[0], days[-1])


def test_tfidf_example_with_small_vocabulary(spark):
    docs = spark.createDataFrame([(1, ["a", "a", "b"]), (2, ["a", "c"]), (3, ["d"])], "objectId long, preprocessed array<string>")
    lists = text.weighted_lists(docs)
    vocab = text.vocabulary(lists, 2)
    rare_df = text.rare_frequency(lists, vocab).first().df
    counts, lengths = text.token_counts(docs, "objectId")
    got = {(r.objectId, r.token): (r.token_index, r.weight) for r in text.tfidf(counts, lengths, vocab, rare_df, 3, "objectId").collect()}
    assert set(got) == {(1, "a"), (1, "b"), (2, "a"), (2, "c")}
    assert math.isclose(got[(1, "a")][1], 2 / 3 * math.log(1.5))
    assert got[(1, "b")] == (-1, 0.0)
    assert math.isclose(got[(2, "a")][1], 0.5 * math.log(1.5))


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 3).alias("k")).repartition(13)
    got = sorted((r.k, r.i) for r in dense_index(df, "k", "i").collect())
    assert [i for _, i in got] == list(range(len(got)))


def test_attach_preserves_rows_and_fills_defaults(spark):
    df = feed(spark, [{"instanceId_userId": u} for u in (1, 1, 2, None)])
    table = spark.createDataFrame([(1, 5), (None, 7)], "instanceId_userId long, n long")
    out = stats.attach(df, table, ["instanceId_userId"], {"n": 0})
    assert sorted((r.instanceId_userId or -1, r.n) for r in out.collect()) == [(-1, 7), (1, 5), (1, 5), (2, 0)]


def test_grouped_running_sum_matches_window_under_a_hot_group(spark):
    from pyspark.sql import Window
    from feedrank.operators.ordering import grouped_row_number
    # One group holds most rows; ties in the score are broken by the item.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
                                     (F.col("id") % 13).cast("double").alias("s"), F.col("id").alias("item"))
    got = {(r.g, r.item): r.rank for r in grouped_row_number(df, ["g"], [F.col("s").desc(), "item"], "rank", 16).collect()}
    w = Window.partitionBy("g").orderBy(F.col("s").desc(), "item")
    exp = {(r.g, r.item): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == exp


def test_dayparts_compat_leaves_hour_zero_out(spark):
    h = 3_600_000
    df = feed(spark, [{"audit_timestamp": (hh - 3) * h + 24 * h, "instanceId_objectId": i}
                      for i, hh in enumerate([0, 5, 9, 16, 20, 23])])
    r = stats.daypart_counts(df, 3, compat=True).first()
    assert (r.userNightObjects, r.userDeepNightObjects, r.userMorningObjects, r.userWorkObjects,
            r.userEveningObjects) == (1, 1, 1, 1, 1)


def test_ratio_fix_and_compat(spark):
    from feedrank.functions.columns import ratio_or
    df = spark.createDataFrame([(0.0, 0.0), (3.0, 0.0), (1.0, 4.0)], "n double, d double")
    fixed = [r[0] for r in df.select(ratio_or(F.col("n"), F.col("d"))).collect()]
    compat = [r[0] for r in df.select(ratio_or(F.col("n"), F.col("d"), compat=True)).collect()]
    assert fixed == [-1.0, -1.0, 0.25] and compat == [-1.0, float("inf"), 0.25]


def test_poll_share_fix_and_compat(spark):
    df = feed(spark, [{"metadata_numPolls": 1, "auditweights_ctr_high": 0.5}, {"metadata_numPolls": 0, "auditweights_ctr_high": 0.0}])
    assert stats.user_stats(df).first().userMean_metadata_numPolls == 0.5
    assert stats.user_stats(df, compat=True).first().userMean_metadata_numPolls == 0.0


def test_profile_compat_copies_first_winner(spark):
    classes = spark.createDataFrame([("h1", 1, 0.125), ("h2", 1, 0.125), ("h3", 2, 0.75)], "hash string, clazz int, score double")
    pairs = spark.createDataFrame([(7, "h1"), (7, "h2"), (7, "h3")], "u long, hash string")
    r = categories.image_class_profile(pairs, classes, "u", "userLiked", "n", compat=True).first()
    assert (r.userLikedCat, r.userLikedCat2) == (1, 1) and math.isclose(r.userLikedCatPercent2, 2 / 3)


def test_image_classes_best_score_then_smaller_class(spark):
    from feedrank.sources.labels import image_classes_by_hash
    rows = [("a/x_1.jpg", 3, 0.5), ("x_2.jpg", 1, 0.5), ("y_0.jpg", None, None), ("y_1.jpg", 4, None), ("z.jpg", 2, 0.1)]
    df = spark.createDataFrame(rows, "path string, clazz int, score double")
    got = {r.hash: (r.clazz, r.score) for r in image_classes_by_hash(df).collect()}
    assert got == {"x": (1, 0.5), "y": (-1, 0.0), "z.jpg": (2, 0.1)}
    kept = {r.hash for r in image_classes_by_hash(df, strip_dir=False).collect()}
    assert kept == {"a/x", "x", "y", "z.jpg"}


def test_object_image_class_ties_unclassified_and_missing(spark):
    classes = spark.createDataFrame([("h1", 5, 0.5), ("h2", 2, 0.5)], "hash string, clazz int, score double")
    log = photo(spark, [{"instanceId_objectId": 1, "ImageId": ["h1"]}, {"instanceId_objectId": 1, "ImageId": ["h2", "h9"]},
                        {"instanceId_objectId": 2, "ImageId": ["h9"]}, {"instanceId_objectId": 3, "ImageId": []}])
    got = {r.instanceId_objectId: (r.myCat, r.myCatScore) for r in categories.object_image_class(log, classes).collect()}
    assert got == {1: (2, 0.5), 2: (-1, 0.0), 3: (None, None)}


def test_known_like_states(spark):
    hist = photo(spark, [{"instanceId_objectId": 1, "feedback": ["Liked"]}, {"instanceId_objectId": 2, "feedback": []}])
    cur = photo(spark, [{"instanceId_objectId": o} for o in (1, 2, 3)])
    got = {r.instanceId_objectId: r.knownLike for r in categories.known_like(cur, collapse.dedup_log(hist)).collect()}
    assert got == {1: 1, 2: 0, 3: -1}


def test_collapse_texts_same_time_takes_maximum(spark):
    df = feed(spark, [{"audit_timestamp": 1, "feedback": ["Clicked"]}, {"audit_timestamp": 1, "feedback": []},
                      {"audit_timestamp": 2, "feedback": ["Disliked"]}])
    r = collapse.collapse_texts(df).first()
    assert (r.isClicked, r.isDisLiked, r.userObjectTimes) == (1, 0, 3)


def test_image_counts_every_element_and_liked_train_rows(spark):
    df = photo(spark, [{"ImageId": ["a", "a", "b"], "feedback": ["Liked"]},
                       {"ImageId": ["b"], "feedback": ["Liked"], "split": "test"}, {"ImageId": None}])
    got = {r.hash: (r.imagePopulation, r.imageLikedPopulation) for r in categories.image_counts(df).collect()}
    assert got == {"a": (2, 2), "b": (2, 1)}


def test_project_impressions_short_names_and_submit_flags(spark):
    from feedrank.operators.project import project_impressions, union_sources
    df = feed(spark, [{"feedback": ["Liked", "Unliked"]}, {"feedback": None}])
    out = project_impressions(df, "collab")
    assert {"userId", "objectId", "ownerId", "device", "showAt", "createdAt", "images", "objectType", "sex"} <= set(out.columns)
    assert sorted((r.isLiked, r.isUnLiked) for r in out.collect()) == [(0, 0), (1, 1)]
    assert {r.isLiked for r in project_impressions(df, "collab", submit=True).collect()} == {0}
    both = union_sources(df.select("instanceId_userId"), df.select("instanceId_userId", "split"))
    assert both.count() == 4 and both.where("split IS NULL").count() == 2
