"""Wide feature tables, one row per collapsed impression of the current slice.

Each table is the collapsed current rows plus statistics from the history slice (labelled
days before current, so current feedback never leaks into them) and the all slice (label-free
counts that may include current). Statistics that share a key are built as one table. They are
gathered on a narrow table of keys, so the wide current rows are joined once.

The collab table also carries look-ahead columns (next counters, next distinct values, counter
ranges and session sizes) that read later rows of the current slice; ``lookahead=False`` drops them
for live serving.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import SIGNALS, has_reaction, zero_if_null
from feedrank.functions.scalars import array_features, calendar_features, text_flags, time_deltas
from feedrank.operators import categories, collapse, derived, sequences, splits, stats
from feedrank.plans.common import DEVICE, OBJECT, OWNER, TS, USER, table
from feedrank.session import cut, fresh_dir, stored
from feedrank.sources.labels import image_classes_by_hash

log = logging.getLogger(__name__)

AUTHOR = "metadata_authorId"


#: Statistics tables that are computed at the same time.
TABLES_AT_A_TIME = 4


def _merge(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Outer-join statistic tables that share ``keys`` into one table; keys compare
    null-safely, so a null key (an unknown author, say) stays one row."""

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
        cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
        out = a.join(b, cond, "full")
        return out.withColumns({k: F.coalesce(F.col(k), F.col(f"_r_{k}")) for k in keys}).drop(
            *[f"_r_{k}" for k in keys])

    return reduce(join, tables)


def _attach_all(df: DataFrame, groups: list[tuple[list[DataFrame], list[str], dict]]) -> DataFrame:
    """Attach each key's fused statistics table.

    Statistics are gathered on a table of row numbers and keys alone, narrow tables first, and the wide rows
    are joined once, at the end. Each statistics table is checkpointed, so the plan is a chain of joins over
    materialised tables. The tables do not depend on each other, so several are computed at a time.
    """
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()), "feature-rows")
    keyed = list(dict.fromkeys(k for _, keys, _ in groups for k in keys))
    found = rows.select("_row", *keyed)
    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        tables = pool.map(inheritable_thread_target(df.sparkSession)(lambda group: cut(_merge(*group[:2]))), groups)
        merged = [(table, keys, defaults) for table, (_, keys, defaults) in zip(tables, groups, strict=True)]
    for table, keys, defaults in sorted(merged, key=lambda m: len(m[0].columns)):
        found = stats.attach(found, table, keys, defaults)
    named = rows.columns + [c for table, keys, _ in merged for c in table.columns if c not in keys]
    return rows.join(found.drop(*keyed), "_row").select(*[c for c in named if c != "_row"])


def _rows_per(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _distinct_per(df: DataFrame, key: str, other: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count_distinct(other).alias(name))


def _zeros(*names: str) -> dict:
    return {n: 0 for n in names}


def _profile(log: DataFrame, classes: DataFrame, entity: str, prefix: str, count_name: str) -> DataFrame:
    return categories.image_class_profile(categories.first_image_pairs(log, entity), classes, entity, prefix, count_name)


PROFILE_DEFAULTS = {"Cat": -1, "CatPercent": 0.0, "Cat2": -1, "CatPercent2": 0.0}


def _profile_defaults(prefix: str, count_name: str) -> dict:
    return {count_name: 0, **{f"{prefix}{k}": v for k, v in PROFILE_DEFAULTS.items()}}


def collab_features(log: DataFrame, topics: DataFrame, classes: DataFrame, mode: str = "ForTest",
                    lookahead: bool = True) -> DataFrame:
    """The collab track's feature table (about 150 columns)."""
    days = splits.training_days(log)
    sl = splits.slices(log, mode, days)
    hist, cur, allr = sl["history"], sl["current"], sl["all"]
    allr_t = categories.with_topic(allr, topics)
    carry = [c for c in log.columns if c not in collapse.IMPRESSION_KEY + ["feedback", "day", "split"]]
    rows = collapse.collapse_collab(cur, carry=carry)
    rows = rows.drop("audit_timestamp").withColumnRenamed("showAt", TS)
    rows = array_features(calendar_features(time_deltas(rows), 0))
    rows = categories.with_topic(rows, topics)
    rows = rows.withColumn("ageDays", F.expr("(audit_timestamp - metadata_createdAt) div 86400000"))

    # History is always inside the all slice, so history counts are conditional aggregates in
    # the same pass over the all slice: one aggregation per key.
    h = splits.slice_filters(log, mode, days)["history"]
    user_tables = [
        allr_t.groupBy(USER).agg(*stats.user_stat_aggs(), *stats.feedback_count_aggs(cond=h),
                                 *stats.liked_mean_aggs(cond=h), F.count_distinct("textCat").alias("userCatCount")),
        _profile(allr, classes, USER, "user", "userUniqueCatsCount"),
        _profile(hist.where(has_reaction("Liked")), classes, USER, "userLiked", "userUniqueCatsLikedCount"),
    ]
    owner_tables = [
        allr_t.groupBy(OWNER).agg(*stats.owner_stat_aggs(), stats.liked_count_agg("ownerLikedPopulation", h),
                                  F.count_distinct("textCat").alias("ownerCatCount")),
        _profile(allr, classes, OWNER, "owner", "ownerUniqueCatsCount"),
    ]
    object_tables = [stats.object_stats(allr), categories.object_image_class(cur, image_classes_by_hash_passthrough(classes))]
    author_tables = [allr.groupBy(AUTHOR).agg(*stats.author_stat_aggs(SIGNALS), stats.liked_count_agg("authorLikedPopulation", h))]

    def pair(keys, rows_name, liked_name, df=allr):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_name), stats.liked_count_agg(liked_name, h))

    out = _attach_all(rows, [
        (user_tables, [USER], {**_zeros("userTrainPopulation", "userLikedPopulation", "userDisLikedPopulation",
                                        "userClickedPopulation", "userUnlikedPopulation", "userResharedPopulation"),
                               **{f"userLikedMean_{n}": 0.0 for n, _ in SIGNALS[:5]},
                               "userLikedMean_metadata_numPolls": 0.0, "userCatCount": -1,
                               **_profile_defaults("user", "userUniqueCatsCount"),
                               **_profile_defaults("userLiked", "userUniqueCatsLikedCount")}),
        (owner_tables, [OWNER], {"ownerLikedPopulation": 0, "ownerCatCount": -1,
                                 **_profile_defaults("owner", "ownerUniqueCatsCount")}),
        (object_tables, [OBJECT], {}),
        (author_tables, [AUTHOR], {"authorLikedPopulation": 0}),
        ([pair([USER, OWNER], "userOwnerPopulation", "userOwnerLikedPopulation")], [USER, OWNER],
         {"userOwnerLikedPopulation": 0}),
        ([pair([USER, DEVICE], "userDevicePopulation", "userDeviceLikedPopulation")], [USER, DEVICE],
         {"userDevicePopulation": 0, "userDeviceLikedPopulation": 0}),
        ([stats.object_age_counts(allr)], [OBJECT, "ageDays"], {"objectDayPopulation": 0}),
        ([pair([USER, "textCat"], "userCatPopulation", "userCatLikedPopulation", allr_t)], [USER, "textCat"],
         {"userCatPopulation": 0, "userCatLikedPopulation": 0}),
        ([stats.pair_counts(allr_t, (OWNER, "textCat"), "ownerCatPopulation")], [OWNER, "textCat"],
         {"ownerCatPopulation": 0}),
        *([([sequences.feed_sessions(allr).drop("userObjectFeedIndex")], [USER, OBJECT], {"userObjectFeedSize": 0})]
          if lookahead else []),
    ])
    if lookahead:
        out = out.join(cut(_collab_lookahead(rows)), [USER, OBJECT], "left")
    return out.drop("ageDays")


def image_classes_by_hash_passthrough(classes: DataFrame) -> DataFrame:
    """Accept either raw class rows (with ``path``) or an already keyed (hash, clazz, score) table."""
    return image_classes_by_hash(classes) if "path" in classes.columns else classes


def _collab_lookahead(rows: DataFrame) -> DataFrame:
    """Next values and ranges per user and post, computed on a narrow projection of the collapsed
    current rows. All devices on which a user saw a post share the values of the latest showing."""
    counters = {"auditweights_numShows": "auditweights_numShows", "auditweights_numLikes": "auditweights_numLikes",
                "auditweights_numDislikes": "auditweights_numDislikes", "auditweights_ctr_high": "auditweights_ctr_high"}
    zero = {c: zero_if_null(c) for c in list(counters) + ["userOwnerCounters_CREATE_LIKE",
                                                          "userOwnerCounters_USER_FEED_REMOVE", "auditweights_ctr_gender"]}
    base = rows.select(*collapse.IMPRESSION_KEY, TS, *[e.alias(f"_z_{c}") for c, e in zero.items()],
                       F.coalesce(F.col("user_gender"), F.lit(0)).alias("_sex"))
    order = [TS, USER, DEVICE, "_z_auditweights_numShows"]
    out = sequences.next_counters(base, {f"{c}Next": f"_z_{c}" for c in counters}, order=order)
    for c in ("userOwnerCounters_CREATE_LIKE", "userOwnerCounters_USER_FEED_REMOVE"):
        out = sequences.next_distinct_value(out, [USER, OWNER], f"_z_{c}", f"{c}Next")
    out = sequences.value_successor(out, [OBJECT, "_sex"], [TS, USER, DEVICE, "_z_auditweights_ctr_gender"],
                                    "_z_auditweights_ctr_gender", "auditweights_ctr_genderNext")
    rng = stats.counter_range(rows).select(
        OBJECT, *[F.col(f"{n}{m}").alias(f"auditweights_{n}{m}") for n in ("numShows", "numLikes", "numDislikes")
                  for m in ("Max", "Min")])
    values = [c for c in out.columns if c.endswith("Next")]
    latest = F.max(F.struct(TS, DEVICE, OWNER, *values)).alias("_latest")
    return out.groupBy(USER, OBJECT).agg(latest).select(USER, OBJECT, *[f"_latest.{c}" for c in values]).join(rng, OBJECT, "left")


def collab_feature_table(spark: SparkSession, data_dir: str, mode: str = "ForTest",
                         lookahead: bool = True) -> DataFrame:
    """Collab feature table of ``mode``'s current slice (``lookahead=False`` for serving)."""
    return collab_features(table(spark, data_dir, "feed_shows"), table(spark, data_dir, "post_topics"),
                           image_classes_by_hash(table(spark, data_dir, "image_classes")), mode, lookahead)


def collab_lookahead_free_table(spark: SparkSession, data_dir: str, mode: str = "ForTest") -> DataFrame:
    """Collab feature table for serving: no column tells what happened after the showing."""
    return collab_feature_table(spark, data_dir, mode, lookahead=False)


LIKED_DAYPARTS = [f"userLiked{p}Objects" for p in stats.DAY_PARTS]


def _dayparts(all_rows: DataFrame, history: DataFrame) -> list[DataFrame]:
    """Rows per day part over all rows, and liked rows per day part over history alone."""
    return [stats.daypart_counts(all_rows, 3).drop(*LIKED_DAYPARTS), stats.daypart_counts(history, 3).select(USER, *LIKED_DAYPARTS)]


def image_features(log: DataFrame, collab_log: DataFrame, classes: DataFrame, mode: str = "ForTest") -> DataFrame:
    """The photo track's feature table (about 75 columns). History and all are deduplicated
    to the latest showing per (user, post, device, owner) before counting."""
    sl = splits.slices(log, mode, submit_days=14)
    carry = ["split", "day", "ImageId", "metadata_createdAt"]
    hist = collapse.dedup_log(sl["history"], carry=carry)
    allr = collapse.dedup_log(sl["all"], carry=carry)
    cur = sl["current"]
    rows = collapse.collapse_images(cur, carry=["metadata_createdAt", "ImageId"])
    rows = rows.withColumnRenamed("showAt", TS)
    rows = array_features(calendar_features(time_deltas(rows.withColumns({
        "membership_joinDate": F.lit(None).cast("long"), "auditweights_ageMs": F.lit(None).cast("double"),
        "metadata_options": F.lit(None).cast("array<string>")})), 3)).drop(
        "membership_joinDate", "auditweights_ageMs", "metadata_options", "joinAgo", "showDelay2", "IS_EXTERNAL_SHARE")
    rows = rows.withColumn("ageDays", F.expr("(audit_timestamp - metadata_createdAt) div 86400000"))
    collab_train = collab_log.where(F.col("split") == "train")
    # Likes come from history alone: the current slice's reactions are what a model predicts.
    img_counts = [categories.image_counts(allr).drop("imageLikedPopulation").withColumnRenamed("hash", "firstImage"),
                  categories.image_counts(hist).drop("imagePopulation").withColumnRenamed("hash", "firstImage")]
    def liked_hist(keys, name):
        return stats.liked_counts(hist, keys, name)

    out = _attach_all(rows, [
        ([_rows_per(allr, USER, "userPopulation"), _distinct_per(allr, USER, OWNER, "userOwnersCount"),
          stats.user_feedback_counts(hist, {"userLikedPopulation": "Liked", "userDisLikedPopulation": "Disliked",
                                            "userClickedPopulation": "Clicked", "userUnLikedPopulation": "Unliked",
                                            "userResharedPopulation": "ReShared"}),
          *_dayparts(allr, hist),
          _profile(allr, classes, USER, "user", "userUniqueCatsCount"),
          _profile(hist.where(has_reaction("Liked")), classes, USER, "userLiked", "userUniqueCatsLikedCount")], [USER],
         {**_zeros("userTrainPopulation", "userLikedPopulation", "userDisLikedPopulation", "userClickedPopulation",
                   "userUnLikedPopulation", "userResharedPopulation", *LIKED_DAYPARTS),
          **_profile_defaults("user", "userUniqueCatsCount"),
          **_profile_defaults("userLiked", "userUniqueCatsLikedCount")}),
        ([_rows_per(allr, OWNER, "ownerPopulation"), _distinct_per(allr, OWNER, USER, "ownerUsersCount"),
          liked_hist([OWNER], "ownerLikedPopulation"),
          _profile(allr, classes, OWNER, "owner", "ownerUniqueCatsCount"),
          stats.owner_audience(collab_train)], [OWNER],
         {"ownerLikedPopulation": 0, **_profile_defaults("owner", "ownerUniqueCatsCount"),
          "ownerCollabGender": 0.5, "ownerCollabRegionSize": 0.0, "collab_auditweights_ctr_gender": 0.0,
          "collab_auditweights_svd_spark": 0.0, "collab_auditweights_svd_sparkSTD": 0.0,
          "collab_auditweights_userOwner_CREATE_LIKE": 0.0, "collab_auditweights_userOwner_CREATE_LIKESTD": 0.0}),
        ([_rows_per(allr, OBJECT, "objectPopulation"), allr.groupBy(OBJECT).agg(F.count_distinct(USER).alias("objectUsersCount")),
          categories.object_image_class(cur, classes)], [OBJECT], {}),
        ([stats.pair_counts(allr), liked_hist([USER, OWNER], "userOwnerLikedPopulation")], [USER, OWNER],
         {"userOwnerLikedPopulation": 0}),
        ([stats.pair_counts(allr, (USER, DEVICE), "userDevicePopulation"),
          liked_hist([USER, DEVICE], "userDeviceLikedPopulation")], [USER, DEVICE],
         {"userDevicePopulation": 0, "userDeviceLikedPopulation": 0}),
        ([stats.object_age_counts(allr)], [OBJECT, "ageDays"], {"objectDayPopulation": 0}),
        (img_counts, ["firstImage"], {"imagePopulation": 0, "imageLikedPopulation": 0}),
        ([categories.known_like(cur, hist)], [USER, OBJECT], {"knownLike": -1}),
        ([sequences.feed_sessions(allr)], [USER, OBJECT], {"userObjectFeedSize": 0, "userObjectFeedIndex": 0}),
    ])
    return out.drop("ageDays", "ImageId")


def image_feature_table(spark: SparkSession, data_dir: str, mode: str = "ForTest") -> DataFrame:
    """Photo feature table of ``mode``'s current slice."""
    return image_features(table(spark, data_dir, "photo_shows"), table(spark, data_dir, "feed_shows"),
                          image_classes_by_hash(table(spark, data_dir, "image_classes")), mode)


def text_features(log: DataFrame, collab_log: DataFrame, texts: DataFrame, topics: DataFrame,
                  mode: str = "ForTest") -> DataFrame:
    """The note track's feature table (about 65 columns)."""
    sl = splits.slices(log, mode, submit_days=14)
    carry = ["split", "day", "metadata_createdAt"]
    hist = collapse.dedup_log(sl["history"], carry=carry)
    allr = collapse.dedup_log(sl["all"], carry=carry)
    cur = sl["current"]
    rows = collapse.collapse_texts(cur, carry=[OWNER, DEVICE, "metadata_createdAt"]).withColumnRenamed("showAt", TS)
    rows = calendar_features(rows.withColumn("showDelay", F.col(TS) - F.col("metadata_createdAt")), 3)
    rows = categories.post_topics(rows, topics)
    rows = rows.withColumn("ageDays", F.expr("(audit_timestamp - metadata_createdAt) div 86400000"))
    allr_t = categories.with_topic(allr, topics, "k120")
    hist_t = categories.with_topic(hist, topics, "k120")
    collab_train = collab_log.where(F.col("split") == "train")
    txt = texts.groupBy("objectId").agg(
        F.count(F.lit(1)).alias("objectFixetTimes"),
        F.min(F.struct(F.col("text").isNull().alias("_n"), F.col("text"), F.col("preprocessed"))).alias("_p"))
    txt = text_flags(txt.select(F.col("objectId").alias(OBJECT), "objectFixetTimes",
                                F.coalesce(F.size("_p.preprocessed"), F.lit(0)).alias("tokensN"),
                                F.col("_p.text").alias("text"))).drop("text")
    def liked_hist(keys, name):
        return stats.liked_counts(hist, keys, name)

    out = _attach_all(rows, [
        ([_rows_per(allr, USER, "userPopulation"), allr.groupBy(USER).agg(F.count_distinct(OWNER).alias("userOwnersCount")),
          stats.user_feedback_counts(hist, {"userLikedPopulation": "Liked", "userDisLikedPopulation": "Disliked",
                                            "userClickedPopulation": "Clicked", "userUnLikedPopulation": "Unliked",
                                            "userResharedPopulation": "ReShared"}),
          *_dayparts(allr, hist), categories.topic_diversity(allr_t, USER, "userCatCount")], [USER],
         {**_zeros("userTrainPopulation", "userLikedPopulation", "userDisLikedPopulation", "userClickedPopulation",
                   "userUnLikedPopulation", "userResharedPopulation", *LIKED_DAYPARTS), "userCatCount": -1}),
        ([_rows_per(allr, OWNER, "ownerPopulation"), allr.groupBy(OWNER).agg(F.count_distinct(USER).alias("ownerUsersCount")),
          liked_hist([OWNER], "ownerLikedPopulation"), categories.topic_diversity(allr_t, OWNER, "ownerCatCount"),
          stats.owner_audience(collab_train)], [OWNER],
         {"ownerLikedPopulation": 0, "ownerCatCount": -1, "ownerCollabGender": 0.5, "ownerCollabRegionSize": 0.0,
          "collab_auditweights_ctr_gender": 0.0, "collab_auditweights_svd_spark": 0.0,
          "collab_auditweights_svd_sparkSTD": 0.0, "collab_auditweights_userOwner_CREATE_LIKE": 0.0,
          "collab_auditweights_userOwner_CREATE_LIKESTD": 0.0}),
        ([_rows_per(allr, OBJECT, "objectPopulation"), allr.groupBy(OBJECT).agg(F.count_distinct(USER).alias("objectUsersCount")),
          txt], [OBJECT], _zeros("objectFixetTimes", "tokensN", "hasUrl", "hasOk")),
        ([stats.pair_counts(allr), liked_hist([USER, OWNER], "userOwnerLikedPopulation")], [USER, OWNER],
         {"userOwnerLikedPopulation": 0}),
        ([stats.pair_counts(allr, (USER, DEVICE), "userDevicePopulation"),
          liked_hist([USER, DEVICE], "userDeviceLikedPopulation")], [USER, DEVICE],
         {"userDevicePopulation": 0, "userDeviceLikedPopulation": 0}),
        ([stats.object_age_counts(allr)], [OBJECT, "ageDays"], {"objectDayPopulation": 0}),
        ([categories.topic_counts(allr_t).drop("userCatLikedPopulation"),
          stats.liked_counts(hist_t, [USER, "textCat"], "userCatLikedPopulation")], [USER, "textCat"],
         {"userCatPopulation": 0, "userCatLikedPopulation": 0}),
        ([stats.pair_counts(allr_t, (OWNER, "textCat"), "ownerCatPopulation")], [OWNER, "textCat"],
         {"ownerCatPopulation": 0}),
        ([categories.known_like(cur, hist)], [USER, OBJECT], {"knownLike": -1}),
        ([sequences.feed_sessions(allr).drop("userObjectFeedIndex")], [USER, OBJECT], {"userObjectFeedSize": 0}),
    ])
    return out.drop("ageDays")


def text_feature_table(spark: SparkSession, data_dir: str, mode: str = "ForTest") -> DataFrame:
    """Note feature table of ``mode``'s current slice."""
    return text_features(table(spark, data_dir, "note_shows"), table(spark, data_dir, "feed_shows"),
                         table(spark, data_dir, "post_texts"), table(spark, data_dir, "post_topics"), mode)


def model_matrix(spark: SparkSession, data_dir: str, mode: str = "ForTest", keep: list[str] | None = None) -> DataFrame:
    """The model's 169 columns of the collab feature table with its derived rates, deviations, ratios
    and deltas; nulls and NaN filled with -999.

    Names of table columns found in no column list are logged and written as a text file.
    """
    wide = derived.derived_features(collab_feature_table(spark, data_dir, mode))
    unlisted = derived.unlisted_columns(wide)
    log.warning("columns in no column list: %s", unlisted)
    spark.createDataFrame([(c,) for c in unlisted], "value string").coalesce(1).write.text(fresh_dir(spark, "unlisted-columns"))
    return derived.model_matrix(wide, keep)


def user_activity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """33-value activity vector per user from the photo feature tables of the last labelled
    week and of the test days."""
    from feedrank.operators.vectors import user_activity_vector
    rows = image_feature_table(spark, data_dir, "ForTest").unionByName(
        image_feature_table(spark, data_dir, "ForSubmit"), allowMissingColumns=True)
    return user_activity_vector(rows)


def user_feedback_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """58-value vector per user over the labelled photo rows (users with two or more rows)."""
    from feedrank.operators.vectors import user_feedback_vector
    history = table(spark, data_dir, "photo_shows").where(F.col("split") == "train")
    return user_feedback_vector(history, image_classes_by_hash(table(spark, data_dir, "image_classes")))
