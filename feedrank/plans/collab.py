"""Collab-track jobs over ``feed_shows``: slices, flags, collapses and keyed statistics.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import REACTIONS, reaction_flag, zero_if_null
from feedrank.functions.scalars import array_features as _array_features
from feedrank.functions.scalars import time_deltas as _time_deltas
from feedrank.operators import collapse, ranking, splits, stats
from feedrank.plans.common import DEVICE, OBJECT, OWNER, TS, USER, row_key, table, train_rows


def owner_affinity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's posts of the last seven training days by past liking of their owner.

    affinity = (liked history rows of the user-owner pair) / (all rows of the pair), where
    history is the training days before the last seven and "all" is every training day.
    Rank is the 1-based position in the user's list, affinity descending, smaller post first.
    """
    log = train_rows(spark, data_dir)
    sl = splits.slices(log, "ForTest")
    shown = stats.pair_counts(sl["all"], (USER, OWNER), "shown")
    liked = stats.liked_counts(sl["history"], [USER, OWNER], "liked")
    current = sl["current"].select(USER, OBJECT, OWNER).distinct()
    scored = (current.join(shown, [USER, OWNER]).join(liked, [USER, OWNER], "left")
              .withColumn("affinity", F.coalesce(F.col("liked"), F.lit(0)) / F.col("shown")))
    ranked = ranking.ranked_positions(scored, "affinity")
    return ranked.select(USER, OBJECT, OWNER, "affinity", F.col("rank").cast("int"))


OWNER_AFFINITY_RANKING_SQL = """
WITH d AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT day FROM feed_shows WHERE split = 'train')),
t AS (SELECT f.*, d.i, d.n FROM feed_shows f JOIN d USING (day) WHERE f.split = 'train'),
shown AS (SELECT instanceId_userId u, metadata_ownerId o, count(*) AS shown FROM t GROUP BY 1, 2),
liked AS (SELECT instanceId_userId u, metadata_ownerId o, count(*) AS liked FROM t
          WHERE i < n - 7 AND coalesce(list_contains(feedback, 'Liked'), false) GROUP BY 1, 2),
cur AS (SELECT DISTINCT instanceId_userId, instanceId_objectId, metadata_ownerId FROM t WHERE i >= n - 7),
s AS (SELECT c.*, coalesce(l.liked, 0)::DOUBLE / s.shown AS affinity FROM cur c
      JOIN shown s ON s.u = c.instanceId_userId AND s.o = c.metadata_ownerId
      LEFT JOIN liked l ON l.u = c.instanceId_userId AND l.o = c.metadata_ownerId)
SELECT *, CAST(row_number() OVER (PARTITION BY instanceId_userId ORDER BY affinity DESC, instanceId_objectId) AS INT) AS rank
FROM s
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last day of the history, current and all slices of every mode."""
    return splits.split_summary(table(spark, data_dir, "feed_shows"))


def feedback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-named impression rows with 0/1 reaction flags."""
    log = table(spark, data_dir, "feed_shows")
    return log.select(F.col(USER).alias("userId"), F.col(OBJECT).alias("objectId"), F.col(OWNER).alias("ownerId"),
                      F.col(DEVICE).alias("device"), F.col(TS).alias("showAt"),
                      *[reaction_flag(k).alias(name) for name, k in REACTIONS.items()])


def _flag_sql(kind: str) -> str:
    return f"CAST(coalesce(list_contains(feedback, '{kind}'), false) AS INT)"


FEEDBACK_FLAGS_SQL = f"""
SELECT instanceId_userId AS userId, instanceId_objectId AS objectId, metadata_ownerId AS ownerId,
       audit_clientType AS device, audit_timestamp AS showAt,
       {_flag_sql('Liked')} AS isLiked, {_flag_sql('Disliked')} AS isDisLiked, {_flag_sql('Unliked')} AS isUnLiked,
       {_flag_sql('ReShared')} AS isReShared, {_flag_sql('Clicked')} AS isClicked
FROM feed_shows
"""


def collapse_collab(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post, owner, user, device) with merged flags and showing counts."""
    return collapse.collapse_collab(table(spark, data_dir, "feed_shows"))


COLLAPSE_COLLAB_SQL = f"""
SELECT instanceId_objectId, metadata_ownerId, instanceId_userId, audit_clientType,
  max({_flag_sql('Liked')}) AS isLiked, max({_flag_sql('Disliked')}) AS isDisLiked,
  max({_flag_sql('Unliked')}) AS isUnLiked, max({_flag_sql('ReShared')}) AS isReShared,
  count(*) AS userObjectTimes,
  coalesce(max(CASE WHEN list_contains(feedback, 'Liked') THEN audit_timestamp END), max(audit_timestamp)) AS showAt
FROM feed_shows GROUP BY 1, 2, 3, 4
"""


def object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: showings, distinct viewers and null-as-zero means of seven ranking signals."""
    return stats.object_stats(table(spark, data_dir, "feed_shows"))


def _means_sql(prefix: str) -> str:
    from feedrank.functions.columns import SIGNALS
    return ", ".join(f"avg(coalesce({src}, 0)) AS {prefix}Mean_{name}" for name, src in SIGNALS)


OBJECT_STATS_SQL = f"""
SELECT instanceId_objectId, count(*) AS objectPopulation, count(DISTINCT instanceId_userId) AS objectUsersCount,
  {_means_sql('object')}
FROM feed_shows GROUP BY 1
"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: showings, distinct owners, signal means, membership states and poll share."""
    return stats.user_stats(table(spark, data_dir, "feed_shows"))


USER_STATS_SQL = f"""
SELECT instanceId_userId, count(*) AS userPopulation, count(DISTINCT metadata_ownerId) AS userOwnersCount,
  {_means_sql('user')},
  count(DISTINCT membership_status) + max(CASE WHEN membership_status IS NULL THEN 1 ELSE 0 END) AS userCounts_membership_status,
  avg(CASE WHEN metadata_numPolls > 0 THEN 1.0 ELSE 0.0 END) AS userMean_metadata_numPolls
FROM feed_shows GROUP BY 1
"""


def owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: showings, distinct viewers and authors, and signal means."""
    return stats.owner_stats(table(spark, data_dir, "feed_shows"))


OWNER_STATS_SQL = f"""
SELECT metadata_ownerId, count(*) AS ownerPopulation, count(DISTINCT instanceId_userId) AS ownerUsersCount,
  count(DISTINCT metadata_authorId) + max(CASE WHEN metadata_authorId IS NULL THEN 1 ELSE 0 END) AS ownerCount_authors,
  {_means_sql('owner')}
FROM feed_shows GROUP BY 1
"""


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: showings, distinct viewers and owners, and the mean click-rate signal."""
    return stats.author_stats(table(spark, data_dir, "feed_shows"))


AUTHOR_STATS_SQL = """
SELECT metadata_authorId, count(*) AS authorPopulation, count(DISTINCT instanceId_userId) AS authorUsersCount,
  count(DISTINCT metadata_ownerId) AS authorCount_owners, avg(coalesce(auditweights_ctr_high, 0)) AS authorMean_auditweights_ctr_high
FROM feed_shows GROUP BY 1
"""


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showings per (user, owner)."""
    return stats.pair_counts(table(spark, data_dir, "feed_shows"))


PAIR_COUNTS_SQL = """
SELECT instanceId_userId, metadata_ownerId, count(*) AS userOwnerPopulation FROM feed_shows GROUP BY 1, 2
"""


def object_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showings per (post, whole days of age at show time)."""
    return stats.object_age_counts(table(spark, data_dir, "feed_shows"))


OBJECT_AGE_COUNTS_SQL = """
SELECT instanceId_objectId, CAST(trunc((audit_timestamp - metadata_createdAt) / 86400000.0) AS BIGINT) AS ageDays,
  count(*) AS objectDayPopulation FROM feed_shows GROUP BY 1, 2
"""


def user_feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: labelled rows and rows with each reaction."""
    return stats.user_feedback_counts(train_rows(spark, data_dir))


def _count_sql(kind: str) -> str:
    return f"CAST(count_if(coalesce(list_contains(feedback, '{kind}'), false)) AS BIGINT)"


USER_FEEDBACK_COUNTS_SQL = f"""
SELECT instanceId_userId, count(*) AS userTrainPopulation, {_count_sql('Liked')} AS userLikedPopulation,
  {_count_sql('Disliked')} AS userDisLikedPopulation, {_count_sql('Clicked')} AS userClickedPopulation,
  {_count_sql('Unliked')} AS userUnlikedPopulation, {_count_sql('ReShared')} AS userResharedPopulation
FROM feed_shows WHERE split = 'train' GROUP BY 1
"""


def liked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked labelled showings per (user, device)."""
    return stats.liked_counts(train_rows(spark, data_dir), [USER, DEVICE], "userDeviceLikedPopulation")


LIKED_COUNTS_SQL = f"""
SELECT instanceId_userId, audit_clientType, {_count_sql('Liked')} AS userDeviceLikedPopulation
FROM feed_shows WHERE split = 'train' GROUP BY 1, 2
"""


def user_owner_liked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked labelled showings per (user, owner)."""
    return stats.liked_counts(train_rows(spark, data_dir), [USER, OWNER], "userOwnerLikedPopulation")


USER_OWNER_LIKED_COUNTS_SQL = f"""
SELECT instanceId_userId, metadata_ownerId, {_count_sql('Liked')} AS userOwnerLikedPopulation
FROM feed_shows WHERE split = 'train' GROUP BY 1, 2
"""


def user_liked_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: signal means and poll share over liked labelled rows (0.0 without likes)."""
    return stats.user_liked_means(train_rows(spark, data_dir))


def _liked_means_sql() -> str:
    from feedrank.functions.columns import SIGNALS
    lk = "coalesce(list_contains(feedback, 'Liked'), false)"
    cols = [f"coalesce(avg(CASE WHEN {lk} THEN coalesce({src}, 0) END), 0.0) AS userLikedMean_{name}"
            for name, src in SIGNALS[:5]]
    cols.append(f"coalesce(avg(CASE WHEN {lk} THEN (CASE WHEN metadata_numPolls > 0 THEN 1.0 ELSE 0.0 END) END), 0.0)"
                " AS userLikedMean_metadata_numPolls")
    return ", ".join(cols)


USER_LIKED_MEANS_SQL = f"""
SELECT instanceId_userId, {_liked_means_sql()} FROM feed_shows WHERE split = 'train' GROUP BY 1
"""


def owner_like_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: all showings, liked labelled showings and their ratio."""
    return stats.owner_like_rates(table(spark, data_dir, "feed_shows"))


OWNER_LIKE_RATES_SQL = """
SELECT metadata_ownerId, count(*) AS ownerPopulation,
  CAST(count_if(split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)) AS BIGINT) AS ownerLikedPopulation,
  count_if(split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)) / count(*) AS f7
FROM feed_shows GROUP BY 1
"""


def rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: liked, disliked and clicked labelled rows over all the user's rows."""
    return stats.rate_features(table(spark, data_dir, "feed_shows"))


RATE_FEATURES_SQL = """
SELECT instanceId_userId,
  count_if(split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)) / count(*) AS f1,
  count_if(split = 'train' AND coalesce(list_contains(feedback, 'Disliked'), false)) / count(*) AS f2,
  count_if(split = 'train' AND coalesce(list_contains(feedback, 'Clicked'), false)) / count(*) AS f3
FROM feed_shows GROUP BY 1
"""


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows tagged train (before the cutoff) or valid (from it on)."""
    return splits.time_holdout(table(spark, data_dir, "feed_shows")).select(USER, OBJECT, TS, "part")


TIME_HOLDOUT_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_timestamp,
  CASE WHEN audit_timestamp < 1521500000000 THEN 'train' ELSE 'valid' END AS part
FROM feed_shows WHERE split = 'train'
"""


def training_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the model label (liked and not unliked before the cutoff)."""
    return splits.training_label(table(spark, data_dir, "feed_shows")).select(USER, OBJECT, TS, "label")


TRAINING_LABEL_SQL = f"""
SELECT instanceId_userId, instanceId_objectId, audit_timestamp,
  CAST(CASE WHEN audit_timestamp < 1521500000000 THEN greatest({_flag_sql('Liked')} - {_flag_sql('Unliked')}, 0)
       ELSE {_flag_sql('Liked')} END AS INT) AS label
FROM feed_shows WHERE split = 'train'
"""


def time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: show delay, time since joining the owner, and logged age minus show delay."""
    return row_key(_time_deltas(table(spark, data_dir, "feed_shows")), ["showDelay", "joinAgo", "showDelay2"])


TIME_DELTAS_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp,
  audit_timestamp - metadata_createdAt AS showDelay,
  audit_timestamp - coalesce(membership_joinDate, 0) AS joinAgo,
  coalesce(auditweights_ageMs, 0) - (audit_timestamp - metadata_createdAt) AS showDelay2
FROM feed_shows
"""


def array_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: image count, first image and the external-share flag."""
    return row_key(_array_features(table(spark, data_dir, "feed_shows")), ["imagesN", "firstImage", "IS_EXTERNAL_SHARE"])


ARRAY_FEATURES_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp,
  CAST(coalesce(len(ImageId), 0) AS INT) AS imagesN, ImageId[1] AS firstImage,
  CAST(coalesce(list_contains(metadata_options, 'IS_EXTERNAL_SHARE'), false) AS INT) AS IS_EXTERNAL_SHARE
FROM feed_shows
"""


def owner_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: audience gender share, largest region share, affinity means and deviations."""
    return stats.owner_audience(train_rows(spark, data_dir))


OWNER_AUDIENCE_SQL = """
WITH t AS (SELECT * FROM feed_shows WHERE split = 'train'),
r AS (SELECT metadata_ownerId, max(n) AS top FROM (SELECT metadata_ownerId, user_region, count(*) AS n FROM t GROUP BY 1, 2) GROUP BY 1)
SELECT metadata_ownerId, avg(CASE WHEN user_gender = 1 THEN 1.0 ELSE 0.0 END) AS ownerCollabGender,
  any_value(r.top) / count(*) AS ownerCollabRegionSize,
  avg(coalesce(auditweights_ctr_gender, 0)) AS collab_auditweights_ctr_gender,
  avg(coalesce(auditweights_svd_spark, 0)) AS collab_auditweights_svd_spark,
  stddev_pop(coalesce(auditweights_svd_spark, 0)) AS collab_auditweights_svd_sparkSTD,
  avg(coalesce(auditweights_userOwner_CREATE_LIKE, 0)) AS collab_auditweights_userOwner_CREATE_LIKE,
  stddev_pop(coalesce(auditweights_userOwner_CREATE_LIKE, 0)) AS collab_auditweights_userOwner_CREATE_LIKESTD
FROM t JOIN r USING (metadata_ownerId) GROUP BY 1
"""


def counter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: largest and smallest show, like and dislike counters over labelled rows."""
    return stats.counter_range(train_rows(spark, data_dir))


COUNTER_RANGE_SQL = """
SELECT instanceId_objectId,
  max(coalesce(auditweights_numShows, 0)) AS numShowsMax, min(coalesce(auditweights_numShows, 0)) AS numShowsMin,
  max(coalesce(auditweights_numLikes, 0)) AS numLikesMax, min(coalesce(auditweights_numLikes, 0)) AS numLikesMin,
  max(coalesce(auditweights_numDislikes, 0)) AS numDislikesMax, min(coalesce(auditweights_numDislikes, 0)) AS numDislikesMin
FROM feed_shows WHERE split = 'train' GROUP BY 1
"""


def attach_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-week rows with their user's history row and like counts (0 without history)."""
    log = train_rows(spark, data_dir)
    sl = splits.slices(log, "ForTest")
    counts = stats.user_feedback_counts(sl["history"], {"userLikedPopulation": "Liked"})
    out = stats.attach(row_key(sl["current"]), counts, [USER],
                       {"userTrainPopulation": 0, "userLikedPopulation": 0})
    return out.select(USER, OBJECT, DEVICE, TS, "userTrainPopulation", "userLikedPopulation")


ATTACH_HISTORY_STATS_SQL = """
WITH d AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT day FROM feed_shows WHERE split = 'train')),
t AS (SELECT f.*, d.i, d.n FROM feed_shows f JOIN d USING (day) WHERE f.split = 'train'),
h AS (SELECT instanceId_userId, count(*) AS p,
      CAST(count_if(coalesce(list_contains(feedback, 'Liked'), false)) AS BIGINT) AS l FROM t WHERE i < n - 7 GROUP BY 1)
SELECT c.instanceId_userId, c.instanceId_objectId, c.audit_clientType, c.audit_timestamp,
  coalesce(h.p, 0) AS userTrainPopulation, coalesce(h.l, 0) AS userLikedPopulation
FROM t c LEFT JOIN h USING (instanceId_userId) WHERE c.i >= c.n - 7
"""


def cap_per_user(spark: SparkSession, data_dir: str, n: int = 255) -> DataFrame:
    """Each user's earliest ``n`` labelled rows."""
    return row_key(ranking.cap_per_user(train_rows(spark, data_dir), n))


CAP_PER_USER_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp FROM feed_shows WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY instanceId_userId ORDER BY audit_timestamp, instanceId_objectId, audit_clientType) <= 255
"""


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's posts ordered by the best ``auditweights_svd`` of the pair (a stand-in score)."""
    test = table(spark, data_dir, "feed_shows").where(F.col("split") == "test")
    return ranking.ranked_lists(ranking.pair_scores(test, "auditweights_svd"))


RANKED_LISTS_SQL = """
WITH s AS (SELECT instanceId_userId, instanceId_objectId, max(auditweights_svd) AS s FROM feed_shows
           WHERE split = 'test' AND auditweights_svd IS NOT NULL GROUP BY 1, 2)
SELECT instanceId_userId, list(instanceId_objectId ORDER BY s DESC, instanceId_objectId) AS objects FROM s GROUP BY 1
"""


def mean_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: signal value minus the owner's, post's and user's null-as-zero means."""
    log = table(spark, data_dir, "feed_shows")
    own = stats.owner_stats(log).select(OWNER, "ownerMean_userOwnerCounters_CREATE_LIKE", "ownerMean_auditweights_svd_spark",
                                        "ownerMean_auditweights_ctr_gender", "ownerMean_auditweights_ctr_high")
    obj = stats.object_stats(log).select(OBJECT, "objectMean_userOwnerCounters_CREATE_LIKE",
                                         "objectMean_auditweights_ctr_high", "objectMean_auditweights_numLikes")
    usr = stats.user_stats(log).select(USER, "userMean_userOwnerCounters_CREATE_LIKE",
                                       "userMean_userOwnerCounters_USER_FEED_REMOVE")
    rows = log.select(USER, OBJECT, OWNER, DEVICE, TS, "userOwnerCounters_CREATE_LIKE", "userOwnerCounters_USER_FEED_REMOVE",
                      "auditweights_svd", "auditweights_ctr_gender", "auditweights_ctr_high", "auditweights_numLikes")
    j = rows.join(own, OWNER).join(obj, OBJECT).join(usr, USER)
    v = zero_if_null
    return j.select(
        USER, OBJECT, DEVICE, TS,
        (v("userOwnerCounters_CREATE_LIKE") - F.col("ownerMean_userOwnerCounters_CREATE_LIKE")).alias("ownerMean_CL_diff"),
        (v("userOwnerCounters_CREATE_LIKE") - F.col("objectMean_userOwnerCounters_CREATE_LIKE")).alias("objectMean_CL_diff"),
        (v("userOwnerCounters_CREATE_LIKE") - F.col("userMean_userOwnerCounters_CREATE_LIKE")).alias("userMean_CL_diff"),
        (v("userOwnerCounters_USER_FEED_REMOVE") - F.col("userMean_userOwnerCounters_USER_FEED_REMOVE")).alias("userMean_FR_diff"),
        (v("auditweights_svd") - F.col("ownerMean_auditweights_svd_spark")).alias("ownerMean_svd_diff"),
        (v("auditweights_ctr_gender") - F.col("ownerMean_auditweights_ctr_gender")).alias("ownerMean_ctr_gender_diff"),
        (v("auditweights_ctr_high") - F.col("ownerMean_auditweights_ctr_high")).alias("ownerMean_ctr_high_diff"),
        (v("auditweights_ctr_high") - F.col("objectMean_auditweights_ctr_high")).alias("objectMean_ctr_high_diff"),
        (v("auditweights_numLikes") - F.col("objectMean_auditweights_numLikes")).alias("objectMean_numLikes_diff"))


MEAN_DEVIATIONS_SQL = """
WITH o AS (SELECT metadata_ownerId, avg(coalesce(userOwnerCounters_CREATE_LIKE, 0)) ocl, avg(coalesce(auditweights_svd, 0)) osvd,
             avg(coalesce(auditweights_ctr_gender, 0)) ocg, avg(coalesce(auditweights_ctr_high, 0)) och FROM feed_shows GROUP BY 1),
p AS (SELECT instanceId_objectId, avg(coalesce(userOwnerCounters_CREATE_LIKE, 0)) pcl, avg(coalesce(auditweights_ctr_high, 0)) pch,
             avg(coalesce(auditweights_numLikes, 0)) pnl FROM feed_shows GROUP BY 1),
u AS (SELECT instanceId_userId, avg(coalesce(userOwnerCounters_CREATE_LIKE, 0)) ucl,
             avg(coalesce(userOwnerCounters_USER_FEED_REMOVE, 0)) ufr FROM feed_shows GROUP BY 1)
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp,
  coalesce(userOwnerCounters_CREATE_LIKE, 0) - ocl AS ownerMean_CL_diff,
  coalesce(userOwnerCounters_CREATE_LIKE, 0) - pcl AS objectMean_CL_diff,
  coalesce(userOwnerCounters_CREATE_LIKE, 0) - ucl AS userMean_CL_diff,
  coalesce(userOwnerCounters_USER_FEED_REMOVE, 0) - ufr AS userMean_FR_diff,
  coalesce(auditweights_svd, 0) - osvd AS ownerMean_svd_diff,
  coalesce(auditweights_ctr_gender, 0) - ocg AS ownerMean_ctr_gender_diff,
  coalesce(auditweights_ctr_high, 0) - och AS ownerMean_ctr_high_diff,
  coalesce(auditweights_ctr_high, 0) - pch AS objectMean_ctr_high_diff,
  coalesce(auditweights_numLikes, 0) - pnl AS objectMean_numLikes_diff
FROM feed_shows JOIN o USING (metadata_ownerId) JOIN p USING (instanceId_objectId) JOIN u USING (instanceId_userId)
"""


def counter_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled row: like, dislike and friend ratios and counters relative to the post's maxima.

    Any ratio with a zero denominator is -1.0.
    """
    from feedrank.functions.columns import ratio_or
    log = train_rows(spark, data_dir)
    rng = stats.counter_range(log).select(OBJECT, "numShowsMax", "numLikesMax")
    v = zero_if_null
    j = log.join(rng, OBJECT)
    shows, likes, dislikes = v("auditweights_numShows"), v("auditweights_numLikes"), v("auditweights_numDislikes")
    return j.select(
        USER, OBJECT, DEVICE, TS,
        ratio_or(likes, shows).alias("numLikes_percent"),
        ratio_or(dislikes, shows).alias("numDislikes_percent"),
        ratio_or(v("auditweights_friendLikes"), v("auditweights_friendLikes_actors")).alias("friendLikes_percent"),
        ratio_or(F.col("numLikesMax"), F.col("numShowsMax")).alias("objectIdLikesPercentMax"),
        ratio_or(shows, F.col("numShowsMax")).alias("objectIdShowsPart"),
        ratio_or(likes, F.col("numLikesMax")).alias("objectIdLikesPart"))


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN -1.0 ELSE ({num}) / ({den}) END"


COUNTER_RATIOS_SQL = f"""
WITH t AS (SELECT *, coalesce(auditweights_numShows, 0) s, coalesce(auditweights_numLikes, 0) l,
             coalesce(auditweights_numDislikes, 0) d, coalesce(auditweights_friendLikes, 0) fl,
             coalesce(auditweights_friendLikes_actors, 0) fa FROM feed_shows WHERE split = 'train'),
m AS (SELECT instanceId_objectId, max(s) sm, max(l) lm FROM t GROUP BY 1)
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp,
  {_ratio_sql('l', 's')} AS numLikes_percent, {_ratio_sql('d', 's')} AS numDislikes_percent,
  {_ratio_sql('fl', 'fa')} AS friendLikes_percent, {_ratio_sql('lm', 'sm')} AS objectIdLikesPercentMax,
  {_ratio_sql('s', 'sm')} AS objectIdShowsPart, {_ratio_sql('l', 'lm')} AS objectIdLikesPart
FROM t JOIN m USING (instanceId_objectId)
"""


def _with_topic(spark, data_dir):
    from feedrank.operators.categories import with_topic
    return with_topic(table(spark, data_dir, "feed_shows"), table(spark, data_dir, "post_topics"))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, post topic): showings and liked labelled showings; -1 marks posts without a topic."""
    from feedrank.operators.categories import topic_counts as _counts
    return _counts(_with_topic(spark, data_dir))


_TOPIC_SQL = """
tm AS (SELECT objectId, min(cluster) AS c FROM post_topics WHERE scheme = 'k70' GROUP BY 1),
ft AS (SELECT f.*, CAST(coalesce(tm.c, -1) AS INT) AS textCat FROM feed_shows f LEFT JOIN tm ON tm.objectId = f.instanceId_objectId)
"""

TOPIC_COUNTS_SQL = f"""
WITH {_TOPIC_SQL}
SELECT instanceId_userId, textCat, count(*) AS userCatPopulation,
  CAST(count_if(split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)) AS BIGINT) AS userCatLikedPopulation
FROM ft GROUP BY 1, 2
"""


def owner_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showings per (owner, post topic)."""
    return stats.pair_counts(_with_topic(spark, data_dir), (OWNER, "textCat"), "ownerCatPopulation")


OWNER_TOPIC_COUNTS_SQL = f"""
WITH {_TOPIC_SQL}
SELECT metadata_ownerId, textCat, count(*) AS ownerCatPopulation FROM ft GROUP BY 1, 2
"""


def topic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct post topics per user and per owner (-1 included)."""
    from feedrank.operators.categories import topic_diversity as _div
    log = _with_topic(spark, data_dir)
    users = _div(log, USER, "catCount").select(F.lit("user").alias("entity"), F.col(USER).alias("id"), "catCount")
    owners = _div(log, OWNER, "catCount").select(F.lit("owner").alias("entity"), F.col(OWNER).alias("id"), "catCount")
    return users.unionByName(owners)


TOPIC_DIVERSITY_SQL = f"""
WITH {_TOPIC_SQL}
SELECT 'user' AS entity, instanceId_userId AS id, count(DISTINCT textCat) AS catCount FROM ft GROUP BY 2
UNION ALL SELECT 'owner', metadata_ownerId, count(DISTINCT textCat) FROM ft GROUP BY 2
"""


def user_owner_affinity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with two or more strong-affinity rows: their owners, sorted, repeats kept.
    Also written as text lines ``user;owner,owner``."""
    from feedrank.operators.vectors import affinity_lists
    from feedrank.session import cut, fresh_dir
    from feedrank.sources import sinks
    lists = cut(affinity_lists(table(spark, data_dir, "feed_shows")))
    sinks.write_adjacency(lists, USER, "owners", fresh_dir(spark, "affinity-lists"))
    return lists


USER_OWNER_AFFINITY_LISTS_SQL = """
SELECT instanceId_userId, list(metadata_ownerId ORDER BY metadata_ownerId) AS owners
FROM feed_shows WHERE auditweights_userOwner_CREATE_LIKE > 0.7 GROUP BY 1 HAVING count(*) >= 2
"""


def user_signal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: 16 values (rows, then max, min and mean of five signals), written as Parquet."""
    from feedrank.operators.vectors import user_signal_vector
    from feedrank.session import fresh_dir
    from feedrank.sources import sinks
    path = fresh_dir(spark, "user-vectors")
    sinks.write_table(user_signal_vector(table(spark, data_dir, "feed_shows")), path)
    return spark.read.parquet(path)


def user_clusters(spark: SparkSession, data_dir: str, k: int = 200, restarts: int = 5) -> DataFrame:
    """Segment users by their signal vectors: k-means over values scaled to mean 0 and deviation 1.

    A value that is equal for all users counts as 0.
    """
    from feedrank.operators.documents import kmeans_topics
    from feedrank.operators.vectors import user_signal_vector
    from feedrank.session import cut
    users = cut(user_signal_vector(table(spark, data_dir, "feed_shows")))
    size = users.agg(F.max(F.size("vector"))).first()[0] or 0
    spread = users.agg(F.lit(0), *[F.struct(F.avg(v), F.stddev_pop(v), F.min(v) == F.max(v))
                                   for v in (F.col("vector")[i] for i in range(size))]).first()[1:]
    scaled = F.array(*[F.lit(0.0) if same else (F.col("vector")[i] - mean) / deviation
                       for i, (mean, deviation, same) in enumerate(spread)])
    return kmeans_topics(users.select(USER, scaled.alias("scaled")), k, restarts, USER, "scaled")


def _vec_sql(key: str, parts: list[str]) -> str:
    return f"SELECT {key}, [{', '.join(parts)}]::DOUBLE[] AS vector FROM feed_shows GROUP BY 1"


_VS = ["auditweights_svd_spark", "auditweights_svd_prelaunch", "auditweights_ctr_high", "auditweights_numLikes",
       "userOwnerCounters_CREATE_LIKE"]
USER_SIGNAL_VECTORS_SQL = _vec_sql("instanceId_userId", ["count(*)"] + [
    f"{f}(coalesce({s}, 0))" for s in _VS for f in ("max", "min", "avg")])
OWNER_SIGNAL_VECTORS_SQL = _vec_sql("metadata_ownerId", [
    "count(*)", "avg(CASE WHEN user_gender = 1 THEN 1.0 ELSE 0.0 END)"]
    + [f"avg(coalesce({s}, 0))" for s in _VS + ["auditweights_dailyRecency"]]
    + ["max(coalesce(auditweights_dailyRecency, 0)) / count(*)"])


def owner_signal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: 9 values (rows, gender share, six signal means, max recency / rows), as Parquet."""
    from feedrank.operators.vectors import owner_signal_vector
    from feedrank.session import fresh_dir
    from feedrank.sources import sinks
    path = fresh_dir(spark, "owner-vectors")
    sinks.write_table(owner_signal_vector(table(spark, data_dir, "feed_shows")), path)
    return spark.read.parquet(path)


def approx_object_audience(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Per post: HyperLogLog estimate of distinct viewers, from ``2 ** precision`` registers (14: within 1% in most cases).

    Sketches are merged map-side and grow with the audience: a post with few viewers costs a few bytes,
    the most viewed one some kilobytes.
    """
    return (table(spark, data_dir, "feed_shows").groupBy(OBJECT)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(USER, F.lit(precision))).cast("double").alias("objectUsersApprox")))


def similar_owners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each owner, the ``k`` owners whose strongly attached users overlap most with its own."""
    from feedrank.operators.vectors import similar_owners as _similar
    return _similar(table(spark, data_dir, "feed_shows"), k)


SIMILAR_OWNERS_SQL = """
WITH a AS (SELECT DISTINCT instanceId_userId AS u, metadata_ownerId AS o FROM feed_shows
           WHERE auditweights_userOwner_CREATE_LIKE > 0.7 AND NOT isnan(auditweights_userOwner_CREATE_LIKE)),
n AS (SELECT o, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT x.o, y.o AS neighbor, count(*) AS shared FROM a x JOIN a y ON x.u = y.u AND x.o <> y.o GROUP BY 1, 2),
s AS (SELECT p.*, shared / (n.n + m.n - shared) AS similarity FROM p JOIN n ON n.o = p.o JOIN n m ON m.o = p.neighbor)
SELECT o AS metadata_ownerId, CAST(row_number() OVER (PARTITION BY o ORDER BY similarity DESC, neighbor) AS INT) AS rank,
  neighbor, shared, similarity FROM s
QUALIFY row_number() OVER (PARTITION BY o ORDER BY similarity DESC, neighbor) <= 10
"""
