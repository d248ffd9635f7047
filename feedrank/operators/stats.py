"""Keyed statistics over impression logs.

All statistics of one key are fused into a single ``groupBy(...).agg(...)`` so the log is
shuffled once per key, with map-side partial aggregation. Exact distinct counts are planned
by Spark as a two-level aggregation over (key, value) pairs, which also spreads a hot key
across tasks in its first stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import (
    SIGNALS, count_distinct_with_null, has_reaction, is_train, mean0, ratio_or, zero_if_null,
)
from feedrank.functions.scalars import local_hour

USER, OBJECT, OWNER, AUTHOR = "instanceId_userId", "instanceId_objectId", "metadata_ownerId", "metadata_authorId"


def signal_means(prefix: str, signals=None) -> list[Column]:
    signals = SIGNALS if signals is None else signals
    return [mean0(src).alias(f"{prefix}Mean_{name}") for name, src in signals]


def object_stat_aggs(signals=None) -> list[Column]:
    return [F.count(F.lit(1)).alias("objectPopulation"), F.count_distinct(USER).alias("objectUsersCount"),
            *signal_means("object", signals)]


def object_stats(log: DataFrame, signals=None) -> DataFrame:
    """Per post: showings, distinct viewers and null-as-zero signal means."""
    return log.groupBy(OBJECT).agg(*object_stat_aggs(signals))


def user_stats(log: DataFrame, signals=None, compat: bool = False) -> DataFrame:
    """Per user: showings, distinct owners, signal means, membership states and poll share.

    ``compat=True`` reproduces the literal poll column: 1 only when every row has a positive
    ``ctr_high`` (an integer division of that count by the rows), else 0.
    """
    return log.groupBy(USER).agg(*user_stat_aggs(signals, compat))


def user_stat_aggs(signals=None, compat: bool = False) -> list[Column]:
    if compat:
        polls = F.expr("cast(count_if(auditweights_ctr_high > 0) div count(1) as double)")
    else:
        polls = F.avg(F.coalesce(F.col("metadata_numPolls") > 0, F.lit(False)).cast("double"))
    return [F.count(F.lit(1)).alias("userPopulation"), F.count_distinct(OWNER).alias("userOwnersCount"),
            *signal_means("user", signals),
            count_distinct_with_null("membership_status").alias("userCounts_membership_status"),
            polls.alias("userMean_metadata_numPolls")]


def owner_stat_aggs(signals=None) -> list[Column]:
    return [F.count(F.lit(1)).alias("ownerPopulation"), F.count_distinct(USER).alias("ownerUsersCount"),
            count_distinct_with_null(AUTHOR).alias("ownerCount_authors"), *signal_means("owner", signals)]


def owner_stats(log: DataFrame, signals=None) -> DataFrame:
    """Per owner: showings, distinct viewers and authors, signal means."""
    return log.groupBy(OWNER).agg(*owner_stat_aggs(signals))


def author_stat_aggs(signals=(("auditweights_ctr_high", "auditweights_ctr_high"),)) -> list[Column]:
    return [F.count(F.lit(1)).alias("authorPopulation"), F.count_distinct(USER).alias("authorUsersCount"),
            F.count_distinct(OWNER).alias("authorCount_owners"), *signal_means("author", list(signals))]


def author_stats(log: DataFrame, signals=(("auditweights_ctr_high", "auditweights_ctr_high"),)) -> DataFrame:
    """Per author (null authors form one group): showings, viewers, owners and signal means."""
    return log.groupBy(AUTHOR).agg(*author_stat_aggs(signals))


def pair_counts(log: DataFrame, keys=(USER, OWNER), name: str = "userOwnerPopulation") -> DataFrame:
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def object_age_counts(log: DataFrame) -> DataFrame:
    """Showings per (post, whole days of age), age truncated toward zero."""
    age = F.expr("(audit_timestamp - metadata_createdAt) div 86400000")
    return log.groupBy(F.col(OBJECT), age.alias("ageDays")).agg(F.count(F.lit(1)).alias("objectDayPopulation"))


# Per-user reaction counts: output name -> feedback element.
FEEDBACK_COUNTS = {
    "userLikedPopulation": "Liked",
    "userDisLikedPopulation": "Disliked",
    "userClickedPopulation": "Clicked",
    "userUnlikedPopulation": "Unliked",
    "userResharedPopulation": "ReShared",
}


def _within(cond: Column | None) -> Column:
    return F.lit(True) if cond is None else cond


def feedback_count_aggs(kinds: dict | None = None, cond: Column | None = None) -> list[Column]:
    """Aggregates: rows (``userTrainPopulation``) and rows holding each reaction, among rows
    where ``cond`` holds (all rows when None). Lets history counts share a pass over a
    larger slice that contains the history."""
    kinds = kinds or FEEDBACK_COUNTS
    c = _within(cond)
    return [F.count_if(c).alias("userTrainPopulation"),
            *[F.count_if(c & has_reaction(k)).alias(name) for name, k in kinds.items()]]


def liked_count_agg(name: str, cond: Column | None = None) -> Column:
    return F.count_if(_within(cond) & has_reaction("Liked")).alias(name)


def liked_mean_aggs(cond: Column | None = None) -> list[Column]:
    """Aggregates: null-as-zero means of five signals and the poll share over liked rows
    (where ``cond`` holds); 0.0 without such rows."""
    liked = _within(cond) & has_reaction("Liked")
    means = [F.coalesce(F.avg(F.when(liked, zero_if_null(src))), F.lit(0.0)).alias(f"userLikedMean_{name}")
             for name, src in SIGNALS[:5]]
    polls = F.coalesce(F.avg(F.when(liked, F.coalesce(F.col("metadata_numPolls") > 0, F.lit(False)).cast("double"))),
                       F.lit(0.0)).alias("userLikedMean_metadata_numPolls")
    return means + [polls]


def user_feedback_counts(history: DataFrame, kinds: dict | None = None) -> DataFrame:
    """Per user: labelled rows and rows holding each reaction, in one pass."""
    return history.groupBy(USER).agg(*feedback_count_aggs(kinds))


def liked_counts(history: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows whose feedback holds 'Liked', per key (0 for keys with no like)."""
    return history.groupBy(*keys).agg(liked_count_agg(name))


def user_liked_means(history: DataFrame) -> DataFrame:
    """Null-as-zero means of five signals and the poll share over each user's liked rows."""
    return history.groupBy(USER).agg(*liked_mean_aggs())


def owner_like_rates(log: DataFrame) -> DataFrame:
    """Per owner: all showings, liked labelled showings and their ratio ``f7``."""
    return (log.groupBy(OWNER)
            .agg(F.count(F.lit(1)).alias("ownerPopulation"),
                 F.count_if(is_train() & has_reaction("Liked")).alias("ownerLikedPopulation"))
            .withColumn("f7", F.col("ownerLikedPopulation") / F.col("ownerPopulation")))


def rate_features(log: DataFrame) -> DataFrame:
    """Per user: liked, disliked and clicked labelled rows over all the user's rows."""
    train = is_train()
    agg = log.groupBy(USER).agg(
        F.count(F.lit(1)).alias("userPopulation"),
        *[F.count_if(train & has_reaction(k)).alias(n) for n, k in
          (("l", "Liked"), ("d", "Disliked"), ("c", "Clicked"))])
    return agg.select(USER, *[(F.col(n) / F.col("userPopulation")).alias(f) for n, f in
                              (("l", "f1"), ("d", "f2"), ("c", "f3"))])


def owner_audience(collab_train: DataFrame) -> DataFrame:
    """Owner audience profile over labelled collab rows.

    Gender share, share of the commonest region (null is a region), mean ``ctr_gender`` and
    mean and population deviation of two affinity signals. The region share is a two-level
    aggregation (owner, region) then owner, so no owner's rows meet in one task.
    """
    regions = (collab_train.groupBy(OWNER, "user_region").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(OWNER).agg(F.max("n").alias("_top")))
    std_cols = ["auditweights_svd_spark", "auditweights_userOwner_CREATE_LIKE"]
    main = collab_train.groupBy(OWNER).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.coalesce(F.col("user_gender") == 1, F.lit(False)).cast("double")).alias("ownerCollabGender"),
        mean0("auditweights_ctr_gender").alias("collab_auditweights_ctr_gender"),
        *[x for c in std_cols for x in (mean0(c).alias(f"collab_{c}"),
                                        F.stddev_pop(zero_if_null(c)).alias(f"collab_{c}STD"))])
    return main.join(regions, OWNER).select(
        OWNER, "ownerCollabGender", (F.col("_top") / F.col("_rows")).alias("ownerCollabRegionSize"),
        "collab_auditweights_ctr_gender",
        *[x for c in std_cols for x in (F.col(f"collab_{c}"), F.col(f"collab_{c}STD"))])


# Local day parts by hour (hour 0 belongs to Night).
DAY_PARTS = {
    "DeepNight": [1, 2, 3, 4, 5],
    "Morning": [6, 7, 8, 9],
    "Work": [10, 11, 12, 13, 14, 15, 16],
    "Evening": [17, 18, 19, 20],
    "Night": [21, 22, 23, 0],
}


def daypart_counts(all_rows: DataFrame, offset_hours: int = 3, compat: bool = False) -> DataFrame:
    """Per user: rows and liked labelled rows in each local day part.

    ``compat=True`` keeps the literal rule in which hour 0 belongs to no part.
    """
    parts = {p: [h for h in hs if not (compat and h == 0)] for p, hs in DAY_PARTS.items()}
    hour = local_hour(F.col("audit_timestamp"), offset_hours)
    liked = is_train() & has_reaction("Liked")
    return all_rows.groupBy(USER).agg(
        *[F.count_if(hour.isin(hs)).alias(f"user{p}Objects") for p, hs in parts.items()],
        *[F.count_if(liked & hour.isin(hs)).alias(f"userLiked{p}Objects") for p, hs in parts.items()])


def counter_range(log: DataFrame) -> DataFrame:
    """Per post: largest and smallest show, like and dislike counters (null read as 0)."""
    names = {"numShows": "auditweights_numShows", "numLikes": "auditweights_numLikes",
             "numDislikes": "auditweights_numDislikes"}
    return log.groupBy(OBJECT).agg(*[x for n, c in names.items() for x in (
        F.max(zero_if_null(c)).alias(f"{n}Max"), F.min(zero_if_null(c)).alias(f"{n}Min"))])


def attach(df: DataFrame, table: DataFrame, keys: list[str], defaults: dict | None = None) -> DataFrame:
    """Left join to a table unique on ``keys``, filling missing statistics with defaults.

    Keys compare null-safely. The row count of ``df`` is preserved because ``table`` has
    one row per key.
    """
    defaults = defaults or {}
    renamed = table.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in out.columns}
    return out.withColumns(fills) if fills else out


def ratio_default(num: str, den: str, default: float = -1.0) -> Column:
    return ratio_or(F.col(num), F.col(den), default)
