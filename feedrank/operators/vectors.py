"""Dense and sparse per-entity vectors: signal summaries, activity profiles, user-owner counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.columns import first_element, has_reaction, zero_if_null
from feedrank.operators.indexing import dense_index
from feedrank.session import cut

USER, OWNER = "instanceId_userId", "metadata_ownerId"

# Signals summarised in the user and owner vectors, in vector order.
VECTOR_SIGNALS = ["auditweights_svd_spark", "auditweights_svd_prelaunch", "auditweights_ctr_high",
                  "auditweights_numLikes", "userOwnerCounters_CREATE_LIKE"]
DEVICES = ["MOB", "API", "WEB"]
N_CLASSES = 22


def affinity_lists(log: DataFrame, threshold: float = 0.7, min_size: int = 2,
                   signal: str = "auditweights_userOwner_CREATE_LIKE") -> DataFrame:
    """Per user, the sorted owners of rows whose affinity signal exceeds ``threshold``
    (one element per row), for users with at least ``min_size`` such rows."""
    return (log.where(F.col(signal) > F.lit(threshold))
            .groupBy(USER).agg(F.sort_array(F.collect_list(OWNER)).alias("owners"))
            .where(F.size("owners") >= min_size))


def user_signal_vector(log: DataFrame, signals: list[str] | None = None) -> DataFrame:
    """Row count, then max, min and mean of each signal (null as 0.0)."""
    signals = signals or VECTOR_SIGNALS
    aggs = [F.count(F.lit(1)).cast("double")]
    for s in signals:
        v = zero_if_null(s)
        aggs += [F.max(v), F.min(v), F.avg(v)]
    return log.groupBy(USER).agg(F.array(*aggs).alias("vector"))


def owner_signal_vector(log: DataFrame, signals: list[str] | None = None,
                        recency: str = "auditweights_dailyRecency", compat: bool = False) -> DataFrame:
    """Row count, gender-1 share, means of the signals and recency, and max recency / count.

    ``compat=True`` computes the gender share by integer division (1 only if all rows are 1).
    """
    signals = signals or VECTOR_SIGNALS
    n = F.count(F.lit(1)).cast("double")
    share = F.avg(F.coalesce(F.col("user_gender") == 1, F.lit(False)).cast("double"))
    aggs = [n, F.floor(share).cast("double") if compat else share]
    aggs += [F.avg(zero_if_null(s)) for s in signals + [recency]]
    aggs.append(F.max(zero_if_null(recency)) / n)
    return log.groupBy(OWNER).agg(F.array(*aggs).alias("vector"))


def user_owner_matrix(log: DataFrame, min_owner_rows: int = 101, min_user_rows: int = 4) -> DataFrame:
    """(user, owner_index, rows) over owners with at least ``min_owner_rows`` rows, numbered
    densely by id, for users with at least ``min_user_rows`` rows over all owners."""
    owners = log.groupBy(OWNER).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_owner_rows)
    index = dense_index(owners, OWNER, "owner_index")
    users = log.groupBy(USER).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_user_rows).select(USER)
    counts = log.groupBy(USER, OWNER).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(users, USER, "left_semi").join(index, OWNER)
            .select(USER, "owner_index", "rows"))


def _activity_aggs(cls: str, images: str, liked, disliked, compat: bool = False) -> list:
    n = F.count(F.lit(1)).cast("double")
    like_n = F.count_if(disliked if compat else liked).cast("double")
    dislike_n = F.count_if(disliked).cast("double")
    return ([F.count_if(F.col("audit_clientType") == d).cast("double") for d in DEVICES]
            + [F.avg(F.col(images).cast("double")), dislike_n, dislike_n / n, like_n, like_n / n]
            + [F.count_if(F.col(cls) == k).cast("double") for k in range(N_CLASSES)])


def user_activity_vector(features: DataFrame, compat: bool = False) -> DataFrame:
    """33 values per user from photo feature rows: device counts, mean image count, dislike and
    like counts and rates, counts of each predicted class, mean post-day popularity (twice)
    and mean show delay. A null class reads as 0. ``compat=True`` counts dislikes as likes, as the literal code did."""
    aggs = _activity_aggs("myCat", "imagesN", F.col("isLiked") == 1, F.col("isDisLiked") == 1, compat)
    aggs += [F.avg(F.col("objectDayPopulation").cast("double"))] * 2
    aggs.append(F.avg(F.col("showDelay").cast("double")))
    return features.fillna(0, ["myCat"]).groupBy(USER).agg(F.array(*aggs).alias("vector"))


def user_feedback_vector(history: DataFrame, classes: DataFrame, min_rows: int = 2) -> DataFrame:
    """58 values per user over labelled photo rows, the class read from the first image:
    the 30 activity values, liked rows by device, images in liked rows over all rows, liked
    rows by class, rows and liked rows. Users with fewer than ``min_rows`` rows are dropped."""
    rows = (history.withColumn("hash", first_element("ImageId"))
            .join(classes.select("hash", "clazz"), "hash", "left")
            .withColumns({"_cls": F.coalesce(F.col("clazz"), F.lit(-1)),
                          "_imgs": F.coalesce(F.size("ImageId"), F.lit(0)),
                          "_liked": has_reaction("Liked"), "_dis": has_reaction("Disliked")}))
    liked = F.col("_liked")
    aggs = _activity_aggs("_cls", "_imgs", liked, F.col("_dis"))
    aggs += [F.count_if(liked & (F.col("audit_clientType") == d)).cast("double") for d in DEVICES]
    aggs.append(F.sum(F.when(liked, F.col("_imgs")).otherwise(0)).cast("double") / F.count(F.lit(1)))
    aggs += [F.count_if(liked & (F.col("_cls") == k)).cast("double") for k in range(N_CLASSES)]
    aggs += [F.count(F.lit(1)).cast("double"), F.count_if(liked).cast("double")]
    return (rows.groupBy(USER).agg(F.array(*aggs).alias("vector"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_rows).drop("_n"))


def similar_owners(log: DataFrame, k: int = 10, min_affinity: float = 0.7) -> DataFrame:
    """Each owner's ``k`` owners with the largest overlap of strongly attached users.

    Overlap is shared users over users of either owner; ties go to the smaller id. Owners that share
    no user with another are absent. Pairs are formed per user, so their number grows with the owners
    that one person likes, not with an owner's audience, and they are counted before the shuffle.
    """
    affinity = F.col("auditweights_userOwner_CREATE_LIKE")
    # NaN compares greater than any number, so it is excluded by name.
    attached = cut(log.where((affinity > min_affinity) & ~F.isnan(affinity)).select(USER, OWNER).distinct())
    sizes = attached.groupBy(OWNER).agg(F.count(F.lit(1)).alias("n"))
    other = attached.select(USER, F.col(OWNER).alias("neighbor"))
    pairs = (attached.join(other, USER).where(F.col(OWNER) < F.col("neighbor"))
             .groupBy(OWNER, "neighbor").agg(F.count(F.lit(1)).alias("shared"))
             .join(sizes, OWNER).join(sizes.select(F.col(OWNER).alias("neighbor"), F.col("n").alias("m")), "neighbor")
             .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col(OWNER), F.col("neighbor"), "shared", "similarity"),
        F.struct(F.col("neighbor").alias(OWNER), F.col(OWNER).alias("neighbor"), "shared", "similarity"))))
    best = Window.partitionBy(OWNER).orderBy(F.col("similarity").desc(), "neighbor")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(OWNER, "rank", "neighbor", "shared", "similarity"))
