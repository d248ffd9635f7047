"""Topic and image-class features: per-post lookups, per-entity class profiles, topic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import first_element, has_reaction, is_train
from feedrank.sources.labels import SCHEME_70, SCHEME_120, cluster_map

OBJECT, USER, OWNER = "instanceId_objectId", "instanceId_userId", "metadata_ownerId"


def with_topic(log: DataFrame, topics: DataFrame, scheme: str = SCHEME_70, name: str = "textCat") -> DataFrame:
    """Attach a post's cluster in ``scheme`` (-1 when the post has none)."""
    cmap = cluster_map(topics, scheme).select(F.col("objectId").alias("_oid"), F.col("cluster").alias(name))
    return (log.join(cmap, F.col(OBJECT) == F.col("_oid"), "left").drop("_oid")
            .withColumn(name, F.coalesce(F.col(name), F.lit(-1)).cast("int")))


def post_topics(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Per post: ``cluster70``, ``cluster120`` and ``textCat`` (= cluster120), -1 by default."""
    out = with_topic(posts, topics, SCHEME_70, "cluster70")
    out = with_topic(out, topics, SCHEME_120, "cluster120")
    return out.withColumn("textCat", F.col("cluster120"))


def topic_counts(log: DataFrame, entity: str = USER, prefix: str = "user") -> DataFrame:
    """Rows and liked labelled rows per (entity, textCat); -1 is a topic like any other."""
    return log.groupBy(entity, "textCat").agg(
        F.count(F.lit(1)).alias(f"{prefix}CatPopulation"),
        F.count_if(is_train() & has_reaction("Liked")).alias(f"{prefix}CatLikedPopulation"))


def topic_diversity(log: DataFrame, entity: str, name: str) -> DataFrame:
    """Distinct topics (-1 included) per entity."""
    return log.groupBy(entity).agg(F.count_distinct("textCat").alias(name))


def first_image_pairs(log: DataFrame, entity: str) -> DataFrame:
    """Distinct (entity, first image) pairs; rows without a first image are skipped."""
    return (log.select(F.col(entity), first_element("ImageId").alias("hash"))
            .where(F.col("hash").isNotNull()).distinct())


def classify(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach (clazz, score) by hash; an unclassified hash reads as (-1, 0.0)."""
    return (pairs.join(classes, "hash", "left")
            .withColumn("clazz", F.coalesce(F.col("clazz"), F.lit(-1)))
            .withColumn("score", F.coalesce(F.col("score"), F.lit(0.0))))


def object_image_class(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Per post: class and score of the best-scoring of its distinct first images.

    Ties go to the smaller class; a post with no first image gets nulls.
    """
    pairs = classify(log.select(F.col(OBJECT), first_element("ImageId").alias("hash")).distinct(), classes)
    best = F.max(F.when(F.col("hash").isNotNull(), F.struct(F.col("score"), (-F.col("clazz")).alias("neg"))))
    return (pairs.groupBy(OBJECT).agg(best.alias("_b"))
            .select(OBJECT, (-F.col("_b.neg")).cast("int").alias("myCat"), F.col("_b.score").alias("myCatScore")))


def image_class_profile(pairs: DataFrame, classes: DataFrame, entity: str, prefix: str,
                        count_name: str, min_score: float = 1e-6, compat: bool = False) -> DataFrame:
    """Class profile of each entity's distinct images.

    ``count_name``: distinct classes (-1 included). Among images scoring above ``min_score``:
    ``<prefix>Cat`` the most frequent class with its share of scored images, and
    ``<prefix>Cat2`` the class of largest score sum with that sum's share of the total. With
    no scored image the classes are -1 and the shares and the count 0. Both levels are plain
    aggregations, first by (entity, class), then by entity. ``compat=True`` copies the first
    winner and its share into the second, as the literal liked-image profile did.
    """
    scored = F.col("score") > F.lit(min_score)
    per_class = classify(pairs, classes).groupBy(entity, "clazz").agg(
        F.count_if(scored).alias("n"), F.sum(F.when(scored, F.col("score"))).alias("s"))
    agg = per_class.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_classes"),
        F.sum("n").alias("_n"), F.sum("s").alias("_s"),
        F.max(F.when(F.col("n") > 0, F.struct(F.col("n"), (-F.col("clazz")).alias("neg")))).alias("_c1"),
        F.max(F.when(F.col("n") > 0, F.struct(F.col("s"), (-F.col("clazz")).alias("neg")))).alias("_c2"))
    has = F.col("_n") > 0
    if compat:
        agg = agg.withColumn("_c2", F.struct(F.col("_c1.n").alias("s"), F.col("_c1.neg").alias("neg"))) \
                 .withColumn("_s", F.col("_n"))
    return agg.select(
        entity,
        F.when(has, F.col("_classes")).otherwise(F.lit(0)).cast("long").alias(count_name),
        F.when(has, -F.col("_c1.neg")).otherwise(F.lit(-1)).cast("int").alias(f"{prefix}Cat"),
        F.when(has, F.col("_c1.n") / F.col("_n")).otherwise(F.lit(0.0)).alias(f"{prefix}CatPercent"),
        F.when(has, -F.col("_c2.neg")).otherwise(F.lit(-1)).cast("int").alias(f"{prefix}Cat2"),
        F.when(has, F.col("_c2.s") / F.col("_s")).otherwise(F.lit(0.0)).alias(f"{prefix}CatPercent2"))


def image_counts(dedup_rows: DataFrame) -> DataFrame:
    """Per image hash: occurrences over every array element, and over liked labelled rows."""
    liked = (is_train() & has_reaction("Liked")).cast("long")
    return (dedup_rows.select(F.explode("ImageId").alias("hash"), liked.alias("_l"))
            .groupBy("hash").agg(F.count(F.lit(1)).alias("imagePopulation"),
                                 F.sum("_l").alias("imageLikedPopulation")))


def known_like(current: DataFrame, history_dedup: DataFrame) -> DataFrame:
    """Per current (user, post): 1 liked in history, 0 seen but not liked, -1 unseen."""
    hist = history_dedup.groupBy(USER, OBJECT).agg(F.max(has_reaction("Liked").cast("int")).alias("knownLike"))
    return (current.select(USER, OBJECT).distinct().join(hist, [USER, OBJECT], "left")
            .withColumn("knownLike", F.coalesce(F.col("knownLike"), F.lit(-1)).cast("int")))


def liked_class_by_day(log: DataFrame, classes: DataFrame, min_score: float = 1e-6) -> DataFrame:
    """Per (user, day) of ``log``: ``userLikedCat2``, the class of largest score sum among the distinct
    first images that the user liked on earlier days; a pair without one is absent.

    Images are first summed to one row per user, class and day, so what meets a user's days is bounded
    by the classes and the days, not by the user's rows.
    """
    liked = (log.where(is_train() & has_reaction("Liked")).select(USER, "day", first_element("ImageId").alias("hash"))
             .where(F.col("hash").isNotNull()).groupBy(USER, "hash").agg(F.min("day").alias("since")))
    sums = (classify(liked, classes).where(F.col("score") > min_score)
            .groupBy(USER, "clazz", "since").agg(F.sum("score").alias("s")))
    per_class = (log.select(USER, "day").distinct().join(sums, USER).where(F.col("since") < F.col("day"))
                 .groupBy(USER, "day", "clazz").agg(F.sum("s").alias("s")))
    best = F.max(F.struct("s", (-F.col("clazz")).alias("neg")))
    return per_class.groupBy(USER, "day").agg(best.alias("_b")).select(USER, "day", (-F.col("_b.neg")).alias("userLikedCat2"))


def row_categories(log: DataFrame, topics: DataFrame, classes: DataFrame) -> DataFrame:
    """``log`` with its post's topic and image class, its owner's and user's image class, and the class
    of the images that the user liked on earlier days (-1 where there is none, except a post without image: null)."""
    out = with_topic(log, topics).join(object_image_class(log, classes).select(OBJECT, "myCat"), OBJECT, "left")
    for entity, prefix in ((OWNER, "owner"), (USER, "user")):
        profile = image_class_profile(first_image_pairs(log, entity), classes, entity, prefix, "classes")
        out = out.join(profile.select(entity, f"{prefix}Cat2"), entity, "left")
    out = out.join(liked_class_by_day(log, classes), [USER, "day"], "left")
    return out.fillna(-1, ["ownerCat2", "userCat2", "userLikedCat2"])
