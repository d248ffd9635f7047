"""Collapsing repeated showings and deduplicating logs.

Each operator is a single ``groupBy`` whose per-row choices (latest liked row, earliest row,
latest row) are expressed as ``max``/``min`` over a struct whose first fields are the sort
key. That keeps partial aggregation map-side, so a hot key is combined before the shuffle
instead of being sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import first_element, has_reaction, reaction_flag

IMPRESSION_KEY = ["instanceId_objectId", "metadata_ownerId", "instanceId_userId", "audit_clientType"]
DEDUP_KEY = ["instanceId_userId", "instanceId_objectId", "audit_clientType", "metadata_ownerId"]


def collapse_collab(df: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per (post, owner, user, device): reaction flags ORed, showings counted.

    The surviving row is the latest liked row if any row is liked, else the latest row;
    ``carry`` columns are taken from it.
    """
    keys = keys or IMPRESSION_KEY
    carry = [c for c in (carry or []) if c not in keys]
    flags = ["isLiked", "isDisLiked", "isUnLiked", "isReShared"]
    kinds = {"isLiked": "Liked", "isDisLiked": "Disliked", "isUnLiked": "Unliked", "isReShared": "ReShared"}
    pick = F.max(F.struct(has_reaction("Liked").alias("_l"), F.col("audit_timestamp").alias("showAt"),
                          *[F.col(c) for c in carry])).alias("_pick")
    out = df.groupBy(*keys).agg(
        *[F.max(reaction_flag(kinds[f])).alias(f) for f in flags],
        F.count(F.lit(1)).alias("userObjectTimes"),
        pick,
    )
    return out.select(*keys, *flags, "userObjectTimes", "_pick.showAt", *[f"_pick.{c}" for c in carry])


def collapse_images(df: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per (post, owner, user, device) keeping the earliest showing.

    ``firstImage`` is the first image of an earliest row, the smallest one among tied rows.
    """
    keys = keys or IMPRESSION_KEY
    carry = [c for c in (carry or []) if c not in keys]
    img = first_element("ImageId")
    pick = F.min(F.struct(F.col("audit_timestamp").alias("showAt"), img.isNull().alias("_n"),
                          img.alias("firstImage"), *[F.col(c) for c in carry])).alias("_pick")
    out = df.groupBy(*keys).agg(
        F.max(reaction_flag("Liked")).alias("isLiked"),
        F.max(reaction_flag("Disliked")).alias("isDisLiked"),
        F.count(F.lit(1)).alias("userObjectTimes"),
        pick,
    )
    return out.select(*keys, "isLiked", "isDisLiked", "userObjectTimes", "_pick.showAt", "_pick.firstImage",
                      *[f"_pick.{c}" for c in carry])


def collapse_texts(df: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per (user, post): only the like flag merges; other flags come from the earliest
    row (the maximum among rows tied at that time)."""
    keys = keys or ["instanceId_userId", "instanceId_objectId"]
    carry = [c for c in (carry or []) if c not in keys]
    neg_ts = -F.col("audit_timestamp")
    firsts = {f: F.max(F.struct(neg_ts.alias("t"), reaction_flag(k).alias("v"))).alias(f"_{f}")
              for f, k in {"isDisLiked": "Disliked", "isClicked": "Clicked", "isReShared": "ReShared"}.items()}
    pick = F.max(F.struct(neg_ts.alias("t"), *[F.col(c) for c in carry])).alias("_pick")
    out = df.groupBy(*keys).agg(
        F.max(reaction_flag("Liked")).alias("isLiked"),
        *firsts.values(),
        F.count(F.lit(1)).alias("userObjectTimes"),
        F.min("audit_timestamp").alias("showAt"),
        pick,
    )
    return out.select(*keys, "isLiked", *[F.col(f"_{f}.v").alias(f) for f in firsts],
                      "userObjectTimes", "showAt", *[f"_pick.{c}" for c in carry])


def dedup_log(df: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Latest showing per (user, post, device, owner); feedback is taken, not merged.

    Among rows tied at the latest time the greatest feedback array wins (null lowest), then
    the greatest ``carry`` values, so the result is deterministic.
    """
    keys = keys or DEDUP_KEY
    carry = [c for c in (carry or []) if c not in keys and c not in ("audit_timestamp", "feedback")]
    pick = F.max(F.struct(F.col("audit_timestamp"), F.col("feedback"), *[F.col(c) for c in carry])).alias("_p")
    return df.groupBy(*keys).agg(pick).select(*keys, "_p.audit_timestamp", "_p.feedback",
                                              *[f"_p.{c}" for c in carry])
