"""Reaction flags, null-as-zero reads and safe ratios as plain Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reaction flag name -> exact element of the ``feedback`` array.
REACTIONS = {
    "isLiked": "Liked",
    "isDisLiked": "Disliked",
    "isUnLiked": "Unliked",
    "isReShared": "ReShared",
    "isClicked": "Clicked",
}

# The seven ranking signals averaged per post, user and owner. The first is published under
# the name ``<entity>Mean_auditweights_svd_spark`` although it reads ``auditweights_svd``.
SIGNALS = [
    ("auditweights_svd_spark", "auditweights_svd"),
    ("userOwnerCounters_CREATE_LIKE", "userOwnerCounters_CREATE_LIKE"),
    ("auditweights_ctr_gender", "auditweights_ctr_gender"),
    ("auditweights_userOwner_CREATE_LIKE", "auditweights_userOwner_CREATE_LIKE"),
    ("auditweights_ctr_high", "auditweights_ctr_high"),
    ("userOwnerCounters_USER_FEED_REMOVE", "userOwnerCounters_USER_FEED_REMOVE"),
    ("auditweights_numLikes", "auditweights_numLikes"),
]

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def has_reaction(kind: str, feedback: str = "feedback") -> Column:
    """True when the feedback array holds ``kind`` exactly; a null array reads as empty."""
    return F.coalesce(F.array_contains(F.col(feedback), F.lit(kind)), F.lit(False))


def reaction_flag(kind: str, feedback: str = "feedback") -> Column:
    return has_reaction(kind, feedback).cast("int")


def liked(feedback: str = "feedback") -> Column:
    return has_reaction("Liked", feedback)


def zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def mean0(name: str) -> Column:
    """Mean in which a null counts as 0.0 and stays in the denominator."""
    return F.avg(zero_if_null(name))


def count_distinct_with_null(name: str) -> Column:
    """Distinct values, a null counting as one more value."""
    return F.count_distinct(F.col(name)) + F.max(F.col(name).isNull().cast("int"))


def ratio_or(num: Column, den: Column, default: float = -1.0, compat: bool = False) -> Column:
    """``num / den`` as double, or ``default`` when the denominator is zero or null.

    ``compat=True`` keeps ``default`` only for 0/0 and gives signed infinity for x/0.
    """
    n, d = num.cast("double"), den.cast("double")
    plain = F.coalesce(F.try_divide(n, d), F.lit(default))
    if not compat:
        return plain
    return (F.when((d == 0) & (n > 0), F.lit(float("inf")))
            .when((d == 0) & (n < 0), F.lit(float("-inf"))).otherwise(plain))


def is_train() -> Column:
    return F.col("split") == F.lit("train")


def first_element(name: str) -> Column:
    """First element of an array column; null when the array is null or empty."""
    return F.try_element_at(F.col(name), F.lit(1))
