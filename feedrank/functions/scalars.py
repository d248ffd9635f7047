"""Per-row derived features: time deltas, calendar parts, array and text flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import DAY_MS, HOUR_MS, first_element, zero_if_null


def local_hour(ms: Column, offset_hours: int = 0) -> Column:
    """Hour 0-23 of an epoch-millisecond time shifted by ``offset_hours`` from UTC.

    Computed arithmetically so the result never depends on the session time zone.
    """
    local = ms + F.lit(offset_hours * HOUR_MS)
    return F.pmod(F.floor(local / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def local_weekday(ms: Column, offset_hours: int = 0) -> Column:
    """ISO weekday, 1 for Monday through 7 for Sunday (1970-01-01 was a Thursday)."""
    local = ms + F.lit(offset_hours * HOUR_MS)
    return (F.pmod(F.floor(local / F.lit(DAY_MS)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def time_deltas(df: DataFrame) -> DataFrame:
    """``showDelay``, ``joinAgo`` and ``showDelay2`` from the raw log columns."""
    show_delay = F.col("audit_timestamp") - F.col("metadata_createdAt")
    return df.withColumns({
        "showDelay": show_delay,
        "joinAgo": F.col("audit_timestamp") - F.coalesce(F.col("membership_joinDate"), F.lit(0)),
        "showDelay2": zero_if_null("auditweights_ageMs") - show_delay.cast("double"),
    })


def calendar_features(df: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Local hour and weekday of creation and showing."""
    created, shown = F.col("metadata_createdAt"), F.col("audit_timestamp")
    return df.withColumns({
        "createdAtHour": local_hour(created, offset_hours),
        "showAtHour": local_hour(shown, offset_hours),
        "createdAtWeekDay": local_weekday(created, offset_hours),
        "showAtWeekDay": local_weekday(shown, offset_hours),
    })


def array_features(df: DataFrame) -> DataFrame:
    """Image count, first image and the external-share flag; null arrays read as empty."""
    return df.withColumns({
        "imagesN": F.coalesce(F.size(F.col("ImageId")), F.lit(0)).cast("int"),
        "firstImage": first_element("ImageId"),
        "IS_EXTERNAL_SHARE": F.coalesce(
            F.array_contains(F.col("metadata_options"), F.lit("IS_EXTERNAL_SHARE")), F.lit(False)
        ).cast("int"),
    })


# Case-sensitive substrings flagged in post texts: a link marker and the site marker.
TEXT_NEEDLES = {"hasUrl": "http", "hasOk": "ok.ru"}


def text_flags(df: DataFrame, needles: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """0/1 substring flags over a text column; a null text gives 0."""
    needles = needles or TEXT_NEEDLES
    return df.withColumns({
        name: F.coalesce(F.col(text).contains(F.lit(value)), F.lit(False)).cast("int")
        for name, value in needles.items()
    })
