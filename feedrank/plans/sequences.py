"""Look-ahead sequence jobs over the labelled collab log.

Each works on the distinct labelled rows with null counters read as 0.0. They read later
showings of the same post or user-owner pair, which suits offline re-ranking of a closed
log; drop them for live serving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import zero_if_null
from feedrank.operators import sequences
from feedrank.plans.common import DEVICE, OBJECT, OWNER, TS, USER, train_rows

COUNTERS = {"numShows": "auditweights_numShows", "numLikes": "auditweights_numLikes",
            "numDislikes": "auditweights_numDislikes", "ctr_high": "auditweights_ctr_high"}
POST_ORDER = [TS, USER, DEVICE, "auditweights_numShows", "auditweights_numLikes", "auditweights_numDislikes",
              "auditweights_ctr_high"]


def _distinct_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_rows(spark, data_dir).distinct()
    return rows.select(OBJECT, USER, DEVICE, TS, *[zero_if_null(c).alias(c) for c in COUNTERS.values()])


def next_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct labelled row: the post's counters at its next showing (last row: its own)."""
    rows = _distinct_counters(spark, data_dir)
    out = sequences.next_counters(rows, {f"{k}Next": v for k, v in COUNTERS.items()}, order=POST_ORDER)
    return out.select(OBJECT, USER, DEVICE, TS, *[f"{k}Next" for k in COUNTERS])


_NEXT_SQL_BASE = """
WITH t AS (SELECT DISTINCT * FROM feed_shows WHERE split = 'train'),
r AS (SELECT instanceId_objectId, instanceId_userId, audit_clientType, audit_timestamp,
        coalesce(auditweights_numShows, 0) s, coalesce(auditweights_numLikes, 0) l,
        coalesce(auditweights_numDislikes, 0) d, coalesce(auditweights_ctr_high, 0) c FROM t),
n AS (SELECT *, {lead} FROM r
      WINDOW w AS (PARTITION BY instanceId_objectId ORDER BY audit_timestamp, instanceId_userId, audit_clientType, s, l, d, c))
"""
_LEADS = ", ".join(f"coalesce(lead({c}) OVER w, {c}) AS {c}n" for c in "sldc")

NEXT_COUNTERS_SQL = _NEXT_SQL_BASE.format(lead=_LEADS) + """
SELECT instanceId_objectId, instanceId_userId, audit_clientType, audit_timestamp,
  sn AS numShowsNext, ln AS numLikesNext, dn AS numDislikesNext, cn AS ctr_highNext FROM n
"""


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct labelled row: counter changes by the post's next showing and like growth
    relative to show and dislike growth."""
    rows = _distinct_counters(spark, data_dir)
    out = sequences.next_counters(rows, {f"{k}Next": v for k, v in COUNTERS.items()}, order=POST_ORDER)
    d = {k: F.col(f"{k}Next") - F.col(v) for k, v in COUNTERS.items() if k != "ctr_high"}
    return out.select(OBJECT, USER, DEVICE, TS,
                      d["numShows"].alias("numShowsDelta"), d["numLikes"].alias("numLikesDelta"),
                      d["numDislikes"].alias("numDislikesDelta"),
                      (d["numLikes"] - d["numShows"]).alias("numLikesIncPercent"),
                      (d["numLikes"] - d["numDislikes"]).alias("numDislikesIncPercent"))


COUNTER_DELTAS_SQL = _NEXT_SQL_BASE.format(lead=_LEADS) + """
SELECT instanceId_objectId, instanceId_userId, audit_clientType, audit_timestamp,
  sn - s AS numShowsDelta, ln - l AS numLikesDelta, dn - d AS numDislikesDelta,
  (ln - l) - (sn - s) AS numLikesIncPercent, (ln - l) - (dn - d) AS numDislikesIncPercent FROM n
"""


def next_distinct_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct labelled row: the next distinct user-owner like counter by first appearance."""
    rows = train_rows(spark, data_dir).distinct().select(
        USER, OWNER, OBJECT, DEVICE, TS, zero_if_null("userOwnerCounters_CREATE_LIKE").alias("value"))
    out = sequences.next_distinct_value(rows, [USER, OWNER], "value", "valueNext")
    return out.select(USER, OWNER, OBJECT, DEVICE, TS, "value", "valueNext")


NEXT_DISTINCT_VALUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM feed_shows WHERE split = 'train'),
r AS (SELECT instanceId_userId, metadata_ownerId, instanceId_objectId, audit_clientType, audit_timestamp,
        coalesce(userOwnerCounters_CREATE_LIKE, 0) AS value FROM t),
f AS (SELECT instanceId_userId, metadata_ownerId, value, min(audit_timestamp) AS ft FROM r GROUP BY 1, 2, 3),
s AS (SELECT *, coalesce(lead(value) OVER (PARTITION BY instanceId_userId, metadata_ownerId ORDER BY ft, value), value) AS valueNext FROM f)
SELECT r.*, s.valueNext FROM r JOIN s USING (instanceId_userId, metadata_ownerId, value)
"""


def value_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct labelled row: the gender click rate that followed the last non-final
    occurrence of its value within (post, viewer gender)."""
    rows = train_rows(spark, data_dir).distinct().select(
        OBJECT, F.coalesce(F.col("user_gender"), F.lit(0)).alias("sex"), USER, DEVICE, TS,
        zero_if_null("auditweights_ctr_gender").alias("value"))
    out = sequences.value_successor(rows, [OBJECT, "sex"], [TS, USER, DEVICE, "value"], "value", "ctr_genderNext")
    return out.select(OBJECT, "sex", USER, DEVICE, TS, "value", "ctr_genderNext")


VALUE_SUCCESSOR_SQL = """
WITH t AS (SELECT DISTINCT * FROM feed_shows WHERE split = 'train'),
r AS (SELECT instanceId_objectId, coalesce(user_gender, 0) AS sex, instanceId_userId, audit_clientType, audit_timestamp,
        coalesce(auditweights_ctr_gender, 0) AS value FROM t),
n AS (SELECT *, lead(value) OVER (PARTITION BY instanceId_objectId, sex
        ORDER BY audit_timestamp, instanceId_userId, audit_clientType, value) AS nx FROM r),
s AS (SELECT instanceId_objectId, sex, value,
        arg_max(nx, (audit_timestamp, instanceId_userId, audit_clientType, value, nx)) AS succ
      FROM n WHERE nx IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.*, coalesce(s.succ, r.value) AS ctr_genderNext FROM r LEFT JOIN s USING (instanceId_objectId, sex, value)
"""
