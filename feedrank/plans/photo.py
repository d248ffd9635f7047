"""Photo-track jobs over ``photo_shows`` and ``image_classes``.

The image and text tracks deduplicate the log to the latest showing per (user, post, device,
owner) before counting, so repeated showings of one post do not inflate the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import has_reaction, is_train
from feedrank.functions.scalars import calendar_features as _calendar
from feedrank.operators import categories, collapse, sequences, splits, stats
from feedrank.plans.common import DEVICE, OWNER, USER, row_key, table
from feedrank.sources.labels import image_classes_by_hash


def _photo(spark, data_dir):
    return table(spark, data_dir, "photo_shows")


def _dedup(spark, data_dir, carry=("split", "day", "ImageId", "metadata_createdAt")):
    return collapse.dedup_log(_photo(spark, data_dir), carry=list(carry))


def _classes(spark, data_dir):
    return image_classes_by_hash(table(spark, data_dir, "image_classes"))


def collapse_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post, owner, user, device) keeping the earliest showing and its first image."""
    return collapse.collapse_images(_photo(spark, data_dir))


def _flag_sql(kind: str) -> str:
    return f"CAST(coalesce(list_contains(feedback, '{kind}'), false) AS INT)"


COLLAPSE_IMAGES_SQL = f"""
WITH m AS (SELECT instanceId_objectId, metadata_ownerId, instanceId_userId, audit_clientType,
             max({_flag_sql('Liked')}) AS isLiked, max({_flag_sql('Disliked')}) AS isDisLiked,
             count(*) AS userObjectTimes, min(audit_timestamp) AS showAt FROM photo_shows GROUP BY 1, 2, 3, 4),
f AS (SELECT p.instanceId_objectId, p.metadata_ownerId, p.instanceId_userId, p.audit_clientType, min(p.ImageId[1]) AS firstImage
      FROM photo_shows p JOIN m ON p.instanceId_objectId = m.instanceId_objectId AND p.metadata_ownerId = m.metadata_ownerId
        AND p.instanceId_userId = m.instanceId_userId AND p.audit_clientType = m.audit_clientType AND p.audit_timestamp = m.showAt
      GROUP BY 1, 2, 3, 4)
SELECT m.*, f.firstImage FROM m JOIN f USING (instanceId_objectId, metadata_ownerId, instanceId_userId, audit_clientType)
"""


def dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest showing per (user, post, device, owner) with that row's feedback."""
    return collapse.dedup_log(_photo(spark, data_dir))


DEDUP_LOG_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_clientType, metadata_ownerId,
  max(audit_timestamp) AS audit_timestamp,
  arg_max(ROW(feedback), (audit_timestamp, coalesce(feedback, []), feedback IS NOT NULL))[1] AS feedback
FROM photo_shows GROUP BY 1, 2, 3, 4
"""


def known_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current-week (user, post): 1 liked in history, 0 only seen, -1 never seen."""
    log = _photo(spark, data_dir).where(is_train())
    sl = splits.slices(log, "ForTest")
    hist = collapse.dedup_log(sl["history"])
    return categories.known_like(sl["current"], hist)


KNOWN_LIKE_SQL = """
WITH d AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT day FROM photo_shows WHERE split = 'train')),
t AS (SELECT p.*, d.i, d.n FROM photo_shows p JOIN d USING (day) WHERE p.split = 'train'),
h AS (SELECT instanceId_userId, instanceId_objectId, audit_clientType, metadata_ownerId,
        arg_max(ROW(feedback), (audit_timestamp, coalesce(feedback, []), feedback IS NOT NULL))[1] AS fb FROM t WHERE i < n - 7 GROUP BY 1, 2, 3, 4),
k AS (SELECT instanceId_userId, instanceId_objectId, max(CASE WHEN coalesce(list_contains(fb, 'Liked'), false) THEN 1 ELSE 0 END) AS kl
      FROM h GROUP BY 1, 2),
c AS (SELECT DISTINCT instanceId_userId, instanceId_objectId FROM t WHERE i >= n - 7)
SELECT c.instanceId_userId, c.instanceId_objectId, CAST(coalesce(k.kl, -1) AS INT) AS knownLike
FROM c LEFT JOIN k USING (instanceId_userId, instanceId_objectId)
"""

_CLASSES_SQL = """
cls AS (SELECT hash, -(arg_max(-clazz, (score, -clazz))) AS clazz, max(score) AS score FROM (
          SELECT split_part(regexp_extract(path, '[^/]*$'), '_', 1) AS hash, coalesce(clazz, -1) AS clazz,
                 coalesce(score, 0.0) AS score FROM image_classes) GROUP BY 1)
"""


def object_image_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per photo post: the best-scoring predicted class among its first images."""
    return categories.object_image_class(_photo(spark, data_dir), _classes(spark, data_dir))


def object_image_class_collab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collab post: the best-scoring predicted class among its first images."""
    return categories.object_image_class(table(spark, data_dir, "feed_shows"), _classes(spark, data_dir))


def _object_image_class_sql(log: str) -> str:
    return f"""
WITH {_CLASSES_SQL},
p AS (SELECT DISTINCT instanceId_objectId, ImageId[1] AS hash FROM {log}),
j AS (SELECT p.instanceId_objectId, p.hash, coalesce(cls.clazz, -1) AS clazz, coalesce(cls.score, 0.0) AS score
      FROM p LEFT JOIN cls USING (hash))
SELECT instanceId_objectId,
  CAST(-(arg_max(-clazz, (score, -clazz)) FILTER (WHERE hash IS NOT NULL)) AS INT) AS myCat,
  max(score) FILTER (WHERE hash IS NOT NULL) AS myCatScore
FROM j GROUP BY 1
"""


OBJECT_IMAGE_CLASS_SQL = _object_image_class_sql("photo_shows")
OBJECT_IMAGE_CLASS_COLLAB_SQL = _object_image_class_sql("feed_shows")


def user_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, device): deduplicated showings and liked labelled ones."""
    d = _dedup(spark, data_dir)
    return d.groupBy(USER, DEVICE).agg(
        F.count(F.lit(1)).alias("userDevicePopulation"),
        F.count_if(is_train() & has_reaction("Liked")).alias("userDeviceLikedPopulation"))


_DEDUP_SQL = """
dd AS (SELECT instanceId_userId, instanceId_objectId, audit_clientType, metadata_ownerId,
         arg_max(ROW(audit_timestamp, feedback, split, ImageId), (audit_timestamp, coalesce(feedback, []), feedback IS NOT NULL)) AS r
       FROM photo_shows GROUP BY 1, 2, 3, 4),
ded AS (SELECT instanceId_userId, instanceId_objectId, audit_clientType, metadata_ownerId,
          r[1] AS audit_timestamp, r[2] AS feedback, r[3] AS split, r[4] AS ImageId FROM dd)
"""

USER_DEVICE_COUNTS_SQL = f"""
WITH {_DEDUP_SQL}
SELECT instanceId_userId, audit_clientType, count(*) AS userDevicePopulation,
  CAST(count_if(split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)) AS BIGINT) AS userDeviceLikedPopulation
FROM ded GROUP BY 1, 2
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per photo row: local (UTC+3) hour and ISO weekday of creation and showing."""
    return row_key(_calendar(_photo(spark, data_dir), 3),
                   ["createdAtHour", "showAtHour", "createdAtWeekDay", "showAtWeekDay"])


CALENDAR_FEATURES_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_clientType, audit_timestamp,
  CAST(hour(make_timestamp((metadata_createdAt + 10800000) * 1000)) AS INT) AS createdAtHour,
  CAST(hour(make_timestamp((audit_timestamp + 10800000) * 1000)) AS INT) AS showAtHour,
  CAST(isodow(make_timestamp((metadata_createdAt + 10800000) * 1000)) AS INT) AS createdAtWeekDay,
  CAST(isodow(make_timestamp((audit_timestamp + 10800000) * 1000)) AS INT) AS showAtWeekDay
FROM photo_shows
"""


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, post): size of its latest showing's feed session and rows after it there."""
    d = collapse.dedup_log(_photo(spark, data_dir))
    return sequences.feed_sessions(d, 600_000)


FEED_SESSIONS_SQL = f"""
WITH {_DEDUP_SQL},
o AS (SELECT instanceId_userId, instanceId_objectId, audit_timestamp, audit_clientType, metadata_ownerId,
        row_number() OVER w AS pos,
        CASE WHEN audit_timestamp - lag(audit_timestamp) OVER w > 600000 OR lag(audit_timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS brk
      FROM ded WINDOW w AS (PARTITION BY instanceId_userId ORDER BY audit_timestamp, instanceId_objectId, audit_clientType, metadata_ownerId)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY instanceId_userId ORDER BY pos) AS sid FROM o),
z AS (SELECT instanceId_userId, sid, count(*) AS size, max(pos) AS lastpos FROM s GROUP BY 1, 2),
l AS (SELECT instanceId_userId, instanceId_objectId, arg_max(ROW(sid, pos), pos) AS r FROM s GROUP BY 1, 2)
SELECT l.instanceId_userId, l.instanceId_objectId, z.size AS userObjectFeedSize, z.lastpos - l.r[2] AS userObjectFeedIndex
FROM l JOIN z ON z.instanceId_userId = l.instanceId_userId AND z.sid = l.r[1]
"""


def image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image hash: occurrences in deduplicated showings and in liked labelled ones."""
    return categories.image_counts(_dedup(spark, data_dir))


IMAGE_COUNTS_SQL = f"""
WITH {_DEDUP_SQL},
e AS (SELECT unnest(ImageId) AS hash, split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false) AS lk FROM ded)
SELECT hash, count(*) AS imagePopulation, CAST(count_if(lk) AS BIGINT) AS imageLikedPopulation FROM e GROUP BY 1
"""


def daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: deduplicated and liked labelled showings in five parts of the local day."""
    return stats.daypart_counts(_dedup(spark, data_dir), 3)


def _dayparts_sql() -> str:
    parts = {"DeepNight": "h BETWEEN 1 AND 5", "Morning": "h BETWEEN 6 AND 9", "Work": "h BETWEEN 10 AND 16",
             "Evening": "h BETWEEN 17 AND 20", "Night": "(h >= 21 OR h = 0)"}
    cols = [f"CAST(count_if({c}) AS BIGINT) AS user{p}Objects" for p, c in parts.items()]
    cols += [f"CAST(count_if(lk AND {c}) AS BIGINT) AS userLiked{p}Objects" for p, c in parts.items()]
    return ", ".join(cols)


DAYPART_COUNTS_SQL = f"""
WITH {_DEDUP_SQL},
h AS (SELECT instanceId_userId, CAST(((audit_timestamp + 10800000) // 3600000) % 24 AS INT) AS h,
        split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false) AS lk FROM ded)
SELECT instanceId_userId, {_dayparts_sql()} FROM h GROUP BY 1
"""


def _profile(pairs_from: DataFrame, everyone: DataFrame, classes: DataFrame, entity: str, prefix: str,
             count_name: str) -> DataFrame:
    pairs = categories.first_image_pairs(pairs_from, entity)
    prof = categories.image_class_profile(pairs, classes, entity, prefix, count_name)
    defaults = {count_name: 0, f"{prefix}Cat": -1, f"{prefix}CatPercent": 0.0,
                f"{prefix}Cat2": -1, f"{prefix}CatPercent2": 0.0}
    return stats.attach(everyone.select(entity).distinct(), prof, [entity], defaults).select(
        entity, count_name, f"{prefix}Cat", f"{prefix}CatPercent", f"{prefix}Cat2", f"{prefix}CatPercent2")


def owner_image_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: distinct image classes, most frequent class and class of highest total score."""
    log = _photo(spark, data_dir)
    return _profile(log, log, _classes(spark, data_dir), OWNER, "owner", "ownerUniqueCatsCount")


def user_image_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct image classes shown, most frequent class and class of highest total score."""
    log = _photo(spark, data_dir)
    return _profile(log, log, _classes(spark, data_dir), USER, "user", "userUniqueCatsCount")


def user_liked_image_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with liked labelled photos: the class profile of the liked images."""
    liked = _photo(spark, data_dir).where(is_train() & has_reaction("Liked"))
    return _profile(liked, liked, _classes(spark, data_dir), USER, "userLiked", "userUniqueCatsLikedCount")


def _profile_sql(source: str, entity: str, prefix: str, count_name: str) -> str:
    return f"""
WITH {_CLASSES_SQL},
src AS ({source}),
ents AS (SELECT DISTINCT {entity} FROM src),
p AS (SELECT DISTINCT {entity}, ImageId[1] AS hash FROM src WHERE ImageId[1] IS NOT NULL),
j AS (SELECT p.{entity}, coalesce(cls.clazz, -1) AS clazz, coalesce(cls.score, 0.0) AS score FROM p LEFT JOIN cls USING (hash)),
pc AS (SELECT {entity}, clazz, count_if(score > 1e-6) AS n, sum(score) FILTER (WHERE score > 1e-6) AS s FROM j GROUP BY 1, 2),
a AS (SELECT {entity}, count(*) AS classes, sum(n) AS tn, sum(s) AS ts,
        -(arg_max(-clazz, (n, -clazz)) FILTER (WHERE n > 0)) AS c1, max(n) FILTER (WHERE n > 0) AS n1,
        -(arg_max(-clazz, (s, -clazz)) FILTER (WHERE n > 0)) AS c2, max(s) FILTER (WHERE n > 0) AS s2 FROM pc GROUP BY 1)
SELECT ents.{entity},
  CAST(CASE WHEN tn > 0 THEN classes ELSE 0 END AS BIGINT) AS {count_name},
  CAST(CASE WHEN tn > 0 THEN c1 ELSE -1 END AS INT) AS {prefix}Cat,
  CASE WHEN tn > 0 THEN n1 / tn ELSE 0.0 END AS {prefix}CatPercent,
  CAST(CASE WHEN tn > 0 THEN c2 ELSE -1 END AS INT) AS {prefix}Cat2,
  CASE WHEN tn > 0 THEN s2 / ts ELSE 0.0 END AS {prefix}CatPercent2
FROM ents LEFT JOIN a USING ({entity})
"""


OWNER_IMAGE_CLASS_PROFILE_SQL = _profile_sql("SELECT * FROM photo_shows", "metadata_ownerId", "owner", "ownerUniqueCatsCount")
USER_IMAGE_CLASS_PROFILE_SQL = _profile_sql("SELECT * FROM photo_shows", "instanceId_userId", "user", "userUniqueCatsCount")
USER_LIKED_IMAGE_CLASS_PROFILE_SQL = _profile_sql(
    "SELECT * FROM photo_shows WHERE split = 'train' AND coalesce(list_contains(feedback, 'Liked'), false)",
    "instanceId_userId", "userLiked", "userUniqueCatsLikedCount")


def user_owner_sparse_counts(spark: SparkSession, data_dir: str, min_owner_rows: int = 101,
                             min_user_rows: int = 4) -> DataFrame:
    """Sparse user-by-owner showing counts over popular owners, owners numbered densely; also
    written as text lines ``user,index|count,index|count``."""
    from feedrank.operators.vectors import user_owner_matrix
    from feedrank.session import cut, fresh_dir
    from feedrank.sources import sinks
    out = cut(user_owner_matrix(_photo(spark, data_dir), min_owner_rows, min_user_rows))
    sinks.write_sparse_vectors(out, USER, "owner_index", "rows", fresh_dir(spark, "user-owner-counts"))
    return out


USER_OWNER_SPARSE_COUNTS_SQL = """
WITH o AS (SELECT metadata_ownerId, CAST(row_number() OVER (ORDER BY metadata_ownerId) - 1 AS INT) AS owner_index
           FROM photo_shows GROUP BY 1 HAVING count(*) >= 101),
u AS (SELECT instanceId_userId FROM photo_shows GROUP BY 1 HAVING count(*) >= 4)
SELECT p.instanceId_userId, o.owner_index, count(*) AS rows
FROM photo_shows p JOIN o USING (metadata_ownerId) JOIN u USING (instanceId_userId) GROUP BY 1, 2
"""


def user_owner_sparse_lines(spark: SparkSession, data_dir: str, min_owner_rows: int = 101,
                            min_user_rows: int = 4) -> DataFrame:
    """The counts of :func:`user_owner_sparse_counts` as text lines ``user,index|count,index|count``.

    The lines are written as text files and read back. A user who saw no popular owner keeps a
    line of id and comma alone.
    """
    from feedrank.operators.vectors import user_owner_matrix
    from feedrank.session import fresh_dir
    from feedrank.sources import sinks
    log = _photo(spark, data_dir)
    users = log.groupBy(USER).count().where(F.col("count") >= min_user_rows).select(USER)
    counts = users.join(user_owner_matrix(log, min_owner_rows, min_user_rows), USER, "left")
    path = fresh_dir(spark, "user-owner-lines")
    sinks.write_sparse_vectors(counts, USER, "owner_index", "rows", path)
    return spark.read.text(path).select(F.substring_index("value", ",", 1).cast("long").alias(USER), F.col("value").alias("line"))


USER_OWNER_SPARSE_LINES_SQL = f"""
WITH c AS ({USER_OWNER_SPARSE_COUNTS_SQL}),
u AS (SELECT instanceId_userId FROM photo_shows GROUP BY 1 HAVING count(*) >= 4)
SELECT u.instanceId_userId, u.instanceId_userId || ',' ||
  coalesce(string_agg(c.owner_index || '|' || c.rows, ',' ORDER BY c.owner_index), '') AS line
FROM u LEFT JOIN c USING (instanceId_userId) GROUP BY 1
"""
