"""Declared schemas for the input tables and readers that apply them.

Reading with a declared schema (never inference) keeps the types stable across daily
folders: a column absent from one folder reads as null instead of changing the table's
shape, and the test days' null ``feedback`` stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_STRS = T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


_SHOW_HEAD = [
    ("instanceId_userId", _L), ("instanceId_objectId", _L), ("metadata_ownerId", _L),
    ("audit_clientType", _S), ("audit_timestamp", _L), ("metadata_createdAt", _L),
    ("feedback", _STRS),
]

FEED_SHOWS = _schema(
    *_SHOW_HEAD,
    ("ImageId", _STRS), ("metadata_options", _STRS), ("instanceId_objectType", _S),
    ("membership_status", _S), ("metadata_platform", _S), ("metadata_authorId", _L),
    ("metadata_numPhotos", _I), ("metadata_numPolls", _I), ("metadata_numSymbols", _I),
    ("metadata_numTokens", _I), ("metadata_numVideos", _I), ("metadata_totalVideoLength", _I),
    ("user_gender", _I), ("user_birth_date", _I), ("user_ID_Location", _I), ("user_region", _I),
    ("audit_pos", _L), ("audit_resourceType", _L), ("user_ID_country", _L),
    ("user_create_date", _L), ("membership_joinDate", _L),
    ("userOwnerCounters_CREATE_LIKE", _D), ("userOwnerCounters_USER_FEED_REMOVE", _D),
    ("userOwnerCounters_TEXT", _D), ("userOwnerCounters_IMAGE", _D), ("userOwnerCounters_UNKNOWN", _D),
    ("auditweights_numShows", _D), ("auditweights_numLikes", _D), ("auditweights_numDislikes", _D),
    ("auditweights_ctr_high", _D), ("auditweights_ctr_gender", _D), ("auditweights_ctr_negative", _D),
    ("auditweights_friendLikes", _D), ("auditweights_friendLikes_actors", _D),
    ("auditweights_svd", _D), ("auditweights_ageMs", _D), ("auditweights_dailyRecency", _D),
    ("auditweights_likersFeedStats_hyper", _D), ("auditweights_likersSvd_hyper", _D),
    ("auditweights_userOwner_CREATE_LIKE", _D), ("auditweights_userOwner_TEXT", _D),
    ("auditweights_svd_spark", _D), ("auditweights_svd_prelaunch", _D),
    ("day", T.DateType()), ("split", _S),
)

PHOTO_SHOWS = _schema(*_SHOW_HEAD, ("ImageId", _STRS), ("day", T.DateType()), ("split", _S))
NOTE_SHOWS = _schema(*_SHOW_HEAD, ("day", T.DateType()), ("split", _S))
POST_TEXTS = _schema(("objectId", _L), ("lang", _S), ("text", _S), ("preprocessed", _STRS))
IMAGE_CLASSES = _schema(("path", _S), ("clazz", _I), ("score", _D))
POST_TOPICS = _schema(("objectId", _L), ("scheme", _S), ("cluster", _I))
EMBEDDINGS = _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

SCHEMAS = {
    "feed_shows": FEED_SHOWS,
    "photo_shows": PHOTO_SHOWS,
    "note_shows": NOTE_SHOWS,
    "post_texts": POST_TEXTS,
    "image_classes": IMAGE_CLASSES,
    "post_topics": POST_TOPICS,
    "embeddings": EMBEDDINGS,
}

# Track name of each impression log.
TRACK_LOGS = {"collab": "feed_shows", "photo": "photo_shows", "note": "note_shows"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read several folders (for example one per day) of one table as a single DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a stable 64-bit tie-breaker computed from the row's own values.

    Unlike ``monotonically_increasing_id`` it does not depend on partitioning, so a recomputed
    partition after an executor loss yields the same ids. Exact copies share an id, which is
    harmless because they are interchangeable.
    """
    return df.withColumn(name, F.xxhash64(*[F.col(c) for c in df.columns]))


def read_texts(spark: SparkSession, paths: list[str], columns: list[str] | None = None) -> DataFrame:
    """Read several text corpora (for example training and test) as one table of ``columns``."""
    df = read_paths(spark, "post_texts", paths)
    return df.select(*(columns or df.columns))
