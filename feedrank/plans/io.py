"""Ingest, lookup-table and round-trip jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.plans.common import OBJECT, OWNER, TS, USER, table
from feedrank.session import fresh_dir
from feedrank.sources import sinks
from feedrank.sources.labels import cluster_map, image_classes_by_hash
from feedrank.sources.tables import TRACK_LOGS, read_table

IMPRESSION_COLUMNS = ["track", USER, OBJECT, OWNER, "audit_clientType", TS, "metadata_createdAt", "feedback",
                      "ImageId", "day", "split"]
KEY_COLUMNS = [USER, OBJECT, OWNER, TS]


def ingest_impressions(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Read the three track logs with declared schemas into one impression table.

    Each log is read once, and one job writes all rows, partitioned by track and day so that later jobs
    prune by both. Rows lacking a user, post, owner or show time lie apart, in quarantine. Rows are gathered by
    folder before the write, and large folders are split again, so files are neither tiny nor huge.
    Returns the paths of the good rows and of the quarantine.
    """
    frames = []
    for track, name in TRACK_LOGS.items():
        df = read_table(spark, data_dir, name).withColumn("track", F.lit(track))
        if "ImageId" not in df.columns:
            df = df.withColumn("ImageId", F.lit(None).cast("array<string>"))
        frames.append(df.select(*IMPRESSION_COLUMNS))
    rows = reduce(DataFrame.unionByName, frames)
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY_COLUMNS])
    keys = ["quarantine", "track", "day"]
    sinks.write_table(rows.withColumn("quarantine", bad).hint("rebalance", *keys), f"{out_dir}/impressions", keys)
    return f"{out_dir}/impressions/quarantine=false", f"{out_dir}/impressions/quarantine=true"


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested impression table (all three tracks, copies kept, keyless rows quarantined)."""
    good, _ = ingest_impressions(spark, data_dir, fresh_dir(spark, "impressions"))
    from feedrank.sources.tables import PHOTO_SHOWS
    from pyspark.sql import types as T
    schema = T.StructType([f for f in PHOTO_SHOWS.fields] + [T.StructField("track", T.StringType())])
    return spark.read.schema(schema).option("basePath", good).parquet(good).select(*IMPRESSION_COLUMNS)


READ_IMPRESSIONS_SQL = """
SELECT * FROM (
  SELECT 'collab' AS track, instanceId_userId, instanceId_objectId, metadata_ownerId, audit_clientType, audit_timestamp,
         metadata_createdAt, feedback, ImageId, day, split FROM feed_shows
  UNION ALL SELECT 'photo', instanceId_userId, instanceId_objectId, metadata_ownerId, audit_clientType, audit_timestamp,
         metadata_createdAt, feedback, ImageId, day, split FROM photo_shows
  UNION ALL SELECT 'note', instanceId_userId, instanceId_objectId, metadata_ownerId, audit_clientType, audit_timestamp,
         metadata_createdAt, feedback, NULL::VARCHAR[], day, split FROM note_shows)
WHERE instanceId_userId IS NOT NULL AND instanceId_objectId IS NOT NULL AND metadata_ownerId IS NOT NULL
  AND audit_timestamp IS NOT NULL
"""


def load_cluster_map(spark: SparkSession, data_dir: str, scheme: str = "k70") -> DataFrame:
    """One clustering as post -> cluster (smallest cluster on conflict)."""
    return cluster_map(table(spark, data_dir, "post_topics"), scheme)


LOAD_CLUSTER_MAP_SQL = "SELECT objectId, min(cluster) AS cluster FROM post_topics WHERE scheme = 'k70' GROUP BY 1"


def load_image_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image class predictions as one (class, score) per image hash."""
    return image_classes_by_hash(table(spark, data_dir, "image_classes"))


_CLASS_SQL = """
SELECT hash, CAST(-(arg_max(-clazz, (score, -clazz))) AS INT) AS clazz, max(score) AS score FROM (
  SELECT split_part({name}, '_', 1) AS hash, coalesce(clazz, -1) AS clazz, coalesce(score, 0.0) AS score FROM image_classes)
GROUP BY 1
"""
LOAD_IMAGE_CLASSES_SQL = _CLASS_SQL.format(name="regexp_extract(path, '[^/]*$')")
IMAGE_CLASS_EXPORT_SQL = _CLASS_SQL.format(name="path")


def image_class_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge class files into one CSV table ``hash,clazz,score`` keyed with the directory kept.

    The table is a folder of parts, each with the header, written in parallel."""
    merged = image_classes_by_hash(table(spark, data_dir, "image_classes"), strip_dir=False)
    path = fresh_dir(spark, "image-classes")
    sinks.write_csv(merged, path)
    return spark.read.schema("hash string, clazz int, score double").option("header", "true").options(**sinks.EXACT_TEXT).csv(path)


def embedding_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document vectors as ``id,v0,...,vN`` lines and read them back as double arrays."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    path = fresh_dir(spark, "embeddings")
    sinks.write_embeddings(vectors, "vec_id", "embedding", path)
    return sinks.read_embeddings(spark, path)


EMBEDDING_TEXT_ROUND_TRIP_SQL = "SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings"
