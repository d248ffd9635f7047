"""Per-user reaction counts maintained by Structured Streaming over arriving daily folders.

The running counts live in Spark's checkpointed state store (one small row per user); each
micro-batch emits the users whose counts changed (update mode), and ``foreachBatch`` upserts
them into a versioned table keyed by user. After a stop, restarting with the same checkpoint
folder resumes from the last committed batch: files already read are not read again, and a
batch that was interrupted is replayed into the same version number, so nothing is lost or
counted twice. Late rows simply arrive in a later day's folder and are counted when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import has_reaction, is_train
from feedrank.operators.stats import FEEDBACK_COUNTS
from feedrank.sources.tables import FEED_SHOWS
from feedrank.streaming import versioned

USER = "instanceId_userId"
COUNT_COLUMNS = ["userTrainPopulation", *FEEDBACK_COUNTS]
TABLE_SCHEMA = ", ".join([f"{USER} bigint"] + [f"{c} bigint" for c in COUNT_COLUMNS])


def counts_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregation of labelled rows per user from Parquet files under ``source_dir``."""
    reader = spark.readStream.schema(FEED_SHOWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir).where(is_train())
    return rows.groupBy(USER).agg(
        F.count(F.lit(1)).alias("userTrainPopulation"),
        *[F.count_if(has_reaction(k)).alias(name) for name, k in FEEDBACK_COUNTS.items()])


def upsert_batch(table_dir: str):
    """``foreachBatch`` function: replace changed users' rows and write the next version."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = versioned.latest(spark, table_dir, below=batch_id)
        changed = batch.select(USER, *[F.col(c).cast("long") for c in COUNT_COLUMNS])
        if previous is None:
            merged = changed
        else:
            old = versioned.read_version(spark, table_dir, previous, TABLE_SCHEMA)
            merged = old.join(changed.select(USER), USER, "left_anti").unionByName(changed)
        versioned.write_version(merged, table_dir, batch_id)

    return upsert


def run_feedback_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file now under ``source_dir`` and stop (call again as folders arrive)."""
    query = (counts_stream(spark, source_dir, max_files_per_trigger).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(upsert_batch(table_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the per-user counts table."""
    v = versioned.latest(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return versioned.read_version(spark, table_dir, v, TABLE_SCHEMA)
