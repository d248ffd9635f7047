"""Writers (and matching readers) for the job outputs.

Every writer runs on the executors; per-entity lists are built by ``groupBy`` so that each
output line is assembled where its rows already are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table; fails if ``path`` exists so earlier results are never overwritten."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _num_text(c: Column) -> Column:
    return c.cast("string")


def sparse_lines(df: DataFrame, key: str, index: str, value: str) -> DataFrame:
    """One text line per key: ``key,index|value,index|value`` with entries in index order."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(index).alias("i"), F.col(value).alias("v"))))
    return (df.groupBy(key).agg(entries.alias("_e"))
            .select(F.concat_ws(",", _num_text(F.col(key)),
                                F.array_join(F.transform("_e", lambda e: F.concat_ws("|", _num_text(e["i"]), _num_text(e["v"]))), ","))
                    .alias("value")))


def write_sparse_vectors(df: DataFrame, key: str, index: str, value: str, path: str) -> None:
    sparse_lines(df, key, index, value).write.mode("errorifexists").text(path)


def adjacency_lines(df: DataFrame, key: str, items: str) -> DataFrame:
    """``key;item,item`` per row of an array column."""
    return df.select(F.concat(_num_text(F.col(key)), F.lit(";"),
                              F.array_join(F.transform(items, _num_text), ",")).alias("value"))


def write_adjacency(df: DataFrame, key: str, items: str, path: str) -> None:
    adjacency_lines(df, key, items).write.mode("errorifexists").text(path)


def ranked_list_text(items: str) -> Column:
    """``[o1, o2]`` text of an array column."""
    return F.concat(F.lit("["), F.array_join(F.transform(items, _num_text), ", "), F.lit("]"))


def write_ranked_lists(df: DataFrame, key: str, items: str, path: str) -> None:
    """Headerless gzip CSV lines ``user,"[o1, o2]"``."""
    (df.select(F.col(key).cast("string"), ranked_list_text(items).alias("objects"))
     .write.mode("errorifexists").option("compression", "gzip").option("header", "false").csv(path))


def read_ranked_lists(spark: SparkSession, path: str, key: str = "instanceId_userId",
                      items: str = "objects") -> DataFrame:
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("_t", T.StringType())])
    df = spark.read.schema(schema).option("header", "false").csv(path)
    inner = F.regexp_replace(F.col("_t"), r"^\[|\]$", "")
    return df.select(key, F.when(inner == "", F.array().cast("array<bigint>"))
                     .otherwise(F.split(inner, ", ").cast("array<bigint>")).alias(items))


def embedding_lines(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id,v0,...,vN`` with each value written as the text of the double it equals.

    A null vector is written as the bare id, an empty one as ``id,``, and a null element as
    an empty field, so every value round-trips.
    """
    values = F.array_join(F.transform(F.col(vector).cast("array<double>"), _num_text), ",", "")
    body = F.when(F.col(vector).isNull(), F.lit(None)).otherwise(F.concat(F.lit(","), values))
    return df.select(F.concat(_num_text(F.col(key)), F.coalesce(body, F.lit(""))).alias("value"))


def write_embeddings(df: DataFrame, key: str, vector: str, path: str) -> None:
    embedding_lines(df, key, vector).write.mode("errorifexists").text(path)


def read_embeddings(spark: SparkSession, path: str, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Read ``id,v0,...`` lines back as (id bigint, vector array<double>)."""
    line = F.col("value")
    comma = F.instr(line, ",")
    rest = F.expr("substr(value, instr(value, ',') + 1)")
    values = F.transform(F.split(rest, ","), lambda v: F.when(v == "", F.lit(None)).otherwise(v).try_cast("double"))
    vec = (F.when(comma == 0, F.lit(None).cast("array<double>"))
           .when(rest == "", F.array().cast("array<double>"))
           .otherwise(values))
    return spark.read.text(path).select(
        F.when(comma == 0, line).otherwise(F.substring_index(line, ",", 1)).cast("long").alias(key),
        vec.alias(vector))


#: CSV options that keep white space around values and tell the empty text from null.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N",
              "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """A folder of CSV parts, each with a header, written by as many tasks as ``df`` has partitions."""
    df.write.mode("errorifexists").option("header", "true").options(**EXACT_TEXT).csv(path)


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key,value`` text lines (a cluster map, for example)."""
    return df.select(F.concat_ws(",", _num_text(F.col(key)), _num_text(F.col(value))).alias("value"))


PREDICTION_COLUMNS = ["instanceId_userId", "instanceId_objectId", "prediction"]


def write_predictions(df: DataFrame, path: str) -> None:
    """Store (user, post, prediction) rows as Parquet for later blending."""
    write_table(df.select(*PREDICTION_COLUMNS), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("instanceId_userId bigint, instanceId_objectId bigint, prediction double").parquet(path)


def write_prediction_csv(df: DataFrame, path: str, score: str = "prediction", threshold: float = 0.0) -> None:
    """Headed gzip CSV of the predicted class (score above ``threshold``) and the raw score."""
    (df.select("instanceId_userId", "instanceId_objectId",
               (F.col(score) > F.lit(threshold)).cast("int").alias("predicted_class"), F.col(score).alias("raw_score"))
     .write.mode("errorifexists").option("header", "true").option("compression", "gzip").csv(path))
