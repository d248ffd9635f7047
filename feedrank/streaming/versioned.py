"""A keyed table stored as numbered versions in a folder.

Each version is a complete Parquet table written to ``<root>/v=<number>``; a version counts
once Spark has written its ``_SUCCESS`` marker. Writing a version number again replaces it,
which makes replays of the same step idempotent. Readers take the highest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def write_version(df: DataFrame, root: str, number: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={number}")


def read_version(spark: SparkSession, root: str, number: int, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/v={number}")
