"""Shared helpers for jobs: reading inputs and the standard projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.functions.columns import is_train
from feedrank.sources.tables import read_table

USER, OBJECT, OWNER, DEVICE, TS = (
    "instanceId_userId", "instanceId_objectId", "metadata_ownerId", "audit_clientType", "audit_timestamp")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def train_rows(spark: SparkSession, data_dir: str, name: str = "feed_shows") -> DataFrame:
    return table(spark, data_dir, name).where(is_train())


def row_key(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The usual identifying columns of an impression row, then ``extra``."""
    return df.select(USER, OBJECT, DEVICE, TS, *(extra or []))
