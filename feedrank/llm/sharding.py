"""Jump consistent hashing: rows to shards by key and shard count alone.

No ring table is kept. When one shard is appended, a key either stays or moves to the new shard,
and only 1/(n+1) of the keys move.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import read, text_of
from feedrank.operators.ordering import grouped_running_sum

#: Multiplier of the 64-bit linear congruential generator that the published algorithm steps with.
LCG = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key. All keys jump at once until each passes ``shards``."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = shard.copy()
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * LCG + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(shards: int) -> Callable[..., Column]:
    """A column function: 64-bit hashed key to shard 0..``shards`` - 1."""
    @F.pandas_udf("int")
    def shard(key: pd.Series) -> pd.Series:
        return pd.Series(jump(key.to_numpy(dtype=np.int64).view(np.uint64), shards))
    return shard


def assign_shards(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add column ``name`` (replacing one of that name): the shard of each row's ``key``.

    Equal keys share a shard. A null key has a defined shard too, the same for all nulls.
    """
    return df.withColumn(name, shard_of(shards)(F.xxhash64(F.col(key))))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place every document by its id, with its slot within the shard and its shard after growth.

    Slots number a shard's documents 0, 1, ... in order of id. They come from range-partitioned
    running counts over narrow rows, so a shard is never held by one task.
    """
    text = text_of("text")
    rows = (read(spark, data_dir, "documents")
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")))
    placed = assign_shards(assign_shards(rows, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    numbered = grouped_running_sum(placed, ["shard"], ["doc_id"], F.lit(1).cast("long"), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard",
                           (F.col("slot") - 1).alias("slot"), "grown_shard")
