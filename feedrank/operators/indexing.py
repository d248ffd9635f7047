"""Dense 0-based numbering of sorted values without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(values: DataFrame, col: str, name: str) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, ... in ascending order.

    The values are range-partitioned by a global sort; each range numbers its own rows and
    adds the row count of the ranges before it. Only one count per range is windowed
    globally, so the numbering scales with the number of ranges, not of values.
    """
    from feedrank.session import cut
    # Checkpointed so that every reader sees the same range numbers (adaptive execution may
    # coalesce range partitions differently per reader).
    ordered = cut(values.select(col).distinct().orderBy(col).withColumn("_p", F.spark_partition_id()))
    local = ordered.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(col)))
    sizes = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_p")
            .select(col, (F.col("_off") + F.col("_r") - 1).cast("int").alias(name)))
