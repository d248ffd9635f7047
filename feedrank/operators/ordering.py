"""Per-group running sums, row numbers and neighbours that stay parallel under a hot group.

``Window.partitionBy(group)`` sends a whole group to one task. Here rows are instead
range-partitioned on (group, order), so a group that holds a large share of the rows spans
several partitions. Each partition computes running sums within its own slice of a group,
and a per-(partition, group) total table, windowed per group over partition numbers (one row
per partition the group touches), supplies the offset from earlier partitions.

The partition-tagged rows are checkpointed before use: adaptive execution may coalesce the
range partitions differently for each reader, so partition numbers must be fixed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import cut

#: Column holding the number of the range partition that a row lies in.
SLICE = "_pid"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sliced(df: DataFrame, group: list[str], order: list, partitions: int | None = None) -> DataFrame:
    """``df`` sorted into range partitions by ``group`` and ``order``, each row tagged with its partition."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(df.repartitionByRange(n, *[F.col(g) for g in group], *_cols(order)).withColumn(SLICE, F.spark_partition_id()))


def running_sum(rows: DataFrame, group: list[str], order: list, value: str, name: str) -> DataFrame:
    """Add ``name`` to sliced ``rows``: running sum of ``value`` within ``group``, current row included."""
    w = Window.partitionBy(SLICE, *group).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.groupBy(SLICE, *group).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(SLICE, *group, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (rows.withColumn(name, F.sum(value).over(w)).join(offsets, [SLICE, *group])
            .withColumn(name, F.col(name) + F.col("_off")).drop("_off"))


def neighbor_values(rows: DataFrame, group: list[str], order: list, values: list[str], direction: str = "next",
                    prefix: str = "_next_") -> DataFrame:
    """Add ``<prefix><value>`` to sliced ``rows``: the next (or previous) row's value within ``group``.

    The last (or first) row of a group gets null. Only border rows look into other partitions, by way
    of one row per group and partition.
    """
    ordered = _cols(order)
    shift, pick = (F.lead, F.min) if direction == "next" else (F.lag, F.max)
    w = Window.partitionBy(SLICE, *group).orderBy(*ordered)
    local = rows.withColumns({**{f"{prefix}{v}": shift(v).over(w) for v in values}, "_edge": shift(F.lit(1)).over(w).isNull()})
    border = pick(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ordered)], *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]))
    across = Window.partitionBy(*group).orderBy(SLICE)
    borders = (rows.groupBy(SLICE, *group).agg(border.alias("_s"))
               .select(SLICE, *group, *[shift(f"_s._v{i}").over(across).alias(f"_b{i}") for i in range(len(values))]))
    return (local.join(borders, [SLICE, *group])
            .withColumns({f"{prefix}{v}": F.when(F.col("_edge"), F.col(f"_b{i}")).otherwise(F.col(f"{prefix}{v}"))
                          for i, v in enumerate(values)})
            .drop("_edge", *[f"_b{i}" for i in range(len(values))]))


def grouped_running_sum(df: DataFrame, group: list[str], order: list, value: Column | str, name: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``name``: running sum of ``value`` within ``group`` in ``order``, current row
    included. ``order`` should be total (ties broken) for row-number semantics."""
    value = F.col(value) if isinstance(value, str) else value
    rows = sliced(df.withColumn("_val", value), group, order, partitions)
    return running_sum(rows, group, order, "_val", name).drop(SLICE, "_val")


def grouped_row_number(df: DataFrame, group: list[str], order: list, name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group in ``order`` (which should be total)."""
    out = grouped_running_sum(df, group, order, F.lit(1), name, partitions)
    return out.withColumn(name, F.col(name).cast("int"))
