"""Sums of NumPy arrays over all rows of a table: partial sums in the tasks, the rest in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether the vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists of numbers, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if not len(column):
        return values.reshape(0, 0)
    width = len(values) // len(column)
    if (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError("vectors differ in length")
    return values.reshape(len(column), width)


def table_sum(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of what ``measure`` makes of a batch: arrays of one length, of 64-bit integers or floats.

    Only one array a task is shuffled, and one array in all reaches the caller; None without rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            whole = total if total.dtype.kind == "i" else np.zeros(len(total), np.int64)
            part = total if total.dtype.kind == "f" else np.zeros(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(whole), pa.array(part),
                                              pa.array(np.full(len(total), total.dtype.kind == "i"))], ["place", "whole", "part", "exact"])

    sums = (rows.mapInArrow(add, "place long, whole long, part double, exact boolean")
            .groupBy("place").agg(F.sum("whole").alias("whole"), F.sum("part").alias("part"), F.max("exact").alias("exact")).toPandas())
    if sums.empty:
        return None
    sums = sums.sort_values("place")
    return sums["whole" if sums["exact"].iloc[0] else "part"].to_numpy()
