"""Time slices of the impression log: history, current and all, per training mode.

Days are counted as the distinct ``day`` values of the labelled (train) rows, in order, so a
missing calendar day does not shift the slices. Only that short list of dates reaches the
Spark driver; every slice is then a filter on the ``day`` partition column, which prunes
whole daily folders when the log is stored partitioned by day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import has_reaction, is_train


@dataclass(frozen=True)
class Range:
    """Half-open 0-based range of training days, optionally plus the test rows."""

    start: int
    stop: int
    with_test: bool = False


def mode_ranges(mode: str, n_days: int, test_days: int = 7, val_days: int = 7,
                submit_days: int = 21, submit2_days: int = 27) -> dict[str, Range]:
    """The (history, current, all) ranges of ``mode`` over ``n_days`` training days."""
    n = n_days

    def clamp(i: int) -> int:
        return max(0, min(n, i))

    if mode == "ForTrain":
        cut1, cut2 = clamp(n - test_days - val_days), clamp(n - test_days)
        return {"history": Range(0, cut1), "current": Range(cut1, cut2), "all": Range(0, cut2)}
    if mode == "ForTest":
        cut = clamp(n - test_days)
        return {"history": Range(0, cut), "current": Range(cut, n), "all": Range(0, n)}
    if mode == "ForSubmit":
        return {"history": Range(0, n), "current": Range(n, n, True), "all": Range(0, n, True)}
    if mode in ("ForTrainForSubmit", "ForTrainForSubmit2"):
        cut = clamp(n - (submit_days if mode == "ForTrainForSubmit" else submit2_days))
        return {"history": Range(0, cut), "current": Range(cut, n), "all": Range(0, n, True)}
    raise ValueError(f"unknown mode {mode!r}")


MODES = ["ForTrain", "ForTest", "ForSubmit", "ForTrainForSubmit", "ForTrainForSubmit2"]
SLICES = ["history", "current", "all"]


def training_days(log: DataFrame) -> list:
    """Sorted distinct days of the labelled rows (a list of at most a few hundred dates)."""
    rows = log.where(is_train()).select("day").distinct().collect()
    return sorted(r["day"] for r in rows if r["day"] is not None)


def range_filter(days: list, rng: Range) -> Column:
    """Predicate selecting the rows of ``rng`` given the ordered training days."""
    parts = []
    if rng.start < rng.stop:
        parts.append(is_train() & F.col("day").between(F.lit(days[rng.start]), F.lit(days[rng.stop - 1])))
    if rng.with_test:
        parts.append(F.col("split") == F.lit("test"))
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def slice_filters(log: DataFrame, mode: str, days: list | None = None, **kw) -> dict[str, Column]:
    days = training_days(log) if days is None else days
    return {name: range_filter(days, rng) for name, rng in mode_ranges(mode, len(days), **kw).items()}


def slices(log: DataFrame, mode: str, days: list | None = None, **kw) -> dict[str, DataFrame]:
    """The history, current and all slices of ``log`` for ``mode``."""
    return {name: log.where(cond) for name, cond in slice_filters(log, mode, days, **kw).items()}


def split_summary(log: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Rows, first and last day of every (mode, slice), computed in one pass over the log."""
    modes = modes or MODES
    days = training_days(log)
    aggs, entries = [], []
    for mode in modes:
        for name, cond in slice_filters(log, mode, days).items():
            tag = f"{mode}_{name}"
            aggs += [F.count_if(cond).alias(f"{tag}_rows"),
                     F.min(F.when(cond, F.col("day"))).alias(f"{tag}_first"),
                     F.max(F.when(cond, F.col("day"))).alias(f"{tag}_last")]
            entries.append(F.struct(F.lit(mode).alias("mode"), F.lit(name).alias("slice"),
                                    F.col(f"{tag}_rows").alias("rows"),
                                    F.col(f"{tag}_first").alias("first_day"),
                                    F.col(f"{tag}_last").alias("last_day")))
    return log.agg(*aggs).select(F.inline(F.array(*entries)))


def time_holdout(df: DataFrame, cutoff_ms: int = 1521500000000) -> DataFrame:
    """Tag labelled rows ``train`` before the cutoff and ``valid`` from it on."""
    return df.where(is_train()).withColumn(
        "part", F.when(F.col("audit_timestamp") < F.lit(cutoff_ms), F.lit("train")).otherwise(F.lit("valid")))


def training_label(df: DataFrame, cutoff_ms: int = 1521500000000) -> DataFrame:
    """Label: liked and not unliked before the cutoff, plainly liked from it on."""
    liked = has_reaction("Liked").cast("int")
    unliked = has_reaction("Unliked").cast("int")
    return df.where(is_train()).withColumn(
        "label",
        F.when(F.col("audit_timestamp") < F.lit(cutoff_ms), F.greatest(liked - unliked, F.lit(0)))
        .otherwise(liked).cast("int"))
