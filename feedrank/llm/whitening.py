"""Whitening of embeddings: uncorrelated components of variance 1, from a Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors, one a row, every step multiplies X by a direction v and Xᵀ by the result u.
Both products come from one read of the rows. New u and v are made orthogonal to all earlier ones. What
is left of X is a small bidiagonal matrix, whose singular values and vectors give the principal
components and their deviations.

The u are as long as the table, so they are never stored: each is X times a short vector that the
caller keeps, and tasks rebuild them block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import read
from feedrank.operators.partial_sums import finite, matrix, table_sum
from feedrank.session import fresh_dir

#: Remainders below this share of the largest singular value count as zero.
TINY = 1e-12
#: A component is settled when what the bidiagonal matrix leaves out changes it by less than this share.
SETTLED = 1e-15


@dataclass
class Whitening:
    """Exact sums of the integer vectors, and their components (columns) with variances, largest first."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Integer vectors less their mean; the whole part of the mean goes first, so no digits are lost."""
        return (whole - self.sums // self.rows) - (self.sums % self.rows) / self.rows

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ self.components / np.sqrt(self.variances)

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (rows * x - sum)², exact; an error if it passes 64 bits."""
        far = self.rows * whole - self.sums
        if np.abs(far).max(initial=0) < 2 ** 30 / max(1, whole.shape[1]) ** 0.5:
            return (far ** 2).sum(axis=1)
        return np.array([sum(x * x for x in row) for row in far.tolist()], dtype=np.int64)


def whole_numbers(vectors: np.ndarray, scale: int, shift: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64) + shift


def fit_whitening(vectors: DataFrame, vector: str, components: int = 8, scale: int = 1024, shift: int = 100_000) -> Whitening | None:
    """Principal components of ``vector``, scaled, rounded down and shifted to integers first.

    Rows whose vector is null or holds null or non-finite numbers take no part; repeated rows count each
    time. Directions in which the vectors do not vary are no components, so there may be fewer than asked for
    (none for a single vector). None without any vector. Vectors of different lengths raise an error.
    """
    path = fresh_dir(vectors.sparkSession, "vector-blocks")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = whole_numbers(matrix(batch.column(0)), scale, shift)
                yield pa.RecordBatch.from_arrays([pa.array([whole.tobytes()]), pa.array([whole.shape[1]])], ["block", "width"])

    packed = vectors.where(finite(vector)).select(vector).mapInArrow(pack, "block binary, width long")
    packed.write.option("compression", "zstd").parquet(path)
    blocks = vectors.sparkSession.read.parquet(path)

    def over_blocks(measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        def each(batch: pa.RecordBatch) -> np.ndarray:
            return sum(measure(np.frombuffer(b, np.int64).reshape(-1, w)) for b, w in zip(batch["block"].to_pylist(), batch["width"].to_pylist(), strict=True))
        return table_sum(blocks, each)

    sums = over_blocks(lambda whole: np.append(whole.sum(axis=0), len(whole)))
    if sums is None:
        return None
    fit = Whitening(int(sums[-1]), sums[:-1], np.zeros((len(sums) - 1, 0)), np.zeros(0), 0.0)
    fit.total_variance = float(over_blocks(lambda whole: np.array([(fit.centred(whole) ** 2).sum()]))[0]) / fit.rows
    if fit.total_variance > 0:
        fit.components, fit.variances = bidiagonalise(fit, over_blocks, components)
    return fit


def bidiagonalise(fit: Whitening, over_blocks: Callable, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``components`` components and variances of the centred rows."""
    width = len(fit.sums)
    random = np.random.default_rng(0)
    right = np.zeros((width, 0))    # the v
    left = np.zeros((width, 0))     # u = X @ left
    back = np.zeros((width, 0))     # Xᵀ u
    diagonal, above = [], []
    size = np.sqrt(fit.total_variance * fit.rows)
    v, link = fresh_direction(right, random), 0.0
    while True:
        w = v - link * left[:, -1] if above else v
        length = 0.0
        for _ in range(3):
            norm, overlaps, z = multiply(fit, over_blocks, w, left)
            w, z = w - left @ overlaps, z - back @ overlaps
            length = np.sqrt(max(0.0, norm - overlaps @ overlaps))
            if norm <= (TINY * size) ** 2 or overlaps @ overlaps < 1e-3 * norm:
                break
        flat = length <= TINY * size
        right = np.column_stack([right, v])
        left = np.column_stack([left, np.zeros(width) if flat else w / length])
        back = np.column_stack([back, np.zeros(width) if flat else z / length])
        diagonal.append(0.0 if flat else length)
        small = np.diag(diagonal) + np.diag(above, 1)
        p, deviations, qt = np.linalg.svd(small)
        if len(diagonal) == width:
            break
        v = back[:, -1] - diagonal[-1] * right[:, -1]
        for _ in range(2):
            v = v - right @ (right.T @ v)
        link = float(np.linalg.norm(v))
        if link <= TINY * size:
            # The directions so far are closed under X; others may still hold variance.
            v, link = fresh_direction(right, random), 0.0
        else:
            v = v / link
            if len(diagonal) > components and (link * np.abs(p[-1, :components]) <= SETTLED * deviations[0]).all():
                break
        above.append(link)
    found = min(components, int((deviations > TINY * deviations[0]).sum()))
    return (right @ qt.T)[:, :found], deviations[:found] ** 2 / fit.rows


def multiply(fit: Whitening, over_blocks: Callable, w: np.ndarray, left: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """With q = X w: q's squared length, its products with all earlier u, and Xᵀ q."""
    def measure(whole: np.ndarray) -> np.ndarray:
        x = fit.centred(whole)
        q = x @ w
        return np.concatenate([[q @ q], (x @ left).T @ q, x.T @ q])

    sums = over_blocks(measure)
    return float(sums[0]), sums[1:1 + left.shape[1]], sums[1 + left.shape[1]:]


def fresh_direction(right: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A random direction at right angles to all columns of ``right``."""
    v = random.standard_normal(len(right))
    for _ in range(2):
        v = v - right @ (right.T @ v)
    return v / np.linalg.norm(v)


def whitened(fit: Whitening, scale: int = 1024, shift: int = 100_000) -> Callable[..., Column]:
    """A column function: usable vector to its exact ``deviation`` and its ``whitened`` components."""
    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def apply(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        whole = whole_numbers(matrix(column), scale, shift)
        values = fit.whiten(whole)
        ends = np.arange(len(whole) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays([pa.array(fit.deviations(whole)), pa.ListArray.from_arrays(ends, values.ravel())], ["deviation", "whitened"])
    return apply


def identity_error(vectors: DataFrame, vector: str, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    count = len(fit.variances)

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        values = fit.whiten(whole_numbers(matrix(batch.column(0)), 1024, 100_000))
        return np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])

    sums = table_sum(vectors.where(finite(vector)).select(vector), measure) / fit.rows
    mean, products = sums[:count], sums[count:].reshape(count, count)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max(initial=0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight whitened components of every usable row of ``embeddings``, one row a component.

    ``deviation`` is the exact squared distance from the mean, times the squared number of rows.
    """
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors, "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    rows = vectors.where(finite("embedding")).select("vec_id", whitened(fit)("embedding").alias("w"))
    return rows.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, "embedding", fit)).alias("identity_error"))
