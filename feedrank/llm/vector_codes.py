"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by rounds of nearest entry and mean, in exact integers. Finding the nearest entry
uses fixed pivots: each part's distances to a few pivots are computed once and stored. In every round,
the triangle inequality turns pivot-to-entry distances into lower bounds of part-to-entry distances.
Entries are tried in the order of these bounds, and the search ends when the bound passes the best
distance found, so most exact distances are never computed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import broadcast_up_to, read
from feedrank.operators.partial_sums import finite, matrix, table_sum
from feedrank.session import cut, fresh_dir

#: Largest size of a scaled component; beyond it, squared distances could pass 64 bits.
LARGEST = 2 ** 26
#: Labels up to this number are broadcast with their sums (16 bytes each).
BROADCAST_LABELS = 1_000_000


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components times {scale} must stay within {LARGEST}")
    return scaled.astype(np.int64)


def by_part(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(vectors, width) cut into (parts, vectors, width of a part)."""
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components have no {parts} equal parts")
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the entries, far from each other: each is the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        gaps = ((entries[:, None] - entries[chosen][None]) ** 2).sum(axis=2).min(axis=1)
        chosen.append(int(gaps.argmax()))
    return entries[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of the short table ``b``."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(axis=1)) for row in b], axis=1)


def nearest(points: np.ndarray, marks: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry (ties: lower index) and exact squared distance.

    ``marks`` are the points' distances to ``pivots``.
    """
    gaps = distances(pivots, entries)
    bounds = np.zeros((len(points), len(entries)))
    for mark, gap in zip(marks.T.astype(np.float64), gaps, strict=True):
        np.maximum(bounds, np.abs(mark[:, None] - gap), out=bounds)
    # Marks are kept in single precision; a bound gives way by more than their rounding.
    bounds = np.maximum(bounds - 1e-6 * (marks.max(axis=1, initial=0)[:, None] + gaps.max() + 1), 0) ** 2
    order = bounds.argsort(axis=1)
    index = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    open_rows = np.arange(len(points))
    for turn in range(len(entries)):
        tried = order[open_rows, turn]
        possible = bounds[open_rows, tried] <= best[open_rows]
        open_rows, tried = open_rows[possible], tried[possible]
        if not len(open_rows):
            break
        exact = ((points[open_rows] - entries[tried]) ** 2).sum(axis=1)
        better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (tried < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = exact[better], tried[better]
    return index, best


def nearest_by_part(points: np.ndarray, marks: np.ndarray, pivots: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and squared distances, one column for each part."""
    parts = len(books)
    found = [nearest(*part) for part in zip(by_part(points, parts), by_part(marks, parts), pivots, books, strict=True)]
    return np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def compress_vectors(vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096, pivots: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, width of a part).

    Returns the rows of ``vectors`` with ``codes`` (array<int>, one entry index for each part) and
    ``error`` (squared distances, summed) in place of columns of these names. Components are scaled
    and rounded down to integers first. A codebook starts as that part of the ``entries`` vectors with the
    smallest keys (ties: smaller vector; null keys last); entries without parts stay as they are.

    Rows whose vector is null or holds null or non-finite components are dropped. Repeated rows count
    each time. With fewer vectors than ``entries``, codebooks are as short; an empty table gives no rows.
    Vectors of different lengths, or of a length that ``parts`` does not divide, raise an error.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(vector))
    first = usable.select(key, vector).orderBy(F.asc_nulls_last(key), vector).limit(entries).toPandas()[vector]
    kept = usable.drop("codes", "error")
    if first.empty:
        return kept.select("*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = by_part(whole_numbers(np.array(first.tolist()), scale), parts)
    fixed = np.stack([choose_pivots(book, pivots) for book in books])

    @F.arrow_udf("struct<points:array<int>,marks:array<float>>")
    def prepare(column: pa.Array) -> pa.Array:
        points = whole_numbers(matrix(column), scale)
        marks = np.stack([distances(p, f) for p, f in zip(by_part(points, parts), fixed, strict=True)], axis=1)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), m[0].size).cast(pa.list_(kind))
                 for m, kind in ((points.astype(np.int32), pa.int32()), (marks.astype(np.float32), pa.float32()))]
        return pa.StructArray.from_arrays(lists, ["points", "marks"])

    path = fresh_dir(spark, "vector-parts")
    kept.select(F.struct("*").alias("row"), prepare(vector).alias("p")).select("row", "p.*").write.parquet(path)
    table = spark.read.parquet(path)
    for _ in range(rounds):
        books = _next_books(table, fixed, books)

    @F.arrow_udf("struct<codes:array<int>,error:long>")
    def encode(points: pa.Array, marks: pa.Array) -> pa.Array:
        index, distance = nearest_by_part(matrix(points).astype(np.int64), matrix(marks), fixed, books)
        codes = pa.FixedSizeListArray.from_arrays(pa.array(index.astype(np.int32).ravel()), parts).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([codes, pa.array(distance.sum(axis=1))], ["codes", "error"])

    return table.select("row.*", encode("points", "marks").alias("_found")).select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*"), books


def _next_books(table: DataFrame, fixed: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, entries, width = books.shape

    def gather(batch: pa.RecordBatch) -> np.ndarray:
        points = matrix(batch.column("points")).astype(np.int64)
        index, _ = nearest_by_part(points, matrix(batch.column("marks")), fixed, books)
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for part, (values, chosen) in enumerate(zip(by_part(points, parts), index.T, strict=True)):
            np.add.at(sums[part], chosen, np.hstack([values, np.ones((len(values), 1), np.int64)]))
        return sums.ravel()

    sums = table_sum(table.select("points", "marks"), gather).reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``: eight hexadecimal indexes a vector, its error, and the error of its label's vectors.

    ``codebooks_sha256`` is one digest of all codebook components, so that runs can be compared.
    """
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    rows = cut(coded.select("vec_id", "label", code.alias("code"), "error"))
    sums = cut(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return (rows.join(broadcast_up_to(sums, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
