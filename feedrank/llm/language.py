"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit per language, so a single lookup returns all languages that
contain an n-gram. A text's language is the one with the most n-grams, after each language's count
is corrected for the false positives that its share of set bits predicts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import bounded_sample, crc_fold, read

GRAM = 4
HASHES = 3
#: Longer texts are read in slices of so many characters, to bound a worker's memory.
SLICE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of a text's letter n-grams, slice by slice; runs of other characters are one space.

    A text without letters yields nothing.
    """
    for start in range(0, len(text), SLICE):
        points = np.frombuffer(text[start:start + SLICE + GRAM].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = np.concatenate([[32], _letters()[points], [32]]).astype(np.uint64)
        letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
        if len(letters) < 3:
            continue
        if len(letters) < GRAM:
            letters = np.concatenate([letters, np.full(GRAM - len(letters), 32, np.uint64)])
        n = len(letters) - GRAM + 1
        code = letters[:n]
        for i in range(1, GRAM):
            code = code * np.uint64(0x110000) ^ letters[i:n + i]
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        yield code ^ (code >> np.uint64(29))


@dataclass
class LanguageFilter:
    """``slots[w, h]`` has bit i set if an n-gram of the i-th language of word w hashes to h.

    A word holds as many languages as its type has bits, 64 at most.
    """

    languages: list[str]
    slots: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def build(cls, by_language: dict[str, np.ndarray]) -> LanguageFilter:
        names = sorted(by_language)
        most = max((len(g) for g in by_language.values()), default=0)
        size = 1 << max(10, int(16 * most - 1).bit_length())
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= min(64, len(names)))
        bits = np.iinfo(kind).bits
        out = cls(names, np.zeros((-(-len(names) // bits), size), kind), np.zeros(len(names)))
        for i, name in enumerate(names):
            word, bit = out.slots[i // bits], kind(i % bits)
            for at in out._places(by_language[name]):
                np.bitwise_or.at(word, at, kind(1) << bit)
            out.false_positive[i] = ((word >> bit) & kind(1)).mean() ** HASHES
        return out

    def _places(self, codes: np.ndarray) -> list[np.ndarray]:
        step = (codes >> np.uint64(32)) | np.uint64(1)
        return [((codes + np.uint64(i) * step) & np.uint64(self.slots.shape[1] - 1)).astype(np.int64) for i in range(HASHES)]

    def shares(self, text: str) -> np.ndarray | None:
        """Each language's corrected share of the text's n-grams; None for a text without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for codes in grams(text):
            places, kind = self._places(codes), self.slots.dtype.type
            total += len(codes)
            for first, word in zip(range(0, len(hits), self.slots.itemsize * 8), self.slots, strict=True):
                found = word[places[0]]
                for place in places[1:]:
                    found = found & word[place]
                mine = hits[first:first + self.slots.itemsize * 8]
                mine += [np.count_nonzero(found & (kind(1) << kind(i))) for i in range(len(mine))]
        if not total:
            return None
        return np.clip((hits / total - self.false_positive) / (1 - self.false_positive), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its part of all languages' shares; ties go to the first name."""
        if not self.languages or (shares := self.shares(text or "")) is None:
            return UNKNOWN, 0.0
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] > 0 else 0.0


def fit_filter(texts: DataFrame, text: str, lang: str, least_share: float = 1e-5, rival_share: float = 0.25) -> LanguageFilter:
    """Learn the filter from labelled texts.

    A language keeps n-grams that make up ``least_share`` of its own n-grams (each text counts an
    n-gram once) and are no rarer than ``rival_share`` times what another language has. At most
    1 / ``least_share`` n-grams of each language therefore reach Spark's driver, whatever the corpus.
    Without labelled texts the filter knows no language and answers ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang")["text"]:
                codes, n = np.unique(np.concatenate([np.unique(np.concatenate([*grams(t), np.zeros(0, np.uint64)])) for t in rows]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": codes.view(np.int64), "n": n})

    known = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (known.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter.build({})
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    kept = counts.withColumn("share", F.col("n") / total[F.col("lang")]).where(F.col("share") >= least_share).toPandas()
    kept = kept[kept["share"] >= rival_share * kept.groupby("gram")["share"].transform("max")]
    return LanguageFilter.build({name: kept.loc[kept["lang"] == name, "gram"].to_numpy(np.int64).view(np.uint64) for name in totals})


def language_of(spark: SparkSession, model: LanguageFilter) -> Callable[..., Column]:
    """A column function: text to struct (lang, score). Null or letterless text is ``und``, 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang", "score"])
    return language


def document_languages(spark: SparkSession, data_dir: str, sample_rows: int = 12_000) -> DataFrame:
    """Predict every document's language from a filter learnt on documents of two folds in three.

    ``sample_rows`` bounds the labelled documents that the filter is learnt from.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 3) == 1
    sample = bounded_sample(docs.select("doc_id").where(~held_out), "doc_id", sample_rows)
    model = fit_filter(docs.join(F.broadcast(sample), "doc_id"), "text", "lang")
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
