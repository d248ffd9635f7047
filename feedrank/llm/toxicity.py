"""Toxicity scores from a support vector machine with a gappy subsequence kernel.

Two words are alike when they share letter triples in order, even with up to two letters inserted
among them; the wider a triple is spread, the less it counts. A few landmark words stand for all
others (Nyström's method), which makes the machine linear. Its weights then fold back into one
table of triple weights, so scoring a word costs a few table lookups.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import nlargest
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import crc_fold, labelled_texts, read

#: Letter classes; 0 is any sign, which can only stand in a gap.
CLASSES = 64
#: Offsets of the second and third letter of a triple from its first, with the triple's weight.
SPREADS = {(a, b): 0.5 ** (b - 2) for b in range(2, 5) for a in range(1, b)}
#: Longer tokens are scored in overlapping parts of this length.
WIDTH = 24
#: A worker forgets remembered word scores when it holds this many (about 25 MB).
REMEMBERED = 200_000
#: Digits and signs that often stand in for a letter.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter class by code point: a to z without accents, then other letters by remainder."""
    table = np.zeros(0x10000, dtype=np.int32)
    for i in range(0x10000):
        c = unicodedata.normalize("NFD", STAND_INS.get(chr(i), chr(i)).lower())[0]
        if c.isalpha():
            table[i] = ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % (CLASSES - 27)
    return table


def parts(word: str) -> list[str]:
    """The word itself, or overlapping parts that cover a long one."""
    if len(word) <= WIDTH:
        return [word]
    return [word[i:i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per word (at most WIDTH long) its gappy letter triples and their weights.

    A word's squared weights sum to 1; places without a triple have code and weight 0. Zeros are
    never codes of a triple, as class 0 is no letter.
    """
    points = np.array(words, dtype=f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
    letters = np.where(points < 0x10000, _classes()[np.minimum(points, 0xFFFF)], 27 + points % (CLASSES - 27))
    codes, weights = [], []
    for (a, b), weight in SPREADS.items():
        x, y, z = letters[:, :-b], letters[:, a:WIDTH - b + a], letters[:, b:]
        known = (x > 0) & (y > 0) & (z > 0)
        codes.append(np.where(known, (x * CLASSES + y) * CLASSES + z, 0))
        weights.append(np.where(known, np.float32(weight), np.float32(0)))
    code, weight = np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)
    return code, weight / np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-6)


def fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights (last: bias) of a linear squared-hinge support vector machine; ``y`` is -1 or 1.

    Newton steps; each solves a system as wide as ``x``.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        scaled = x[inside] * weight[inside, None]
        new = np.linalg.solve(scaled.T @ x[inside] + penalty, scaled.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights (last: bias) of a logistic regression of 0/1 ``y``, by damped Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w = w + 0.5 * np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


@dataclass
class ToxicWords:
    """Triple weights and bias of the word machine, and the logistic weights of a text's evidence."""

    triple_weights: np.ndarray
    bias: float
    calibration: np.ndarray = field(default_factory=lambda: np.array([2.0, 2.0, 0.0, 0.0]))
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the border; above 0 is toxic."""
        code, weight = triples(words)
        return (self.triple_weights[code] * weight).sum(axis=1) + self.bias

    def evidence(self, text: str) -> tuple[float, float, float]:
        """Scores of the text's two most toxic words, and the logarithm of its word count.

        A word that occurs twice counts twice; missing words score -2.
        """
        words = text.lower().split()
        if any(len(w) > WIDTH for w in words):
            words = [p for w in words for p in parts(w)]
        distinct = set(words)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = list(distinct.difference(self.seen))
        for i in range(0, len(new), 20_000):
            self.seen.update(zip(new[i:i + 20_000], self.score_words(new[i:i + 20_000]).tolist(), strict=True))
        top = nlargest(2, distinct, key=self.seen.__getitem__)
        if top and words.count(top[0]) > 1:
            top = [top[0], top[0]]
        first, second = (max(-2.0, min(2.0, s)) for s in [*(self.seen[w] for w in top), -2.0, -2.0][:2])
        return first, second, float(np.log1p(len(words)))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null text scores as an empty one, near 0."""
        odds = float(np.dot(self.calibration, [*self.evidence(text or ""), 1.0]))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def label_words(texts: DataFrame, least: int = 3, toxic_words: int = 3_000, clean_words: int = 30_000) -> pd.DataFrame:
    """Words with a 0/1 label and a weight, learnt from (text, label) rows.

    A word is toxic if it occurs in toxic texts alone (or nearly so) after at least ``least``
    different words: copies of one text repeat its word pairs, insults turn up anywhere. Words of
    clean texts are harmless; a sample of them, chosen by hash, comes back.
    """
    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = [w.strip(punctuation) for w in text.lower().split()]
                found = {(w, before) for w, before in zip(words, ["", *words]) if 2 < len(w) <= WIDTH}
                yield pd.DataFrame(sorted(found), columns=["word", "before"]).assign(label=label)

    pairs = texts.select("text", "label").mapInPandas(pair, "word string, before string, label double")
    counts = pairs.groupBy("word").agg(
        F.count_distinct(F.when(F.col("label") == 1, F.col("before"))).alias("toxic"),
        F.sum(1 - F.col("label")).alias("clean"))
    rates = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    toxic = counts.where((F.col("toxic") >= least) & (rates >= 0.9)).orderBy(F.desc("toxic"), "word").limit(toxic_words)
    clean = counts.where(F.col("toxic") <= F.col("clean")).orderBy(F.xxhash64("word"), "word").limit(clean_words)
    found = toxic.withColumn("label", F.lit(1)).unionByName(clean.withColumn("label", F.lit(0))).toPandas()
    found["weight"] = np.where(found["label"] == 1, found["toxic"], 1.0)
    return found


def fit_words(words: pd.DataFrame, landmarks: int = 128, ridge: float = 0.05) -> ToxicWords:
    """Fit the machine on labelled words. Half of the landmarks are toxic words, heaviest first.

    Both labels weigh the same in sum. Without toxic words everything is harmless.
    """
    table = np.zeros(CLASSES ** 3)
    if not (words["label"] == 1).any():
        return ToxicWords(table, -1.0)
    ranked = words.sort_values("weight", ascending=False, kind="stable")
    marks = pd.concat([ranked[ranked["label"] == k].head(landmarks // 2) for k in (1, 0)])["word"].tolist()
    code, weight = triples(marks)
    by_mark = np.zeros((CLASSES ** 3, len(marks)), dtype=np.float32)
    np.add.at(by_mark, (code, np.arange(len(marks))[:, None]), weight)

    def kernel(names: list[str]) -> np.ndarray:
        out = np.zeros((len(names), len(marks)))
        for i in range(0, len(names), 500):
            c, w = triples(names[i:i + 500])
            out[i:i + 500] = np.einsum("ntm,nt->nm", by_mark[c], w)
        return out

    values, vectors = np.linalg.eigh(kernel(marks) + 1e-3 * np.eye(len(marks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    y = np.where(words["label"] == 1, 1.0, -1.0)
    balance = words["weight"].to_numpy(float) / words.groupby("label")["weight"].transform("sum").to_numpy(float)
    fitted = fit_margin(kernel(words["word"].tolist()) @ root, y, balance * 1000, ridge * 10)
    table = by_mark @ (root @ fitted[:-1])
    table[0] = 0
    return ToxicWords(table.astype(np.float32), float(fitted[-1]))


def fit_toxicity(texts: DataFrame) -> ToxicWords:
    """Learn word and text scores from (text, label) rows; the caller bounds their number."""
    model = fit_words(label_words(texts))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("first double, second double, size double")
    def evidence(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.evidence(t or "") for t in text], columns=["first", "second", "size"])

    rows = texts.select(evidence("text").alias("e"), "label").select("e.*", "label").toPandas()
    if rows["label"].nunique() == 2:
        model.calibration = fit_logistic(rows[["first", "second", "size"]].to_numpy(), rows["label"].to_numpy())
    return model


def toxicity_of(spark: SparkSession, model: ToxicWords) -> Callable[..., Column]:
    """A column function: text to the probability that it is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in text], dtype=float)
    return toxicity


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3, sample_rows: int = 8_000) -> DataFrame:
    """Score every document's toxicity with a machine learnt from labels of three folds in four.

    ``sample_rows`` bounds the labelled documents that the machine is learnt from.
    """
    model = fit_toxicity(labelled_texts(spark, data_dir, "toxic", 2, sample_rows))
    scored = read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        toxicity_of(spark, model)("text").alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))
