"""Finds leaked credentials in texts: a pattern proposes strings, a random forest rejects the others.

The forest looks at a candidate's length, characters and letter transitions, at how much of it known
words cover, at signs of a path and at the words before it. It is trained on labelled findings: a
team's own, or the starter set that this module makes from common credential formats and from
strings that are often mistaken for them.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.common import read

#: Runs of key characters, long enough to be a credential wherever they stand.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}={0,2}")
ASSIGNED = re.compile(r"[=:]>?\s*")
#: An unquoted value; closing punctuation is taken off its end.
VALUE = re.compile(r"""[^\s"'=:>]\S*""")
CLOSING = ".,;:)]}\"'"
NAME = re.compile(r"[\w-]+(?=[\"']?\s*$)")
#: Words that name a credential, and words that name some other string of random look.
SECRET_WORDS = {"token", "password", "passwd", "pwd", "secret", "key", "apikey", "auth", "credential", "credentials", "bearer"}
#: Those whose values people choose, so that they may be short and simple. Names such as "dbpassword" end in them.
PASSWORDS = ("password", "passwd", "pwd", "passphrase")
OTHER_WORDS = {"commit", "sha", "sha1", "sha256", "md5", "checksum", "hash", "digest", "uuid", "version", "revision", "build",
               "phone", "card", "isbn", "order", "invoice", "page", "file", "base64"}
FEATURES = ["length", "digits", "upper", "lower", "entropy", "changes", "transitions", "dictionary", "path", "assigned",
            "secret_word", "other_word"]
REDACTED = "[SECRET]"


@dataclass
class Language:
    """Letter-pair log probabilities and frequent words of a corpus."""

    pairs: dict[str, float]
    words: frozenset[str]

    @classmethod
    def of(cls, counts: dict[str, int]) -> Language:
        """From word counts; words of four letters and more make up the dictionary."""
        pairs, firsts = Counter(), Counter()
        for word, n in counts.items():
            for a, b in zip(word, word[1:]):
                pairs[a + b] += n
                firsts[a] += n
        return cls({p: math.log(n / firsts[p[0]]) for p, n in pairs.items()}, frozenset(w for w in counts if len(w) > 3))

    def covered(self, letters: str) -> float:
        """Share of the string that known words cover, read greedily from the left."""
        at = found = 0
        while at < len(letters):
            size = next((n for n in range(min(12, len(letters) - at), 3, -1) if letters[at:at + n] in self.words), 0)
            found += size
            at += size or 1
        return found / max(1, len(letters))


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", text).lower())


def _names_secret(words: list[str]) -> int:
    """2 if one of the words names a password, 1 if one names another credential, else 0."""
    return 2 if any(w.endswith(PASSWORDS) for w in words) else int(not SECRET_WORDS.isdisjoint(words))


def runs(text: str) -> list[tuple[int, int]]:
    """Places of long runs of key characters."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def assigned(text: str) -> list[tuple[int, int]]:
    """Places of the values that are assigned to a name with a credential word: all that is quoted, or all up to
    the next space or the next such name.

    One forward pass: values never overlap, so long texts without spaces cost no more than others.
    """
    marks = []
    for sign in ASSIGNED.finditer(text):
        begin = max(0, sign.start() - 40)
        name = NAME.search(text[begin:sign.start()])
        if name and _names_secret(_words(name[0])):
            marks.append((begin + name.start(), sign.end()))
    found = []
    for (_, start), (limit, _) in zip(marks, [*marks, (len(text), 0)][1:], strict=True):
        if text[start:start + 1] in ('"', "'"):
            end = text.find(text[start], start + 1)
            if end > start + 1 and text.find("\n", start, end) < 0:
                found.append((start + 1, end))
        elif value := VALUE.match(text, start, max(start, limit)):
            end = start + len(value[0].rstrip(CLOSING if limit == len(text) or value.end() < limit else CLOSING + "&?"))
            if end > start:
                found.append((start, end))
    return found


def describe(text: str, start: int, end: int, language: Language) -> list[float]:
    """The values of FEATURES for the candidate at ``text[start:end]``."""
    found, before = text[start:end], text[max(0, start - 40):start]
    n, low = len(found), found.lower()
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    letters = [language.pairs.get(a + b, -9.0) for a, b in zip(low, low[1:]) if a.isalpha() and b.isalpha()]
    near = _words(before)[-2:]
    return [n, kinds.count("d") / n, kinds.count("u") / n, kinds.count("l") / n,
            -sum(k / n * math.log2(k / n) for k in Counter(found).values()),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n, sum(letters) / len(letters) if letters else -9.0,
            language.covered(low), float("/" in found or before[-1:] in ("/", ".", "\\") or text[end:end + 1] in ("/", "\\")),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(_names_secret(near)),
            float(bool(OTHER_WORDS.intersection(near)))]


def starter_findings(words: list[str], rows: int = 4000, seed: int = 11) -> list[tuple[str, int]]:
    """Made labelled findings: (text around one candidate, 1 for a credential or 0)."""
    rng = random.Random(seed)
    pick = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    capital, mixed, hexes = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, "0123456789abcdef"
    prose = lambda n: " ".join(rng.choices(words or ["word"], k=n))

    def secret() -> str:
        value = rng.choice([pick(hexes, rng.choice([16, 18, 24, 32, 40, 64])), pick(mixed, rng.randint(16, 44)),
                            pick(mixed + "+/", 40)])
        name = rng.choice(["token", "password", "secret", "api_key", "auth_token", "secret_key", "pwd", "access_key"])
        return rng.choice([f'{name} = "{value}"', f"{name}={value}", f"{name}: {value}", f"{name} {value}",
                           "AKIA" + pick(capital, 16), "AKIA" + pick(capital, 16), "ghp_" + pick(mixed, 36),
                           "sk_live_" + pick(mixed, 24), "Bearer " + pick(mixed, 40)])

    def other() -> str:
        long_word = "".join(rng.choices(words or ["word"], k=4))
        path = "/".join(rng.choices(words or ["word"], k=4))
        return rng.choice([
            f"{rng.choice(['commit', 'sha1', 'md5', 'checksum', 'revision'])} {pick(hexes, rng.choice([32, 40]))}",
            "-".join(pick(hexes, k) for k in (8, 4, 4, 4, 12)), pick(string.digits, rng.randint(12, 19)), f"/{path}/{pick(string.digits, 4)}",
            long_word, long_word.upper(), long_word.title(), f"{path}-{pick(string.digits, 8)}", f"version={long_word}",
            f"key {long_word}", f"password: {long_word}", f"base64,{pick(mixed + '+/', 60)}", "-" * rng.randint(12, 40), "_" * 20])

    found = []
    while len(found) < rows:
        label = len(found) % 2
        text = f"{prose(3)} {secret() if label else other()} {prose(2)}"
        if text.isascii() and CANDIDATE.search(text):
            found.append((text.upper() if rng.random() < 0.1 and "AKIA" not in text else text, label))
    return found


def starter_values(words: list[str], rows: int = 4000, seed: int = 12) -> list[tuple[str, int]]:
    """Made labelled findings of values that people assign to names of credentials: (text, 1 or 0)."""
    rng = random.Random(seed)
    words, signs, mixed = words or ["word"], "!$#%&*@?^+-_.", string.ascii_letters + string.digits
    pick = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    found = []
    for row in range(rows):
        word, label = rng.choice(words), row % 2
        if label:
            name = rng.choice(["password", "passwd", "pwd", "db_password", "userPassword", "passphrase"])
            value = rng.choice([word + pick(string.digits, 1, 4), word.title() + pick(string.digits, 1, 4) + rng.choice(signs),
                                pick(mixed + signs, 6, 16), pick(mixed, 6, 12), pick(string.digits, 4, 10)])
        else:
            name = rng.choice(["password", "pwd", "token", "secret", "api_key", "key"])
            value = rng.choice([word, word, word.title(), f"<your-{word}>", f"${{{word.upper()}}}", f"get_{word}()", f"{word}.{word}",
                                "*" * rng.randint(3, 10), " ".join(rng.choices(words, k=rng.randint(2, 5)))])
        quote = '"' if " " in value else rng.choice(["", '"', "'"])
        found.append((f"{word} {name}{rng.choice(['=', ' = ', ': '])}{quote}{value}{quote} {word}", label))
    return found


@dataclass
class Forest:
    """Trees as arrays; a leaf has itself as both children and votes 0 or 1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    vote: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def read(cls, description: str, depth: int) -> Forest:
        """From Spark's text form of a forest, whose lines list the nodes depth first."""
        nodes, roots, open_nodes = [], [], []
        for line in description.splitlines():
            if line.lstrip().startswith("Tree "):
                roots.append(len(nodes))
                open_nodes = []
            elif test := re.search(r"(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+)", line):
                if test[1] == "Else":
                    while nodes[open_nodes[-1]][3] is not None or nodes[open_nodes[-1]][2] is None:
                        open_nodes.pop()
                    continue
                at = len(nodes)
                if open_nodes:
                    parent = nodes[next(i for i in reversed(open_nodes) if nodes[i][3] is None)]
                    parent[2 if parent[2] is None else 3] = at
                if test[1]:
                    nodes.append([int(test[2]), float(test[3]), None, None, 0.0])
                    open_nodes.append(at)
                else:
                    nodes.append([0, 0.0, at, at, float(test[4])])
        columns = list(zip(*nodes, strict=True))
        return cls(*(np.array(c, dtype=t) for c, t in zip(columns, (int, float, int, int, float), strict=True)), np.array(roots), depth)

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Share of trees that vote for label 1, per row."""
        at = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            value = np.take_along_axis(rows, self.feature[at], axis=1)
            at = np.where(value <= self.threshold[at], self.left[at], self.right[at])
        return self.vote[at].mean(axis=1)


@dataclass
class SecretScanner:
    """Runs and assigned values have a forest each, as a short value says little without its name."""

    forest: Forest
    value_forest: Forest
    language: Language
    threshold: float = 0.5

    def scan(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, score) of each credential, in text order; none in a null text.

        Of overlapping ones, the longest is given.
        """
        scored = []
        for places, forest in ((runs, self.forest), (assigned, self.value_forest)):
            if spans := places(text or ""):
                scored += zip(spans, forest.votes(np.array([describe(text, a, b, self.language) for a, b in spans])), strict=True)
        found = []
        for (a, b), s in sorted(scored, key=lambda x: x[0][0] - x[0][1]):
            if s >= self.threshold and all(b <= start or end <= a for start, end, _ in found):
                found.append((a, b, float(s)))
        return sorted(found)

    def redact(self, text: str | None) -> str | None:
        """The text with REDACTED in place of each credential; null stays null."""
        for start, end, _ in reversed(self.scan(text)):
            text = text[:start] + REDACTED + text[end:]
        return text


def common_words(texts: DataFrame, text: str = "text", words: int = 5_000) -> dict[str, int]:
    """The most frequent ASCII words of all texts, with their counts."""
    split = F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")
    counts = texts.select(split).where(F.length("word") > 1).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()}


def fit_scanner(spark: SparkSession, counts: dict[str, int], findings: list[tuple[str, int]] | None = None,
                trees: int = 30, depth: int = 8) -> SecretScanner:
    """Train on labelled findings; each text's longest candidate is the labelled one."""
    language = Language.of(counts)
    words = [w for w in counts if len(w) > 2][:2000]
    findings = findings or starter_findings(words)

    def fit(places: Callable[[str], list[tuple[int, int]]], labelled: list[tuple[str, int]]) -> Forest:
        rows = [(*describe(text, *max(spans, key=lambda s: s[1] - s[0]), language), float(label))
                for text, label in labelled if (spans := places(text))]
        table = spark.createDataFrame(pd.DataFrame(rows, columns=[*FEATURES, "label"]).astype(float))
        table = table.select(array_to_vector(F.array(*FEATURES)).alias("features"), "label")
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(table)
        return Forest.read(model.toDebugString, depth)

    return SecretScanner(fit(runs, findings), fit(assigned, findings + starter_values(words)), language)


def corpus_scanner(docs: DataFrame, text: str = "text") -> SecretScanner:
    """A scanner that knows the most frequent words of ``docs``."""
    return fit_scanner(docs.sparkSession, common_words(docs, text))


def findings_in(spark: SparkSession, scanner: SecretScanner) -> Callable[..., Column]:
    """A column function: text to ``array<struct<start, end, score>>`` of its credentials."""
    shared = spark.sparkContext.broadcast(scanner)

    @F.pandas_udf("array<struct<start:int,end:int,score:double>>")
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "score": s} for a, b, s in shared.value.scan(t)] for t in text])
    return find


def redacted(spark: SparkSession, scanner: SecretScanner) -> Callable[..., Column]:
    """A column function: the text with its credentials replaced."""
    shared = spark.sparkContext.broadcast(scanner)

    @F.pandas_udf("string")
    def redact(text: pd.Series) -> pd.Series:
        return text.map(shared.value.redact)
    return redact


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential found in the documents, by place and digest; the secret itself is not shown."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", "text", F.explode(findings_in(spark, corpus_scanner(docs))("text")).alias("f"))
    secret = F.substring("text", F.col("f.start") + 1, F.col("f.end") - F.col("f.start"))
    return found.select("doc_id", "f.start", "f.end", "f.score", F.sha2(secret, 256).alias("secret_sha256"))
