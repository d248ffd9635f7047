"""Fingerprints against a plain version that hashes every run and reads every window afresh."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from feedrank.llm import winnowing


def joined(x, y):
    """Spark's hash of two strings, or of two longs."""
    seed = 42
    for value in (x, y):
        if value is not None:
            seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(8, "little"), seed)
    return seed


def plain_fingerprint(text, window=4):
    """(hash, position) pairs for runs of four pieces."""
    pieces = re.findall(r"[㐀-鿿぀-ヿ]|\S{1,3}", text.lower()) or [""]
    pair = [joined(*p) for p in zip(pieces, [*pieces[1:], None])]
    runs = [joined(*p) for p in zip(pair, [*pair[2:], None, None])][:max(1, len(pieces) - 3)]
    signed = [(h - (h >> 63 << 64)) >> winnowing.POSITION_BITS for h in runs]
    kept = [min((signed[i], -i) for i in range(start, min(start + window, len(signed)))) for start in range(max(1, len(signed) - window + 1))]
    return [(h, -i) for h, i in dict.fromkeys(kept)]


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["River", "a", "of", "fields", "quietly", "漢字かな", "x1"]) for _ in range(n)) for n in (1, 2, 3, 5, 9, 40, 400)]
    texts += ["same " * 50, "漢字" * 30, "z" * 100_000, "", " \n "]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", winnowing.fingerprint(F.col("text")).alias("p")).collect():
        assert [tuple(p) for p in row.p] == plain_fingerprint(row.text)


def test_texts_of_different_length_share_fingerprints(spark):
    part = "eleven quiet boats cross the wide river before the first morning bell"
    pairs = [(part, f"{part} and then " + "another long story begins here " * 20), ("春の川を静かに渡る十一の舟と鐘の音", "昔々、" * 80 + "春の川を静かに渡る十一の舟と鐘の音")]
    prints = [winnowing.hashes_of(winnowing.fingerprint(F.col(c))) for c in "ab"]
    assert all(r[0] > 0.05 for r in spark.createDataFrame(pairs, "a string, b string").select(winnowing.likeness(*prints)).collect())


def test_odd_tables_are_fingerprinted(spark, tmp_path):
    schema = "doc_id long, text string, prints string, next string"
    for name, data in {"none": [], "odd": [(1, None, "", ""), (2, "", "", ""), (2, "", "", ""), (3, "a b " * 9, "", ""), (None, "c", "", "")]}.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = winnowing.document_fingerprints(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == len(data)
        assert len({r.fingerprint for r in got if r.n_chars == 0}) <= 1
