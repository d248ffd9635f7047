"""Byte-level byte-pair encoding and decoding of texts with a public vocabulary.

Texts are cut into pieces by the vocabulary's split pattern. The ``tokenizers`` library encodes each
piece; pieces repeat a lot, so a worker remembers the ones it has seen. Decoding joins the bytes of
the tokens before reading them as UTF-8, so characters split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from feedrank.llm.common import read, text_of

#: Split pattern of the vocabulary: words, numbers, contractions, signs, white space.
PATTERN = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space before a space. Without it, every space starts a new piece.
DOUBLE_SPACE = re.compile(r"\s ")
#: A worker forgets its remembered pieces when it holds this many (about 100 MB).
REMEMBERED = 600_000


def load_ranks(path: str) -> list[bytes]:
    """Tokens by id from a rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def build_model(tokens: list[bytes]) -> BPE:
    """A byte-pair model that merges by the ranks of ``tokens``.

    Every split of a token into two known tokens is a merge, in the order of the token's rank.
    """
    shown = byte_characters()
    names = ["".join(shown[b] for b in token) for token in tokens]
    ids = {name: i for i, name in enumerate(names)}
    merges = [(name[:cut], name[cut:]) for name in names for cut in range(1, len(name))
              if name[:cut] in ids and name[cut:] in ids]
    return BPE(ids, merges)


class PieceEncoder:
    """Encodes texts piece by piece, remembering runs of pieces within one worker process.

    Most texts are simply cut before each space, so that only new words meet the split pattern.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokenize = build_model(tokens).tokenize
        self.shown = dict(enumerate(byte_characters()))
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.seen: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids as 32-bit integers."""
        if "\0" in text or DOUBLE_SPACE.search(text):
            runs = PATTERN.findall(text)
        else:
            runs = text.replace(" ", "\0 ").split("\0")
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        for run in set(runs).difference(self.seen):
            self.seen[run] = b"".join([self.seen.get(piece) or self.encode_piece(piece) for piece in PATTERN.findall(run)])
        return np.frombuffer(b"".join(map(self.seen.__getitem__, runs)), dtype=np.int32)

    def encode_piece(self, piece: str) -> bytes:
        characters = piece.encode().decode("latin-1").translate(self.shown)
        ids = self.seen[piece] = array("i", [t.id for t in self.tokenize(characters)]).tobytes()
        return ids

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character of each token; a part of a character spans it all."""
        if not len(ids):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return (character[ends - self.lengths[ids]].astype(np.int32), (character[ends - 1] + 1).astype(np.int32))


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> PieceEncoder:
    return PieceEncoder(list(tokens))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encoder(spark: SparkSession, rank_file: str, offsets: bool = False) -> Callable[..., Column]:
    """A column function: text to ``array<int>`` of token ids.

    With ``offsets`` it returns a struct (ids, starts, ends) whose starts and ends are character
    positions. Null and empty texts have no tokens. The vocabulary is read here and broadcast (a
    few MB, fixed by the file), so executors need no copy of the file.
    """
    tokens = spark.sparkContext.broadcast(tuple(load_ranks(rank_file)))

    def encode(texts: pa.Array) -> pa.Array:
        coder = _encoder(tokens.value)
        ids = [coder.encode(t.as_py() or "") for t in texts]
        if not offsets:
            return _lists(ids)
        spans = [coder.offsets(t.as_py() or "", i) for t, i in zip(texts, ids, strict=True)]
        return pa.StructArray.from_arrays([_lists(ids), _lists([s for s, _ in spans]), _lists([e for _, e in spans])],
                                          ["ids", "starts", "ends"])

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, "struct<ids:array<int>,starts:array<int>,ends:array<int>>" if offsets else "array<int>")


def decoder(spark: SparkSession, rank_file: str) -> Callable[..., Column]:
    """A column function: ``array<int>`` of token ids to the text they stand for.

    Null reads as no tokens. Ids that are cut within a character give U+FFFD for its remains.
    """
    tokens = spark.sparkContext.broadcast(tuple(load_ranks(rank_file)))

    def decode(ids: pa.Array) -> pa.Array:
        token = tokens.value.__getitem__
        rows = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else () for row in ids)
        return pa.array([b"".join(map(token, row)).decode("utf-8", "replace") for row in rows], pa.string())

    decode.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")


def default_ranks() -> str:
    """The 50k byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    rank_file = rank_file or default_ranks()
    encode, decode = encoder(spark, rank_file), decoder(spark, rank_file)
    coded = read(spark, data_dir, "documents").select("doc_id", encode(text_of("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2(decode("ids"), 256).alias("decoded_sha256"))
