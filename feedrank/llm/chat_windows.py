"""Training windows for chat models: conversations cut at turn borders to fit a token budget.

The running sum of the turns' tokens tells which turns fit into a window. Each window after the first opens
with the conversation's system turn and a few turns of history. Repeated turns give the model context but
are not learnt again: the loss mask covers each assistant text once.

A long conversation is dealt over many tasks, in parts of a fixed range of turn numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.byte_pairs import load_ranks

#: Kinds of rows that meet in a part, in their order: later parts exist, system turn, earlier turns, own turns.
CONTINUES, SYSTEM, EARLIER, OWN = range(4)
#: So many turns at the end of a part may be repeated in the next one.
BORDER_TURNS = 32
#: Windows leave a task in batches of about so many characters.
BATCH_CHARS = 4_000_000

WINDOWS = ("conv_id long, part long, window int, text string, loss array<struct<start:int,end:int>>, repeated int, tokens long, "
           "whole boolean")
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, and the control strings that texts must not contain as they stand.

    A control string inside a text gets a backslash after its first character, and one more if it has
    some there already, so ``unescape`` restores every text.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @cached_property
    def control(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in self.controls))

    def escape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0].replace("\\", "", 1), text)

    def head(self, role: str) -> str:
        """What stands before the text; line breaks in a role's name are written as ``\\n``."""
        return self.start + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of every turn of a formatted window."""
        found = []
        for piece in formatted.split(self.start)[1:]:
            role, _, text = piece.removesuffix(self.end).partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
            found.append((role, self.unescape(text)))
        return found


class Turn(NamedTuple):
    """A formatted turn. ``begin`` and ``end`` are running sums of tokens before and after it."""

    head: str
    text: str
    tail: str
    learnt: bool
    begin: int
    end: int


#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def token_counter(spark: SparkSession, rank_file: str) -> Callable[[str], int]:
    """A function for use within tasks: text to its number of byte-level tokens. The file is read here, once."""
    tokens = spark.sparkContext.broadcast(tuple(load_ranks(rank_file)))
    return lambda text: len(_encoding(tokens.value).encode_ordinary(text))


def cut_windows(rows: Iterator[tuple], count: Callable[[str], int], template: ChatTemplate, budget: int, history: int,
                learn: str) -> Iterator[tuple]:
    """Windows of one part of a conversation, from its rows (kind, role, text) in order.

    Holds one window at a time, however long the part is.
    """
    system, total, number, whole = None, 0, 0, True
    window: list[Turn] = []
    repeated = 0

    def finished() -> tuple:
        opening = [system] if system and window[0].begin >= system.end else []
        pieces, spans, place = [], [], 0
        for i, turn in enumerate(opening + window):
            pieces += (turn.head, turn.text, turn.tail)
            if turn.learnt and i >= len(opening) + repeated:
                spans.append({"start": place + len(turn.head), "end": place + len(turn.head) + len(turn.text)})
            place += len(turn.head) + len(turn.text) + len(turn.tail)
        tokens = window[-1].end - window[0].begin + sum(t.end - t.begin for t in opening)
        return number, "".join(pieces), spans, len(opening) + repeated, tokens, whole

    for kind, role, text in rows:
        if kind == CONTINUES:
            whole = False
            continue
        head, body = template.head(role or ""), template.escape(text or "")
        size = count(head + body + template.end)
        if kind == SYSTEM:
            system = Turn(head, body, template.end, False, -size, 0) if size <= budget // 2 else None
            continue
        turn = Turn(head, body, template.end, role == learn, total, total + size)
        total = turn.end
        if kind == EARLIER:
            window.append(turn)
            repeated += 1
            continue
        opening = system.end - system.begin if system and window and window[0].begin >= system.end else 0
        if len(window) == repeated or turn.end - window[0].begin + opening > budget:
            if len(window) > repeated:
                yield finished()
                number += 1
            opening = system.end - system.begin if system else 0
            window = [t for t in window if turn.begin - t.begin <= history and turn.end - t.begin + opening <= budget
                      and (not system or t.begin >= system.end)]
            repeated = len(window)
        window.append(turn)
        if role == "system" and system is None and size <= budget // 2:
            system = turn
    if len(window) > repeated:
        yield finished()


def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batched(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH_CHARS characters in the column number ``text``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text] or "") + 200
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WINDOW_FIELDS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("loss", SPANS),
                           ("repeated", pa.int32()), ("tokens", pa.int64()), ("whole", pa.bool_())])
DIGEST_FIELDS = pa.schema([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                           ("formatted_chars", pa.int64())])


def chat_windows(conversations: DataFrame, count: Callable[[str], int], budget: int = 2048, history: int = 256, learn: str = "assistant",
                 part_turns: int = 128, template: ChatTemplate | None = None) -> DataFrame:
    """Windows of all conversations (columns conv_id, turn, role, text; others are ignored).

    ``count`` gives the tokens of a text. A window holds at most ``budget`` tokens, unless a single turn is longer;
    such a turn stays whole, in a window of its own behind the system turn. Up to ``history`` tokens of earlier turns
    are repeated. The first system turn opens every later window if it takes at most half of the budget.

    Returns conv_id, part and window (their order), text, ``loss`` (character spans of the texts to learn, those of
    role ``learn``), ``repeated`` (number of turns at the start that earlier windows hold too), tokens, and
    ``whole`` (false if other parts may hold more of the conversation).

    Null texts and roles read as empty, a null turn number as 0, before other turns 0; rows without conv_id form one
    conversation. Rows of the same turn, repeated rows among them, follow each other in the order of role and text.
    An empty table gives no windows.
    """
    template = template or ChatTemplate()
    turn = F.coalesce("turn", F.lit(0))
    rows = conversations.select(F.col("conv_id").cast("long"), F.floor(turn / part_turns).alias("part"), F.lit(OWN).alias("kind"), turn.alias("turn"),
                                F.col("turn").isNotNull().alias("known"), "role", "text")
    later = rows.where("part != 0").select("conv_id", "part").distinct()
    border = (rows.where(F.pmod("turn", F.lit(part_turns)) >= part_turns - BORDER_TURNS)
              .withColumns({"part": F.col("part") + 1, "kind": F.lit(EARLIER)}))
    key = later.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"))
    systems = (rows.where("role = 'system'").join(key, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
               .groupBy("conv_id").agg(F.min_by(F.struct("part", "role", "text"), F.struct("turn", "known", "text")).alias("s"))
               .join(key, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_part") > F.col("s.part")))
               .select("conv_id", F.col("_part").alias("part"), F.lit(SYSTEM).alias("kind"), F.lit(0).alias("turn"), F.lit(True).alias("known"), "s.role", "s.text"))
    marks = later.select("conv_id", F.explode(F.array(F.lit(0).cast("long"), "part")).alias("part"), F.lit(CONTINUES).alias("kind"))
    parts = rows.unionByName(border).unionByName(systems).unionByName(marks, allowMissingColumns=True)
    dealt = parts.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "kind", "turn", "known", "role", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows() -> Iterator[tuple]:
            for (conversation, part), group in groupby(tuples(batches), itemgetter(0, 1)):
                for window in cut_windows((row[2:] for row in group), count, template, budget, history, learn):
                    yield conversation, part, *window
        return batched(windows(), WINDOW_FIELDS, 3)

    return dealt.select("conv_id", "part", "kind", "role", "text").mapInArrow(cut, WINDOWS)


class Digest:
    """Digests of one conversation, read back from its formatted windows."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, loss: list[dict], repeated: int) -> None:
        for role, body in self.template.turns(text)[repeated:]:
            self.turns.update(f"{role}\n{body}\n".encode())
            self.n_turns += 1
        for span in loss:
            learnt = self.template.unescape(text[span["start"]:span["end"]])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.formatted_chars += len(text)

    def values(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(windows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row a conversation: its number of turns and digests of its turns and of the texts to learn.

    Everything is read back from the formatted windows, so the digests show whether formatting kept all. Conversations
    in one part are finished where they lie. Only those in several parts move, and are read in order, a window at a time.
    """
    template = template or ChatTemplate()
    fields = pa.schema([f for f in WINDOW_FIELDS if f.name not in ("tokens", "whole")] + list(DIGEST_FIELDS))
    schema = "conv_id long, part long, window int, text string, loss array<struct<start:int,end:int>>, repeated int, " + DIGESTS
    nothing = (None,) * len(DIGEST_FIELDS)

    def finish_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conversation, whole), group in groupby(tuples(batches), itemgetter(0, 6)):
                if whole:
                    digest = Digest(template)
                    for row in group:
                        digest.add(*row[3:6])
                    yield conversation, None, None, None, None, None, *digest.values()
                else:
                    yield from (row[:6] + nothing for row in group)
        return batched(rows(), fields, 3)

    def finish_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, group in groupby(tuples(batches), itemgetter(0)):
                digest = Digest(template)
                for row in group:
                    if row[3] is None:
                        yield conversation, *row[6:]
                    else:
                        digest.add(*row[3:6])
                if digest.n_turns:
                    yield conversation, *digest.values()
        return batched(rows(), pa.schema([fields.field("conv_id"), *DIGEST_FIELDS]), 2)

    partly = windows.select("conv_id", "part", "window", "text", "loss", "repeated", "whole").mapInArrow(finish_whole, schema)
    return partly.repartition("conv_id").sortWithinPartitions("conv_id", "part", "window").mapInArrow(finish_rest, "conv_id long, " + DIGESTS)
