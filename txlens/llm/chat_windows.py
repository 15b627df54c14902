r"""Conversations as training texts: turn-aligned windows within a token budget.

Sums of the turns' tokens decide where a window ends.  Every window begins
with the conversation's system turn and repeats some of the turns before
it, so that an answer is never without its context.  A loss mask covers each
assistant text in the one window where it is new; repeated answers are read
but not learnt again.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  A text that holds ``<|`` itself gets a backslash after the
``<``, and one more if it has backslashes there, so nobody can forge a mark
and ``unescape`` gives the text back.  A line break in a role is written as
``<|newline|>``.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Turns are dealt out by so many turn numbers, so a very long conversation is shared by many tasks.
SEGMENT_TURNS = 256
#: At most so many turns are repeated from the segment before.
CARRIED_TURNS = 16

_NO_NUMBER = -(1 << 62)
_WINDOW = "segment long, window int, whole boolean, text string, new_from int, loss array<struct<start:int,end:int>>, n_tokens long"


@dataclass
class TokenCounter:
    """Counts tokens of a byte-pair vocabulary given as lines of base64 piece and rank."""

    ranks: str

    def __getstate__(self) -> dict[str, str]:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, self.ranks.splitlines())}
        return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))


def escape(text: str) -> str:
    """The text without control marks."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


@dataclass(frozen=True)
class _Turn:
    text: str
    #: Where the loss begins and ends; equal when nothing is learnt.
    loss: tuple[int, int]
    tokens: int

    @classmethod
    def of(cls, role: str | None, text: str | None, count: TokenCounter) -> _Turn:
        head = escape(role or "").replace("\n", NEWLINE) + "\n"
        body = escape(text or "")
        start = len(START) + len(head)
        # Both marks and the last line break are a token each.
        return cls(START + head + body + END + "\n", (start, start + len(body) if role == "assistant" else start), count(head + body) + 3)


def choose_windows(tokens: np.ndarray, first_new: int, system: int, system_tokens: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """(first turn, first new turn, end) of each window over turns with these token counts.

    ``system`` is the place of the system turn, -1 if it stands before all
    of these turns; its tokens count where a window does not reach it.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    new = first_new
    while new < len(tokens):
        room = budget - (system_tokens if system < new else 0)
        # History gives way to the next new turn.
        limit = min(history, room - tokens[new])
        first = min(int(np.searchsorted(sums, sums[new] - max(limit, 0))), new)
        end = int(np.searchsorted(sums, sums[first] + room, side="right")) - 1
        end = min(max(end, new + 1), len(tokens))
        yield first, new, end
        new = end


def _segment_windows(rows: list[dict], count: TokenCounter, budget: int, history: int) -> Iterator[tuple]:
    """Windows over the turns of one segment; ``rows`` are its context, the turns carried over, and its own."""
    context = [r for r in rows if r["kind"] == 0]
    turns = [r for r in rows if r["kind"] > 0]
    carried = sum(r["kind"] == 1 for r in turns)
    formatted = [_Turn.of(r["role"], r["text"], count) for r in turns]
    system = next((i for i, r in enumerate(turns) if r["role"] == "system"), len(turns))
    top = formatted[system] if system < len(turns) else None
    if context and context[0]["role"] == "system" and (top is None or context[0]["turn"] < turns[system]["turn"]):
        system, top = -1, _Turn.of("system", context[0]["text"], count)
    windows = list(choose_windows(np.array([t.tokens for t in formatted], dtype=np.int64), carried, system, top.tokens if top else 0, budget, history))
    for number, (first, new, end) in enumerate(windows):
        parts = [_Turn(top.text, (0, 0), top.tokens)] if top and system < first else []
        parts += formatted[first:new]
        repeated = len(parts)
        parts += formatted[new:end]
        starts = np.concatenate([[0], np.cumsum([len(t.text) for t in parts])]).tolist()
        loss = [{"start": at + t.loss[0], "end": at + t.loss[1]} for at, t in zip(starts[repeated:], parts[repeated:], strict=False) if t.loss[0] < t.loss[1]]
        whole = not context and len(windows) == 1
        yield number, whole, "".join(t.text for t in parts), starts[repeated], loss, sum(t.tokens for t in parts)


def _with_context(turns: DataFrame) -> DataFrame:
    """Turns by segment, joined by what a segment needs from those before it: kind 0 the system turn, 1 the last turns, 2 its own.

    Only conversations of several segments have rows of kind 0.
    """
    own = turns.withColumn("segment", F.floor(F.col("turn") / SEGMENT_TURNS)).withColumn("kind", F.lit(2))
    last = F.pmod("turn", F.lit(SEGMENT_TURNS)) >= SEGMENT_TURNS - CARRIED_TURNS
    carried = own.filter(last).withColumn("segment", F.col("segment") + 1).withColumn("kind", F.lit(1))
    segments = own.select("conv", "segment").distinct()
    several = segments.groupBy("conv").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).filter("low < high")
    system = own.filter("role = 'system'").groupBy("conv").agg(F.min(F.struct("turn", "text")).alias("first"))
    several = several.alias("a").join(system.alias("b"), F.expr("a.conv <=> b.conv"), "left").select("a.conv", "first")
    context = segments.alias("a").join(several.alias("b"), F.expr("a.conv <=> b.conv")).select(
        "a.conv", "first.turn", F.when(F.col("first").isNotNull(), "system").alias("role"), "first.text", "segment", F.lit(0).alias("kind")
    )
    return own.unionByName(carried).unionByName(context)


def format_conversations(
    conversations: DataFrame,
    count: TokenCounter,
    budget: int = 4096,
    history: int = 1024,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Training windows: key, segment, window, whole, text, new_from, loss, n_tokens.

    Windows of a conversation are ordered by ``segment`` and ``window``, and
    ``whole`` marks the only window of a conversation.  New turns begin at
    the character ``new_from``; before it stand the system turn and repeated
    turns of at most ``history`` tokens.  ``loss`` holds the characters to
    learn, end exclusive.  Each turn is new in exactly one window.

    A window has at most ``budget`` tokens, unless the system turn and one
    new turn are longer.  Turns follow each other by number, those without a
    number first, and by role and text where numbers agree; repeated rows
    are turns of their own.  A null role or text counts as empty, and rows
    with a null key are one conversation.  Other columns are not read.  An
    empty table gives no rows.
    """
    number = F.coalesce(F.col(turn).cast("long"), F.lit(_NO_NUMBER))
    turns = conversations.select(F.col(key).alias("conv"), number.alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    dealt = _with_context(turns).repartition("conv", "segment").sortWithinPartitions("conv", "segment", "kind", "turn", "role", "text")
    conv_type = dealt.select("conv").schema[0].dataType.simpleString()
    schema = f"conv {conv_type}, {_WINDOW}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[tuple] = []
        for (conv, segment), group in groupby(rows, key=lambda r: (r["conv"], r["segment"])):
            out += [(conv, segment, *w) for w in _segment_windows(list(group), count, budget, history)]
            if len(out) >= 500:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    names = ["conv", "segment", "window", "whole", "text", "new_from", "loss", "n_tokens"]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    types = [None, pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int32(), pa.list_(span), pa.int64()]
    types[0] = pa.int64() if conv_type == "bigint" else pa.int32() if conv_type == "int" else pa.string()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return dealt.mapInArrow(write, schema).withColumnRenamed("conv", key)


def read_turns(windows: DataFrame) -> DataFrame:
    """Add what a window says anew: ``turns``, role and text of each turn with a line break after both, and ``learnt``, all text under the loss mask."""
    new = F.expr("substring(text, new_from + 1)")
    turns = F.replace(F.replace(F.replace(new, F.lit(START), F.lit("")), F.lit(END), F.lit("")), F.lit(NEWLINE), F.lit("\n"))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    count = F.regexp_count(new, F.lit(r"<\|im_start\|>"))
    return windows.withColumns({"n_turns": count, "turns": unescape(turns), "learnt": F.array_join(learnt, "")})


def conversation_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its windows: turns, and SHA-256 digests of all it says and of all that is learnt.

    Shows that formatting has lost and repeated nothing.
    """
    read = read_turns(windows)
    # Most conversations fit one window; only the others' texts must meet before the digest.
    parts = F.array_sort(F.collect_list(F.when(~F.col("whole"), F.struct("segment", "window", "turns", "learnt"))))
    found = read.groupBy(key).agg(
        F.sum("n_turns").cast("long").alias("n_turns"),
        F.max(F.when(F.col("whole"), F.struct(F.sha2("turns", 256).alias("turns"), F.sha2("learnt", 256).alias("learnt")))).alias("digest"),
        parts.alias("parts"),
        F.sum(F.length("learnt")).cast("long").alias("loss_chars"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )

    def digest(column: str) -> Column:
        return F.coalesce(F.col(f"digest.{column}"), F.sha2(F.array_join(F.col(f"parts.{column}"), ""), 256))

    return found.select(key, "n_turns", digest("turns").alias("turns_sha256"), "loss_chars", digest("learnt").alias("loss_sha256"), "formatted_chars")
