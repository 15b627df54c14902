"""Removal of repeated passages with a suffix array over words.

Every word begins a suffix, known by its first ``min_words`` words.  Sorted
by them, and by place where they agree, suffixes that share a passage are
neighbours: the first of them stays, and the words of the others go.  Longer
passages are unions of such passages, so each is deleted whole, to the word.

Names for the first words come from prefix doubling: names of the first
2 ** k words give in pairs those of the first 2 ** (k + 1).  Most suffixes
stand alone, and a first pass finds them cheaply.  Of the shorter runs of
words in a passage the one with the smallest name is its anchor.  Equal
passages have equal anchors, so only suffixes whose anchor occurs at several
places enter the array.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.scratch import Scratch
from txlens.llm.text_words import NOT_SPACE, WordHasher, mix64, text_slices
from txlens.session import shuffle_partitions

#: Repeated anchors are marked in a table of 2 ** MARK_BITS bits; a full table costs time, not results.
MARK_BITS = 26


def prefix_names(hashes: np.ndarray, size: int) -> np.ndarray:
    """Names of all runs of ``size`` words, by prefix doubling."""
    names, span = hashes, 1
    while span < size:
        step = min(span, size - span)
        names = mix64(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:])
        span += step
    return names


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest of every ``size`` values in a row, the rightmost one on ties."""
    at, span = np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        values, at = np.minimum(values[:-step], values[step:]), np.where(values[step:] <= values[:-step], at[step:], at[:-step])
        span += step
    return at


def passages(hashes: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all passages of ``min_words`` words inside one text, the places of their anchors, and all anchor names.

    ``first`` are the first word of each text and the end of the last.
    """
    if len(hashes) < min_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none, hashes[:0]
    short = max(min_words // 2, 1)
    names = prefix_names(hashes, short)
    anchors = smallest_in_window(names, min_words - short + 1)
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(anchors)) + min_words <= ends[: len(anchors)])
    return starts, anchors[starts], names


def repeated_anchors(docs: DataFrame, min_words: int) -> np.ndarray:
    """Bit table of the anchors that occur at several places."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE, lower=False)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                found = hasher(data, offsets)
                _, at, names = passages(found.hashes, found.first, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(names[np.unique(at)].view(np.int64))], names=["anchor"])

    common = docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().filter("count > 1")
    slot = F.shiftrightunsigned("anchor", 64 - MARK_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    marks = common.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), dtype=np.uint64)
    table[marks["cell"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return table


def suffix_table(docs: DataFrame, min_words: int, marks: np.ndarray) -> DataFrame:
    """(name, doc, digest, start): suffixes that may share their first ``min_words`` words with another."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE, lower=False)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                found = hasher(data, offsets)
                starts, at, names = passages(found.hashes, found.first, min_words)
                slot = names[at] >> np.uint64(64 - MARK_BITS)
                starts = starts[(marks[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
                if not len(starts):
                    continue
                text = np.searchsorted(found.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(prefix_names(found.hashes, min_words)[starts].view(np.int64)),
                        batch["doc"][row:end].take(pa.array(text)),
                        batch["digest"][row:end].take(pa.array(text)),
                        pa.array((starts - found.first[text]).astype(np.int32)),
                    ],
                    names=["name", "doc", "digest", "start"],
                )

    return docs.mapInArrow(suffixes, "name long, doc long, digest long, start int")


def _later_copies(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes those that have an equal one before them, then the first suffix and the first equal to the last one.

    ``shared`` counts the words that a suffix has in common with its first
    copy in the same text; they stay.  The last two suffixes have an
    ``edge``, which orders them over all partitions.
    """
    columns = ["name", "doc", "digest", "start"]

    def rows(table: np.ndarray, shared: np.ndarray, edge: pa.Array) -> pa.RecordBatch:
        numbers = [pa.array(c.astype(np.int32)) for c in (table[3], shared)]
        return pa.RecordBatch.from_arrays([*[pa.array(c) for c in table[:3]], *numbers, edge], names=[*columns, "shared", "edge"])

    head = lead = None
    for batch in batches:
        if not len(batch):
            continue
        table = np.stack([batch[c].to_numpy().astype(np.int64) for c in columns])
        if head is None:
            head = lead = table[:, :1]
        table = np.concatenate([lead, table], axis=1)
        groups = np.flatnonzero(np.diff(table[0], prepend=table[0, 0]) != 0)
        groups = np.concatenate([[0], groups])
        leads = np.repeat(groups, np.diff(np.append(groups, table.shape[1])))
        firsts = table[:, leads]
        same_text = (table[1:3] == firsts[1:3]).all(axis=0)
        shared = np.where(same_text, np.maximum(firsts[3] + min_words - table[3], 0), 0)
        later = (table != firsts).any(axis=0)
        lead = table[:, groups[-1:]]
        yield rows(table[:, later], shared[later], pa.nulls(int(later.sum()), pa.int32()))
    if head is not None:
        part = TaskContext.get().partitionId()
        yield rows(np.concatenate([head, lead], axis=1), np.zeros(2), pa.array([2 * part, 2 * part + 1], pa.int32()))


def repeated_passages(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """(doc, digest, start, shared): passages of ``min_words`` words, by their first word, that repeat an earlier one.

    The first ``shared`` words of a passage belong to the earlier one too.
    """
    order = ["name", "doc", "digest", "start"]
    suffixes = scratch.store(suffix_table(docs, min_words, repeated_anchors(docs, min_words)))
    # Places are part of the order, so suffixes with equal names may lie in several partitions.
    array = suffixes.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    later = array.mapInArrow(lambda batches: _later_copies(batches, min_words), "name long, doc long, digest long, start int, shared int, edge int")
    found = scratch.store(later)
    scratch.drop(suffixes)
    # Two edges per partition; a partition's first suffix may have its equals in those before.
    edges = found.filter("edge is not null").orderBy("edge").collect()
    lead, more = None, []
    for head, last in zip(edges[::2], edges[1::2], strict=True):
        if lead and head["name"] == lead["name"] and head[1:4] != lead[1:4]:
            overlap = lead["start"] + min_words - head["start"] if head[1:3] == lead[1:3] else 0
            more.append((*head[1:4], max(overlap, 0)))
        if not lead or last["name"] != lead["name"]:
            lead = last
    places = found.filter("edge is null").select(*order[1:], "shared")
    return places.unionByName(docs.sparkSession.createDataFrame(more, places.schema))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete later copies of repeated passages of at least ``min_words`` words; all rows stay.

    A passage may begin and end inside lines.  The first copy, by key, stays,
    also where a passage overlaps its own repetition.
    Passages are equal when their words are, however they are spaced.  A line
    that loses all its words goes, with the lines without words after it.
    ``text`` is replaced where words were deleted, and ``removed_lines`` and
    ``removed_words`` count the lines and words that went.  Keys are whole
    numbers; a null key comes first.  Rows equal in key and text are one
    document and share their result.  A null text stays null.
    """
    scratch = Scratch(docs.sparkSession)
    identity = [
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
    ]
    found = repeated_passages(docs.select(*identity, F.col(text).alias("text")), min_words, scratch)
    # A document's passages are bounded by its words.
    cuts = scratch.store(found.groupBy("doc", "digest").agg(F.collect_list(F.struct("start", "shared")).alias("cuts")))
    carried = [c for c in docs.columns if c.lower() not in ("removed_lines", "removed_words")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), *identity)
    joined = rows.join(cuts, ["doc", "digest"], "left").select("row.*", F.col("cuts").alias("_cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, words = batch[text].to_pylist(), [0] * len(batch), [0] * len(batch)
            for i, cuts in enumerate(batch["_cuts"]):
                if cuts.is_valid:
                    starts, shared = (part.to_numpy() for part in cuts.values.flatten())
                    texts[i], lines[i], words[i] = delete_passages(texts[i], starts, shared, min_words)
            columns = [pa.array(texts, batch[text].type) if c == text else batch[c] for c in carried]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(words, pa.int64())], names=[*carried, "removed_lines", "removed_words"])

    schema = docs.select(*[F.col(f"`{c}`") for c in carried]).schema.add("removed_lines", "long").add("removed_words", "long")
    return joined.mapInArrow(cut, schema)


_WORD = re.compile(r"[^ \t-\r]+")


def delete_passages(text: str, starts: np.ndarray, shared: np.ndarray, size: int) -> tuple[str, int, int]:
    """The text without the passages of ``size`` words from some words on, and how many whole lines and words went.

    The first ``shared`` words of each passage are no reason to delete them.
    """
    change = np.zeros(int(starts.max()) + size + 1, dtype=np.int64)
    np.add.at(change, starts + shared, 1)
    np.add.at(change, starts + size, -1)
    gone = np.cumsum(change) > 0
    kept, number, lines, deleting = [], 0, 0, False
    for line in text.split("\n"):
        n = len(line.encode().split())
        here = gone[number : number + n]
        number += n
        if n:
            deleting = len(here) == n and bool(here.all())
            lines += deleting
        if not deleting:
            kept.append(_keep_words(line, here) if here.any() else line)
    return "\n".join(kept), lines, int(gone.sum())


def _keep_words(line: str, gone: np.ndarray) -> str:
    """The line without some of its words; what stays keeps its spacing, and one space closes a gap."""
    runs, last = [], None
    spans = [m.span() for m in _WORD.finditer(line)]
    for i, (start, end) in enumerate(spans):
        if i < len(gone) and gone[i]:
            continue
        if last is not None and last == i - 1:
            runs[-1][1] = end
        else:
            runs.append([start if i else 0, end])
        last = i
    if last == len(spans) - 1:
        runs[-1][1] = len(line)
    return " ".join(line[a:b] for a, b in runs)
