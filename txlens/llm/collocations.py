"""Phrases whose words keep company more often than chance: collocations, per language.

Frequent phrases are found in two steps.  First, the phrases of all texts
are dealt to hash partitions, and each partition keeps a Misra-Gries
summary: a fixed number of counters, all of which are lowered together when
they run out.  With more counters than the partition's occurrences divided
by the threshold, no frequent phrase can lose its counter.  Summaries
merge, so every task sends what it has counted and a partition holds no more
than its counters.  Then a second pass over the texts counts the surviving
phrases exactly, and the infrequent ones among them go.

A phrase cannot be more frequent than its parts, so words are summarised
first, then pairs of frequent words, then longer phrases of frequent pairs.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.hash_marks import HashMarks
from txlens.llm.scratch import Scratch
from txlens.llm.text_words import WordHasher, Words, byte_class, mix64, text_slices
from txlens.session import shuffle_partitions

#: Characters that end a piece of text; phrases do not cross them.
PIECE_END = byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
WORD_BYTES = ~(PIECE_END | byte_class((0x20, 0x20), (0x09, 0x09)))

#: Occurrences that a task counts before it sends them on.
BLOCK = 1 << 21
#: The best phrases of a language are first chosen among so many groups of its phrases.
_GROUPS = 64


def merge_summaries(
    a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], capacity: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge two Misra-Gries summaries (keys, counts, lowered) into one of at most ``capacity`` counters.

    ``lowered`` is how much a count may be too small.  It stays at or below
    the summarised occurrences divided by ``capacity + 1``.
    """
    keys, place = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([a[1], b[1]]), minlength=len(keys)).astype(np.int64)
    lowered = a[2] + b[2]
    if len(keys) > capacity:
        cut = int(np.partition(counts, len(keys) - capacity - 1)[len(keys) - capacity - 1])
        stay = counts > cut
        keys, counts, lowered = keys[stay], counts[stay] - cut, lowered + cut
    return keys, counts, lowered


def phrase_hashes(
    found: Words, languages: np.ndarray, longest: int, known: int, marks: HashMarks
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: (words, first words, hashes) of phrases that may be frequent.

    ``languages`` holds a key for each text.  ``marks`` hold the frequent
    phrases of up to ``known`` words.
    """
    if not len(found.hashes):
        return
    words = mix64(found.hashes ^ np.repeat(languages, np.diff(found.first)))
    ended = np.cumsum(PIECE_END[found.data], dtype=np.int32)
    joined = ended[found.starts[1:]] == ended[found.ends[:-1] - 1]
    inner = found.first[1:-1]
    joined[inner[(inner > 0) & (inner < len(words))] - 1] = False
    hashes, possible = words, np.ones(len(words), dtype=bool)
    for n in range(1, longest + 1):
        if n > len(words):
            return
        if n > 1:
            possible = possible[:-1] & possible[1:] & joined[n - 2 :]
            hashes = mix64(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1 :])
        at = np.flatnonzero(possible)
        if n <= known:
            at = at[marks.has(hashes[at])]
            possible = np.zeros(len(hashes), dtype=bool)
            possible[at] = True
        yield n, at, hashes[at]


def _language_keys(langs: pa.Array) -> np.ndarray:
    keys = {lang: int.from_bytes(lang.encode()[:64], "big") % ((1 << 64) - 59) for lang in set(langs.to_pylist())}
    return mix64(np.array([keys[lang] for lang in langs.to_pylist()], dtype=np.uint64))


def _by_slot(keys: np.ndarray, slots: int) -> list[tuple[int, slice]]:
    """The hash partitions of ascending keys, each with its run of keys."""
    cuts = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32), np.arange(slots + 1))
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: all first bytes, then all second ones. Sorted or small numbers compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _tallies(docs: DataFrame, wanted: range, marks: HashMarks, slots: int) -> DataFrame:
    """(slot, mass, phrases, counts): how often the phrases of ``wanted`` lengths occur, counted block by block."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def rows(block: list[np.ndarray]) -> pa.RecordBatch:
        # The last 16 bits are left out; a chance match only makes a phrase look more frequent.
        keys = np.concatenate([np.zeros(0, np.uint64), *block]) & np.uint64(0xFFFFFFFFFFFF0000)
        keys, counts = np.unique(keys, return_counts=True)
        parts = _by_slot(keys, slots)
        columns = [
            pa.array([i for i, _ in parts], pa.int32()),
            pa.array([int(counts[part].sum()) for _, part in parts], pa.int64()),
            pa.array([_packed(keys[part]) for _, part in parts], pa.binary()),
            pa.array([_packed(counts[part].astype(np.uint32)) for _, part in parts], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["slot", "mass", "phrases", "counts"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        block: list[np.ndarray] = []
        for batch in batches:
            languages = _language_keys(batch["lang"])
            for row, end, data, offsets in text_slices(batch["text"]):
                found = hasher(data, offsets)
                for n, _, hashes in phrase_hashes(found, languages[row:end], wanted[-1], wanted[0] - 1, shared.value):
                    if n in wanted:
                        block.append(hashes)
                if sum(map(len, block)) >= BLOCK:
                    yield rows(block)
                    block = []
        yield rows(block)

    return docs.mapInArrow(tally, "slot int, mass long, phrases binary, counts binary")


def _survivors(tallies: DataFrame, threshold: int) -> DataFrame:
    """Phrases that may occur ``threshold`` times, from a Misra-Gries summary of each slot."""

    def summarise(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for total, phrases, counts in zip(batch["total"], batch["phrases"], batch["counts"], strict=True):
                more = _unpacked(phrases, np.uint64), _unpacked(counts, np.uint32), 0
                summary = merge_summaries(summary, more, total.as_py() // threshold + 1)
        keys, counts, lowered = summary
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts + lowered >= threshold].view(np.int64))], names=["phrase"])

    totals = tallies.groupBy("slot").agg(F.sum("mass").alias("total"))
    return tallies.join(totals, "slot").select("slot", "total", "phrases", "counts").groupBy("slot").applyInArrow(summarise, "phrase long")


def _exact_counts(docs: DataFrame, threshold: int, longest: int, marks: HashMarks, slots: int) -> DataFrame:
    """(lang, phrase, n): how often marked phrases occur, from ``threshold`` on; a null phrase counts all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    names = ["slot", "phrases", "counts", "texts"]
    schema = "slot int, phrases binary, counts binary, texts binary"

    def batch_of(rows: list[tuple[int, bytes, bytes, bytes | None]]) -> pa.RecordBatch:
        columns = [[row[i] for row in rows] for i in range(4)]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def counted(block: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(block), return_counts=True)
        return batch_of([(i, _packed(keys[part]), _packed(counts[part].astype(np.int64)), None) for i, part in _by_slot(keys, slots)])

    def told(texts: list[str]) -> bytes:
        return zlib.compress(json.dumps(texts, ensure_ascii=False).encode(), 6)

    def named_as(keys: np.ndarray, texts: list[str]) -> pa.RecordBatch:
        order = np.argsort(keys)
        rows = []
        for i, part in _by_slot(keys[order], slots):
            # In the order of the alphabet, phrases share their beginnings and compress well.
            places = sorted(order[part].tolist(), key=texts.__getitem__)
            rows.append((i, _packed(keys[places]), b"", told([texts[k] for k in places])))
        return batch_of(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        none = np.zeros(0, dtype=np.uint64)
        block, size, named = [none], 0, none
        new_keys, new_texts = [none], []
        totals: dict[str, int] = {}
        for batch in batches:
            languages, langs = _language_keys(batch["lang"]), batch["lang"].to_pylist()
            for row, end, data, offsets in text_slices(batch["text"]):
                found = hasher(data, offsets)
                for i, n in enumerate(np.diff(found.first), row):
                    totals[langs[i]] = totals.get(langs[i], 0) + int(n)
                for n, at, hashes in phrase_hashes(found, languages[row:end], longest, longest, shared.value):
                    block.append(hashes)
                    size += len(hashes)
                    # A task tells the words of each phrase once.
                    keys, first = np.unique(hashes, return_index=True)
                    place = np.searchsorted(named, keys)
                    new = named[np.minimum(place, len(named) - 1)] != keys if len(named) else np.ones(len(keys), dtype=bool)
                    starts = at[first[new]]
                    texts = np.searchsorted(found.first, starts, side="right") - 1 + row
                    named = np.insert(named, place[new], keys[new])
                    new_keys.append(keys[new])
                    for text, a, b in zip(texts, found.starts[starts], found.ends[starts + n - 1], strict=True):
                        words = data[a:b].tobytes().lower().replace(b"\t", b" ").split(b" ")
                        new_texts.append(f"{langs[text]}\t{b' '.join(filter(None, words)).decode(errors='replace')}")
                if size >= BLOCK:
                    yield counted(block)
                    block, size = [none], 0
        yield counted(block)
        yield named_as(np.concatenate(new_keys), new_texts)
        yield batch_of([(-1, b"", _packed(np.array(list(totals.values()), dtype=np.int64)), told(list(totals)))])

    def add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        totals: dict[str, int] = {}
        texts: dict[int, str] = {}
        for batch in batches:
            for phrases, counts, packed in zip(batch["phrases"], batch["counts"], batch["texts"].to_pylist(), strict=True):
                counts = _unpacked(counts, np.int64)
                names = json.loads(zlib.decompress(packed)) if packed else None
                if key[0].as_py() < 0:
                    for lang, n in zip(names, counts.tolist(), strict=True):
                        totals[lang] = totals.get(lang, 0) + n
                elif names is None:
                    summary = merge_summaries(summary, (_unpacked(phrases, np.uint64), counts, 0), 1 << 62)
                else:
                    texts.update(zip(_unpacked(phrases, np.uint64).tolist(), names, strict=True))
        often = summary[1] >= threshold
        found = [texts[k].rsplit("\t", 1) for k in summary[0][often].tolist()]
        columns = [
            pa.array([lang for lang, _ in found] + list(totals), pa.string()),
            pa.array([phrase for _, phrase in found] + [None] * len(totals), pa.string()),
            pa.array(summary[1][often].tolist() + list(totals.values()), pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return docs.mapInArrow(count, schema).groupBy("slot").applyInArrow(add, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, threshold: int, longest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur at least ``threshold`` times, and the number of words of each language.

    ``docs`` has text and lang without nulls.  The tables are (lang, phrase, n) and (lang, words).
    """
    marks, slots = HashMarks(), shuffle_partitions(docs.sparkSession)
    for wanted in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if wanted and wanted[0] <= longest:
            tallies = scratch.store(_tallies(docs, wanted, marks, slots))
            marks.add(_survivors(tallies, threshold), "phrase")
            scratch.drop(tallies)
    counts = scratch.store(_exact_counts(docs, threshold, longest, marks, slots))
    return counts.filter("phrase is not null"), counts.filter("phrase is null").select("lang", F.col("n").alias("words"))


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", threshold: int = 100, longest: int = 5, best: int = 2000
) -> DataFrame:
    """The ``best`` collocations of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs of characters other than spaces and tabs, with ASCII
    letters in lower case; phrases of 2 to ``longest`` words lie between
    punctuation marks or line breaks.  ``a`` is how often a phrase occurs,
    at least ``threshold`` times.  Cut in two, its parts occur ``l`` and
    ``r`` times among the language's ``n`` words, and it scores
    floor(1000 * a * n / (l * r)); of all cuts the lowest score counts.  A
    phrase goes if a longer one holds it at every occurrence.

    A null text counts as empty and a null language as ``und``.  Repeated
    rows count each time.  Other columns of ``docs`` are not read.  An
    empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    phrases, words = frequent_phrases(rows, threshold, longest, scratch)

    def joined(first: F.Column, length: F.Column) -> F.Column:
        return F.concat_ws(" ", F.slice("parts", first, length))

    split = phrases.withColumn("parts", F.split("phrase", " ")).withColumn("size", F.size("parts")).filter("size > 1")
    # A phrase that a longer one always holds is also held by one that is longer by a word.
    ends = F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1))).alias("phrase")
    held = split.filter("size > 2").select("lang", ends, "n").distinct()
    split = split.join(held, ["lang", "phrase", "n"], "left_anti")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "k", F.col("n").alias("a"), joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Products may pass 64 bits, so they are taken in decimals without places.
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    cuts = cuts.join(words.withColumnRenamed("words", "n"), "lang").withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(_GROUPS))
    few = scored.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
    ranked = few.filter(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
