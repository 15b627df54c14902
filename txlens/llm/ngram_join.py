"""Exact Jaccard join of documents on word n-grams, with prefix filters under several global orders.

Two sets as alike as asked must share an n-gram among the first few of each,
whatever global order the n-grams are put in.  Under the first order, rare
n-grams first, shared prefix n-grams bring candidates together.  Candidates
must also share a prefix n-gram under every other order before their sets
are compared in full.

Large groups of near copies would give all pairs.  Instead, each n-gram's
documents are first compared with one of them, its pivot: the one with the
fewest rarer n-grams, which is the least edited copy.  Links found so far
join documents into components, and only n-grams whose documents still lie
in several components are taken further, with more pivots every round and
only for pairs across components.  A positional filter leaves out documents
with so many rarer n-grams that too few are left to share.  No component is
missed: every pair of a group is compared, connected or ruled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.components import smallest_reachable
from txlens.llm.hash_marks import HashMarks
from txlens.llm.scratch import Scratch
from txlens.llm.text_words import NOT_SPACE, WordHasher, mix64, shingle_hashes, text_slices

#: Occurrences of n-grams are counted in so many buckets: a table of fixed size, whatever the corpus.
FREQUENCY_BITS = 20
_CHUNK = 1 << 14
#: Prefix n-grams are matched on so many bits of their hash; a chance match only costs a comparison.
_TOKEN_SHIFT = np.uint64(20)

#: A common n-gram's documents are ranked in so many parts.
_PARTS = 64

#: Keys that turn n-gram hashes into further global orders.
ORDERS = (0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93)


def prefix_length(n: int, percent: int) -> int:
    """How many n-grams of a set of ``n`` must be looked at to meet every partner."""
    return n - -(-percent * n // 100) + 1


def order_prefixes(grams: np.ndarray, percent: int) -> np.ndarray:
    """For every further order the first n-grams of a set, by 32 bits of their rank; one row per order."""
    k = prefix_length(len(grams), percent)
    ranked = [grams * np.uint64(order) for order in ORDERS]
    return np.stack([np.partition(r, k - 1)[:k] >> np.uint64(32) for r in ranked]).astype("<u4")


def _profile(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """One pass over all texts: every document's set size, digest and first n-grams under the further orders, and bucket counts."""
    names = ["doc", "n", "digest", "prefixes", "chunk", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                sets = shingle_hashes(hasher(data, offsets), n_words)
                sizes = np.array([len(s) for s in sets])
                every = np.concatenate(sets)
                np.add.at(counts, (every >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
                digests = [int(mix64(s).sum() + np.uint64(len(s))) if len(s) else None for s in sets]
                digests = [d if d is None or d < 1 << 63 else d - (1 << 64) for d in digests]
                prefixes = [order_prefixes(s, percent).tobytes() if len(s) else None for s in sets]
                none = pa.nulls(end - row)
                columns = [batch["doc"][row:end], pa.array(sizes), pa.array(digests, pa.int64()), pa.array(prefixes, pa.binary()), none, none]
                yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names=names)
        pieces = counts.reshape(-1, _CHUNK).astype("<i8")
        none = pa.nulls(len(pieces))
        columns = [none, none, none, none, pa.array(range(len(pieces))), pa.array([p.tobytes() for p in pieces])]
        yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.mapInArrow(profile, "doc long, n long, digest long, prefixes binary, chunk int, counts binary")


def _frequencies(profile: DataFrame) -> np.ndarray:
    """Bucket counts over the whole corpus; only the fixed-size sums reach the driver."""

    def add(key: tuple[pa.Scalar], chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CHUNK, dtype=np.int64)
        for batch in chunks:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype="<i8")
        yield pa.RecordBatch.from_pydict({"chunk": [key[0].as_py()], "counts": [total.tobytes()]})

    chunks = profile.filter("chunk is not null").select("chunk", "counts")
    rows = chunks.groupBy("chunk").applyInArrow(add, "chunk long, counts binary").collect()
    total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for chunk, counts in rows:
        total[chunk * _CHUNK : (chunk + 1) * _CHUNK] = np.frombuffer(counts, dtype="<i8")
    return total


def _postings(docs: DataFrame, n_words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """(token, doc, n, at): prefix n-grams under the first order, with the set's size and the n-gram's place in it.

    Of equal sets in a task only the first counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(frequency, (1 << 32) - 1).astype(np.uint32))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        rarity = shared.value
        seen: set[int] = set()
        for batch in batches:
            keys = batch["doc"].to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_slices(batch["text"]):
                tokens, owners, sizes, places = [], [], [], []
                for i, grams in enumerate(shingle_hashes(hasher(data, offsets), n_words), row):
                    digest = int(mix64(grams).sum()) if len(grams) else 0
                    if not len(grams) or digest in seen:
                        continue
                    seen.add(digest)
                    k = prefix_length(len(grams), percent)
                    count = rarity[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                    # Ascending hashes break ties, since the sort is stable.
                    tokens.append(grams[np.argsort(count, kind="stable")[:k]] >> _TOKEN_SHIFT)
                    owners.append(np.full(k, keys[i]))
                    sizes.append(np.full(k, len(grams)))
                    places.append(np.arange(k))
                if tokens:
                    columns = [np.concatenate(c).astype(np.int64) for c in (tokens, owners, sizes, places)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "doc", "n", "at"])

    return docs.mapInArrow(post, "token long, doc long, n long, at long")


def _shared_postings(postings: DataFrame) -> DataFrame:
    """The postings whose token another document has too, found by sorting; a token's documents may lie in several partitions."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.diff(batch["token"].to_numpy()) == 0
            # The first and the last row may have their like in another batch, so they stay.
            yield batch.filter(pa.array(np.append(True, same) | np.append(same, True)))

    return postings.repartitionByRange("token", "doc").sortWithinPartitions("token").mapInArrow(keep, postings.schema)


def _sets(docs: DataFrame, n_words: int, wanted: DataFrame) -> DataFrame:
    """(doc, grams): sorted n-gram hashes of the documents in ``wanted``, and of few others.

    Tasks know wanted documents by a bit table, so no text is shuffled.
    """
    marks = HashMarks()
    marks.add(wanted.select(F.xxhash64("doc").alias("mark")), "mark")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        for batch in batches:
            batch = batch.filter(pa.array(marks.has(batch["mark"].to_numpy().view(np.uint64))))
            for row, end, data, offsets in text_slices(batch["text"]):
                grams = [s.tobytes() for s in shingle_hashes(hasher(data, offsets), n_words)]
                yield pa.RecordBatch.from_arrays([batch["doc"][row:end], pa.array(grams, pa.binary())], names=["doc", "grams"])

    return docs.select("doc", "text", F.xxhash64("doc").alias("mark")).mapInArrow(sets, "doc long, grams binary")


def share_prefixes(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets have a first n-gram in common under every further order."""
    x, y = a.reshape(len(ORDERS), -1), b.reshape(len(ORDERS), -1)
    return all(np.isin(p, q).any() for p, q in zip(x, y, strict=True))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted n-gram sets are alike: by their lengths, then by counting what they share."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _pairs_that(test: Callable[[np.ndarray, np.ndarray], bool], pairs: DataFrame, sets: DataFrame, column: str, kind: type) -> DataFrame:
    """The pairs (a, b) whose documents pass a test of one column of ``sets``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["left"], batch["right"], strict=True)
            keep = [test(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("doc").alias("a"), F.col(column).alias("left")), "a")
    joined = joined.join(sets.select(F.col("doc").alias("b"), F.col(column).alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


@dataclass(frozen=True)
class _Documents:
    """What a comparison reads: texts (doc, text), first n-grams (doc, prefixes), and when two sets are alike."""

    texts: DataFrame
    prefixes: DataFrame
    n_words: int
    percent: int

    def alike(self, pairs: DataFrame, scratch: Scratch) -> DataFrame:
        """The pairs (a, b) whose sets are alike.

        Whole sets are made only for documents of pairs that share a prefix
        n-gram under every order.
        """
        percent = self.percent
        # Stored pairs have a known size, so few of them are sent to the prefixes and not the other way round.
        pairs = scratch.store(pairs)
        candidates = scratch.replace(pairs, _pairs_that(share_prefixes, pairs, self.prefixes, "prefixes", np.uint32))
        if candidates.isEmpty():
            return candidates
        ends = candidates.select(F.explode(F.array("a", "b")).alias("doc"))
        sets = scratch.store(_sets(self.texts, self.n_words, ends))
        links = scratch.replace(candidates, _pairs_that(lambda a, b: linked(a, b, percent), candidates, sets, "grams", np.uint64))
        scratch.drop(sets)
        return links


def near_duplicate_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) of every row: the smallest key reachable by links.

    Words are runs of characters other than ASCII white space, with ASCII
    letters in lower case.  A document's set holds its distinct runs of
    ``n_words`` words, or all its words as one when there are fewer; two
    documents link when their sets' Jaccard index is at least ``percent``
    hundredths.  Documents without words and null texts link with nothing.
    Keys are whole numbers; a row with a null key keeps a null component and
    links with nothing, and rows that repeat a key count as one document.
    Sets are compared by 64-bit hashes of their n-grams.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
        found = _components(rows, n_words, percent, scratch)
        result = found.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
        return Scratch(docs.sparkSession).store(result)


def _components(rows: DataFrame, n_words: int, percent: int, scratch: Scratch) -> DataFrame:
    """(doc, n, component) of every row of (doc, text); rows that link with nothing may have no component."""
    known = rows.filter("doc is not null")
    profile = scratch.store(_profile(rows, n_words, percent))
    frequency = _frequencies(profile)
    members = scratch.replace(profile, profile.filter("chunk is null").select("doc", "n", "digest", "prefixes"))
    # Documents with equal sets are one node, named by the smallest of them.
    classes = members.filter("doc is not null and n > 0").groupBy("digest").agg(F.min("doc").alias("node"))
    classes = scratch.store(classes)
    nodes = scratch.store(members.join(classes, "digest").select("doc", "node").distinct())
    scratch.drop(classes)

    postings = scratch.store(_postings(known, n_words, percent, frequency))
    groups = scratch.replace(postings, _shared_postings(postings))
    groups = scratch.replace(groups, groups.join(nodes, "doc").select("token", "node", "n", "at").distinct())
    prefixes = members.filter("doc is not null and n > 0").select("doc", "prefixes")
    links = _link_groups(groups, _Documents(known, prefixes, n_words, percent), scratch)
    labels = smallest_reachable(links, scratch)
    found = nodes.join(labels, "node", "left").select("doc", F.coalesce("component", "node").alias("component"))
    found = scratch.store(found.groupBy("doc").agg(F.min("component").alias("component")))
    return members.drop("prefixes").join(found, "doc", "left")


def _first_of_each(groups: DataFrame, width: int) -> DataFrame:
    """The ``width`` documents of every token with the longest reach, with their place.

    A common token's documents are first ranked in parts, so none has them
    all in one task.
    """
    order = [F.desc("reach"), "node"]
    part = F.row_number().over(Window.partitionBy("token", F.pmod(F.xxhash64("node"), F.lit(_PARTS))).orderBy(*order))
    few = groups.withColumn("place", part).filter(F.col("place") <= width)
    return few.withColumn("place", F.row_number().over(Window.partitionBy("token").orderBy(*order))).filter(F.col("place") <= width)


def _link_groups(groups: DataFrame, documents: _Documents, scratch: Scratch) -> DataFrame:
    """Links that connect all alike documents sharing a token; ``groups`` is (token, node, n, at) and is removed.

    Two sets of n and m n-grams need percent / (100 + percent) * (n + m) in
    common.  A set whose first common n-gram stands at place ``at`` shares
    at most n - at of them, so its partner has at most ``reach`` n-grams.
    """
    percent = documents.percent
    reach = F.floor((F.col("n") - F.col("at")) * (100 + percent) / percent) - F.col("n")
    reaching = groups.withColumn("reach", reach)
    central = F.min(F.struct("at", "node", "n", "reach")).alias("pivot")
    pivots = reaching.groupBy("token").agg(central, F.max("node").alias("last"), F.min("node").alias("first"))
    pivots = scratch.store(pivots.filter("first != last").select("token", "pivot"))
    rest = reaching.join(pivots, "token").filter("node != pivot.node")
    rest = scratch.replace(groups, rest.withColumn("near", (F.col("n") <= F.col("pivot.reach")) & (F.col("pivot.n") <= F.col("reach"))))
    scratch.drop(pivots)
    pairs = rest.filter("near").select(F.least("pivot.node", "node").alias("a"), F.greatest("pivot.node", "node").alias("b")).distinct()
    links = documents.alike(pairs, scratch)
    width = 4
    while True:
        labels = smallest_reachable(links, scratch)
        labelled = rest.select("token", "node", "n", "reach").join(labels, "node", "left").select("token", "node", "n", "reach", F.coalesce("component", "node").alias("component"))
        rest = scratch.replace(rest, labelled)
        scratch.drop(labels)
        # A document that reaches not even the smallest of its group, or is beyond the reach of all, has no partner left.
        # The pivots compared so far are gone; a token is settled once the others lie in one component.
        limits = rest.groupBy("token").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
        limits = scratch.store(limits)
        rest = scratch.replace(rest, rest.join(limits, "token").filter("reach >= least and n <= most").drop("least", "most"))
        split = rest.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
        split = scratch.replace(limits, split.select("token"))
        if split.isEmpty():
            scratch.drop(rest, split)
            return links
        rest = scratch.replace(rest, rest.join(split, "token"))
        chosen = scratch.replace(split, _first_of_each(rest, width))
        few = chosen.select("token", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "n", "reach")])
        later = F.expr("reach < reach_a or (reach = reach_a and node > node_a)")
        near = (F.col("n") <= F.col("reach_a")) & (F.col("n_a") <= F.col("reach"))
        pairs = rest.join(few, "token").filter(later & (F.col("component") != F.col("component_a")) & near)
        pairs = pairs.select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct()
        more = documents.alike(pairs, scratch)
        links = scratch.replace(links, links.unionByName(more))
        rest = scratch.replace(rest, rest.join(chosen.select("token", "node"), ["token", "node"], "left_anti"))
        scratch.drop(more, chosen)
        width *= 4
