"""Packing tokenised documents into fixed windows that keep the mixture of their sources.

Every source has a queue of documents and a deficit: the tokens it is owed
under its target share less those it has had.  A window is filled by
serving the source with the largest deficit, again and again, until it is
full, so cuts fall where a window or a turn ends and no token is padded or
lost.  Deficits carry on from window to window and, through running sums
over the bins in which documents are packed side by side, from bin to bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 1 << 19

#: A letter before one of these always ends a token, so the mark's ids can be added to the word's.
_MARKS = frozenset(b".,|!")
_LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")
#: Tokens that end a word carry this suffix in the vocabulary, if the tokenizer tells them apart.
_WORD_END = "</w>"
#: New words of letters are encoded so many at a time.
_JOINED_WORDS = 64


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and lower-cases, with a memory of words.

    No token of such a tokenizer spans white space, so a text's ids are those
    of its words in turn.  Ids are little-endian 32-bit numbers.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ids: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        words = []
        for text in texts:
            data = text.encode()
            # Strings of special tokens are told apart from other text by their case.
            words.append((data if b"<|" in data else data.lower()).split())
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        self._learn(set().union(*words).difference(self.ids))
        return [b"".join(map(self.ids.__getitem__, ws)) for ws in words]

    def _learn(self, new: set[bytes]) -> None:
        marked = [w for w in new if w[-1] in _MARKS and len(w) > 1 and w[-2] in _LETTERS]
        plain = new.difference(marked)
        plain.update([w[:-1] for w in marked], [w[-1:] for w in marked])
        letters, others = [], []
        for word in plain.difference(self.ids):
            text = word.decode()
            (letters if text.isalpha() else others).append(text)
        others += self._learn_joined(letters)
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.ids[text.encode()] = np.array(found.ids, dtype="<u4").tobytes()
        for word in marked:
            self.ids[word] = self.ids[word[:-1]] + self.ids[word[-1:]]

    def _learn_joined(self, words: list[str]) -> list[str]:
        """Learn many words from one text, cut at tokens that end a word; returns words that it cannot tell apart."""
        groups = [words[i : i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS)]
        unclear = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["\n".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            # Every word has an end, so equal counts mean one end for each.
            if len(ends) != len(group):
                unclear += group
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist(), strict=True):
                self.ids[word.encode()] = data[start:end]
                start = end
        return unclear


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer; it outlives a task, and so do the words it knows."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(Tokenizer.from_str(definition))
    return _encoders[key]


def window_sizes(tokens: int, window: int) -> Iterator[int]:
    """Whole windows, then the rest as falling powers of two, so that nothing is padded."""
    yield from [window] * (tokens // window)
    rest = tokens % window
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            yield 1 << bit


def fill_windows(
    queues: dict[str, list[tuple[int, int]]], shares: dict[str, float], owed: dict[str, float], window: int, turn: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin: yield pieces (document, start, length, sequence, offset).

    ``queues`` holds (document, tokens) per source.  A turn gives a source
    its deficit, but at least ``turn`` tokens, and ends with the document.
    """
    queues = {s: [d for d in docs if d[1]][::-1] for s, docs in queues.items()}
    done = dict.fromkeys(queues, 0)
    deficit = dict(owed)
    total = sum(n for docs in queues.values() for _, n in docs)
    for sequence, room in enumerate(window_sizes(total, window)):
        size = room
        for source in queues:
            deficit[source] += shares[source] * size
        while room:
            source = max((s for s in queues if queues[s]), key=lambda s: (deficit[s], s))
            document, tokens = queues[source][-1]
            start = done[source]
            length = min(room, tokens - start, max(turn, int(deficit[source])))
            yield document, start, length, sequence, size - room
            room -= length
            deficit[source] -= length
            done[source] += length
            if done[source] == tokens:
                queues[source].pop()
                done[source] = 0


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: dict[str, float] | None = None,
    window: int = 4096,
    turn: int = 512,
    bin_bytes: int = 12 << 20,
) -> DataFrame:
    """Cut all documents into pieces of gapless sequences of at most ``window`` tokens.

    ``tokenizer`` is the JSON text of a lower-casing tokenizer that drops
    white space; ``end_id`` follows every document.  ``weights`` are target
    shares by source; by default every source keeps its share of the text,
    so that all queues end together.  A source without weight comes last.

    One row per piece: the key, ``start`` (tokens of the document before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Sequences have
    ``window`` tokens, but a bin's last ones have powers of two.  A null text
    counts as empty and still has its end token; a null source is one of its
    own; repeated rows are packed as often as they come.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    # The null source gets a name that no other can have.
    queue = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))
    rows = docs.select(F.col(key).alias("key"), queue.alias("source"), words.alias("text"))
    size = F.octet_length("text") + 1
    n_bins = max(1, -(-(rows.agg(F.sum(size.cast("long"))).first()[0] or 0) // bin_bytes))
    # The partition's number spreads rows that are equal.
    rows = rows.withColumn("bin", F.pmod(F.xxhash64("key", F.spark_partition_id()), F.lit(n_bins)))

    sizes = rows.groupBy("bin", "source").agg(F.sum(size).alias("size"))
    earlier = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    by_bin = sizes.groupBy("bin").agg(F.sum("size").alias("bin_size"))
    by_bin = by_bin.select("bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("packed"))
    everything = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weight = F.col("source_size").cast("double")
    else:
        known = F.create_map(*[F.lit(x) for name, w in weights.items() for x in ("0" + name, float(w))])
        weight = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0))
    everything = everything.withColumn("share", weight / F.sum(weight).over(Window.partitionBy(F.lit(0))))
    had = F.coalesce(F.sum("size").over(earlier.partitionBy("source")), F.lit(0))
    owed = sizes.withColumn("had", had).join(by_bin, "bin").join(everything, "source")
    owed = owed.select(
        F.col("bin").alias("at"), F.col("source").alias("name"), "share", (F.col("share") * F.col("packed") - F.col("had")).alias("owed")
    )

    def pack(asked: pa.Table, mixture: pa.Table) -> pa.Table:
        return pack_bin(asked, mixture, _encoder(tokenizer), end_id, window, turn)

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"key {key_type}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.groupBy("bin").cogroup(owed.groupBy("at")).applyInArrow(pack, schema).withColumnRenamed("key", key)


def pack_bin(docs: pa.Table, mixture: pa.Table, encoder: WordEncoder, end_id: int, window: int, turn: int) -> pa.Table:
    """Tokenise and pack the documents of one bin."""
    docs = docs.sort_by([("source", "ascending"), ("key", "ascending"), ("text", "ascending")])
    end = np.array([end_id], dtype="<u4").tobytes()
    texts = docs.column("text")
    ids: list[bytes] = []
    for first in range(0, len(docs), 256):
        ids += [found + end for found in encoder.encode(texts.slice(first, 256).to_pylist())]
    queues: dict[str, list[tuple[int, int]]] = {}
    for i, source in enumerate(docs.column("source").to_pylist()):
        queues.setdefault(source, []).append((i, len(ids[i]) // 4))
    terms = {r["name"]: r for r in mixture.to_pylist()}
    tokens_per_byte = sum(map(len, ids)) / 4 / max(pc.sum(pc.binary_length(texts)).as_py() or 0, 1)
    pieces = list(
        fill_windows(
            queues,
            {s: terms[s]["share"] for s in queues},
            {s: terms[s]["owed"] * tokens_per_byte for s in queues},
            window,
            turn,
        )
    )
    document, start, length, sequence, offset = (np.array(c, dtype=np.int64) for c in zip(*pieces, strict=True)) if pieces else [np.zeros(0, dtype=np.int64)] * 5
    number = docs.column("bin")[0].as_py() if len(docs) else 0
    return pa.table(
        {
            "key": docs.column("key").take(pa.array(document)),
            "start": start,
            "length": length,
            "token_ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": np.array([len(ids[d]) // 4 for d in document], dtype=np.int64),
            "sequence_id": (number << 32) + sequence,
            "offset": offset,
        }
    )
