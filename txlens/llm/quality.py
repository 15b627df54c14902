"""Document quality by co-training two views: what a text says, and what is known about its page.

The text view sees which words occur.  The page view sees source, language,
length and layout figures.  Both start from the labelled documents.  In
every round each view labels all unlabelled documents that it is sure of,
and the other view learns from them.  These documents stay where they are:
each task adds up how their labels would move the weights, and only the sums
are collected.  The views are then calibrated on labelled documents kept
apart, combined, and score the whole table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.text_words import WORD_CHARACTERS, WordHasher, mix64, text_slices

#: Words are told apart by so many bits of their hash.
WORD_BITS = 18

#: A round of the exchange does harm if the mean log loss of documents kept apart grows by more than this.
_HARM = 0.001

#: Byte classes whose shares describe a page's layout.
_LAYOUT = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "?", ".,;:", "|", "#$%&*", "\n", " \t", "<>{}[]/\\=_", "\"'()-")
_SOURCE_SLOTS, _LANG_SLOTS = 64, 16
PAGE_FEATURES = len(_LAYOUT) + 5 + _SOURCE_SLOTS + _LANG_SLOTS


def _slots(values: pa.Array, n: int) -> np.ndarray:
    """A slot in 0..n-1 for every text value, null included."""
    data = [b"\xff" if v is None else str(v).encode() for v in values.to_pylist()]
    known = {v: int(mix64(np.array([int.from_bytes(v, "big") % ((1 << 64) - 59)], dtype=np.uint64))[0] % n) for v in set(data)}
    return np.array([known[v] for v in data], dtype=np.int64)


def document_views(
    texts: pa.Array, sources: pa.Array, langs: pa.Array, hasher: WordHasher
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Both views of runs of rows: (first row, end row, text number and word slot of distinct words, page features)."""
    classes = np.zeros(256, dtype=np.int64)
    for i, members in enumerate(_LAYOUT, 1):
        classes[list(members.encode())] = i
    kinds = len(_LAYOUT) + 1
    for row, end, data, offsets in text_slices(texts):
        n = end - row
        words = hasher(data, offsets)
        of_text = np.repeat(np.arange(n), np.diff(words.first))
        pairs = np.unique((of_text.astype(np.uint64) << np.uint64(WORD_BITS)) | (words.hashes >> np.uint64(64 - WORD_BITS)))
        text, slot = (pairs >> np.uint64(WORD_BITS)).astype(np.int64), (pairs & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
        of_byte = np.repeat(np.arange(n) * kinds, np.diff(offsets))
        counts = np.bincount(of_byte + classes[data], minlength=n * kinds).reshape(n, kinds)
        size, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words.first), 1)
        page = np.zeros((n, PAGE_FEATURES), dtype=np.float32)
        layout = len(_LAYOUT)
        page[:, :layout] = np.sqrt(counts[:, 1:] / size[:, None])
        page[:, layout] = np.log(size)
        page[:, layout + 1] = size / n_words / 10
        page[:, layout + 2] = np.bincount(text, minlength=n) / n_words
        page[:, layout + 3] = np.log(n_words / (counts[:, 8] + 1))
        page[:, layout + 4] = 1
        rows = np.arange(n)
        page[rows, layout + 5 + _slots(sources[row:end], _SOURCE_SLOTS)] = 1
        page[rows, layout + 5 + _SOURCE_SLOTS + _slots(langs[row:end], _LANG_SLOTS)] = 1
        yield row, end, text, slot, page


@dataclass(frozen=True)
class Presence:
    """A 0/1 matrix by the rows and columns of its ones; it multiplies vectors like an array."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights=v[self.columns], minlength=self.shape[0])

    @property
    def T(self) -> Presence:
        return Presence(self.columns, self.rows, self.shape[::-1])


@dataclass(frozen=True)
class Lesson:
    """What unlabelled documents say about a view's weights: the slope and curvature of their loss at ``anchor``.

    The curvature is an upper bound for each weight by itself, so a step
    that lowers the model of the loss lowers the loss.
    """

    anchor: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    x: np.ndarray | Presence,
    y: np.ndarray,
    weight: np.ndarray,
    ridge: float,
    steps: int = 80,
    start: np.ndarray | None = None,
    lesson: Lesson | None = None,
) -> np.ndarray:
    """Weights of a ridge logistic regression by accelerated gradient descent, from ``start`` if given; the last column is the constant.

    Every column has a step size of its own, so rare words reach their
    weights as soon as frequent ones.  A ``lesson`` adds the loss of
    documents that are not in ``x``.
    """
    # Double precision here would copy a whole single-precision matrix in every step.
    y, weight = y.astype(np.float32), weight.astype(np.float32)
    scale = np.ones(x.shape[1], dtype=np.float32)
    scale[-1] = 0.01
    zero = np.zeros(x.shape[1], dtype=np.float32)
    told = lesson or Lesson(zero, zero, zero)
    fixed = ridge * scale + told.curvature
    squares = x.T @ weight if isinstance(x, Presence) else np.einsum("ij,ij,i->j", x, x, weight)
    unit = (1 / np.sqrt(squares / 4 + fixed)).astype(np.float32)
    v = np.random.default_rng(1).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(12):
        v = unit * (x.T @ (weight * (x @ (unit * v))) / 4 + fixed * unit * v)
        top = float(np.linalg.norm(v))
        v /= max(top, 1e-12)
    # Few rounds find the largest curvature a little too small.
    rate = unit**2 / (1.05 * top)
    w = zero if start is None else start
    ahead, t = w, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * scale * ahead + told.slope + told.curvature * (ahead - told.anchor)
        new = ahead - rate * slope
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w


@dataclass(frozen=True)
class QualityModel:
    """Both views and the weights that combine their calibrated log-odds."""

    word_weights: np.ndarray
    word_constant: float
    page_weights: np.ndarray
    combine: np.ndarray

    def log_odds(self, text: np.ndarray, slot: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        said = np.bincount(text, weights=self.word_weights[slot], minlength=len(page)) + self.word_constant
        return said, page @ self.page_weights

    def keep_probability(self, said: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Chance that a document is worth keeping, from both views' log-odds."""
        z = np.column_stack([np.clip(said, -12, 12), np.clip(known, -12, 12), np.ones(len(said))]) @ self.combine
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass(frozen=True)
class LabelledDocuments:
    """Both views of the labelled sample: word slots of all documents in a row, where each document's begin, page features, labels."""

    slots: np.ndarray
    first: np.ndarray
    page: np.ndarray
    label: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> LabelledDocuments:
        """From (label, words, page), in an order that does not depend on how Spark read them."""
        digests = [zlib.crc32(w.as_buffer(), zlib.crc32(p.as_buffer())) for w, p in zip(rows["words"], rows["page"], strict=True)]
        order = np.lexsort((digests, rows["label"].to_numpy()))
        rows = rows.take(order[np.random.default_rng(5).permutation(len(rows))])
        words = [np.frombuffer(w.as_buffer(), np.int32) for w in rows["words"]]
        page = np.array([np.frombuffer(p.as_buffer(), np.float32) for p in rows["page"]]).reshape(-1, PAGE_FEATURES)
        first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        return cls(np.concatenate([np.zeros(0, np.int32), *words]), first, page, rows["label"].to_numpy().astype(np.int8))

    def presence(self, chosen: np.ndarray) -> Presence:
        """Which document has which of the ascending ``chosen`` words; the last column is the constant."""
        place = np.full(1 << WORD_BITS, -1, dtype=np.int32)
        place[chosen] = np.arange(len(chosen), dtype=np.int32)
        column = place[self.slots]
        hit = np.flatnonzero(column >= 0)
        row = np.searchsorted(self.first, hit, side="right") - 1
        n = len(self.label)
        return Presence(np.concatenate([row, np.arange(n)]), np.concatenate([column[hit], np.full(n, len(chosen))]), (n, len(chosen) + 1))

    def telling_words(self, learn: np.ndarray, least_z: float) -> np.ndarray:
        """Words whose share differs between both kinds of documents by ``least_z`` standard errors, more than chance gives among all."""
        kind = np.repeat(np.where(learn, self.label, -1).astype(np.int8), np.diff(self.first))
        counts = np.stack([np.bincount(self.slots[kind == k], minlength=1 << WORD_BITS) for k in (0, 1)])
        n = np.maximum(np.bincount(self.label[learn], minlength=2), 1)[:, None]
        share = (counts.sum(axis=0) + 0.5) / (n.sum() + 1)
        z = np.abs(counts[1] / n[1] - counts[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
        z[counts.sum(axis=0) < 4] = 0
        return np.union1d(np.flatnonzero(z >= least_z), [z.argmax()])


def trusted_claims(chance: np.ndarray, label: np.ndarray, sure: float) -> tuple[bool, bool]:
    """Whether a view's confident claims of either kind, 0 and 1, hold on documents that it has not learnt from.

    A view that cannot see what makes a document bad is often sure, and
    wrong, that it is good; it then teaches only what is bad.
    """
    claims = (chance <= 1 - sure, chance >= sure)
    return tuple(bool(c.any()) and float((label[c] == kind).mean()) >= sure for kind, c in enumerate(claims))


def _lessons(docs: DataFrame, model: QualityModel, trusted: dict[str, tuple[bool, bool]], sure: float) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of all unlabelled documents' loss for the words, and for the page features.

    Each view is taught the labels that the other one is sure of.  Every
    task sends sums of a fixed size, whatever it has read.  Both arrays have
    the slope, the curvature, and the number of documents taught in the
    last column.
    """
    columns = (1 << WORD_BITS) + 2
    piece = 1 << 14

    def taught(teacher: str, log_odds: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = _chance(log_odds)
        rows = np.flatnonzero(((p <= 1 - sure) & trusted[teacher][0]) | ((p >= sure) & trusted[teacher][1]))
        q = _chance(own[rows])
        return rows, q - (p[rows] > 0.5), q * (1 - q)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_CHARACTERS)
        words, pages = np.zeros((2, columns)), np.zeros((2, PAGE_FEATURES + 1))
        for batch in batches:
            for _, _, text, slot, page in document_views(batch["text"], batch["source"], batch["lang"], hasher):
                said, known = model.log_odds(text, slot, page)
                rows, slope, curve = taught("page", known, said)
                active = np.bincount(text, weights=model.word_weights[slot] != 0, minlength=len(page))[rows] + 2
                for i, value in enumerate((slope, curve * active)):
                    of_text = np.zeros(len(page))
                    of_text[rows] = value
                    words[i, :-2] += np.bincount(slot, weights=of_text[text], minlength=columns - 2)
                    words[i, -2] += value.sum()
                words[:, -1] += len(rows)
                rows, slope, curve = taught("text", said, known)
                x = np.abs(page[rows])
                pages[0, :-1] += slope @ page[rows]
                pages[1, :-1] += (curve * x.sum(axis=1)) @ x
                pages[:, -1] += len(rows)
        whole = np.concatenate([words.ravel(), pages.ravel()]).astype("<f4")
        parts = [whole[a : a + piece].tobytes() for a in range(0, len(whole), piece)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "sums": pa.array(parts, pa.binary())})

    def add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal sums in another order could differ in the last bits, and so would the model.
        parts = sorted(s.as_py() for batch in batches for s in batch["sums"])
        total = sum(np.frombuffer(s, "<f4").astype(np.float64) for s in parts)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    sums = docs.mapInArrow(learn, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary").collect()
    if not sums:
        return np.zeros((2, columns)), np.zeros((2, PAGE_FEATURES + 1))
    whole = np.concatenate([np.frombuffer(r["sums"], np.float64) for r in sorted(sums)])
    return whole[: 2 * columns].reshape(2, columns), whole[2 * columns :].reshape(2, -1)


def _combined(text: np.ndarray, page: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip(text, -12, 12), np.clip(page, -12, 12), np.ones(len(text))]).astype(np.float32)


def co_train(
    sample: LabelledDocuments, unlabelled: DataFrame, rounds: int = 2, sure: float = 0.97, least_z: float = 4.5, trust: float = 0.3
) -> QualityModel:
    """Fit both views from a labelled sample, then let them teach each other on all unlabelled documents.

    Every fourth labelled document only calibrates, and tells whether the
    views' claims can be trusted and whether a round did harm; a round that
    makes their labels less likely is undone and ends the exchange.  All
    taught documents together weigh ``trust`` times the labelled ones.
    Words that only unlabelled documents tell apart enter the text view by
    the same ``least_z``.
    """
    n = len(sample.label)
    calibrate = np.zeros(n, dtype=bool)
    calibrate[::4] = True
    own = (~calibrate).astype(np.float32)
    held, label = sample.label[calibrate], sample.label.astype(np.float32)
    chosen = sample.telling_words(~calibrate, least_z)
    lessons: dict[str, Lesson | None] = {"text": None, "page": None}
    best, best_loss, weights = None, np.inf, {}
    for turn in range(rounds + 1):
        said = sample.presence(chosen)
        weights = {
            "text": fit_logistic(said, label, own, 0.3, start=weights.get("text"), lesson=lessons["text"]),
            "page": fit_logistic(sample.page, label, own, 0.5, start=weights.get("page"), lesson=lessons["page"]),
        }
        text, page = (said @ weights["text"])[calibrate], sample.page[calibrate] @ weights["page"]
        combine = fit_logistic(_combined(text, page), held, np.ones(len(held)), 0.1, steps=600)
        p = np.clip(_chance(_combined(text, page) @ combine), 1e-6, 1 - 1e-6)
        loss = -float(np.log(np.where(held == 1, p, 1 - p)).mean())
        if loss > best_loss + _HARM:
            return best
        every_word = np.zeros(1 << WORD_BITS)
        every_word[chosen] = weights["text"][:-1]
        best_loss = min(loss, best_loss)
        best = QualityModel(every_word, float(weights["text"][-1]), weights["page"].astype(np.float64), combine.astype(np.float64))
        if turn == rounds:
            return best
        trusted = {"text": trusted_claims(_chance(text), held, sure), "page": trusted_claims(_chance(page), held, sure)}
        if not any(trusted["text"] + trusted["page"]):
            return best
        words, pages = _lessons(unlabelled, best, trusted, sure)
        # A word without a weight enters if the taught documents' errors lean to one side where it stands.
        score = np.abs(words[0, :-2]) / np.sqrt(np.maximum(words[1, :-2], 1))
        wider = np.union1d(chosen, np.flatnonzero(score >= least_z))
        at = np.searchsorted(wider, chosen)
        start = np.zeros(len(wider) + 1, dtype=np.float32)
        start[at], start[-1] = weights["text"][:-1], weights["text"][-1]
        chosen, weights["text"] = wider, start
        columns = np.append(chosen, words.shape[1] - 2)
        for view, sums, x in (("text", words, words[:, columns]), ("page", pages, pages[:, :-1])):
            share = trust * own.sum() / max(float(sums[0, -1]), trust * own.sum(), 1.0)
            lessons[view] = Lesson(weights[view], (share * x[0]).astype(np.float32), (share * x[1]).astype(np.float32))
    return best


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, rounds: int = 2) -> QualityModel | None:
    """Co-train on at most ``most_labelled`` labelled documents, chosen by a hash of their id, and all others.

    ``labels`` has doc_id, quality and toxic; a document is worth keeping if
    its quality is 1 and it is not toxic.  Rows with a null label are left
    out.  Without labelled documents of both kinds there is nothing to learn
    from, and the result is None.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    rated = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("label"))
    asked = rated.orderBy(F.xxhash64("doc_id")).limit(most_labelled)

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_CHARACTERS)
        for batch in batches:
            for row, end, text, slot, page in document_views(batch["text"], batch["source"], batch["lang"], hasher):
                cuts = np.searchsorted(text, np.arange(end - row + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["label"][row:end],
                        pa.array([slot[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                        pa.array([p.tobytes() for p in page], pa.binary()),
                    ],
                    names=["label", "words", "page"],
                )

    # The sample's size is bounded by a parameter, so its ids may be broadcast and its features collected.
    read = docs.select("doc_id", "text", "source", "lang")
    rows = read.join(F.broadcast(asked), "doc_id").drop("doc_id").mapInArrow(views, "label int, words binary, page binary").toArrow()
    if len(set(rows["label"].to_pylist())) < 2:
        return None
    sample = LabelledDocuments.of(rows)
    del rows
    return co_train(sample, read.join(F.broadcast(asked.select("doc_id")), "doc_id", "left_anti").drop("doc_id"), rounds)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``text_score`` and ``page_score`` (log-odds of each view), ``keep_probability`` and ``keep`` to every row.

    Whole texts are read; a null text counts as empty.  Columns with these
    names are replaced.  Without a model the scores are null and every row
    is kept.  An empty table stays empty.
    """
    added = ("text_score", "page_score", "keep_probability", "keep")
    carried = [c for c in docs.columns if c.lower() not in added]
    if model is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in added[:3]]
        return docs.select(*[F.col(f"`{c}`") for c in carried], *unknown, F.lit(True).alias("keep"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_CHARACTERS)
        for batch in batches:
            for row, end, text, slot, page in document_views(batch["text"], batch["source"], batch["lang"], hasher):
                said, known = model.log_odds(text, slot, page)
                p = model.keep_probability(said, known)
                rows = batch.select(carried)[row:end]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(said), pa.array(known), pa.array(p), pa.array(p >= 0.5)], names=[*carried, *added])

    schema = docs.select(*[F.col(f"`{c}`") for c in carried]).schema
    for name in added[:3]:
        schema = schema.add(name, "double")
    return docs.mapInArrow(score, schema.add("keep", "boolean"))
