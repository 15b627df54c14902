"""Personal data in texts: exact patterns, and a character tagger for forms that patterns miss.

E-mail addresses, IP addresses, card and phone numbers in their usual form
are found by pattern.  A character-level bidirectional LSTM with CRF
transitions, trained on labelled spans, adds disguised or unusual forms.
It reads a text in overlapping windows; where two windows overlap, each
character takes its tag from the window in which it has more context, and
spans are then read off the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txlens.llm import char_tagger
from txlens.llm.char_tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP = 384, 48
#: Characters tagged at a time.
SLICE_CHARS = 1 << 19

Span = tuple[str, int, int]

# A run of digits or local-part characters is entered at its start only, so that long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = re.compile(r"[0-9][0-9. -]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in their usual form, sorted by start and kind; per kind leftmost and apart."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in _IP.finditer(text, *run.span()):
            # Leading zeros are cut first: a part may have more digits than can be read as a number.
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text, *run.span()):
            digits = _digits(m.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_examples(n: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Texts with labelled spans, all invented: personal data in many written forms amid words and harmless numbers."""
    rng = np.random.default_rng(seed)

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    letters = np.array(list("etaoinshrdlucmfwypvbgkjqxzéäñ"))
    odds = 1 / np.arange(3, 3 + len(letters))
    odds /= odds.sum()

    stream = "".join(rng.choice(letters, 1 << 17, p=odds))

    def word(low: int = 1, high: int = 12) -> str:
        start = rng.integers(len(stream) - high)
        return stream[start : start + rng.integers(low, high)]

    def name() -> str:
        return re.sub("[éäñ]", "a", word(3, 9))

    def number(count: int) -> str:
        return "".join(map(str, rng.integers(0, 10, count)))

    def email() -> str:
        at = pick("@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] ")
        dot = pick(".", ".", "(dot)", " (dot) ", "[dot]", " [dot] ") if at != "@" else pick(".", " [dot] ", "[dot]")
        return name() + pick("", "." + name(), "_" + name(), number(2)) + at + name() + dot + pick("com", "org", "net", "de", "example")

    def ip() -> str:
        dot = pick(".", ".", "[.]", " . ", "(.)")
        return dot.join(str(v) for v in rng.integers(1, 256, 4))

    def card() -> str:
        body = pick("4", "5", "3", "6") + number(14)
        digits = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
        gap = pick(" ", "-", "", ".", "  ", "/")
        return gap.join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, a, b = number(3), number(3), number(4)
        plus = pick("+1 ", "+49 ", "", "", "001 ", "+33-")
        return plus + pick(f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area}.{a}.{b}", f"({area}) {a} {b}", f"({area}){a}-{b}")

    def harmless() -> str:
        return pick(
            number(rng.integers(1, 7)), f"20{number(2)}-0{rng.integers(1, 10)}-1{rng.integers(10)}", f"{number(1)}.{number(1)}",
            f"{number(1)}.{number(1)}.{number(2)}", f"({word(1, 8)})", f"[{number(2)}]", f"{number(3)},{number(3)}", word() + "###",
            "| " + word() + " |", f"1{number(1)}:{number(2)}", word().upper() + "!!", word() + "%%%", f"{number(2)}-{number(2)}", "&&&",
        )

    made = {"email": email, "ip": ip, "card": card, "phone": phone}
    examples = []
    for _ in range(n):
        text, spans = "", []
        while len(text) < 130:
            draw = rng.random()
            if draw < 0.09:
                kind = pick(*KINDS)
                value = made[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + pick(" ", " ", ". ", ", ", "\n")
            elif draw < 0.2:
                text += harmless() + pick(" ", ". ", "\n")
            else:
                text += pick(word(), word(), word().capitalize()) + pick(" ", " ", " ", " ", ", ", ".\n", ". ")
        examples.append((text, spans))
    return examples


def train_tagger(examples: list[tuple[str, list[Span]]], hidden: int = 4, length: int = 112, steps: int = 450) -> Tagger:
    """Fit the tagger to texts with labelled spans; texts are cut or filled to ``length`` characters."""
    codes = np.full((length, len(examples)), char_tagger.EDGE, dtype=np.uint8)
    tags = np.zeros((length, len(examples)), dtype=np.int64)
    for i, (text, spans) in enumerate(examples):
        found = char_tagger.encode(text)[:length]
        codes[: len(found), i] = found
        for kind, start, end in spans:
            tags[start:end, i] = KINDS.index(kind) + 1
    return char_tagger.train(codes, tags, len(KINDS) + 1, hidden=hidden, steps=steps, batch=64).for_tagging()


def tag_texts(texts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """One tag per character of every text, from overlapping windows that are laid out alike for equal texts."""
    encoded = [char_tagger.encode(t) for t in texts]
    step = WINDOW - OVERLAP
    counts = [max(-(-(len(e) - OVERLAP) // step), 1) if len(e) else 0 for e in encoded]
    total = sum(counts)
    windows = np.full((total, WINDOW), char_tagger.EDGE, dtype=np.uint8)
    row = 0
    for codes, count in zip(encoded, counts, strict=True):
        for i in range(count):
            piece = codes[i * step : i * step + WINDOW]
            windows[row, : len(piece)] = piece
            row += 1
    tags = np.zeros((total, WINDOW), dtype=np.uint8)
    for first in range(0, total, 1024):
        tags[first : first + 1024] = tagger.tag(np.ascontiguousarray(windows[first : first + 1024].T)).T
    out, row, half = [], 0, OVERLAP // 2
    for codes, count in zip(encoded, counts, strict=True):
        whole = np.zeros(max(count, 1) * step + WINDOW, dtype=np.uint8)
        for i in range(count):
            # From the middle of the overlap on, this window has more context than the one before.
            skip = half if i else 0
            whole[i * step + skip : i * step + WINDOW] = tags[row, skip:]
            row += 1
        out.append(whole[: len(codes)])
    return out


_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_NUMBER = re.compile(r"[0-9 ()+./-]+")
_FILLING = " \t\n.,;:|"


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged text can be what its tag says at all."""
    digits = _digits(text)
    if kind == "email":
        return bool(_AT.search(text)) and 6 <= len(text) <= 100 and "\n" not in text
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if not _NUMBER.fullmatch(text):
        return False
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def merge_spans(text: str, base: list[Span], tags: np.ndarray) -> list[Span]:
    """Pattern spans and, where they leave room, plausible runs of equal tags."""
    spans = list(base)
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        tag = int(tags[start])
        if not tag:
            continue
        while start < end and text[start] in _FILLING:
            start += 1
        while end > start and text[end - 1] in _FILLING:
            end -= 1
        apart = all(end <= s or start >= e for _, s, e in base)
        if apart and plausible(KINDS[tag - 1], text[start:end]):
            spans.append((KINDS[tag - 1], start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``base`` and ``spans``, arrays of (kind, start, end) in characters, end exclusive.

    ``base`` has what the patterns find in the whole text and ``spans`` adds
    what the tagger finds.  A null text counts as empty and has no spans;
    null and repeated keys are kept as they are.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def column(found: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], pa.list_(span))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            for _, group in groupby(range(len(texts)), key=lambda i: int(ends[i]) // SLICE_CHARS):
                rows = list(group)
                some = [texts[i] for i in rows]
                base = [pattern_spans(t) for t in some]
                spans = [merge_spans(*p) for p in zip(some, base, tag_texts(some, tagger), strict=True)]
                keys = batch[key][rows[0] : rows[-1] + 1]
                yield pa.RecordBatch.from_arrays([keys, column(base), column(spans)], names=[key, "base", "spans"])

    key_type = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(key, text).mapInArrow(find, f"`{key}` {key_type}, base {spans}, spans {spans}")
