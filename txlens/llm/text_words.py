"""Hashes of the words of many texts at once, for operators that run inside Arrow batches.

Texts are handled as one UTF-8 byte array.  A word's hash is a polynomial
in its bytes modulo 2 ** 64, taken for all words in a few numpy passes and
then mixed, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: About so many bytes of text are hashed at a time; a longer text is taken whole.
SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_UPPER = np.arange(65, 91)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in one of the inclusive ranges."""
    members = np.zeros(256, dtype=bool)
    for low, high in ranges:
        members[low : high + 1] = True
    return members


#: Words between ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters, digits and everything beyond ASCII.
WORD_CHARACTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass(frozen=True)
class Words:
    """Words of several texts: hash, first and end byte, and the index range of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class WordHasher:
    """Finds and hashes the words of texts; ASCII letters count as lower case unless told otherwise."""

    def __init__(self, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True):
        self.word_bytes = word_bytes
        codes = mix64(np.arange(1, 257, dtype=np.uint64))
        if lower:
            codes[_UPPER] = codes[_UPPER + 32]
        codes[~word_bytes] = 0
        self.codes = codes
        self._grow(SLICE_BYTES)

    def _grow(self, size: int) -> None:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        self.powers = np.cumprod(np.full(size, _MULTIPLIER, dtype=np.uint64))
        self.inverses = np.cumprod(np.full(size, inverse, dtype=np.uint64))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``offsets`` starts at 0."""
        n = len(data)
        if n > len(self.powers):
            self._grow(n)
        inside = np.zeros(n + 1, dtype=bool)
        inside[:n] = self.word_bytes[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        text_starts = offsets[:-1]
        begins[text_starts] = inside[text_starts]  # a word never runs on into the next text
        starts = np.flatnonzero(begins)
        if not len(starts):
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64), data, offsets)
        sums = np.add.reduceat(self.codes[data] * self.powers[:n], starts)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | begins[1:]
        hashes = mix64(sums * self.inverses[starts])
        return Words(hashes, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), data, offsets)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, end row, bytes, offsets).

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_hashes(words: Words, size: int) -> list[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all its words; a text without
    words has none.
    """
    h = words.hashes
    factors = [np.uint64((pow(_MULTIPLIER, i + 2, 1 << 64)) | 1) for i in range(size)]
    n = max(len(h) - size + 1, 0)
    grams = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(factors):
        grams += h[i : i + n] * factor
    grams = mix64(grams)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            short = sum((int(x) * int(f) for x, f in zip(h[a:b], factors, strict=False)), int(b - a) << 32)
            out.append(mix64(np.array([int(short) & ((1 << 64) - 1)], dtype=np.uint64)))
        else:
            out.append(grams[:0])
    return out
