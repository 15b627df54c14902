"""License notices in texts: exact phrases, and an exact set-similarity join against notice templates.

A text is cut into overlapping blocks of words.  A block matches a template
when it holds at least ``threshold`` of the template's distinct words.  The
words of all templates are ordered by how often the corpus has them, rare
ones first.  A matching block must hold one of the template's first words
in that order (prefix), enough words (length), and, counted from the first
common word, enough words still to come (position); what passes is counted
exactly, so every matching block is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txlens.llm.text_words import WORD_CHARACTERS, WordHasher, text_slices

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as they stand in files and on pages, by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
    " compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met:",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files, to deal in the Software without restriction.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}


def _hash_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return WordHasher(WORD_CHARACTERS)(data, np.array([0, len(data)])).hashes


@dataclass(frozen=True)
class Template:
    """A notice as word numbers in the global order, and how a block can match it."""

    label: str
    tokens: np.ndarray
    needed: int
    block: int

    @property
    def prefix(self) -> np.ndarray:
        return self.tokens[: len(self.tokens) - self.needed + 1]


def word_frequencies(docs: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """How often the texts of the whole table hold each of some word hashes."""
    ordered = np.sort(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_CHARACTERS)
        total = np.zeros(len(ordered), dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes = hasher(data, offsets).hashes
                at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
                total += np.bincount(at[ordered[at] == hashes], minlength=len(ordered))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(ordered)), "n": total})

    # One row per template word, however large the table.
    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect()
    result = np.zeros(len(ordered), dtype=np.int64)
    for word, n in rows:
        result[word] = n
    return result[np.searchsorted(ordered, words)]


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: dict[str, str] | None = None,
    phrases: dict[str, str] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per document: license phrases and template matches of its whole text.

    Columns: the key; ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (number of phrase places, smallest and largest start);
    ``base_labels`` and ``labels`` (from phrases; from phrases and
    templates; sorted, comma-joined); ``score`` (best containment of a
    template in a block); ``blocks`` (matching blocks as first word, label
    and containment).  Blocks are twice as long as their template and start
    every template length, so each place of a notice lies whole in a block.
    A null text counts as empty; null and repeated keys are kept as they are.
    """
    notices = NOTICES if notices is None else notices
    phrases = PHRASES if phrases is None else phrases
    wordings = {label: _hash_words(t) for label, t in notices.items()}
    vocabulary = np.unique(np.concatenate(list(wordings.values())))
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.lexsort((vocabulary, word_frequencies(docs, vocabulary, text)))] = np.arange(len(vocabulary))
    templates = []
    for label, hashes in wordings.items():
        tokens = np.unique(rank[np.searchsorted(vocabulary, hashes)])
        templates.append(Template(label, tokens, int(np.ceil(threshold * len(tokens) - 1e-9)), 2 * len(hashes)))
    exact = [(label, _hash_words(p)) for p, label in phrases.items()]

    key_type = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {key_type}, n_words long, n_base long, first_word long, last_word long, base_labels string,"
        " labels string, score double, blocks array<struct<first_word: long, label: string, containment: double>>"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_CHARACTERS)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = hasher(data, offsets)
                n = end - row
                places = [[] for _ in range(n)]
                matches = [[] for _ in range(n)]
                best = np.zeros(n)
                of_text = np.repeat(np.arange(n), np.diff(words.first))
                for label, start in phrase_places(words.hashes, of_text, exact):
                    places[of_text[start]].append((int(start - words.first[of_text[start]]), label))
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes)
                tokens = rank[at[known]]
                for template in templates:
                    for doc, first, share in block_matches(template, known, tokens, of_text, words.first):
                        best[doc] = max(best[doc], share)
                        matches[doc].append((first, template.label, share))
                names = [sorted({label for _, label in p}) for p in places]
                every = [sorted({*b, *(m[1] for m in found)}) for b, found in zip(names, matches, strict=True)]
                fields = ("first_word", "label", "containment")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end],
                        pa.array(np.diff(words.first)),
                        pa.array([len(p) for p in places], pa.int64()),
                        pa.array([min((s for s, _ in p), default=None) for p in places], pa.int64()),
                        pa.array([max((s for s, _ in p), default=None) for p in places], pa.int64()),
                        pa.array([",".join(b) for b in names]),
                        pa.array([",".join(e) for e in every]),
                        pa.array([1.0 if p else float(s) for p, s in zip(places, best, strict=True)]),
                        pa.array(
                            [[dict(zip(fields, m, strict=True)) for m in sorted(found)] for found in matches],
                            pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])),
                        ),
                    ],
                    names=[key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"],
                )

    return docs.select(key, text).mapInArrow(scan, schema)


def phrase_places(hashes: np.ndarray, of_text: np.ndarray, phrases: list[tuple[str, np.ndarray]]) -> Iterator[tuple[str, int]]:
    """Every word at which the words of a phrase stand in a row inside one text."""
    for label, phrase in phrases:
        starts = np.flatnonzero(hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
        for i, word in enumerate(phrase[1:], 1):
            starts = starts[hashes[starts + i] == word]
        for start in starts[of_text[starts] == of_text[starts + len(phrase) - 1]]:
            yield label, int(start)


def block_matches(
    template: Template, known: np.ndarray, tokens: np.ndarray, of_text: np.ndarray, first: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """(text, first word, containment) of every block that reaches the template's threshold.

    ``known`` are the words that occur in any template and ``tokens`` their
    numbers in the global order.
    """
    step = template.block // 2
    inside = np.isin(tokens, template.tokens)
    words, tokens = known[inside], tokens[inside]
    texts = of_text[words]
    place = (words - first[texts]) // step
    candidates = np.isin(tokens, template.prefix)
    # A word lies in the block that starts at its own step and in the one before.
    wanted = {(int(t), int(p) - back) for t, p in zip(texts[candidates], place[candidates], strict=True) for back in (0, 1) if p >= back}
    for text, block in sorted(wanted):
        start = int(first[text]) + block * step
        low, high = np.searchsorted(words, (start, min(start + template.block, int(first[text + 1]))))
        if high - low < template.needed:
            continue
        common = np.unique(tokens[low:high])
        ahead = len(template.tokens) - np.searchsorted(template.tokens, common[0])
        if len(common) < template.needed or ahead < template.needed:
            continue
        yield text, start - int(first[text]), len(common) / len(template.tokens)
