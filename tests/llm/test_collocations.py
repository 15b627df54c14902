"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from txlens.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n long"


def brute_force(rows, threshold, longest, best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {q[i : i + n] for q, b in common.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if b >= common[q[i : i + n]]}
        scored = []
        for p, a in common.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(8)
    words = ["The", "the", "of", "a", "über", "x y", "été", "b", "c", "d-e", "🙂"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", "\r\n"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words[: rng.randrange(2, 12)]) + rng.choice(ends) for _ in range(rng.randrange(60)))
        rows.append((i, text + "all of the same words here " * rng.randrange(2), rng.choice(["en", "de", None]), "", i))
    rows += [(900, None, "en", None, None), (901, "", None, None, None), (902, " ,. ", "fr", None, None), rows[5], rows[5]]
    rows.append((903, "once upon a time " * 3000, "es", None, None))
    df = spark.createDataFrame(rows, DOCS)
    for threshold, best in ((4, 2000), (15, 7)):
        got = sorted(tuple(r) for r in collocations.find_collocations(df, threshold=threshold, best=best).collect())
        assert got == brute_force(rows, threshold, 5, best)


def test_no_frequent_key_leaves_a_summary(spark):
    rng = np.random.default_rng(2)
    stream = rng.zipf(1.3, 60_000) % 5000
    threshold = 120
    capacity = len(stream) // threshold + 1
    summary = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for block in np.array_split(stream, 37):
        keys, counts = np.unique(block.astype(np.uint64), return_counts=True)
        summary = collocations.merge_summaries(summary, (keys, counts, 0), capacity)
        assert len(summary[0]) <= capacity
    true = np.bincount(stream)
    left = dict(zip(summary[0].tolist(), summary[1].tolist(), strict=True))
    for key in np.flatnonzero(true >= threshold):
        assert left[key] <= true[key] <= left[key] + summary[2] < left[key] + threshold


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], DOCS)).count() == 0
