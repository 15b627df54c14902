"""Operators that run in Arrow batches, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txlens.llm import license_scan, line_dedup, ngram_join, packing, personal_data, quality, vector_search
from txlens.llm.components import smallest_reachable
from txlens.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta rho sigma tau phi chi psi omega Zeta".split()) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(12):
        base = prose(rng, rng.randrange(5, 150)).split(" ")
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    df = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_components(df, n_words=4, percent=85).collect()}
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if x]
        sets.append({tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_lines_equal_a_search_of_all_runs(spark):
    rng = random.Random(8)
    lines = [prose(rng, n) for n in (3, 5, 8, 20, 30, 60, 1, 2)]
    texts = [None, ""]
    for i in range(40):
        texts.append("\n".join(rng.choice(lines) if rng.random() < 0.8 else f"own {i} {rng.random()}" for _ in range(rng.randrange(12))))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts), min_words=30).collect()}
    seen, gone = {}, defaultdict(set)
    for i, t in enumerate(texts):
        words = (t or "").split()
        for a in range(len(words) - 29):
            doc, first = seen.setdefault(tuple(words[a : a + 30]), (i, a))
            if (doc, first) != (i, a):
                gone[i].update(range(max(a, first + 30) if doc == i else a, a + 30))
    for i, t in enumerate(texts):
        n, left, lines = 0, [], 0
        for line in (t or "").split("\n"):
            stay = [w for j, w in enumerate(line.split(), n) if j not in gone[i]]
            n += len(line.split())
            left += [" ".join(stay)] if stay else []
            lines += bool(line) and not stay
        assert (got[i].removed_lines, got[i].removed_words) == (lines, len(gone[i]))
        assert [x for x in (got[i].text or "").split("\n") if x] == left
    assert got[0].text is None


def test_repeated_passage_inside_longer_lines_goes_to_the_word(spark):
    rng = random.Random(9)
    passage, short, a, b, c = (prose(rng, n) for n in (50, 49, 70, 30, 20))
    texts = [f"{a} {passage} first", f"  {b}\tone {passage} two  {c}\n\nend", f"three {passage.replace(' ', chr(10), 1)} four", f"x {short} y", f"z {short} v", "la " * 60, "a b c\n" * 40, "la " * 70]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got[0].text == texts[0]
    assert got[1].text == f"  {b}\tone two  {c}\n\nend" and (got[1].removed_lines, got[1].removed_words) == (0, 50)
    assert got[2].text == "three\nfour"
    assert [got[i].text for i in (3, 4)] == texts[3:5]
    # A passage that overlaps itself keeps its first 50 words; a later document loses all of them.
    assert got[5].text == " ".join(["la"] * 50) and got[5].removed_words == 10
    assert got[6].text == "a b c\n" * 16 + "a b" and got[6].removed_words == 70
    assert got[7].text == "" and got[7].removed_words == 70


def test_packing_is_an_exact_round_trip(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = ["", None, "it's A.B. test!! ...x., é½  no-break <|endoftext|> İΣ", "tab\tand\x1cmore", "İstanbul \u0958लम ﬁn ǅ x² don't"] + [prose(rng, rng.randrange(400)) for _ in range(60)]
    rows = packing.pack_documents(documents(spark, texts), path.read_text(), end_id=2, window=256, turn=32, bin_bytes=9000).collect()
    tokenizer = Tokenizer.from_file(str(path))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, dtype="<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.token_ids) >= 0
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        whole = [t for _, ids in sorted(pieces[i]) for t in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0


def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-9, 9, (300, 6))
    x[40:90] = x[7]  # many equal vectors, so ties are decided by id
    table = spark.createDataFrame([(i, [float(v) / 4 for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    odd = spark.createDataFrame([(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [])], table.schema)
    vectors = vector_search.whole_number_vectors(table.unionByName(odd), "vec_id", "embedding", scale=4)
    found = vector_search.top_k_inner_product(vectors.filter("id % 20 = 0"), vectors, k=5, block_queries=4, shard_vectors=50).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r.query_id].append((r.score, r.vec_id))
    for q in range(0, 300, 20):
        best = sorted(((-int(x[q] @ x[i]), i) for i in range(300) if i != q))[:5]
        assert got[q] == [(-s, i) for s, i in best]
    assert len(got) == 15


def test_license_phrases_and_every_matching_block(spark):
    notice = license_scan.NOTICES["bsd"]
    texts = [None, "", "Under the MIT  License; CC-BY 4.0, mit license", prose(random.Random(1), 300) + " " + notice.upper() + " end", "permitted provided"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (3, 2, 8, "cc-by,mit")
    assert rows[3].labels == "bsd" and rows[3].base_labels == "" and rows[3].score == 1.0
    assert all(rows[i].labels == "" and rows[i].score == 0 and rows[i].first_word is None for i in (0, 1, 4))


def test_pattern_spans_equal_plain_regular_expressions():
    rng = random.Random(6)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("a1.@@-. 29+") for _ in range(40))
        spans = personal_data.pattern_spans(text)
        assert [(s, e) for k, s, e in spans if k == "email"] == [m.span() for m in email.finditer(text)]
        parts = [m for m in address.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        assert [(s, e) for k, s, e in spans if k == "ip"] == [m.span() for m in parts]


def test_tagger_finds_disguised_forms_in_new_texts(spark):
    tagger = personal_data.train_tagger(personal_data.labelled_examples(1500), steps=300)
    examples = personal_data.labelled_examples(200, seed=77)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(examples)] + [(None, None)], "doc_id long, text string")
    rows = personal_data.find_personal_data(df, tagger).collect()
    found = {(r.doc_id, *s) for r in rows for s in r.spans}
    wanted = {(i, *s) for i, (_, spans) in enumerate(examples) for s in spans}
    assert len(found & wanted) >= 0.8 * len(wanted) and len(found - wanted) <= 0.1 * len(found)
    assert all(set(r.base) <= set(r.spans) for r in rows)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(12)
    kinds = [rng.choice(("good", "good", "rude", "junk")) for _ in range(900)]
    # Made-up texts: rude ones hold one of two invented insults, junk ones shout in symbols.
    texts = [
        prose(rng, 60) + {"good": "", "rude": " " + rng.choice(("blorg", "snaff")), "junk": " ###!!! $$$" * 20}[k] for k in kinds
    ]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(k != "junk"), int(k == "rude")) for i, k in enumerate(kinds) if i < 600], "doc_id long, quality int, toxic int")
    model = quality.fit_quality_model(docs, labels)
    odd = spark.createDataFrame([(None, None, None, None, None), (5, "", None, "s1", 0)], DOCS)
    rows = quality.score_quality(docs.unionByName(odd), model).collect()
    assert len(rows) == 902
    right = [r.keep == (kinds[r.doc_id] == "good") for r in rows if r.doc_id is not None and r.doc_id >= 600]
    assert np.mean(right) > 0.95
    # Without labels of both kinds nothing is learnt and nothing goes.
    assert quality.fit_quality_model(docs, labels.limit(0)) is None
    assert quality.fit_quality_model(docs.limit(0), labels) is None
    unscored = quality.score_quality(docs.limit(3), None).collect()
    assert [(r.keep, r.keep_probability) for r in unscored] == [(True, None)] * 3


def test_every_telling_word_counts():
    rng = np.random.default_rng(6)
    label = np.arange(4000) % 2
    # Made-up word numbers: 500 telling words stand in bad documents only, each in about 40 of them.
    words = [np.unique(rng.integers(1000, 9000, 30) if good else np.append(rng.integers(0, 500, 10), rng.integers(1000, 9000, 20))) for good in label]
    first = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    sample = quality.LabelledDocuments(np.concatenate(words).astype(np.int32), first, np.ones((4000, 1), dtype=np.float32), label.astype(np.int8))
    chosen = sample.telling_words(np.ones(4000, dtype=bool), least_z=4.5)
    weights = quality.fit_logistic(sample.presence(chosen), label, np.ones(4000), 0.3)
    assert len(chosen) > 450 and np.mean(weights[:-1][chosen < 500] < 0) > 0.95


def test_a_view_teaches_only_what_it_sees():
    chance = np.array([0.99] * 50 + [0.01] * 50)
    # It calls half of the bad documents good.
    label = np.array([1, 0] * 25 + [0] * 50)
    assert quality.trusted_claims(chance, label, 0.97) == (True, False)


def test_unlabelled_documents_teach_new_words(spark):
    rng = random.Random(2)
    # Made-up texts: bad pages shout in symbols, and nearly all hold a word that no labelled one has.
    bad = [rng.random() < 0.5 for _ in range(6000)]
    texts = [prose(rng, 30) + (" ###!!! $$$" * 30 + (" vrimble" if i >= 3000 else " moop") if b else "") for i, b in enumerate(bad)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(not b), 0) for i, b in enumerate(bad[:3000])], "doc_id long, quality int, toxic int")
    asked = spark.createDataFrame([(0, "quiet vrimble words", "en", "s1", 9), (1, "quiet words", "en", "s1", 9)], DOCS)
    scores = {}
    for rounds in (0, 2):
        model = quality.fit_quality_model(docs, labels, rounds=rounds)
        with_word, without = (r.text_score for r in quality.score_quality(asked, model).orderBy("doc_id").collect())
        scores[rounds] = without - with_word
    assert scores[0] == 0 and scores[2] > 0.01


def test_near_duplicates_leave_no_tables_behind(spark):
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(root.glob("corpus-*"))
    texts = [prose(random.Random(i // 3), 40) + f" end{i}" for i in range(30)]
    groups = ngram_join.near_duplicate_components(documents(spark, texts))
    assert groups.select("component_id").distinct().count() == 10
    # Only the result's own table stays until the application ends.
    assert [len(list(new.iterdir())) for new in set(root.glob("corpus-*")) - before] == [1]


def test_groups_of_one_common_ngram_are_told_apart_over_rounds(spark):
    rng = random.Random(17)
    texts = []
    for _ in range(14):
        base = prose(rng, 60).split(" ")
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(60)] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    with Scratch(spark) as scratch:
        prefixes = scratch.store(ngram_join._profile(docs, 4, 70)).filter("chunk is null")
        documents = ngram_join._Documents(docs, prefixes, 4, 70)
        # As if all documents had their first n-gram in common.
        groups = scratch.store(docs.selectExpr("1L as token", "doc as node", "57L as n", "0L as at"))
        labels = smallest_reachable(ngram_join._link_groups(groups, documents, scratch), scratch)
        assert {r.node: r.component for r in labels.collect()} == {i: i // 6 * 6 for i in range(len(texts))}


def test_long_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 60, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 19).alias("text"))
    with Scratch(spark) as scratch:
        rows = scratch.store(texts.mapInArrow(sizes, "n long, bytes long")).collect()
    assert sum(r.n for r in rows) == 60
    assert max(r.bytes for r in rows) < 6 << 20
    assert spark.conf.get(setting) == before
