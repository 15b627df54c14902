"""Source mixing, ring shards and fingerprints on small tables with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txlens.llm import fingerprints, mixing, sharding

DOCS = "doc_id long, text string, source string, size long"


def test_targets_fill_up_to_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("0a", 10), ("0b", 1000), ("1", 990)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # The first source stops at three times its size; the others share 1970 words two to one.
    assert got == pytest.approx({"0a": 30.0, "0b": 1970 * 2 / 3, "1": 1970 / 3})


def test_apportion_equals_handing_out_seats_one_by_one(spark):
    for seats, weights in ((7, [41.0, 33.5, 20.1, 5.4]), (100, [1.0, 1.0, 98.0]), (0, [1.0, 2.0]), (13, [5.0] * 5)):
        share = [w * seats / sum(weights) for w in weights]
        claims = spark.createDataFrame([(f"c{i}", s, seats) for i, s in enumerate(share)], "name string, share double, seats long")
        expected = Counter()
        for _ in range(seats):
            best = max(range(len(share)), key=lambda i: (share[i] / (2 * expected[i] + 1), -i))
            expected[best] += 1
        got = {r.name: r.quota for r in mixing.apportion(claims, [], ["name"], "share", "seats").collect()}
        assert got == {f"c{i}": expected[i] for i in range(len(share))}


def test_mix_meets_targets_and_materialises_what_it_says(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i % 40)), None if i % 7 == 0 else f"s{i % 3}", i % 40) for i in range(600)]
    docs = spark.createDataFrame([*rows, rows[9], (600, None, "s1", 0)], DOCS)
    mixed = mixing.mix_sources(docs, shard_rows=100)
    again = sorted(map(str, mixing.mix_sources(docs.repartition(3), shard_rows=100).collect()))
    out = mixed.collect()
    assert sorted(map(str, out)) == again and len(out) == 602
    taken = Counter()
    for r in out:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    for r in out:
        assert abs(taken[r.source] - r.target) <= 0.05 * r.target + 16
    copies = mixing.materialise_mix(mixed).groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n"))
    assert {r.source: r.n for r in copies.collect()} == {s: n for s, n in taken.items() if n}


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(empty).count() == 0
    assert sharding.assign_shards(empty, "doc_id").count() == 0
    assert fingerprints.with_next_row(empty, "doc_id", ["text"]).count() == 0


def test_shards_are_even_gapless_and_mostly_at_home(spark):
    rows = [(i if i % 11 else None, "x", None, i) for i in range(1003)]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], DOCS).withColumnRenamed("source", "shard")
    out = sharding.assign_shards(docs, "doc_id", n_shards=8).collect()
    count = Counter(r.shard for r in out)
    assert len(out) == 1005 and len(count) == 8 and max(count.values()) - min(count.values()) <= 1
    assert sorted((r.shard, r.slot) for r in out) == [(s, i) for s in range(8) for i in range(count[s])]
    assert sum(r.shard == r.home_shard for r in out) > 700


def test_winnowing_keeps_the_smallest_hash_of_every_window(spark):
    texts = ["", None, "one", "a b c", " ".join(f"w{i % 9}" for i in range(60)), " ".join(f"v{i}" for i in range(40)), "\t "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    hashes = [F.xxhash64(F.substring(F.replace("text", F.lit(" ")), i + 1, 8)) for i in range(113)]
    got = df.select(fingerprints.winnow(F.col("text")).alias("print"), F.array(*hashes).alias("all")).collect()
    assert [len(r.print) for r in got[:4]] == [0, 0, 1, 1] and got[6].print == []
    for text, r in zip(texts[4:6], got[4:6], strict=True):
        n = len(text.replace(" ", "")) - 7
        every = [(h << 24 & (1 << 64) - 1) for h in r["all"][:n]]
        every = [h - (1 << 64) if h >> 63 else h for h in every]
        chosen = {max(range(i, i + 12), key=lambda j: (-every[j], j)) for i in range(n - 11)}
        assert [(1 << 24) - 1 - (e & (1 << 24) - 1) for e in r.print] == sorted(chosen)


def test_half_edited_short_and_unspaced_texts_stay_alike(spark):
    kept = ["please call the office before noon", "".join(chr(0x4E00 + 7 * i) for i in range(30)), "\U0001F600" + "".join(chr(0x20000 + i) for i in range(25))]
    other = ["unless nobody answers there today", "".join(chr(0x6E00 + 5 * i) for i in range(30)), "".join(chr(0x21000 + i) for i in range(26))]
    pairs = [(k + k[::-1], k + o) for k, o in zip(kept, other, strict=True)]
    df = spark.createDataFrame([*pairs, (kept[0], other[0])], "a string, b string")
    got = [r[0] for r in df.select(fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b")))).collect()]
    assert min(got[:3]) > 0.2 and got[3] == 0


def test_next_row_follows_the_key_and_wraps(spark):
    keys = [5, 1, 900, 30, None, 31, 7_000_000_000, -4]
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next.text for r in fingerprints.with_next_row(df, "doc_id", ["text"]).collect()}
    order = [None, -4, 1, 5, 30, 31, 900, 7_000_000_000]
    assert got == {a: f"t{b}" for a, b in zip(order, [*order[1:], None], strict=True)}
