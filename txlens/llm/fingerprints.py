"""Document fingerprints by winnowing: the smallest k-gram hash of every window, with its position.

A text is read as characters without white space, so short texts and
scripts without spaces have many k-grams too.  Every run of ``k`` characters
has a hash, and of every ``window`` hashes in a row the smallest is kept, the
rightmost one on ties.  Two texts that share ``k + window - 1`` characters in
a row therefore share a fingerprint entry, and entries tell where the match
lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.session import shuffle_partitions

SPACE = r"[\x20\x09-\x0D]+"

#: Bits of a packed entry that hold the position; the others hold the hash.
POSITION_BITS = 24


def winnow(text: Column, k: int = 8, window: int = 12) -> Column:
    """Fingerprint of a text: array of (hash, position) packed in longs, by position.

    A text of fewer than ``k`` characters has one k-gram, all of them; a blank
    or null text has an empty fingerprint.  A hash has 40 bits; positions
    count characters other than white space from 0 and start again after
    2 ** 24.
    """
    top = (1 << POSITION_BITS) - 1

    # The position counts down, so that of equal hashes the rightmost is the smallest.
    def packed(gram: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(gram), POSITION_BITS).bitwiseOR(F.lit(top) - i.bitwiseAND(F.lit(top)).cast("long"))

    # Minima of ``span`` hashes in a row give those of up to twice as many; ``least`` skips the nulls beyond the end.
    def widened(step: int) -> Callable[[Column], Column]:
        return lambda minima: F.transform(minima, lambda x, i: F.least(x, F.get(minima, i + step)))

    def chosen(minima: Column) -> Column:
        return F.array_distinct(F.slice(minima, 1, F.greatest(F.size(minima) - window + 1, F.lit(1))))

    characters = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")
    # A match takes one character and looks ahead for the k-gram that it begins; a short text matches once, as a whole.
    grams = F.regexp_extract_all(characters, F.lit(rf"(?s)(?=(.{{{k}}}|\A.{{1,{k}}}\z))."), F.lit(1))
    # ``transform`` over one element names an intermediate value, which is then computed once.
    minima, span = F.array(F.transform(grams, packed)), 1
    while span < window:
        step = min(span, window - span)
        minima, span = F.transform(minima, widened(step)), span + step
    fingerprint = F.get(F.transform(minima, chosen), F.lit(0))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), fingerprint).otherwise(F.array().cast("array<bigint>"))


def hash_of(entry: Column) -> Column:
    """The hash part of a packed entry."""
    return F.shiftright(entry, POSITION_BITS)


def position_of(entry: Column) -> Column:
    """The character, white space not counted, at which the k-gram of a packed entry starts."""
    top = (1 << POSITION_BITS) - 1
    return F.lit(top) - entry.bitwiseAND(F.lit(top))


def fingerprint_text(fingerprint: Column) -> Column:
    """Readable form: ``hash:position`` with the hash in hexadecimal, comma-joined."""
    digits = (64 - POSITION_BITS) // 4

    def entry(e: Column) -> Column:
        return F.concat(F.right(F.hex(hash_of(e)), F.lit(digits)), F.lit(":"), position_of(e).cast("string"))

    return F.concat_ws(",", F.transform(fingerprint, entry))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 when both are empty."""
    x, y = F.transform(a, hash_of), F.transform(b, hash_of)
    common = F.size(F.array_intersect(x, y))
    every = F.size(F.array_distinct(x)) + F.size(F.array_distinct(y)) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def with_next_row(rows: DataFrame, key: str, columns: list[str], computed: dict[str, Column] | None = None) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the row with the next larger integer key; after the last, the first.

    Rows are cut into key ranges of about equal size, and the first row of
    each range also visits the range before it.  Rows thus cross the network
    once, and no task holds all of them.  Null keys come first; equal keys
    follow each other by content.  ``computed`` columns are added where the
    rows have arrived, so they do not travel, and may be named in
    ``columns``.
    """
    spark: SparkSession = rows.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    parts = shuffle_partitions(spark)
    cuts = [i / parts for i in range(1, parts)]
    keys = rows.select(order.alias("k"))
    found = keys.agg(F.min("k").alias("low"), F.percentile_approx("k", cuts or [0.5], 10_000).alias("cuts")).first()
    low = found["low"]
    starts = sorted({low, *(found["cuts"] if cuts else [])}) if low is not None else [0]
    # ``starts`` holds one existing key per range, so it grows with the shuffle partitions only.
    edges = F.array(*[F.lit(s).cast("long") for s in starts])
    block = F.size(F.filter(edges, lambda s: s <= F.col("_order"))) - 1
    previous = F.when(F.col("_block") == 0, F.lit(len(starts) - 1)).otherwise(F.col("_block") - 1)
    own = F.struct(F.col("_block").alias("at"), F.lit(False).alias("guest"))
    visits = F.when(F.array_contains(edges, F.col("_order")), F.array(own, F.struct(previous.alias("at"), F.lit(True).alias("guest"))))
    spread = rows.withColumn("_order", order).withColumn("_block", block).withColumn("_visit", F.explode(F.coalesce(visits, F.array(own))))
    content = F.xxhash64(*[F.col(c) for c in columns if c in rows.columns])
    spread = spread.select(*rows.columns, "_order", F.col("_visit.at").alias("_at"), F.col("_visit.guest").alias("_guest"), content.alias("_content"))
    # The window below finds the rows dealt out by range number already and moves them no more.
    arrived = spread.repartition(parts, "_at").withColumns(computed or {})
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("_at").orderBy("_guest", "_order", "_content"))
    return arrived.withColumn("next", following).filter(~F.col("_guest")).drop("_order", "_at", "_guest", "_content")
