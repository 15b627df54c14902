"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

A corpus budget is split over sources by weight, no source being asked for
more than ``max_repeats`` times what it has.  The budget is handed out in
equal blocks: each next block goes to the source, and inside a source to
the shard, with the highest quotient target / (2 * blocks + 1).  A shard
lays its documents out in a seeded order and takes its quota of blocks from
a seeded start, going round as often as the quota asks.  A document is thus
taken whole, repeated, left out, or cut where a quota ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_targets(source_sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size) gains ``weight`` and ``target``.

    Sources in code-point order take ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``max_repeats`` times its
    source's size and the rest is shared again by weight.  With sources
    sorted by limit / weight the full ones come first, so the level at which
    all others stand follows from running sums.
    """
    all_rows = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy("source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = source_sizes.withColumn("weight", turn[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))])
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source")
    filled = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(by_limit.rowsBetween(*all_rows))
    levels = ranked.withColumn("level", (total - filled) / open_weight)
    is_open = F.col("level") * F.col("weight") < F.col("most")
    settled = F.first(F.when(is_open, F.col("level")), ignorenulls=True).over(by_limit.rowsBetween(*all_rows))
    return levels.withColumn("settled", settled).select(
        "source",
        "source_size",
        "weight",
        F.least(F.col("most"), F.coalesce(F.col("settled") * F.col("weight"), F.col("most"))).alias("target"),
    )


def apportion(claims: DataFrame, within: list[str], names: list[str], share: str, seats: str) -> DataFrame:
    """Sainte-Laguë: hand out ``seats`` whole seats in each group of ``within``; adds ``quota``.

    ``share`` holds each claimant's exact share; shares of a group add up to
    its seats.  With k claimants the common divisor of the method lies
    within k / (2 * seats) of 1, so every claimant surely gets the seats of
    the largest divisor, and only the few between both ends are ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    slack = F.count(F.lit(1)).over(group) / (2 * F.greatest(F.col(seats), F.lit(1)))
    bounded = claims.withColumn("slack", slack).withColumn(
        "sure", F.greatest(F.floor(F.col(share) * (1 - F.col("slack")) + 0.5), F.lit(0)).cast("long")
    )
    bounded = bounded.withColumn("left", F.col(seats) - F.sum("sure").over(group))
    last = F.ceil(F.col(share) * (1 + F.col("slack")) + 0.5).cast("long")
    contested = bounded.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.greatest(last, F.col("sure")))))
    # Seat number ``sure`` is already held; it keeps claimants without further claims in the table.
    rank = Window.partitionBy(*within, "held") if within else Window.partitionBy("held")
    order = [F.desc(F.col(share) / (2 * F.col("seat") - 1)), *names, F.col("seat")]
    ranked = contested.withColumn("held", F.col("seat") == F.col("sure")).withColumn(
        "place", F.row_number().over(rank.orderBy(*order))
    )
    won = (~F.col("held") & (F.col("place") <= F.col("left"))).cast("long")
    return ranked.groupBy(*claims.columns).agg((F.first("sure") + F.sum(won)).alias("quota"))


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 16,
    shard_rows: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """Add to every document what the mix takes of it.

    New columns: ``source_size`` and ``target`` of the document's source,
    ``taken`` (words, repeats counted), ``copies`` (times the whole document
    is taken) and ``part`` (array of at most two word ranges [start, end)
    taken once more).  No document gives more than ``max_repeats`` times its
    size.  A null source is a source of its own; documents of size 0 give
    nothing; equal rows are interchangeable; reruns agree.  A source is cut
    into shards of about ``shard_rows`` documents, so none sits in one task.
    """
    added = ("source_size", "target", "taken", "copies", "part")
    carried = [c for c in docs.columns if c.lower() not in added]
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(size))
    n_shards = max(1, -(-docs.select(F.col(key)).count() // shard_rows))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        source_key(F.col(source)).alias("source"),
        F.col(key).alias("key"),
        F.col(size).cast("long").alias("size"),
        place.alias("place"),
    ).withColumn("shard", F.pmod("place", F.lit(n_shards)))

    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = source_targets(shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, max_repeats)
    everything = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(everything) / block_words).cast("long"))
    exact = F.col("blocks") * F.col("target") / F.greatest(F.sum("target").over(everything), F.lit(1e-9))
    by_source = apportion(sources.withColumn("share", exact), [], ["source"], "share", "blocks")
    by_source = by_source.select("source", "source_size", "target", F.col("quota").alias("source_blocks"))

    joined = shards.join(by_source, "source")
    of_shard = F.col("source_blocks") * F.col("shard_size") / F.greatest(F.col("source_size"), F.lit(1))
    claims = joined.select("source", "shard", "shard_size", "source_size", "target", "source_blocks", of_shard.alias("share"))
    quotas = apportion(claims, ["source"], ["shard"], "share", "source_blocks")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    shard_blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    quotas = quotas.select(
        "source",
        "shard",
        "shard_size",
        "source_size",
        "target",
        F.floor(words / F.greatest(F.col("shard_size"), F.lit(1))).alias("copies"),
        F.pmod(words, F.greatest(F.col("shard_size"), F.lit(1))).alias("rest"),
        (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), shard_blocks) * block_words).alias("first"),
    )

    order = Window.partitionBy("source", "shard").orderBy("place", "key", F.xxhash64("row"))
    laid = rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    start, end = F.col("end") - F.col("size"), F.col("end")
    stop = F.col("first") + F.col("rest")

    def overlap(low: Column, high: Column) -> Column:
        return F.struct(
            (F.greatest(start, low) - start).alias("start"), (F.least(end, high) - start).alias("end")
        )

    ranges = F.array(
        overlap(F.lit(0), stop - F.col("shard_size")), overlap(F.col("first"), F.least(stop, F.col("shard_size")))
    )
    part = F.filter(ranges, lambda r: r["end"] > r["start"])
    out = laid.join(quotas, ["source", "shard"]).withColumn("part", part)
    again = F.aggregate("part", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return out.select(
        *[F.col("row").getField(c).alias(c) for c in carried],
        "source_size",
        "target",
        (F.col("copies") * F.col("size") + again).alias("taken"),
        F.col("copies"),
        F.col("part"),
    )


def materialise_mix(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row per whole or partial copy that the mix takes; partial copies hold only the words taken.

    White space between words is kept.  Rows keep all columns of the
    documents, so a document taken twice comes twice.
    """
    pieces = F.split(F.col(text), WORD_START)
    # A text that starts with white space has it as a piece of its own, before the first word.
    blank_first = F.when(F.col(text).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)

    def cut(r: Column) -> Column:
        return F.concat_ws("", F.slice(pieces, (r["start"] + 1 + blank_first).cast("int"), (r["end"] - r["start"]).cast("int")))

    whole = F.when(F.col("copies") > 0, F.array_repeat(F.col(text), F.col("copies").cast("int"))).otherwise(F.array().cast("array<string>"))
    partial = F.when(F.size("part") > 0, F.transform("part", cut)).otherwise(F.array().cast("array<string>"))
    added = ("source_size", "target", "taken", "copies", "part", "_piece")
    carried = [c for c in mixed.columns if c not in added]
    taken = mixed.withColumn("_piece", F.explode(F.concat(whole, partial)))
    return taken.select(*[F.col("_piece").alias(c) if c == text else F.col(f"`{c}`") for c in carried])
