"""Data-quality measures and cleaning steps of the raw feed.

The measures are taken before any cleaning.  Each is one aggregate, so the
work is a partial aggregation per task plus a tiny final merge; duplicate
counting shuffles once on the 16 fields, with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.parse import is_negative_amount, is_readable_non_negative
from txlens.schemas import FEED_FIELDS

AMOUNT = "transaction_amount"


def null_cells_expr(fields=FEED_FIELDS):
    """Per-row number of missing fields among ``fields``."""
    return sum((F.col(f).isNull().cast("long") for f in fields), F.lit(0).cast("long"))


def count_null_cells(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """One row: ``null_cells``, the number of missing (row, field) cells."""
    return feed.agg(F.sum(null_cells_expr(fields)).cast("long").alias("null_cells")).select(
        F.coalesce("null_cells", F.lit(0).cast("long")).alias("null_cells")
    )


def record_groups(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """Groups of records identical in ``fields`` (nulls compare equal) with ``copies``, their number of rows.

    Other columns come as the smallest value of the group, so reruns agree.
    Stored once, the groups feed the report, the rejected records and
    bronze: all rules read only ``fields``, so copies pass or fail together.
    """
    others = [c for c in feed.columns if c not in fields]
    return feed.groupBy(*fields).agg(*[F.min(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))


def count_duplicate_rows(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """One row: ``duplicate_rows``, copies beyond the first of each identical record."""
    return record_groups(feed.select(*fields), fields).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def count_negative_amounts(feed: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """One row: ``negative_amounts``, rows whose trimmed amount reads as a number below zero."""
    return feed.agg(F.count_if(is_negative_amount(amount)).cast("long").alias("negative_amounts"))


def quality_report(feed: DataFrame, fields=FEED_FIELDS, amount: str = AMOUNT) -> DataFrame:
    """The feed's quality figures as one row: rows read, null cells, duplicate rows, negative amounts.

    The three figures are independent, so one row can add to all three.
    """
    return report_groups(record_groups(feed.select(*fields), fields), fields, amount)


def report_groups(groups: DataFrame, fields=FEED_FIELDS, amount: str = AMOUNT) -> DataFrame:
    """The quality report of a feed from its record groups."""
    n = F.col("copies")
    return groups.agg(
        F.sum(n).cast("long").alias("rows_read"),
        F.sum(null_cells_expr(fields) * n).cast("long").alias("null_cells"),
        F.sum(n - 1).cast("long").alias("duplicate_rows"),
        F.sum(F.when(is_negative_amount(amount), n)).cast("long").alias("negative_amounts"),
    ).select(*[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in
               ("rows_read", "null_cells", "duplicate_rows", "negative_amounts")])


def drop_negative_amounts(feed: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """Keep rows whose trimmed amount reads as a number at or above zero (zero stays)."""
    return feed.filter(is_readable_non_negative(amount))


def is_complete(fields=FEED_FIELDS):
    """True when none of ``fields`` is missing.

    Written as a conjunction of ``isNotNull`` tests rather than
    ``dropna``: each conjunct is a separate constraint for the optimizer,
    whereas one predicate over 16 aliased expressions makes constraint
    propagation enumerate their combinations and plan for seconds.
    """
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def drop_incomplete_rows(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """Drop rows missing any of ``fields``, even ones no later step uses."""
    return feed.filter(is_complete(fields))


def drop_duplicate_rows(feed: DataFrame, fields=FEED_FIELDS) -> DataFrame:
    """Keep one copy of each record identical in ``fields``; other columns come from one copy."""
    others = [c for c in feed.columns if c not in fields]
    if not others:
        return feed.dropDuplicates(list(fields))
    # The smallest value of each extra column, so reruns pick the same copy.
    return feed.groupBy(*fields).agg(*[F.min(c).alias(c) for c in others]).select(*feed.columns)


def surviving_records(groups: DataFrame, fields=FEED_FIELDS, amount: str = AMOUNT) -> DataFrame:
    """The record groups that the cleaning keeps, each as one record."""
    return groups.filter(is_readable_non_negative(amount) & is_complete(fields))


def rejected_rows(feed: DataFrame, groups: DataFrame | None = None, fields=FEED_FIELDS, amount: str = AMOUNT) -> DataFrame:
    """Records the cleaning drops, with the first reason that drops them and how many rows.

    ``reason`` is 'negative_or_unreadable_amount', 'incomplete' or
    'duplicate'.  Rows dropped for their amount or a missing field appear
    one per row (``rows`` = 1).  Copies of a surviving record are reported
    once per record with ``rows`` = copies beyond the first: an aggregate,
    so a record copied millions of times is never gathered in one task.
    Rejected ``rows`` plus bronze rows equal the feed's rows.  ``groups`` are
    the feed's record groups, if they are stored already.
    """
    amount_ok = is_readable_non_negative(amount)
    complete = is_complete(fields)
    flagged = feed.withColumn(
        "reason",
        F.when(~amount_ok, F.lit("negative_or_unreadable_amount")).when(~complete, F.lit("incomplete")),
    )
    others = [c for c in feed.columns if c not in fields]
    dropped_early = (
        flagged.filter(F.col("reason").isNotNull())
        .select(*fields, *[F.col(c).cast("string").alias(c) for c in others], "reason")
        .withColumn("rows", F.lit(1).cast("long"))
    )
    groups = record_groups(feed, fields) if groups is None else groups
    copied = surviving_records(groups, fields, amount).filter(F.col("copies") > 1)
    dups = copied.select(
        *fields, *[F.col(c).cast("string").alias(c) for c in others], F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("rows")
    )
    return dropped_early.unionByName(dups)


# Cleaning stages in the order records pass them.
STAGES = ("read", "amount", "complete", "distinct", "silver")


def layer_reconciliation(feed: DataFrame, fields=FEED_FIELDS, amount: str = AMOUNT) -> DataFrame:
    """Rows kept and dropped at each cleaning stage and in silver, with the typed amount total.

    One shuffle groups identical records; whether a record passes the
    amount and completeness rules is the same for all its copies, so every
    stage's figures are sums over those groups.  Silver counts the distinct
    typed transactions built from the surviving records.
    """
    from txlens.functions.parse import read_decimal
    from txlens.operators.silver import typed_transactions

    typed_amount = read_decimal(amount, 10, 2)
    groups = feed.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    ok = is_readable_non_negative(amount)
    kept = ok & is_complete(fields)
    money = typed_amount * F.col("_n")

    def stage(name: str, cond, rows, total) -> DataFrame:
        return groups.filter(cond).agg(
            F.lit(name).alias("stage"),
            F.coalesce(rows, F.lit(0)).cast("long").alias("rows_out"),
            total.cast("decimal(20,2)").alias("total_amount"),
        )

    frames = [
        stage("read", F.lit(True), F.sum("_n"), F.sum(money)),
        stage("amount", ok, F.sum("_n"), F.sum(money)),
        stage("complete", kept, F.sum("_n"), F.sum(money)),
        stage("distinct", kept, F.count(F.lit(1)), F.sum(typed_amount)),
    ]
    silver_rows = typed_transactions(groups.filter(kept)).distinct()
    frames.append(
        silver_rows.agg(
            F.lit("silver").alias("stage"),
            F.count(F.lit(1)).cast("long").alias("rows_out"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        )
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    # Five rows: the previous stage's output is this stage's input.
    from pyspark.sql import Window

    prev = F.lag("rows_out").over(Window.orderBy(order))
    return (
        out.withColumn("rows_in", F.coalesce(prev, F.col("rows_out")))
        .select(
            "stage",
            F.col("rows_in").cast("long"),
            "rows_out",
            (F.col("rows_in") - F.col("rows_out")).cast("long").alias("dropped"),
            "total_amount",
        )
        .orderBy(order)
    )
