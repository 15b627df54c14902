"""Previous rows of the same key, computed without gathering a key in one task.

Fraud rules look at each transaction together with the few transactions
that came just before it on the same account.  ``Window.partitionBy(key)``
would sort a whole account inside one task, and one account may hold a
third of all rows.  ``with_previous_rows`` instead:

1. range-partitions the rows on (key, order..., every other column) and
   sorts each partition, so a hot key is spread over many partitions in
   one total order; both passes below read that single exchange (Spark
   reuses it within the plan), so they see the same partition contents,
   and a retried task rebuilds them identically;
2. attaches the previous ``depth`` rows to every row inside its partition
   with a window per partition and key, so no window holds more than the
   rows of one partition;
3. recomputes the first ``depth`` rows of every partition, whose
   predecessors sit at the end of earlier partitions, from the small set of
   partition heads and tails (at most ``2 * depth`` rows per partition) with
   an ordinary window.

The result equals ``lag(c, k).over(Window.partitionBy(key).orderBy(order))``
for k = 1..depth.  Ordering is ascending with nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txlens.session import shuffle_partitions

_POS_BITS = 33  # monotonically_increasing_id() = partition index << 33 | position


def prev_name(k: int, column: str) -> str:
    """Name of the column holding ``column`` of the k-th previous row."""
    return f"prev{k}_{column}"


def exists_name(k: int) -> str:
    """Name of the flag telling whether a k-th previous row of the same key exists."""
    return f"prev{k}_exists"


def _lags(window: WindowSpec, carry: list[str], depth: int) -> dict[str, Column]:
    """The columns that tell of the previous ``depth`` rows in a window."""
    lags = {}
    for k in range(1, depth + 1):
        lags[exists_name(k)] = F.lag(F.lit(True), k, False).over(window)
        for c in carry:
            lags[prev_name(k, c)] = F.lag(F.col(c), k).over(window)
    return lags


def with_previous_rows(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    depth: int,
) -> DataFrame:
    """Add, for k = 1..depth, ``prev{k}_exists`` and ``prev{k}_<c>`` for each ``c`` in ``carry``.

    ``prev{k}_<c>`` is ``c`` of the k-th row before this one among rows of
    the same ``key`` ordered by ``order`` (ascending, nulls first); null and
    ``prev{k}_exists`` false when there is no such row.  Rows tied on
    (key, order) are taken in an arbitrary but fixed order.
    """
    parts = shuffle_partitions(df.sparkSession)
    # Every column takes part in the order, so rows tied on (key, order)
    # still sort the same way in every pass; fully equal rows are
    # interchangeable.
    sort_cols = [key, *order, *[c for c in df.columns if c != key and c not in order]]
    ranged = df.repartitionByRange(parts, *sort_cols)
    placed = ranged.sortWithinPartitions(*sort_cols).withColumn("_rid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_rid"), _POS_BITS).cast("int"),
            "_pos": F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    ).drop("_rid")

    # Rows far enough into their partition have all predecessors beside them.
    inner = placed.withColumns(_lags(Window.partitionBy("_part", key).orderBy("_pos"), carry, depth)).filter(F.col("_pos") >= depth)

    # Heads and tails of every partition: bounded by 2 * depth rows each.
    sizes = ranged.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    edges = placed.join(F.broadcast(sizes), "_part").filter(
        (F.col("_pos") < depth) | (F.col("_pos") >= F.col("_size") - depth)
    )
    lags = _lags(Window.partitionBy(key).orderBy("_part", "_pos"), carry, depth)
    heads = edges.withColumns(lags).filter(F.col("_pos") < depth)

    columns = [*df.columns, *lags]
    return inner.select(*columns).unionByName(heads.select(*columns))


def with_previous_rows_by_window(
    df: DataFrame, key: str, order: list[str], carry: list[str], depth: int
) -> DataFrame:
    """The same columns with a plain per-key window.

    Simple and exact, but sorts each key in one task; kept as the
    definition the distributed version is tested against.
    """
    return df.withColumns(_lags(Window.partitionBy(key).orderBy(*order), carry, depth))
