"""Distributed surrogate keys: increasing integers in a fixed order, without one-partition windows.

A global ``row_number()`` would pull every row into one task and
``monotonically_increasing_id()`` depends on the physical layout.  Instead
the rows are range-partitioned on the ordering columns, numbered inside
each partition, and shifted by the row counts of the partitions before it.
Numbering and counting read one shared range exchange, so they agree on
the partition bounds, and a retried task rebuilds the same partition.
The offsets table has one row per partition, so broadcasting it is safe.
The result equals a global ``row_number()`` over the same order, whatever
the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txlens.session import shuffle_partitions


def assign_ranks(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: ``RANK()`` by ``value``, largest first and nulls last, without a one-partition window.

    Rows are counted per distinct value first, so ties are one row however
    many there are.  The distinct values are range-partitioned, and the
    counts before each give its rank: those in its partition by a window,
    those of earlier partitions from a table with one row per partition.
    """
    falling = F.col("_value").desc_nulls_last()
    values = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = values.repartitionByRange(shuffle_partitions(df.sparkSession), falling).withColumn("_part", F.spark_partition_id())
    inside = F.sum("_rows").over(_rows_before(Window.partitionBy("_part").orderBy(falling)))
    sizes = ranged.groupBy("_part").agg(F.sum("_rows").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(_rows_before(Window.orderBy("_part"))), F.lit(0)).alias("_offset"))
    ranks = ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(offsets), "_part")
    ranks = ranks.select("_value", (F.col("_offset") + F.col("_inside") + 1).alias(rank))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).select(*df.columns, rank)


def _rows_before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    key: str = "id",
    start: int | None = 1,
    start_col: str | None = None,
) -> DataFrame:
    """Add ``key``: 1-based rank of each row in ``order_by`` order, plus ``start`` - 1.

    Rows must be distinct in ``order_by`` for the numbering to be
    deterministic.  ``start_col`` names a column holding the first id to use
    (for appending after existing ids); it must be constant.
    """
    parts = shuffle_partitions(df.sparkSession)
    # One range exchange feeds both the numbering and the partition sizes
    # (Spark reuses it within the plan), so both see the same partitions.
    ranged = df.repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(_rows_before(Window.orderBy("_part"))),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    base = F.col(start_col) if start_col else F.lit(start if start is not None else 1)
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.col("_offset") + F.col("_local") + base - 1).cast("long")
    )
    return numbered.drop("_part", "_local", "_offset")
