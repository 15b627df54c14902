"""Sending gold tables to a relational database over JDBC and reading them back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Replace (or append to) ``table`` with ``df``; each task writes its partition in batches."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` back, split into ``num_partitions`` range queries on a numeric column.

    Bounds come from one MIN/MAX query.  Timestamps without a zone are read
    as wall-clock values (``preferTimestampNTZ``).
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    bounds = spark.read.jdbc(
        url=url,
        table=f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).collect()[0]
    if bounds.lo is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def export_gold(fact: DataFrame, dim_account: DataFrame, dim_location: DataFrame, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the fact and both dimensions in the database and return the fact as read back.

    The fact is read back split on ``location_id`` ranges; rows with a null
    location fall in the first range.
    """
    write_jdbc(dim_account, url, "dim_account", properties)
    write_jdbc(dim_location, url, "dim_location", properties)
    write_jdbc(fact, url, "fact_transactions", properties)
    back = read_jdbc(fact.sparkSession, url, "fact_transactions", "location_id", properties=properties)
    return back.select(*[F.col(c).cast(fact.schema[c].dataType).alias(c) for c in fact.columns])
