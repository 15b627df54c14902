"""The ten typed tables of feed and ledger: creating, emptying, refilling and describing them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens import schemas
from txlens.operators.integrity import check_foreign_key
from txlens.plans.catalog import Warehouse, create_namespaces

#: Table name: namespace, table and schema, parents before the tables that refer to them.
TABLES: dict[str, tuple[str, str, T.StructType]] = {
    "bronze_transactions": ("bronze", "transactions", schemas.BRONZE),
    "silver_locations": ("silver", "locations", schemas.SILVER_LOCATIONS),
    "silver_accounts": ("silver", "accounts", schemas.SILVER_ACCOUNTS),
    "silver_transactions": ("silver", "transactions", schemas.SILVER_TRANSACTIONS),
    "dim_location": ("gold", "dim_location", schemas.SILVER_LOCATIONS),
    "dim_account": ("gold", "dim_account", schemas.SILVER_ACCOUNTS),
    "fact_transactions": ("gold", "fact_transactions", schemas.SILVER_TRANSACTIONS),
    "ledger_customers": ("ledger", "customers", schemas.LEDGER_CUSTOMERS),
    "ledger_accounts": ("ledger", "accounts", schemas.LEDGER_ACCOUNTS),
    "ledger_transfers": ("ledger", "transfers", schemas.LEDGER_TRANSFERS),
}

#: (table, column, table referred to, its key)
REFERENCES = (
    ("silver_transactions", "account_id", "silver_accounts", "account_id"),
    ("silver_transactions", "location_id", "silver_locations", "location_id"),
    ("fact_transactions", "account_id", "dim_account", "account_id"),
    ("fact_transactions", "location_id", "dim_location", "location_id"),
    ("ledger_accounts", "customer_id", "ledger_customers", "customer_id"),
    ("ledger_transfers", "from_account_id", "ledger_accounts", "account_id"),
    ("ledger_transfers", "to_account_id", "ledger_accounts", "account_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def create_layers(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Create those of the ten tables that are missing, empty and typed; tables that exist stay as they are.

    Returns the names of the new ones.
    """
    create_namespaces(spark)
    missing = [name for name, (namespace, table, _) in TABLES.items() if not warehouse.exists(spark, namespace, table)]
    for name in missing:
        namespace, table, schema = TABLES[name]
        warehouse.write(spark.createDataFrame([], schema), namespace, table)
    return missing


def read(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    namespace, table, _ = TABLES[name]
    return warehouse.read(spark, namespace, table)


def lost_references(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(table_name, column_name, missing_value, rows): references whose row is not stored, with how many rows name it."""
    frames = []
    for child, column, parent, key in REFERENCES:
        lost = check_foreign_key(read(spark, warehouse, child), column, read(spark, warehouse, parent), key)
        counted = lost.groupBy(F.col(column).cast("string").alias("missing_value")).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counted.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "missing_value", "rows"))
    return _union_all(frames)


def truncate_tables(spark: SparkSession, warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Empty tables, whatever refers to them, and return the references that have lost their row.

    Tables keep their stored columns and types.  Those that refer to others
    are emptied first, so a stop midway leaves no more lost references than
    asked for.  Other tables are not touched.
    """
    for name in sorted(names, key=list(TABLES).index, reverse=True):
        namespace, table, _ = TABLES[name]
        warehouse.write(spark.createDataFrame([], warehouse.read(spark, namespace, table).schema), namespace, table)
    return lost_references(spark, warehouse)


def refill(spark: SparkSession, warehouse: Warehouse, contents: dict[str, DataFrame], batch: str) -> None:
    """Append each frame to the table of its name, by column name; a table that has the batch already is left alone."""
    for name in (n for n in TABLES if n in contents):
        namespace, table, _ = TABLES[name]
        warehouse.append(contents[name], namespace, table, batch)


def describe_tables(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per table and column: table_name, position from 1, column_name, data_type, rows and nulls."""
    frames = []
    for name in TABLES:
        df = read(spark, warehouse, name)
        columns = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls"),
            )
            for i, f in enumerate(df.schema.fields, 1)
        ]
        # One pass counts all columns of a table.
        counted = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
        frames.append(counted.select(F.lit(name).alias("table_name"), "rows", F.inline("columns")))
    return _union_all(frames).select("table_name", "position", "column_name", "data_type", "rows", "nulls")
