"""Reading the delivered Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table: the raw transaction feed
(``bank_feed``), the ledger (``ledger_customers``, ``ledger_accounts``,
``ledger_transfers``) and investigation outcomes (``case_outcomes``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED = "bank_feed"
LEDGER_CUSTOMERS = "ledger_customers"
LEDGER_ACCOUNTS = "ledger_accounts"
LEDGER_TRANSFERS = "ledger_transfers"
CASE_OUTCOMES = "case_outcomes"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table, read lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
