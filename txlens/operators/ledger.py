"""Core-banking ledger: customer statements, transfer audits, account flows and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.calendar import DEFAULT_CALENDAR, BankingCalendar
from txlens.schemas import LEDGER_ACCOUNTS, LEDGER_TRANSFERS

NOT_AVAILABLE = "N/A"

# Column defaults of the ledger accounts schema, used when an inserted batch omits a column.
ACCOUNT_DEFAULTS = {"status": "Ativo", "balance": "0.00"}


def customer_statement(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every customer with the outgoing transfers of each account, keeping customers without either.

    Missing text and times read 'N/A' and a missing amount 0.00; the time
    is shown as 'yyyy-MM-dd HH:mm:ss' text.  Newest transfer first, missing
    times last.

    Accounts with transfers meet them in an inner join, whose busy senders
    Spark can split over tasks; an outer join would keep each in one.
    """
    c = customers.select("customer_id", F.col("name").alias("customer"))
    a = accounts.select("customer_id", "account_id", "account_type")
    t = transfers.select(
        F.col("from_account_id").alias("account_id"),
        F.col("ts").alias("_ts"),
        F.col("amount").alias("_amount"),
        F.col("status").alias("_status"),
    )
    owned = c.join(a, "customer_id", "left")
    senders = t.select("account_id").distinct()
    silent = owned.join(senders, "account_id", "left_anti")
    joined = owned.join(t, "account_id").unionByName(silent, allowMissingColumns=True)
    ts_text = F.left(F.col("_ts").cast("timestamp_ntz").cast("string"), F.lit(19))
    return joined.orderBy(F.col("_ts").desc_nulls_last()).select(
        "customer",
        F.coalesce("account_type", F.lit(NOT_AVAILABLE)).alias("account_type"),
        F.coalesce(ts_text, F.lit(NOT_AVAILABLE)).alias("ts"),
        F.coalesce("_amount", F.lit("0.00").cast("decimal(10,2)")).alias("amount"),
        F.coalesce("_status", F.lit(NOT_AVAILABLE)).alias("status"),
    )


def transfer_hours_audit(transfers: DataFrame, calendar: BankingCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Transfers made outside banking hours, on a weekend or on a holiday; all columns unchanged."""
    return transfers.filter(calendar.out_of_hours(F.col("ts")))


def ledger_account_flows(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account: count and total of the transfers it sent and received.

    Exact repeated transfer rows count once.  Both directions are
    aggregated before joining, so a busy sender is reduced map-side.
    """
    distinct_transfers = transfers.dropDuplicates()
    sent = distinct_transfers.groupBy(F.col("from_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("sent_count"), F.sum("amount").alias("sent_amount")
    )
    received = distinct_transfers.groupBy(F.col("to_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("received_count"), F.sum("amount").alias("received_amount")
    )
    zero = F.lit("0.00").cast("decimal(20,2)")
    ids = accounts.select("account_id").distinct()
    return (
        ids.join(sent, "account_id", "left")
        .join(received, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("sent_count", F.lit(0)).cast("long").alias("sent_count"),
            F.coalesce("sent_amount", zero).cast("decimal(20,2)").alias("sent_amount"),
            F.coalesce("received_count", F.lit(0)).cast("long").alias("received_count"),
            F.coalesce("received_amount", zero).cast("decimal(20,2)").alias("received_amount"),
        )
    )


def apply_defaults(batch: DataFrame, schema, defaults: dict[str, Column]) -> DataFrame:
    """Fill columns the batch omits with their defaults and order columns as the schema does.

    Only absent columns are filled, with null if they have no default; a
    column present with nulls keeps them, as an explicit NULL in an insert
    does.
    """
    missing = {f.name: defaults.get(f.name, F.lit(None)) for f in schema.fields if f.name not in batch.columns}
    filled = batch.withColumns(missing) if missing else batch
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_account_defaults(batch: DataFrame) -> DataFrame:
    """Ledger accounts with omitted status and balance filled as 'Ativo' and 0.00."""
    return apply_defaults(batch, LEDGER_ACCOUNTS, {k: F.lit(v) for k, v in ACCOUNT_DEFAULTS.items()})


def apply_transfer_defaults(batch: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Ledger transfers with an omitted ts filled with the load's start time."""
    if loaded_at is None:
        now = F.localtimestamp()
    elif isinstance(loaded_at, Column):
        now = loaded_at
    else:
        now = F.lit(loaded_at).cast("timestamp_ntz")
    return apply_defaults(batch, LEDGER_TRANSFERS, {"ts": now})
