"""Constraint checks of the ledger and the checked ledger load.

The ledger declares primary keys, a unique tax id, required columns, text
lengths and three references (account -> customer, transfer -> sending and
receiving account).  Each check returns its violations; ``load_ledger``
keeps the rows that pass every check, parents first, so a rejected
customer also rejects its accounts and their transfers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.operators.integrity import TextLimit, check_foreign_key, check_not_null, check_primary_key, check_text_lengths

CUSTOMERS, ACCOUNTS, TRANSFERS = "ledger_customers", "ledger_accounts", "ledger_transfers"

KEYS = {CUSTOMERS: "customer_id", ACCOUNTS: "account_id", TRANSFERS: "transfer_id"}

REQUIRED = {
    CUSTOMERS: ["name", "tax_id", "birth_date"],
    ACCOUNTS: ["customer_id"],
    TRANSFERS: ["amount", "to_account_id", "from_account_id"],
}

# Declared text lengths of the ledger schema, in characters.
TEXT_LIMITS = {
    CUSTOMERS: [TextLimit("name", 100), TextLimit("tax_id", 11)],
    ACCOUNTS: [TextLimit("status", 45), TextLimit("account_type", 45)],
    TRANSFERS: [TextLimit("transfer_type", 45), TextLimit("status", 20), TextLimit("description", 45)],
}

# (child table, column, parent table)
REFERENCES = [
    (ACCOUNTS, "customer_id", CUSTOMERS),
    (TRANSFERS, "from_account_id", ACCOUNTS),
    (TRANSFERS, "to_account_id", ACCOUNTS),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_ledger_primary_keys(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """(table_name, key_value, rows) for ids that are null or on two or more rows, exact repeats included."""
    tables = {CUSTOMERS: customers, ACCOUNTS: accounts, TRANSFERS: transfers}
    return _union_all(
        [
            check_primary_key(df, KEYS[name]).select(
                F.lit(name).alias("table_name"),
                F.col(KEYS[name]).cast("long").alias("key_value"),
                F.col("rows").cast("long").alias("rows"),
            )
            for name, df in tables.items()
        ]
    )


def check_tax_id_unique(customers: DataFrame) -> DataFrame:
    """(tax_id, customers) for non-null tax ids held by two or more distinct customer ids."""
    pairs = customers.filter(F.col("tax_id").isNotNull()).select("tax_id", "customer_id").distinct()
    return (
        pairs.groupBy("tax_id")
        .agg(F.count(F.lit(1)).alias("customers"))
        .filter(F.col("customers") > 1)
        .select("tax_id", F.col("customers").cast("long"))
    )


def check_ledger_foreign_keys(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """(table_name, fk_column, row_key, missing_value) for references naming no parent row."""
    tables = {CUSTOMERS: customers, ACCOUNTS: accounts, TRANSFERS: transfers}
    frames = []
    for child, column, parent in REFERENCES:
        bad = check_foreign_key(tables[child], column, tables[parent], KEYS[parent])
        frames.append(
            bad.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("fk_column"),
                F.col(KEYS[child]).cast("long").alias("row_key"),
                F.col(column).cast("long").alias("missing_value"),
            )
        )
    return _union_all(frames).distinct()


def check_ledger_domains(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """(table_name, row_key, column_name, value) for texts longer than their declared length."""
    tables = {CUSTOMERS: customers, ACCOUNTS: accounts, TRANSFERS: transfers}
    frames = [check_text_lengths(df, TEXT_LIMITS[name], name, KEYS[name]) for name, df in tables.items()]
    return _union_all(frames).withColumn("row_key", F.col("row_key").cast("long")).distinct()


def check_ledger_required(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """(table_name, row_key, column_name) for required ledger columns that are null."""
    tables = {CUSTOMERS: customers, ACCOUNTS: accounts, TRANSFERS: transfers}
    return _union_all(
        [check_not_null(df, REQUIRED[name], name, KEYS[name]) for name, df in tables.items()]
    )


@dataclass
class LedgerLoad:
    """Accepted and rejected rows of one checked ledger load."""

    accepted: dict[str, DataFrame]
    rejected: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """One row per table: accepted and rejected distinct rows."""
        frames = []
        for name in (CUSTOMERS, ACCOUNTS, TRANSFERS):
            acc = self.accepted[name].agg(F.count(F.lit(1)).alias("accepted"))
            rej = self.rejected[name].agg(F.count(F.lit(1)).alias("rejected"))
            frames.append(
                acc.crossJoin(rej).select(
                    F.lit(name).alias("table_name"),
                    F.col("accepted").cast("long"),
                    F.col("rejected").cast("long"),
                )
            )
        return _union_all(frames)


def broken_rule(name: str, first: Column | None = None) -> Column:
    """Why a row of a ledger table is rejected for its own values: a missing or too long column; null if it is fine.

    ``first`` is a reason that goes before these.
    """
    reasons = [] if first is None else [first]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED[name]]
    reasons += [F.when(F.char_length(lim.column) > lim.max_chars, F.lit(f"too_long_{lim.column}")) for lim in TEXT_LIMITS[name]]
    return F.coalesce(*reasons)


def _own_checks(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``reason``: the first own-row rule it breaks, or null."""
    key = KEYS[name]
    dup_keys = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key, F.lit(True).alias("_dup"))
    )
    bad_key = F.when(F.col(key).isNull(), F.lit("null_key")).when(F.col("_dup"), F.lit("duplicate_key"))
    return df.join(dup_keys, key, "left").withColumn("reason", broken_rule(name, bad_key)).drop("_dup")


def check_reference(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Set ``reason`` on rows whose non-null ``column`` is not among ``parent_keys``."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk"), F.lit(True).alias("_found")).distinct()
    joined = df.join(keys, F.col(column) == F.col("_pk"), "left")
    missing = F.col(column).isNotNull() & F.col("_found").isNull()
    return joined.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(missing, F.lit(f"unknown_{column}")))
    ).drop("_pk", "_found")


def load_ledger(
    customers: DataFrame,
    accounts: DataFrame,
    transfers: DataFrame,
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> LedgerLoad:
    """Check the three ledger tables and keep the rows passing every rule.

    Exact repeated rows collapse to one first.  A row is rejected when its
    key is null or shared by a different row, a required column is null,
    a text is too long, its tax id is shared (all holders), or a reference
    names no accepted parent.  Every rejected row carries its first reason.

    ``store`` (for example a write to the warehouse) receives each table's
    checked rows, parents first, and returns the stored copy; children are
    then checked against the stored parents, so no check runs twice.
    """
    keep = store or (lambda df, _name: df)
    c = _own_checks(customers.distinct(), CUSTOMERS)
    shared_tax = check_tax_id_unique(customers).select("tax_id", F.lit(True).alias("_shared"))
    c = (
        c.join(shared_tax, "tax_id", "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("_shared"), F.lit("shared_tax_id"))))
        .drop("_shared")
        .select(*customers.columns, "reason")
    )
    c = keep(c, CUSTOMERS)
    good_c = c.filter(F.col("reason").isNull()).drop("reason")

    a = _own_checks(accounts.distinct(), ACCOUNTS)
    a = check_reference(a, "customer_id", good_c.select("customer_id")).select(*accounts.columns, "reason")
    a = keep(a, ACCOUNTS)
    good_a = a.filter(F.col("reason").isNull()).drop("reason")

    t = _own_checks(transfers.distinct(), TRANSFERS)
    t = check_reference(t, "from_account_id", good_a.select("account_id"))
    t = check_reference(t, "to_account_id", good_a.select("account_id")).select(*transfers.columns, "reason")
    t = keep(t, TRANSFERS)
    good_t = t.filter(F.col("reason").isNull()).drop("reason")

    return LedgerLoad(
        accepted={CUSTOMERS: good_c, ACCOUNTS: good_a, TRANSFERS: good_t},
        rejected={
            CUSTOMERS: c.filter(F.col("reason").isNotNull()),
            ACCOUNTS: a.filter(F.col("reason").isNotNull()),
            TRANSFERS: t.filter(F.col("reason").isNotNull()),
        },
    )
