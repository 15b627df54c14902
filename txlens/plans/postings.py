"""Adding to the stored ledger: batches of new transfers, and applications for new accounts.

New rows come without ids.  They pass the ledger's defaults and checks, get
ids that no stored row has, and are appended under their batch's name, so a
batch posted again, or after a stop midway, adds nothing twice.  Rejected
rows are kept with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens import schemas
from txlens.operators import ledger_checks as checks
from txlens.operators.keys import assign_surrogate_keys
from txlens.operators.ledger import apply_account_defaults, apply_transfer_defaults
from txlens.plans.catalog import Warehouse
from txlens.session import materialize


def _with_new_ids(rows: DataFrame, warehouse: Warehouse, table: str, key: str) -> DataFrame:
    """``rows`` with ids that follow the largest stored one."""
    stored = warehouse.read(rows.sparkSession, "ledger", table, [key])
    largest = stored.agg(F.max(key)).first()[0]
    others = [c for c in rows.columns if c != key]
    return assign_surrogate_keys(rows.select(*others), others, key=key, start=max(largest or 0, 0) + 1)


def _keep_rejected(rejected: DataFrame, warehouse: Warehouse, table: str, batch: str) -> None:
    spark = rejected.sparkSession
    if not warehouse.exists(spark, "ledger", table):
        warehouse.write(spark.createDataFrame([], rejected.schema), "ledger", table)
    warehouse.append(rejected, "ledger", table, batch)


def post_transfers(transfers: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Append a batch of transfers without ids to ``ledger.transfers``; returns all stored transfers.

    Columns are matched by name, and an omitted time is the time of posting.
    A transfer is rejected, to ``ledger.unposted_transfers``, if a required
    column is missing, a text is too long, or an account is not stored.
    Equal transfers are all added.
    """
    spark = transfers.sparkSession
    if batch not in warehouse.batches(spark, "ledger", "transfers"):
        new = apply_transfer_defaults(transfers)
        new = new.withColumn("reason", checks.broken_rule(checks.TRANSFERS))
        accounts = warehouse.read(spark, "ledger", "accounts", ["account_id"])
        for column in ("from_account_id", "to_account_id"):
            new = checks.check_reference(new, column, accounts)
        checked = materialize(new, "posted-transfers")
        _keep_rejected(checked.filter("reason is not null").drop("transfer_id"), warehouse, "unposted_transfers", batch)
        accepted = checked.filter("reason is null").drop("reason")
        warehouse.append(_with_new_ids(accepted, warehouse, "transfers", "transfer_id"), "ledger", "transfers", batch)
    return warehouse.read(spark, "ledger", "transfers", schemas.columns(schemas.LEDGER_TRANSFERS))


def _person() -> Column:
    return F.struct("name", "birth_date")


def _conflicting_tax_ids(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Tax ids that come with different names or birth dates, in the ledger or in the batch; a missing value differs from any."""
    people = applications.select("tax_id", _person().alias("person")).unionByName(customers.select("tax_id", _person().alias("person")))
    unknown = F.col("person.name").isNull() | F.col("person.birth_date").isNull()
    found = people.filter("tax_id is not null").groupBy("tax_id").agg(
        F.min("person").alias("low"), F.max("person").alias("high"), F.max(unknown).alias("unknown"), F.count(F.lit(1)).alias("holders")
    )
    return found.filter("low != high or (unknown and holders > 1)").select("tax_id", F.lit(True).alias("_shared"))


def open_accounts(applications: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Open an account for every accepted application; returns all stored accounts with their owner's ``tax_id``.

    ``applications`` has name, tax_id, birth_date, account_type and
    opened_on.  A person is known by their tax id: who is not a customer yet
    is added once, however many accounts they ask for.  Status and balance
    take the ledger's defaults.  An application is rejected, to
    ``ledger.rejected_applications``, if name, tax id or birth date is
    missing, a text is too long, or its tax id comes with another name or
    birth date elsewhere.
    """
    spark = applications.sparkSession
    if batch not in warehouse.batches(spark, "ledger", "accounts"):
        customers = warehouse.read(spark, "ledger", "customers")
        long_type = F.when(F.char_length("account_type") > checks.TEXT_LIMITS[checks.ACCOUNTS][1].max_chars, F.lit("too_long_account_type"))
        shared = F.when(F.col("_shared"), F.lit("shared_tax_id"))
        marked = applications.join(_conflicting_tax_ids(applications, customers), "tax_id", "left")
        reason = F.coalesce(checks.broken_rule(checks.CUSTOMERS), long_type, shared)
        checked = materialize(marked.withColumn("reason", reason).drop("_shared"), "applications")
        _keep_rejected(checked.filter("reason is not null"), warehouse, "rejected_applications", batch)
        accepted = checked.filter("reason is null").drop("reason")
        people = accepted.select("name", "tax_id", "birth_date").distinct().join(customers.select("tax_id"), "tax_id", "left_anti")
        warehouse.append(_with_new_ids(people, warehouse, "customers", "customer_id"), "ledger", "customers", batch)
        owners = warehouse.read(spark, "ledger", "customers", ["tax_id", "customer_id"])
        accounts = accepted.join(owners, "tax_id").select("customer_id", "account_type", "opened_on")
        accounts = materialize(apply_account_defaults(accounts), "opened-accounts")
        warehouse.append(_with_new_ids(accounts, warehouse, "accounts", "account_id"), "ledger", "accounts", batch)
    owners = warehouse.read(spark, "ledger", "customers", ["customer_id", "tax_id"])
    accounts = warehouse.read(spark, "ledger", "accounts")
    return accounts.join(owners, "customer_id", "left").select(
        "account_id", "customer_id", "tax_id", "status", "balance", "account_type", "opened_on"
    )
