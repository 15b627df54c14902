"""Layer-writing jobs: raw feed to bronze, bronze to silver, silver to gold, and the whole run.

Each job reads its input layer, writes its output tables with overwrite
semantics (so a rerun, or a restart after a stop, yields the same tables)
and returns what it stored.  Validation either fails the job or writes the
findings aside and continues (quarantine).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.operators import bronze as bronze_ops
from txlens.operators import fraud, integrity, quality, reports, silver
from txlens.plans.catalog import Warehouse, create_namespaces, register_views
from txlens.schemas import FEED_FIELDS, LEDGER_ACCOUNTS, LEDGER_CUSTOMERS, LEDGER_TRANSFERS, TRANSACTION_COLUMNS

LEDGER_SCHEMAS = {"customers": LEDGER_CUSTOMERS, "accounts": LEDGER_ACCOUNTS, "transfers": LEDGER_TRANSFERS}


class ValidationError(RuntimeError):
    """A load found rows that break the declared keys, domains or references."""


@dataclass(frozen=True)
class Findings:
    """Violations found while building silver, by check name."""

    frames: dict[str, DataFrame]

    def counts(self) -> dict[str, int]:
        return {name: df.count() for name, df in self.frames.items()}


def ingest_feed_to_bronze(
    feed: DataFrame, warehouse: Warehouse, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Raw feed to bronze: report quality, drop bad records, replace the bronze table.

    Writes ``bronze.quality_report`` (one row, measured before cleaning),
    ``bronze.rejected`` (dropped records with their reason) and
    ``bronze.transactions``.  Records are grouped once, into
    ``bronze.staged_records``, and all three come from there.  Returns the
    stored bronze table.
    """
    create_namespaces(feed.sparkSession)
    raw = feed.select(*FEED_FIELDS, "source_file")
    records = warehouse.write(quality.record_groups(raw), "bronze", "staged_records")
    warehouse.write(quality.report_groups(records), "bronze", "quality_report")
    warehouse.write(quality.rejected_rows(raw, records), "bronze", "rejected")
    return warehouse.write(bronze_ops.stamp_records(quality.surviving_records(records), loaded_at), "bronze", "transactions")


def silver_findings(bronze: DataFrame, locations: DataFrame, accounts: DataFrame, transactions: DataFrame) -> Findings:
    """Every check of the silver load: keys, domains, required columns and references."""
    return Findings(
        {
            "transaction_keys": integrity.check_transaction_keys(transactions),
            "feed_domains": integrity.check_feed_domains(bronze),
            "required_columns": integrity.check_silver_required(accounts, transactions),
            "foreign_keys": integrity.check_feed_foreign_keys(transactions, accounts, locations),
        }
    )


def build_silver_layer(spark: SparkSession, warehouse: Warehouse, quarantine: bool = False) -> DataFrame:
    """Bronze to silver: locations, accounts and transactions, validated, each table replaced.

    The tables are staged first (``silver.staged_<table>``), so no check
    builds them again.  By default any finding fails the job before a table is replaced.  With
    ``quarantine`` the findings go to ``silver.quarantine_<check>`` and the
    tables are written as built.  Returns the stored silver transactions.
    """
    bronze = warehouse.read(spark, "bronze", "transactions")
    locations = warehouse.write(silver.build_locations(bronze), "silver", "staged_locations")
    accounts = warehouse.write(silver.build_accounts(bronze), "silver", "staged_accounts")
    resolved = silver.resolve_locations(silver.build_transactions(bronze), bronze, locations)
    transactions = warehouse.write(resolved, "silver", "staged_transactions")
    findings = silver_findings(bronze, locations, accounts, transactions)
    if quarantine:
        for name, df in findings.frames.items():
            warehouse.write(df, "silver", f"quarantine_{name}")
    else:
        bad = {name: n for name, n in findings.counts().items() if n}
        if bad:
            raise ValidationError(f"silver load rejected: {bad}")
    warehouse.write(locations, "silver", "locations")
    warehouse.write(accounts, "silver", "accounts")
    return warehouse.write(transactions, "silver", "transactions")


def publish_gold_star_schema(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Snapshot silver into gold: dim_account, dim_location and fact_transactions, replacing any earlier one.

    The fact is laid out by month of ts, so month-bounded reports read only
    their months.  Returns the stored fact with the silver columns.
    """
    warehouse.write(warehouse.read(spark, "silver", "accounts"), "gold", "dim_account")
    warehouse.write(warehouse.read(spark, "silver", "locations"), "gold", "dim_location")
    fact = warehouse.read(spark, "silver", "transactions").withColumn(
        "ts_month", F.date_format(F.col("ts"), "yyyy-MM")
    )
    stored = warehouse.write(fact, "gold", "fact_transactions", partition_by=["ts_month"])
    return stored.select(*TRANSACTION_COLUMNS)


# Report views over the gold snapshot, by their published names.
def gold_views(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    fact = warehouse.read(spark, "gold", "fact_transactions", list(TRANSACTION_COLUMNS))
    accounts = warehouse.read(spark, "gold", "dim_account")
    locations = warehouse.read(spark, "gold", "dim_location")
    volume = reports.account_city_volume(fact, accounts, locations, ordered=False)
    short = fraud.short_interval_transactions(fact)
    return {
        "silver_risk_classification": fraud.classify_transactions(fact, accounts),
        "silver_business_hours_audit": fraud.business_hours_audit(fact),
        "silver_small_amount_bursts": fraud.small_amount_bursts(fact),
        "silver_weekend_transactions": fraud.weekend_transactions(fact),
        "silver_negative_balance_accounts": fraud.negative_balance_accounts(accounts),
        "silver_channel_volume": fraud.channel_volume(fact),
        "silver_short_interval_transactions": short,
        "gold_account_city_volume": reports.account_city_volume(fact, accounts, locations),
        "gold_approved_type_totals": reports.approved_type_totals(fact),
        "gold_account_city_share": reports.account_city_share(volume),
        "gold_critical_cases": fraud.critical_cases(short),
        "gold_city_ranking": reports.city_ranking(fact, locations),
        "gold_type_distribution": reports.type_distribution(fact),
        "gold_high_value_accounts": reports.high_value_accounts(fact),
        "gold_city_average_ticket": reports.city_average_ticket(fact, locations),
        "gold_channel_share": reports.channel_share(fact),
        "gold_monthly_trend": reports.monthly_trend(fact),
    }


# Written tables of one run, as (reported name, namespace, table).
RUN_TABLES = (
    ("bronze_transactions", "bronze", "transactions"),
    ("silver_locations", "silver", "locations"),
    ("silver_accounts", "silver", "accounts"),
    ("silver_transactions", "silver", "transactions"),
    ("dim_location", "gold", "dim_location"),
    ("dim_account", "gold", "dim_account"),
    ("fact_transactions", "gold", "fact_transactions"),
)


def run_feed_to_gold(
    feed: DataFrame, warehouse: Warehouse, quarantine: bool = True, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Raw feed to bronze, silver and gold in dependency order; publish the report views.

    Every step overwrites its tables, so a second run, or a run restarted
    after a stop, ends with the same tables.  Returns one row per written
    table with its row count.
    """
    spark = feed.sparkSession
    create_namespaces(spark)
    ingest_feed_to_bronze(feed, warehouse, loaded_at)
    build_silver_layer(spark, warehouse, quarantine=quarantine)
    publish_gold_star_schema(spark, warehouse)
    register_views(gold_views(spark, warehouse))
    counts = None
    for name, ns, table in RUN_TABLES:
        one = warehouse.read(spark, ns, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_ledger(
    customers: DataFrame,
    accounts: DataFrame,
    transfers: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Checked ledger load: fill omitted columns, check every rule, write accepted and rejected rows.

    Accepted rows replace ``ledger.customers``, ``ledger.accounts`` and
    ``ledger.transfers``; rejected rows go to ``ledger.rejected_<table>``
    with their reason.  In ``strict`` mode any rejection fails the load
    before one of these is replaced.  Returns one row per table with the
    accepted and rejected distinct rows.
    """
    from txlens.operators import ledger as ledger_ops
    from txlens.operators import ledger_checks

    accounts = ledger_ops.apply_account_defaults(accounts)
    transfers = ledger_ops.apply_transfer_defaults(transfers, loaded_at)
    short = {ledger_checks.CUSTOMERS: "customers", ledger_checks.ACCOUNTS: "accounts", ledger_checks.TRANSFERS: "transfers"}

    def store(df: DataFrame, name: str) -> DataFrame:
        # Checked rows of one table, stored once; accepted and rejected are split from it.
        return warehouse.write(df, "ledger", f"checked_{short[name]}")

    result = ledger_checks.load_ledger(customers, accounts, transfers, store=store)
    summary = result.summary()
    if strict:
        rejected = {r.table_name: r.rejected for r in summary.collect() if r.rejected}
        if rejected:
            raise ValidationError(f"ledger load rejected rows: {rejected}")
    for name, table in short.items():
        warehouse.write(result.accepted[name], "ledger", table)
        warehouse.write(result.rejected[name], "ledger", f"rejected_{table}")
    return summary


def reset_ledger(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the ledger's three typed tables, or empty them if they exist."""
    for table, schema in LEDGER_SCHEMAS.items():
        warehouse.write(spark.createDataFrame([], schema), "ledger", table)


def ledger_views(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Both ledger reports over the loaded tables, by their published names."""
    from txlens.operators import ledger as ledger_ops

    customers, accounts, transfers = (warehouse.read(spark, "ledger", table) for table in LEDGER_SCHEMAS)
    return {
        "customer_statement": ledger_ops.customer_statement(customers, accounts, transfers),
        "transfer_hours_audit": ledger_ops.transfer_hours_audit(transfers),
    }


def run_ledger_to_views(
    customers: DataFrame,
    accounts: DataFrame,
    transfers: DataFrame,
    warehouse: Warehouse,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Set up the ledger, load it through defaults and checks, and publish its views by name.

    Returns one row per table and view: ``relation``, ``rows`` and
    ``total_amount``, which is null where there is no amount and 0.00
    without rows.  A second run on the same input gives the same tables.
    """
    spark = customers.sparkSession
    reset_ledger(spark, warehouse)
    load_ledger(customers, accounts, transfers, warehouse, loaded_at=loaded_at)
    views = ledger_views(spark, warehouse)
    register_views(views)
    relations = {f"ledger_{table}": warehouse.read(spark, "ledger", table) for table in LEDGER_SCHEMAS} | views
    report = None
    for name, df in relations.items():
        amount = F.coalesce(F.sum("amount"), F.lit(0)) if "amount" in df.columns else F.lit(None)
        one = df.agg(F.count(F.lit(1)).alias("rows"), amount.cast("decimal(20,2)").alias("total_amount"))
        one = one.select(F.lit(name).alias("relation"), "rows", "total_amount")
        report = one if report is None else report.unionByName(one)
    return report
