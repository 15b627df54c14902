"""Named jobs over a folder of delivered tables, one function per report or check.

Every function takes a SparkSession and the folder holding the tables
(``bank_feed.parquet``, ``ledger_*.parquet``, ``case_outcomes.parquet``) and
returns a lazy DataFrame with the job's result.  They are the entry points a
scheduler or a notebook calls; the operators they compose live in
``txlens.operators``.  Jobs that write layers live in ``txlens.plans.jobs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.operators import fraud, graph, ledger, ledger_checks, quality, reports, silver, sketches
from txlens.operators.bronze import bronze_transactions
from txlens.operators.bronze import stage_bronze as stage_bronze_op
from txlens.plans import jobs, typed_tables
from txlens.plans.layers import FeedLayers
from txlens.schemas import FEED_FIELDS
from txlens.session import materialize
from txlens.sources import tables
from txlens.sources.feed import raw_feed


def _layers(spark: SparkSession, folder: str) -> FeedLayers:
    return FeedLayers.from_folder(spark, folder)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return raw_feed(tables.read_table(spark, folder, tables.FEED))


def _ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.read_table(spark, folder, tables.LEDGER_CUSTOMERS),
        tables.read_table(spark, folder, tables.LEDGER_ACCOUNTS),
        tables.read_table(spark, folder, tables.LEDGER_TRANSFERS),
    )


# ---------------------------------------------------------------- raw feed quality


def feed_null_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells across the 16 CSV fields of the raw feed, before cleaning."""
    return quality.count_null_cells(_feed(spark, folder))


def feed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-record copies beyond the first in the raw feed (16 fields compared)."""
    return quality.count_duplicate_rows(_feed(spark, folder))


def feed_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed rows whose amount reads as a number below zero."""
    return quality.count_negative_amounts(_feed(spark, folder))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, null cells, duplicate records and negative amounts of the raw feed, as one row."""
    return quality.quality_report(_feed(spark, folder))


def drop_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose amount reads as a number at or above zero."""
    return quality.drop_negative_amounts(_feed(spark, folder).select(*FEED_FIELDS))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with none of the 16 fields missing."""
    return quality.drop_incomplete_rows(_feed(spark, folder).select(*FEED_FIELDS))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each feed record identical in all 16 fields."""
    return quality.drop_duplicate_rows(_feed(spark, folder).select(*FEED_FIELDS))


def stage_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row as text, stamped with its source file and the load time."""
    return stage_bronze_op(_feed(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows by whole days between event time and arrival."""
    return reports.late_arrival_profile(_feed(spark, folder))


# ---------------------------------------------------------------- silver


def build_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed silver transactions before the location back-fill."""
    return _layers(spark, folder).typed


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (IP, city) pairs of bronze with their location ids."""
    return _layers(spark, folder).locations


def build_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One silver account per account id with independent maxima."""
    return _layers(spark, folder).accounts


def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions with their location ids."""
    return _layers(spark, folder).transactions


# ---------------------------------------------------------------- fraud rules


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based risk status of every transaction of a known account, newest first."""
    layers = _layers(spark, folder)
    return fraud.classify_transactions(layers.transactions, layers.accounts)


def business_hours_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions outside banking hours, on weekends or on the December holidays."""
    return fraud.business_hours_audit(_layers(spark, folder).transactions)


def small_amount_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction labelled by whether it ends a burst of small payments."""
    return fraud.small_amount_bursts(_layers(spark, folder).transactions)


def weekend_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Saturday and Sunday transactions with the day's name."""
    return fraud.weekend_transactions(_layers(spark, folder).transactions)


def negative_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose largest readable balance is below zero."""
    return fraud.negative_balance_accounts(_layers(spark, folder).accounts)


def channel_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count and total per channel, largest total first."""
    return fraud.channel_volume(_layers(spark, folder).transactions)


def short_interval_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions under 60 minutes after the account's previous one."""
    return fraud.short_interval_transactions(_layers(spark, folder).transactions)


def critical_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The short-interval transactions with the gap before the count."""
    return fraud.critical_cases(short_interval_transactions(spark, folder))


def transaction_risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with all fraud rules: label, off-hours, burst and short-interval flags."""
    layers = _layers(spark, folder)
    return fraud.transaction_risk_flags(layers.transactions, layers.accounts)


def merchant_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, its transactions, accounts and the share that each fraud rule caught."""
    layers = _layers(spark, folder)
    flags = fraud.transaction_risk_flags(layers.transactions, layers.accounts, keep=("merchant_id",))
    return fraud.merchant_risk_profile(flags)


def account_balance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the spread of the balance seen at its transactions and the latest one."""
    return silver.account_balance_drift(_layers(spark, folder).bronze)


def account_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, transactions caught by each rule plus the negative-balance flag."""
    layers = _layers(spark, folder)
    flags = fraud.transaction_risk_flags(layers.transactions, layers.accounts)
    return fraud.account_risk_summary(flags, layers.accounts)


# ---------------------------------------------------------------- gold reports


def account_city_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Amount total per account and city, largest first."""
    layers = _layers(spark, folder)
    return reports.account_city_volume(layers.transactions, layers.accounts, layers.locations)


def approved_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Amount total per transaction type, positive totals only."""
    return reports.approved_type_totals(_layers(spark, folder).transactions)


def account_city_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each account-and-city total as a share of the grand total."""
    layers = _layers(spark, folder)
    volume = reports.account_city_volume(layers.transactions, layers.accounts, layers.locations, ordered=False)
    return reports.account_city_share(volume)


def account_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's total as a share of the grand total."""
    layers = _layers(spark, folder)
    volume = reports.account_city_volume(layers.transactions, layers.accounts, layers.locations, ordered=False)
    return reports.account_market_share(volume)


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked by amount total."""
    layers = _layers(spark, folder)
    return reports.city_ranking(layers.transactions, layers.locations)


def type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per transaction type and their share."""
    return reports.type_distribution(_layers(spark, folder).transactions)


def high_value_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose total is above the mean account total."""
    return reports.high_value_accounts(_layers(spark, folder).transactions)


def city_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount per city, rounded to cents."""
    layers = _layers(spark, folder)
    return reports.city_average_ticket(layers.transactions, layers.locations)


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per channel, null included, and their share."""
    return reports.channel_share(_layers(spark, folder).transactions)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and count per month with the previous month's volume."""
    return reports.monthly_trend(_layers(spark, folder).transactions)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per weekday, always seven rows."""
    return reports.weekday_profile(_layers(spark, folder).transactions)


def account_density_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: rows, first and last time, active days."""
    return reports.account_density_profile(_layers(spark, folder).transactions)


def monthly_city_channel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals by month, city and channel with subtotals and a grand total."""
    layers = _layers(spark, folder)
    return reports.monthly_city_channel_rollup(layers.transactions, layers.locations)


def device_sharing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by two or more accounts."""
    return reports.device_sharing_accounts(_layers(spark, folder).bronze)


# ---------------------------------------------------------------- ledger


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with the outgoing transfers of each account."""
    return ledger.customer_statement(*_ledger(spark, folder))


def transfer_hours_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger transfers outside banking hours, on weekends or on the December holidays."""
    return ledger.transfer_hours_audit(tables.read_table(spark, folder, tables.LEDGER_TRANSFERS))


def ledger_account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger account: transfers sent and received."""
    _, accounts, transfers = _ledger(spark, folder)
    return ledger.ledger_account_flows(accounts, transfers)


def check_ledger_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids that are null or carried by several rows."""
    return ledger_checks.check_ledger_primary_keys(*_ledger(spark, folder))


def check_tax_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids shared by several customers."""
    customers, _, _ = _ledger(spark, folder)
    return ledger_checks.check_tax_id_unique(customers)


def check_ledger_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger references naming a missing customer or account."""
    return ledger_checks.check_ledger_foreign_keys(*_ledger(spark, folder))


def check_ledger_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger texts longer than their declared lengths."""
    return ledger_checks.check_ledger_domains(*_ledger(spark, folder))


# ---------------------------------------------------------------- graphs, sketches, learning


def shared_device_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of accounts connected through shared devices."""
    return graph.shared_device_account_groups(_layers(spark, folder).bronze)


def transfer_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts grouped by transfers in either direction."""
    _, accounts, transfers = _ledger(spark, folder)
    return graph.transfer_network_components(accounts, transfers)


def approx_distinct_accounts_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per city."""
    layers = _layers(spark, folder)
    return sketches.approx_distinct_accounts_per_city(layers.transactions, layers.locations)


def approx_amount_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amount per channel."""
    return sketches.approx_amount_quantiles_by_channel(_layers(spark, folder).transactions)


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 merchants with the most transactions."""
    return sketches.approx_top_merchants(_layers(spark, folder).transactions)


# ---------------------------------------------------------------- layer-writing jobs


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped at each cleaning stage and in silver."""
    return quality.layer_reconciliation(_feed(spark, folder))
