"""Bronze to silver: typed transactions, (IP, city) locations and accounts.

Each builder reads bronze once and is a projection plus one aggregate or
distinct, so Spark combines map-side before every shuffle: a hot account or
a record copied many times collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.parse import read_decimal, read_wallclock, read_whole
from txlens.operators.keys import assign_surrogate_keys


def typed_transactions(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze records typed into the eight transaction columns (plus ``keep``), before removing copies."""
    return bronze.select(
        F.col("transaction_id"),
        F.col("account_id"),
        read_decimal("transaction_amount", 10, 2).alias("amount"),
        F.col("merchant_id"),
        F.col("transaction_type"),
        read_wallclock("transaction_date").alias("ts"),
        read_whole("transaction_duration", low=0).alias("duration"),
        F.col("channel"),
        *keep,
    )


def build_transactions(bronze: DataFrame) -> DataFrame:
    """One row per distinct typed transaction.

    Text columns stay as delivered (case, spaces, accents).  amount is the
    trimmed text as decimal(10,2), rounded half up; ts is set only for an
    exact 'yyyy-MM-dd HH:mm:ss' real instant; duration is a whole number
    of seconds, null when unreadable, negative or beyond int.  Copies are
    removed after typing, so '12.5' and '12.50' merge, while a corrected
    record (same id, other amount) stays as a second row.
    """
    return typed_transactions(bronze).distinct()


def build_locations(bronze: DataFrame) -> DataFrame:
    """One row per distinct (ip_address, city) pair with a positive integer ``location_id``.

    Pairs compare as exact text.  Ids follow the (ip_address, city) order,
    so they are the same at any partition count and on every rerun.
    """
    pairs = bronze.select("ip_address", F.col("location").alias("city")).distinct()
    return assign_surrogate_keys(pairs, ["ip_address", "city"], key="location_id").select(
        "location_id", "ip_address", "city"
    )


def account_balance_drift(bronze: DataFrame) -> DataFrame:
    """Per account: smallest and largest balance seen at its transactions, their spread, and the latest one.

    Unreadable balances are ignored.  The latest balance is that of the
    newest transaction with a readable time; ties go to the larger id, then
    to the larger balance.
    """
    seen = bronze.select(
        "account_id",
        "transaction_id",
        read_decimal("account_balance", 15, 2).alias("balance"),
        read_wallclock("transaction_date").alias("ts"),
    )
    latest = F.max(F.when(F.col("balance").isNotNull() & F.col("ts").isNotNull(), F.struct("ts", "transaction_id", "balance")))
    low, high = F.min("balance"), F.max("balance")
    return seen.groupBy("account_id").agg(
        low.alias("min_balance"),
        high.alias("max_balance"),
        (high - low).cast("decimal(16,2)").alias("spread"),
        latest.getField("balance").alias("last_balance"),
    )


def build_accounts(bronze: DataFrame) -> DataFrame:
    """One row per account_id with the independent maximum of each attribute.

    Each value is the largest readable value over the account's rows, not
    the values of one row: logins as a whole number (so 10 beats 9), age
    within 0..255, occupation by code-point order, balance as
    decimal(15,2).  An account without a readable value gets null.
    """
    return bronze.groupBy("account_id").agg(
        F.max(read_whole("login_attempts")).alias("login_attempts"),
        F.max(read_whole("customer_age", low=0, high=255)).cast("smallint").alias("age"),
        F.max("customer_occupation").alias("occupation"),
        F.max(read_decimal("account_balance", 15, 2)).alias("balance"),
    )


def transaction_locations(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """(transaction_id, location_id): the smallest location id among a transaction's bronze rows."""
    seen = bronze.select(
        "transaction_id", "ip_address", F.col("location").alias("city")
    ).distinct()
    return (
        seen.join(locations, ["ip_address", "city"], "inner")
        .groupBy("transaction_id")
        .agg(F.min("location_id").alias("location_id"))
    )


def resolve_locations(transactions: DataFrame, bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver transactions: every typed transaction plus the location id of its IP and city.

    Transactions are matched to their bronze rows by transaction_id and to
    locations by (ip_address, city) with plain equality; the smallest
    matching id wins, and a transaction with no match keeps a null id.
    """
    ids = transaction_locations(bronze, locations)
    return transactions.join(ids, "transaction_id", "left").select(
        "transaction_id",
        "account_id",
        "amount",
        "merchant_id",
        "transaction_type",
        "ts",
        "duration",
        "channel",
        "location_id",
    )


def silver_tables(bronze: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(locations, accounts, transactions) built from one bronze frame."""
    locations = build_locations(bronze)
    accounts = build_accounts(bronze)
    transactions = resolve_locations(build_transactions(bronze), bronze, locations)
    return locations, accounts, transactions
