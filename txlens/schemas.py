"""Column lists and table schemas of every layer.

Names are the library's English snake_case names.  Raw and bronze fields
stay text; silver and gold carry the declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of one CSV record of the transaction export, in bronze order.
FEED_FIELDS = (
    "transaction_id",
    "account_id",
    "merchant_id",
    "device_id",
    "transaction_amount",
    "transaction_type",
    "transaction_date",
    "transaction_duration",
    "channel",
    "customer_age",
    "customer_occupation",
    "account_balance",
    "previous_transaction_date",
    "location",
    "ip_address",
    "login_attempts",
)

# CSV headers of the export, one per field above, in the same order.
FEED_HEADERS = (
    "TransactionID",
    "AccountID",
    "MerchantID",
    "DeviceID",
    "TransactionAmount",
    "TransactionType",
    "TransactionDate",
    "TransactionDuration",
    "Channel",
    "CustomerAge",
    "CustomerOccupation",
    "AccountBalance",
    "PreviousTransactionDate",
    "Location",
    "IP Address",
    "LoginAttempts",
)

RAW_FEED = T.StructType([T.StructField(name, T.StringType()) for name in FEED_FIELDS])

BRONZE = T.StructType(
    list(RAW_FEED.fields)
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

SILVER_LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

SILVER_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("login_attempts", T.IntegerType()),
        T.StructField("age", T.ShortType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("balance", T.DecimalType(15, 2)),
    ]
)

# Typed transactions before the location back-fill.
TYPED_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)

SILVER_TRANSACTIONS = T.StructType(
    list(TYPED_TRANSACTIONS.fields) + [T.StructField("location_id", T.LongType())]
)

TRANSACTION_COLUMNS = tuple(f.name for f in SILVER_TRANSACTIONS.fields)

LEDGER_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

LEDGER_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("balance", T.DecimalType(10, 2)),
        T.StructField("account_type", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

LEDGER_TRANSFERS = T.StructType(
    [
        T.StructField("transfer_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("transfer_type", T.StringType()),
        T.StructField("to_account_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("from_account_id", T.LongType()),
    ]
)


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
