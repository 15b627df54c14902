"""Merchant and balance profiles on rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

from txlens.operators import fraud, silver


def test_merchant_risk_profile(spark):
    flags = spark.createDataFrame(
        [("M1", "A", fraud.SUSPICIOUS, True, False, False), ("M1", "A", None, False, False, True),
         ("M1", "B", fraud.CARD_TEST, False, True, False), ("M1", None, fraud.HIGH_VALUE, True, False, False),
         (None, "B", None, False, False, False)],
        "merchant_id string, account_id string, label string, off_hours boolean, burst boolean, short_interval boolean",
    )
    rows = {r[0]: tuple(r)[1:] for r in fraud.merchant_risk_profile(flags).collect()}
    assert rows == {"M1": (4, 2, 0.25, 0.25, 0.25, 0.5, 0.25, 0.25), None: (1, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}


def test_account_balance_drift(spark):
    bronze = spark.createDataFrame(
        [("A", "T1", "10.00", "2023-01-01 10:00:00"), ("A", "T2", "-5.50", "2023-01-02 10:00:00"),
         ("A", "T3", "7.25", "2023-01-02 10:00:00"), ("A", "T4", "99.00", "2023-02-30 10:00:00"), ("B", "T5", "x", "2023-01-01 10:00:00")],
        "account_id string, transaction_id string, account_balance string, transaction_date string",
    )
    rows = sorted(tuple(r) for r in silver.account_balance_drift(bronze).collect())
    assert rows == [("A", D("-5.50"), D("99.00"), D("104.50"), D("7.25")), ("B", None, None, None, None)]
