"""Elapsed times do not depend on the session's time zone, also in the hour that a zone skips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from txlens.functions.calendar import elapsed
from txlens.operators import reports
from txlens.schemas import SILVER_TRANSACTIONS


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def transactions(spark, *times):
    data = [(f"T{i}", "A", D("2.00"), "M", "Debit", t, 1, "ATM", None) for i, t in enumerate(times)]
    return spark.createDataFrame(data, SILVER_TRANSACTIONS)


def test_whole_days_until_arrival(spark, zone):
    feed = spark.createDataFrame([("2023-03-11 02:30:00", dt.datetime(2023, 3, 12, 2, 30))], "transaction_date string, arrived_at timestamp_ntz")
    assert [r.lag_days for r in reports.late_arrival_profile(feed).collect()] == [1]


def test_elapsed_units_are_cut_towards_zero(spark):
    start = dt.datetime(2023, 1, 1)
    for seconds in (0, 59, 60, 3599, 3600, 86399, 86400, 400 * 86400 + 1):
        for sign in (1, -1):
            df = spark.createDataFrame([(start, start + sign * dt.timedelta(seconds=seconds))], "a timestamp_ntz, b timestamp_ntz")
            got = df.select(elapsed("MINUTE", "a", "b"), elapsed("HOUR", "a", "b"), elapsed("DAY", "a", "b")).first()
            assert tuple(got) == tuple(sign * (seconds // unit) for unit in (60, 3600, 86400))
