"""Physical plans: no Python outside the history pass, no one-partition shuffle of transaction rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txlens.operators import fraud, quality
from txlens.operators.bronze import stamp_records
from txlens.plans import queries
from txlens.schemas import FEED_FIELDS
from txlens.session import materialize

# Jobs whose output has one row per transaction or per account.
ROW_LEVEL_JOBS = [
    "classify_transactions",
    "business_hours_audit",
    "small_amount_bursts",
    "short_interval_transactions",
    "transaction_risk_flags",
    "account_city_share",
    "account_market_share",
    "high_value_accounts",
    "account_density_profile",
    "resolve_locations",
    "build_locations",
    "city_ranking",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_no_single_partition_exchange_of_rows(spark, sf001, name):
    assert not _windows_in_one_task(_plan(getattr(queries, name)(spark, sf001)))


def _windows_in_one_task(plan: str) -> list[str]:
    """Windows fed by a single-partition exchange, but for those over one row per partition."""
    lines, found = plan.splitlines(), []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = next((p for p in reversed(lines[:i]) if "Sort [" not in p), "")
            if "Window [" in above and "_part#" not in above:
                found.append(above)
    return found


def test_a_window_over_all_rows_is_found(spark):
    rows = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _windows_in_one_task(_plan(rows))


def test_bronze_and_report_need_no_shuffle_of_stored_record_groups(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bank_feed.parquet").select(*FEED_FIELDS, "source_file")
    groups = materialize(quality.record_groups(feed), "test-groups")
    assert "Exchange" not in _plan(stamp_records(quality.surviving_records(groups)))
    assert "Exchange" not in _plan(quality.rejected_rows(feed, groups))
    assert "hashpartitioning" not in _plan(quality.report_groups(groups))


@pytest.mark.parametrize("name", ["classify_transactions", "business_hours_audit", "account_city_volume", "monthly_trend"])
def test_no_python_in_plain_reports(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_bursts_are_found_without_computing_every_mean(spark, sf001):
    bursts = queries.small_amount_bursts(spark, sf001).filter(F.col("status") == fraud.BURST)
    conditions = [line for line in _plan(bursts).splitlines() if "Filter" in line and "_exists" in line]
    assert conditions and not [c for c in conditions if " / " in c or " % " in c]


def test_feed_scan_prunes_columns(spark, sf001):
    df = queries.feed_negative_amounts(spark, sf001)
    plan = _plan(df)
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "transaction_amount" in scan and "customer_occupation" not in scan
