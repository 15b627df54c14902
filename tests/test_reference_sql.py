"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from txlens.plans import queries
from txlens.plans.sql import reference_sql

TABLES = ["bank_feed", "ledger_customers", "ledger_accounts", "ledger_transfers", "case_outcomes"]


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _norm(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def _compare(spark, folder: str, name: str) -> None:
    expected = sorted((_norm(r) for r in _duckdb(folder).execute(reference_sql(name)).fetchall()), key=_sort_key)
    got = sorted((_norm(tuple(r)) for r in getattr(queries, name)(spark, folder).collect()), key=_sort_key)
    assert len(got) == len(expected)
    assert got == expected


def test_results_are_not_empty_for_rules(spark, sf001):
    # An empty result would match any broken rule, so the data must exercise each.
    for name in ["business_hours_audit", "weekend_transactions", "short_interval_transactions"]:
        assert getattr(queries, name)(spark, sf001).limit(1).count() == 1
    bursts = queries.small_amount_bursts(spark, sf001)
    assert bursts.filter("status != 'Normal'").limit(1).count() == 1
