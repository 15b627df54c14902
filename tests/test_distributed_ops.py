"""Distributed operators against simple or brute-force definitions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from txlens.operators.graph import connected_components
from txlens.operators.keys import assign_ranks, assign_surrogate_keys
from txlens.operators.sequence import with_previous_rows, with_previous_rows_by_window


def _history_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2023, 1, 1)
    for i in range(n):
        # One hot account holds about a third of the rows; times repeat and some are null.
        acct = "HOT" if rng.random() < 0.35 else f"A{rng.randrange(40):02d}"
        when = None if rng.random() < 0.02 else base + dt.timedelta(minutes=rng.randrange(5000))
        amount = None if rng.random() < 0.02 else Decimal(rng.randrange(1, 5000)) / 100
        rows.append((f"T{i:05d}", acct, when, amount))
    return rows


def test_previous_rows_equal_per_key_window(spark):
    df = spark.createDataFrame(_history_rows(), "transaction_id string, account_id string, ts timestamp_ntz, amount decimal(10,2)")
    order = ["ts", "transaction_id", "amount"]
    carry = ["ts", "amount", "transaction_id"]
    fast = with_previous_rows(df, "account_id", order, carry, 5)
    slow = with_previous_rows_by_window(df, "account_id", order, carry, 5)
    cols = sorted(fast.columns)
    assert fast.select(cols).exceptAll(slow.select(cols)).count() == 0
    assert slow.select(cols).exceptAll(fast.select(cols)).count() == 0
    assert fast.count() == df.count()


def test_previous_rows_spread_a_hot_key_over_partitions(spark):
    df = spark.createDataFrame(_history_rows(), "transaction_id string, account_id string, ts timestamp_ntz, amount decimal(10,2)")
    out = with_previous_rows(df, "account_id", ["ts", "transaction_id"], ["ts"], 2)
    parts = out.filter("account_id = 'HOT'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_previous_rows_stay_in_the_jvm(spark):
    df = spark.createDataFrame(_history_rows(), "transaction_id string, account_id string, ts timestamp_ntz, amount decimal(10,2)")
    out = with_previous_rows(df, "account_id", ["ts", "transaction_id"], ["ts"], 2)
    assert "MapInPandas" not in out._jdf.queryExecution().executedPlan().toString()


def test_surrogate_keys_equal_row_number_at_any_partitioning(spark):
    rows = [(f"10.0.{i % 7}.{i % 11}", f"City{i % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "ip_address string, city string").distinct()
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("ip_address", "city")).cast("long"))
    for parts in (1, 3, 7):
        got = assign_surrogate_keys(df.repartition(parts), ["ip_address", "city"], key="id")
        assert got.exceptAll(expected.select(*got.columns)).count() == 0
        assert got.select("id").distinct().count() == df.count()


def test_ranks_equal_a_global_window_with_ties_and_nulls(spark):
    rng = random.Random(5)
    # A third of the rows tie on one value, others in small groups; some have none.
    totals = [Decimal(7) if i % 3 == 0 else None if i % 17 == 0 else Decimal(rng.randrange(150)) / 4 for i in range(600)]
    df = spark.createDataFrame([(f"City{i}", t) for i, t in enumerate(totals)], "city string, total decimal(12,2)")
    expected = {f"City{i}": 1 + sum(o is not None and (t is None or o > t) for o in totals) for i, t in enumerate(totals)}
    for parts in (1, 5):
        got = assign_ranks(df.repartition(parts), "total", "place").collect()
        assert len(got) == len(totals) and {r.city: r.place for r in got} == expected
    assert assign_ranks(df.limit(0), "total").collect() == []


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain needs several rounds
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {k: v for k, v in _union_find([(a, b) for a, b in edges if a != b]).items()}
    assert got == expected
