"""Approximate, graph and learning jobs against exact or brute-force answers on the feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from txlens.plans import queries
from txlens.plans.layers import FeedLayers


def test_distinct_accounts_per_city_within_tolerance(spark, sf001):
    layers = FeedLayers.from_folder(spark, sf001)
    exact = {
        r.city: r.n
        for r in layers.transactions.join(layers.locations, "location_id")
        .groupBy("city")
        .agg(F.count_distinct("account_id").alias("n"))
        .collect()
    }
    approx = {r.city: r.approx_accounts for r in queries.approx_distinct_accounts_per_city(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for city, n in exact.items():
        if n <= 100:
            assert approx[city] == n
    close = sum(abs(approx[c] - n) <= 0.1 * n for c, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_quantiles_are_amounts_with_close_ranks(spark, sf001):
    layers = FeedLayers.from_folder(spark, sf001)
    amounts = {}
    for r in layers.transactions.select("channel", "amount").collect():
        if r.amount is not None:
            amounts.setdefault(r.channel, []).append(r.amount)
    for r in queries.approx_amount_quantiles_by_channel(spark, sf001).collect():
        values = sorted(amounts.get(r.channel, []))
        n = len(values)
        if n == 0:
            assert r.p50 is None
            continue
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_merchants_cover_heavy_hitters(spark, sf001):
    t = FeedLayers.from_folder(spark, sf001).transactions
    n = t.count()
    exact = {r.merchant_id: r["count"] for r in t.filter("merchant_id is not null").groupBy("merchant_id").count().collect()}
    top = {r.merchant_id: r.approx_count for r in queries.approx_top_merchants(spark, sf001).collect()}
    assert len(top) <= 20
    for m, c in exact.items():
        if c > n / 20:
            assert m in top
    for m, est in top.items():
        assert exact[m] <= est <= exact[m] + 0.001 * n


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_shared_device_groups_match_brute_force(spark, sf001):
    bronze = FeedLayers.from_folder(spark, sf001).bronze
    uses = {(r.account_id, r.device_id) for r in bronze.select("account_id", "device_id").collect()}
    by_device = {}
    for a, d in uses:
        by_device.setdefault(d, []).append(a)
    pairs = [(accts[0], other) for accts in by_device.values() for other in accts[1:]]
    pairs += [(a, a) for a, _ in uses]
    root = _components(pairs)
    groups = {}
    for a, r in root.items():
        groups.setdefault(r, set()).add(a)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            devices = {d for a, d in uses if a in members}
            for a in members:
                expected[a] = (min(members), len(members), len(devices))
    got = {r.account_id: (r.group_id, r.group_size, r.devices) for r in queries.shared_device_account_groups(spark, sf001).collect()}
    assert got == expected and got


def test_transfer_components_match_brute_force(spark, sf001):
    got = {r.account_id: (r.component_id, r.component_size) for r in queries.transfer_network_components(spark, sf001).collect()}
    accounts = spark.read.parquet(f"{sf001}/ledger_accounts.parquet")
    transfers = spark.read.parquet(f"{sf001}/ledger_transfers.parquet")
    nodes = {r.account_id for r in accounts.collect()}
    pairs = []
    for r in transfers.collect():
        for x in (r.from_account_id, r.to_account_id):
            if x is not None:
                nodes.add(x)
        if r.from_account_id is not None and r.to_account_id is not None:
            pairs.append((r.from_account_id, r.to_account_id))
    root = _components(pairs + [(x, x) for x in nodes])
    sizes = {}
    for x in nodes:
        sizes[root[x]] = sizes.get(root[x], 0) + 1
    assert got == {x: (root[x], sizes[root[x]]) for x in nodes}


def _reads_only(df, table: str) -> bool:
    """Whether a result comes from one stored table, so that nothing before it is done again."""
    files = df.inputFiles()
    return bool(files) and all(f"/{table}-" in f for f in files)
