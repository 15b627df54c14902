"""One-pass estimates: distinct accounts per city, amount quantiles per channel, top merchants.

All three are aggregate functions with a map-side partial step, so each
task reduces its rows to a small, mergeable summary before the shuffle and
a hot city, channel or merchant costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_accounts_per_city(
    transactions: DataFrame, locations: DataFrame, lg_config_k: int = 12
) -> DataFrame:
    """Estimated distinct accounts per city from an HLL sketch per city.

    With ``lg_config_k`` = 12 the relative standard error is about 1.6%;
    the sketch keeps exact coupons while a city has few accounts, so small
    cities come out exact.
    """
    per_city = transactions.join(locations.select("location_id", "city"), "location_id", "inner").groupBy("city")
    return per_city.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).cast("long").alias("approx_accounts")
    )


def approx_amount_quantiles_by_channel(
    transactions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of amount per channel from a Greenwald-Khanna summary.

    Each estimate is an amount of the group whose rank is within
    n / ``accuracy`` of the exact rank.
    """
    est = F.percentile_approx("amount", list(quantiles), accuracy)
    names = ["p" + str(round(q * 100)) for q in quantiles]
    grouped = transactions.groupBy("channel").agg(est.alias("_q"))
    return grouped.select(
        "channel", *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)]
    )


def approx_top_merchants(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most transactions, with their counts.

    Counts are exact: the per-merchant count is partially aggregated in
    every task, so one scan and a shuffle of at most (tasks x merchants)
    small rows suffice, and the top ``k`` is taken without a global sort.
    """
    counts = (
        transactions.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    return counts.orderBy(F.col("approx_count").desc(), F.col("merchant_id")).limit(k)
