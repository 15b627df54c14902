"""Gold reports and profiles over the fact table and its two dimensions.

Grand totals are one-row aggregates joined back with a broadcast, which is
safe because they have exactly one row; a window over the whole table
(``OVER ()``) would move every group into one task.  Windows without a
partition are used only over groups whose count is small by nature
(types, channels, months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.calendar import elapsed
from txlens.functions.formatting import half_up_divide, percent_string
from txlens.functions.parse import read_wallclock
from txlens.operators.keys import assign_ranks


def _with_grand_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``df`` with the sum of ``column`` over all rows as ``alias`` (one-row broadcast)."""
    total = df.agg(F.sum(column).alias(alias))
    return df.crossJoin(F.broadcast(total))


def account_city_volume(transactions: DataFrame, accounts: DataFrame, locations: DataFrame, ordered: bool = True) -> DataFrame:
    """Amount total per account and city name; rows without a known account or location drop out."""
    joined = transactions.join(accounts.select("account_id"), "account_id", "inner").join(
        locations.select("location_id", "city"), "location_id", "inner"
    )
    out = joined.groupBy("account_id", "city").agg(F.sum("amount").alias("total_amount"))
    out = out.select("account_id", "total_amount", "city")
    return out.orderBy(F.col("total_amount").desc_nulls_last()) if ordered else out


def approved_type_totals(transactions: DataFrame) -> DataFrame:
    """Amount total per transaction type, keeping the types whose total is above zero."""
    totals = transactions.groupBy("transaction_type").agg(F.sum("amount").alias("total_amount"))
    status = F.when(F.col("total_amount") > 0, F.lit("Aprovada")).otherwise(F.lit("Reprovada"))
    return totals.withColumn("status", status).filter(F.col("status") == "Aprovada")


def account_city_share(volume: DataFrame) -> DataFrame:
    """Each account-and-city total as a percent string of the grand total, city not shown."""
    with_total = _with_grand_total(volume, "total_amount", "_grand")
    return with_total.select(
        "account_id", "total_amount", percent_string("total_amount", "_grand").alias("market_share")
    )


def account_market_share(volume: DataFrame) -> DataFrame:
    """Each account's total over its cities as a percent string of the grand total."""
    per_account = volume.groupBy("account_id").agg(F.sum("total_amount").alias("total_amount"))
    with_total = _with_grand_total(per_account, "total_amount", "_grand")
    return with_total.select(
        "account_id",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        percent_string("total_amount", "_grand").alias("market_share"),
    )


def city_ranking(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Cities ranked by amount total; ties share a rank and leave a gap, null totals last."""
    totals = (
        transactions.join(locations.select("location_id", "city"), "location_id", "inner")
        .groupBy("city")
        .agg(F.sum("amount").alias("total_amount"))
    )
    ranked = assign_ranks(totals, "total_amount", "ranking")
    return ranked.withColumn("ranking", F.col("ranking").cast("int")).orderBy("ranking")


def _count_share(transactions: DataFrame, column: str) -> DataFrame:
    counts = transactions.groupBy(column).agg(F.count(F.lit(1)).alias("tx_count"))
    with_total = _with_grand_total(counts, "tx_count", "_all")
    return with_total.select(column, "tx_count", percent_string("tx_count", "_all").alias("percentage"))


def type_distribution(transactions: DataFrame) -> DataFrame:
    """Row count per transaction type and its share of all rows."""
    return _count_share(transactions, "transaction_type")


def channel_share(transactions: DataFrame) -> DataFrame:
    """Row count per channel, null channel included, and its share of all rows."""
    return _count_share(transactions, "channel")


def high_value_accounts(transactions: DataFrame) -> DataFrame:
    """Accounts whose total is strictly above the mean account total, rounded to cents first."""
    totals = transactions.groupBy("account_id").agg(F.sum("amount").alias("total_amount"))
    mean = totals.agg(
        half_up_divide(F.sum("total_amount"), F.count("total_amount"), 2).cast("decimal(21,2)").alias("mean_total")
    )
    return (
        totals.crossJoin(F.broadcast(mean))
        .filter(F.col("total_amount") > F.col("mean_total"))
        .orderBy(F.col("total_amount").desc())
    )


def city_average_ticket(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean amount per city, rounded half up to cents exactly, largest first."""
    per_city = (
        transactions.join(locations.select("location_id", "city"), "location_id", "inner")
        .groupBy("city")
        .agg(F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    )
    return per_city.select(
        "city", half_up_divide("_sum", "_n", 2).cast("decimal(11,2)").alias("avg_ticket")
    ).orderBy(F.col("avg_ticket").desc_nulls_last())


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Volume and count per 'yyyy-MM' with the previous present month's volume; null month first."""
    month = F.when(F.col("ts").isNotNull(), F.format_string("%04d-%02d", F.year("ts"), F.month("ts")))
    per_month = transactions.groupBy(month.alias("month")).agg(
        F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("tx_count")
    )
    prev = F.lag("volume").over(Window.orderBy(F.col("month").asc_nulls_first()))
    return per_month.withColumn("previous_volume", prev).orderBy(F.col("month").asc_nulls_first())


def weekday_profile(transactions: DataFrame) -> DataFrame:
    """Rows per weekday, Monday 0 to Sunday 6, always seven rows; null times not counted."""
    spark = transactions.sparkSession
    counts = (
        transactions.filter(F.col("ts").isNotNull())
        .groupBy(F.weekday("ts").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    full = days.join(F.broadcast(counts), "weekday", "left").select(
        "weekday", F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count")
    )
    with_total = _with_grand_total(full, "tx_count", "_all")
    return with_total.select("weekday", "tx_count", percent_string("tx_count", "_all").alias("percentage")).orderBy(
        "weekday"
    )


def account_density_profile(transactions: DataFrame) -> DataFrame:
    """Per account: rows, first and last time, and distinct active days."""
    return transactions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
    )


def monthly_city_channel_rollup(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Counts and totals by (month, city, channel) with subtotals per (month, city), month and overall.

    One aggregation with grouping sets; ``level`` tells a subtotal's null
    from a null in the data.
    """
    month = F.when(F.col("ts").isNotNull(), F.format_string("%04d-%02d", F.year("ts"), F.month("ts")))
    base = transactions.join(locations.select("location_id", "city"), "location_id", "inner").select(
        month.alias("month"), "city", "channel", "amount"
    )
    rolled = base.rollup("month", "city", "channel").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
    )
    # grouping_id bits (month, city, channel): 0 -> level 0, 1 -> 1, 3 -> 2, 7 -> 3.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "month", "city", "channel", "tx_count", "total_amount")


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Feed rows per whole days between event time and arrival, with their share of all rows."""
    event = read_wallclock("transaction_date")
    lag_days = elapsed("DAY", event, F.col("arrived_at").cast("timestamp_ntz"))
    counts = feed.groupBy(lag_days.cast("long").alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
    with_total = _with_grand_total(counts, "rows", "_all")
    return with_total.select(
        "lag_days", "rows", (F.col("rows") / F.col("_all")).cast("double").alias("late_share")
    )


def device_sharing_accounts(bronze: DataFrame) -> DataFrame:
    """Devices used by two or more accounts, with accounts, rows and first and last event time."""
    event = read_wallclock("transaction_date")
    # Two explicit levels: (device, account) first, so a device used on a
    # third of all rows is already reduced to one row per account per task.
    per_pair = bronze.groupBy("device_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(event).alias("first"), F.max(event).alias("last")
    )
    per_device = per_pair.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("n").alias("tx_rows"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return per_device.filter(F.col("accounts") >= 2)
