"""Fraud and audit rules over silver transactions and accounts.

Thresholds, hours and labels live in frozen dataclasses with the bank's
rules as defaults, so a caller can tune a rule without touching its code.
Rules that look at an account's recent history share one ordering: ts
ascending with nulls first, then transaction_id, then amount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.calendar import DEFAULT_CALENDAR, BankingCalendar, clock_seconds, elapsed, seconds_of_day, time_of_day
from txlens.functions.formatting import half_up_divide
from txlens.operators.sequence import exists_name, prev_name, with_previous_rows

HISTORY_ORDER = ["ts", "transaction_id", "amount"]

# Status labels of the risk classification, highest priority first.
SUSPICIOUS = "SUSPEITO"
CARD_TEST = "Teste de Cartão"
HIGH_VALUE = "Alto Valor"
REGULAR = "Regular"

# Labels of the burst rule.
BURST = "Suspeita de Ataque de Esteira"
NORMAL = "Normal"

# Day names of the weekend report.
SATURDAY = "Sábado"
SUNDAY = "Domingo"


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the rule-based risk label; the first matching rule wins.

    1. SUSPEITO: logins > ``late_logins``, time of day within
       ``late_from``..``late_to`` inclusive, amount > ``late_amount``.
    2. Teste de Cartão: logins > ``card_test_logins``, amount < ``card_test_amount``.
    3. Alto Valor: amount > ``high_value``.
    4. Regular otherwise.
    """

    late_logins: int = 1
    late_from: str = "16:00:00"
    late_to: str = "18:50:00"
    late_amount: str = "200.00"
    card_test_logins: int = 2
    card_test_amount: str = "60.00"
    high_value: str = "10000"

    def label(self, logins: Column, ts: Column, amount: Column) -> Column:
        secs = seconds_of_day(ts)
        late = (
            (logins > self.late_logins)
            & secs.between(clock_seconds(self.late_from), clock_seconds(self.late_to))
            & (amount > F.lit(self.late_amount).cast("decimal(12,2)"))
        )
        card_test = (logins > self.card_test_logins) & (
            amount < F.lit(self.card_test_amount).cast("decimal(12,2)")
        )
        high = amount > F.lit(self.high_value).cast("decimal(12,2)")
        # A null operand makes its rule fail: when() treats null as false.
        return (
            F.when(late, F.lit(SUSPICIOUS))
            .when(card_test, F.lit(CARD_TEST))
            .when(high, F.lit(HIGH_VALUE))
            .otherwise(F.lit(REGULAR))
        )


@dataclass(frozen=True)
class BurstRule:
    """A burst of small payments: within a frame of the row and up to ``frame - 1``
    rows before it, more than ``min_count - 1`` transactions spanning under
    ``max_hours`` whole hours with a mean amount under ``max_avg``."""

    frame: int = 5
    min_count: int = 4
    max_hours: int = 120
    max_avg: str = "10"


@dataclass(frozen=True)
class ShortIntervalRule:
    """A transaction under ``max_minutes`` after the account's previous one;
    ``frame`` bounds the recent-frequency count."""

    max_minutes: int = 60
    frame: int = 5


DEFAULT_RULES = RiskRules()
DEFAULT_BURST = BurstRule()
DEFAULT_SHORT = ShortIntervalRule()


def classify_transactions(transactions: DataFrame, accounts: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Each transaction of a known account with its account's login maximum and a risk status.

    Inner join on account_id; newest first, missing times last.
    """
    joined = transactions.join(accounts.select("account_id", "login_attempts"), "account_id", "inner")
    return joined.orderBy(F.col("ts").desc_nulls_last()).select(
        "account_id",
        "login_attempts",
        "amount",
        time_of_day("ts").alias("time_of_day"),
        "transaction_type",
        rules.label(F.col("login_attempts"), F.col("ts"), F.col("amount")).alias("status"),
    )


def business_hours_audit(transactions: DataFrame, calendar: BankingCalendar = DEFAULT_CALENDAR, ts: str = "ts") -> DataFrame:
    """Rows made outside banking hours, on a weekend or on a holiday; all columns unchanged."""
    return transactions.filter(calendar.out_of_hours(F.col(ts)))


def weekend_transactions(transactions: DataFrame) -> DataFrame:
    """Saturday and Sunday transactions with the day's name."""
    dow = F.dayofweek("ts")  # Sunday = 1, Saturday = 7
    return transactions.filter(dow.isin(1, 7)).select(
        "account_id",
        "ts",
        F.when(dow == 7, F.lit(SATURDAY)).when(dow == 1, F.lit(SUNDAY)).alias("day_name"),
    )


def negative_balance_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose balance (the largest readable one) is below zero."""
    return accounts.filter(F.col("balance") < 0).select("account_id", "balance")


def channel_volume(transactions: DataFrame) -> DataFrame:
    """Per exact channel text: non-null channel count and amount total, largest total first.

    Counting the channel column makes the null group show 0.
    """
    return (
        transactions.groupBy("channel")
        .agg(F.count("channel").alias("tx_count"), F.sum("amount").alias("total_amount"))
        .orderBy(F.col("total_amount").desc_nulls_last())
    )


def account_history(transactions: DataFrame, depth: int = 5, ties: tuple[str, ...] = ()) -> DataFrame:
    """Transactions with the previous ``depth`` transactions of their account attached; ``ties`` orders equal ones further."""
    return with_previous_rows(
        transactions,
        key="account_id",
        order=[*HISTORY_ORDER, *ties],
        carry=["ts", "amount", "transaction_id"],
        depth=depth,
    )


def _frame(k: int, column: str) -> Column:
    """``column`` of the k-th row of the frame (0 = the row itself)."""
    return F.col(column) if k == 0 else F.col(prev_name(k, column))


def _exists(k: int) -> Column:
    return F.lit(True) if k == 0 else F.col(exists_name(k))


def burst_columns(rule: BurstRule = DEFAULT_BURST) -> dict[str, Column]:
    """Burst measures over a history frame (needs ``account_history`` with depth >= frame - 1)."""
    ks = range(rule.frame)
    block_start = F.least(*[_frame(k, "ts") for k in ks]) if rule.frame > 1 else F.col("ts")
    amounts = [_frame(k, "amount") for k in ks]
    total = sum((F.coalesce(a, F.lit(0)).cast("decimal(18,2)") for a in amounts), F.lit(0).cast("decimal(18,2)"))
    n_amounts = sum((a.isNotNull().cast("int") for a in amounts), F.lit(0))
    tx_count = sum(
        ((_exists(k) & _frame(k, "transaction_id").isNotNull()).cast("long") for k in ks),
        F.lit(0).cast("long"),
    )
    span = elapsed("HOUR", block_start, F.col("ts"))
    # The rounded mean is under the limit when the exact one is more than half a millionth under it, which needs no division.
    limit = F.lit(rule.max_avg).cast("decimal(14,6)") - F.lit("0.0000005").cast("decimal(7,7)")
    status = F.when(
        (tx_count > rule.min_count - 1)
        & (span < rule.max_hours)
        & (total < n_amounts * limit),
        F.lit(BURST),
    ).otherwise(F.lit(NORMAL))
    return {
        "block_start": block_start,
        "total_amount": total,
        "amounts": n_amounts,
        "tx_count": tx_count,
        "span_hours": span.cast("long"),
        "status": status,
    }


def small_amount_bursts(transactions: DataFrame, rule: BurstRule = DEFAULT_BURST, history: DataFrame | None = None) -> DataFrame:
    """Label every transaction by whether it ends a burst of small payments; nothing is filtered."""
    hist = history if history is not None else account_history(transactions, depth=max(rule.frame - 1, 1))
    measures = [column.alias(name) for name, column in burst_columns(rule).items()]
    # The mean names its total many times, so the total is a column of its own before.
    return hist.select("account_id", "transaction_id", "ts", "amount", *measures).select(
        "account_id",
        "transaction_id",
        "ts",
        "amount",
        "block_start",
        half_up_divide("total_amount", "amounts", 6).cast("decimal(14,6)").alias("avg_amount"),
        "tx_count",
        "span_hours",
        "status",
    )


def short_interval_columns(rule: ShortIntervalRule = DEFAULT_SHORT) -> dict[str, Column]:
    """Short-interval measures over a history frame (needs depth >= frame).

    A row is kept when its previous row's time is known.  Because null
    times sort first, kept rows form a suffix of each account's history, so
    the count over the kept rows equals the count of kept rows among the
    row and its ``frame - 1`` predecessors.
    """
    prev_ts = F.when(F.col(exists_name(1)), F.col(prev_name(1, "ts")))

    def kept(k: int) -> Column:
        return _exists(k) & F.col(exists_name(k + 1)) & F.col(prev_name(k + 1, "ts")).isNotNull()

    tx_count = sum((kept(k).cast("long") for k in range(rule.frame)), F.lit(0).cast("long"))
    gap = elapsed("MINUTE", prev_ts, F.col("ts")).cast("long")
    return {"prev_ts": prev_ts, "tx_count": tx_count, "gap_minutes": gap}


def short_interval_flags(history: DataFrame, rule: ShortIntervalRule = DEFAULT_SHORT) -> DataFrame:
    """History rows with ``tx_count``, ``gap_minutes`` and ``short_interval`` (never null)."""
    cols = short_interval_columns(rule)
    return history.withColumns(
        {
            "tx_count": cols["tx_count"],
            "gap_minutes": cols["gap_minutes"],
        }
    ).withColumn(
        "short_interval",
        F.coalesce(cols["prev_ts"].isNotNull() & (F.col("gap_minutes") < rule.max_minutes), F.lit(False)),
    )


def short_intervals(
    transactions: DataFrame, rule: ShortIntervalRule = DEFAULT_SHORT, history: DataFrame | None = None
) -> DataFrame:
    """Transactions made under ``max_minutes`` after the account's previous one, with a recent-frequency count."""
    hist = history if history is not None else account_history(transactions, depth=rule.frame)
    return short_interval_flags(hist, rule).filter("short_interval").select(
        "account_id", "amount", "transaction_id", "ts", "tx_count", "gap_minutes"
    )


def short_interval_transactions(
    transactions: DataFrame, rule: ShortIntervalRule = DEFAULT_SHORT, history: DataFrame | None = None
) -> DataFrame:
    """The short intervals sorted by account, then newest first."""
    return short_intervals(transactions, rule, history).orderBy(
        F.col("account_id").asc_nulls_first(), F.col("ts").desc_nulls_last()
    )


def critical_cases(short_intervals: DataFrame) -> DataFrame:
    """The short-interval rows with the gap before the count, same order."""
    return short_intervals.select("account_id", "amount", "transaction_id", "ts", "gap_minutes", "tx_count").orderBy(
        F.col("account_id").asc_nulls_first(), F.col("ts").desc_nulls_last()
    )


def transaction_risk_flags(
    transactions: DataFrame,
    accounts: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    calendar: BankingCalendar = DEFAULT_CALENDAR,
    burst: BurstRule = DEFAULT_BURST,
    short: ShortIntervalRule = DEFAULT_SHORT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per transaction with every rule: risk label, off-hours, burst and short-interval flags.

    All rules are evaluated on one pass over the account history, so the
    transactions are sorted once.  ``label`` is null for a transaction
    whose account is unknown; the three flags are never null.  Columns named
    in ``keep`` are passed on, and order transactions that tie in time, id and
    amount.
    """
    depth = max(burst.frame - 1, short.frame, 1)
    hist = account_history(transactions, depth=depth, ties=keep)
    b = burst_columns(burst)
    s = short_interval_columns(short)
    flagged = hist.select(
        *transactions.columns,
        F.coalesce(calendar.out_of_hours(F.col("ts")), F.lit(False)).alias("off_hours"),
        (b["status"] == F.lit(BURST)).alias("burst"),
        F.coalesce(s["prev_ts"].isNotNull() & (s["gap_minutes"] < short.max_minutes), F.lit(False)).alias(
            "short_interval"
        ),
    )
    logins = accounts.select("account_id", F.col("login_attempts").alias("_logins"), F.lit(True).alias("_known"))
    with_acct = flagged.join(logins, "account_id", "left")
    label = F.when(F.col("_known"), rules.label(F.col("_logins"), F.col("ts"), F.col("amount")))
    return with_acct.select(
        "transaction_id",
        "account_id",
        "ts",
        "amount",
        label.alias("label"),
        "off_hours",
        "burst",
        "short_interval",
        *keep,
    )


def merchant_risk_profile(flags: DataFrame) -> DataFrame:
    """Per merchant: transactions, distinct accounts and the share of transactions that each rule caught."""
    caught = {
        "suspicious": F.col("label") == SUSPICIOUS,
        "card_test": F.col("label") == CARD_TEST,
        "high_value": F.col("label") == HIGH_VALUE,
        "off_hours": F.col("off_hours"),
        "burst": F.col("burst"),
        "short_interval": F.col("short_interval"),
    }
    # Accounts are counted per merchant after a first pass per pair, so a busy merchant's rows shrink before they meet.
    pairs = flags.groupBy("merchant_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(rule).alias(name) for name, rule in caught.items()]
    )
    total = F.sum("n")
    return pairs.groupBy("merchant_id").agg(
        total.alias("tx_count"),
        F.count("account_id").alias("accounts"),
        *[(F.sum(name) / total).alias(f"{name}_share") for name in caught],
    )


def account_risk_summary(flags: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: rows, rows per risk label and per flag, and the negative-balance flag."""
    per_account = flags.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("label") == SUSPICIOUS).alias("suspicious"),
        F.count_if(F.col("label") == CARD_TEST).alias("card_test"),
        F.count_if(F.col("label") == HIGH_VALUE).alias("high_value"),
        F.count_if("off_hours").alias("off_hours"),
        F.count_if("burst").alias("bursts"),
        F.count_if("short_interval").alias("short_intervals"),
    )
    negative = negative_balance_accounts(accounts).select("account_id", F.lit(True).alias("_neg"))
    return per_account.join(negative, "account_id", "left").select(
        "account_id",
        *[F.col(c).cast("long").alias(c) for c in
          ("tx_count", "suspicious", "card_test", "high_value", "off_hours", "bursts", "short_intervals")],
        F.coalesce("_neg", F.lit(False)).alias("negative_balance"),
    )


def rule_precision(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule: distinct transaction ids flagged, those with a label, those confirmed, and precision.

    ``labels`` holds (transaction_id, is_fraud), one row per id.  'any'
    counts ids flagged by at least one rule.  Precision is confirmed /
    with_outcome, null when no flagged id has a label.
    """
    rules = {
        SUSPICIOUS: F.col("label") == SUSPICIOUS,
        CARD_TEST: F.col("label") == CARD_TEST,
        HIGH_VALUE: F.col("label") == HIGH_VALUE,
        "off_hours": F.col("off_hours"),
        "burst": F.col("burst"),
        "short_interval": F.col("short_interval"),
    }
    any_rule = None
    for cond in rules.values():
        c = F.coalesce(cond, F.lit(False))
        any_rule = c if any_rule is None else (any_rule | c)
    rules["any"] = any_rule
    per_id = flags.groupBy("transaction_id").agg(
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(f"r{i}") for i, cond in enumerate(rules.values())]
    )
    joined = per_id.join(labels, "transaction_id", "left")
    stacked = joined.select(
        "transaction_id",
        "is_fraud",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("hit")) for i, name in enumerate(rules)])
        ).alias("r"),
    ).filter(F.col("r.hit") == 1)
    # One row per (rule, transaction id) after the per-id aggregate, so plain counts are distinct counts.
    agg = stacked.groupBy(F.col("r.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.col("is_fraud").isNotNull()).alias("with_outcome"),
        F.count_if(F.col("is_fraud") == 1).alias("confirmed"),
    )
    names = flags.sparkSession.createDataFrame([(n,) for n in rules], "rule string")
    return names.join(agg, "rule", "left").select(
        "rule",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("with_outcome", F.lit(0)).cast("long").alias("with_outcome"),
        F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"),
        F.try_divide(F.col("confirmed").cast("double"), F.when(F.col("with_outcome") > 0, F.col("with_outcome").cast("double"))).alias(
            "precision"
        ),
    )
