"""Hand-derived boundary cases of the fraud rules, audits and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from txlens.operators import fraud, ledger, reports, silver
from txlens.schemas import SILVER_TRANSACTIONS, TYPED_TRANSACTIONS

D = Decimal


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def tx_frame(spark, rows):
    """Silver transactions from (id, account, amount, ts[, channel, type, location_id]) tuples."""
    full = []
    for r in rows:
        tid, acct, amount, when = r[:4]
        channel = r[4] if len(r) > 4 else "ATM"
        ttype = r[5] if len(r) > 5 else "Debit"
        loc = r[6] if len(r) > 6 else 1
        full.append((tid, acct, D(amount) if amount is not None else None, "M001", ttype, ts(when), 10, channel, loc))
    return spark.createDataFrame(full, SILVER_TRANSACTIONS)


def accounts_frame(spark, rows):
    return spark.createDataFrame(
        [(a, l, 30, "Doctor", D(b) if b is not None else None) for a, l, b in rows],
        "account_id string, login_attempts int, age smallint, occupation string, balance decimal(15,2)",
    )


def statuses(df):
    return [r.status for r in df.collect()]


def test_risk_label_time_window_is_inclusive(spark):
    t = tx_frame(spark, [("T1", "A", "200.01", "2023-01-02 16:00:00"), ("T2", "A", "200.01", "2023-01-02 18:50:00"),
                         ("T3", "A", "200.01", "2023-01-02 15:59:59"), ("T4", "A", "200.01", "2023-01-02 18:50:01")])
    a = accounts_frame(spark, [("A", 2, "0")])
    got = {r.time_of_day: r.status for r in fraud.classify_transactions(t, a).collect()}
    assert got == {"16:00:00": "SUSPEITO", "18:50:00": "SUSPEITO", "15:59:59": "Regular", "18:50:01": "Regular"}


@pytest.mark.parametrize(
    "logins,amount,expected",
    [(2, "200.00", "Regular"), (1, "500.00", "Regular"), (3, "59.99", "Teste de Cartão"), (3, "60.00", "Regular"),
     (2, "59.99", "Regular"), (1, "10000.00", "Regular"), (1, "10000.01", "Alto Valor"), (2, "20000.00", "SUSPEITO"),
     (None, "20000.00", "Alto Valor")],
)
def test_risk_label_thresholds(spark, logins, amount, expected):
    t = tx_frame(spark, [("T1", "A", amount, "2023-01-02 17:00:00")])
    a = accounts_frame(spark, [("A", logins, "0")])
    assert statuses(fraud.classify_transactions(t, a)) == [expected]


def test_risk_label_null_time_has_null_time_of_day(spark):
    t = tx_frame(spark, [("T1", "A", "5.00", None)])
    a = accounts_frame(spark, [("A", 5, "0")])
    row = fraud.classify_transactions(t, a).collect()[0]
    assert row.time_of_day is None and row.status == "Teste de Cartão"


def test_business_hours_boundaries_and_holidays(spark):
    t = tx_frame(spark, [("A", "X", "1", "2022-12-19 08:59:59"), ("B", "X", "1", "2022-12-19 09:00:00"),
                         ("C", "X", "1", "2022-12-19 16:00:00"), ("D", "X", "1", "2022-12-19 16:00:01"),
                         ("E", "X", "1", "2022-12-24 12:00:00"), ("F", "X", "1", "2022-12-26 12:00:00"),
                         ("G", "X", "1", "2023-12-26 12:00:00"), ("H", "X", "1", None)])
    got = sorted(r.transaction_id for r in fraud.business_hours_audit(t).collect())
    assert got == ["A", "D", "E", "F"]


def test_weekend_names(spark):
    t = tx_frame(spark, [(d, "X", "1", f"2022-12-{d} 12:00:00") for d in ("23", "24", "25", "26")])
    got = sorted((r.ts.day, r.day_name) for r in fraud.weekend_transactions(t).collect())
    assert got == [(24, "Sábado"), (25, "Domingo")]


def _bursts(spark, rows):
    t = tx_frame(spark, rows)
    return {r.transaction_id: r for r in fraud.small_amount_bursts(t).collect()}


def test_burst_span_boundary(spark):
    inside = _bursts(spark, [("T1", "A", "9.99", "2023-01-01 00:00:00"), ("T2", "A", "9.99", "2023-01-02 00:00:00"),
                             ("T3", "A", "9.99", "2023-01-03 00:00:00"), ("T4", "A", "9.99", "2023-01-05 23:59:59")])
    assert inside["T4"].status == fraud.BURST and inside["T4"].span_hours == 119
    outside = _bursts(spark, [("T1", "A", "9.99", "2023-01-01 00:00:00"), ("T2", "A", "9.99", "2023-01-02 00:00:00"),
                              ("T3", "A", "9.99", "2023-01-03 00:00:00"), ("T4", "A", "9.99", "2023-01-06 00:00:00")])
    assert all(r.status == fraud.NORMAL for r in outside.values())


def test_burst_mean_and_frame(spark):
    hourly = lambda amounts: [(f"T{i}", "A", a, f"2023-01-01 {i:02d}:00:00") for i, a in enumerate(amounts)]
    assert all(r.status == fraud.NORMAL for r in _bursts(spark, hourly(["10.00"] * 4)).values())
    got = _bursts(spark, hourly(["1", "1", "1", "36"]))
    assert got["T3"].status == fraud.BURST and got["T3"].avg_amount == D("9.750000")
    got = _bursts(spark, hourly(["500", "1", "1", "1", "1", "1"]))
    assert [k for k, r in sorted(got.items()) if r.status == fraud.BURST] == ["T5"]


def test_burst_mean_is_compared_as_rounded(spark):
    t = tx_frame(spark, [(f"T{i}", "A", a, f"2023-01-01 {i:02d}:00:00") for i, a in enumerate(["6", "7", "7", None])])
    status = lambda limit: {
        r.transaction_id: (r.avg_amount, r.status)
        for r in fraud.small_amount_bursts(t, fraud.BurstRule(min_count=3, max_avg=limit)).collect()
    }
    at_limit, over_it = status("6.666667"), status("6.666668")
    assert at_limit["T2"] == at_limit["T3"] == (D("6.666667"), fraud.NORMAL)
    assert over_it["T2"] == over_it["T3"] == (D("6.666667"), fraud.BURST)


def test_burst_without_any_amount_is_normal(spark):
    got = _bursts(spark, [(f"T{i}", "A", None, f"2023-01-01 {i:02d}:00:00") for i in range(5)])
    assert {(r.avg_amount, r.status) for r in got.values()} == {(None, fraud.NORMAL)}


def test_short_interval_gaps_and_counts(spark):
    t = tx_frame(spark, [("T1", "A", "1", "2023-01-01 10:00:00"), ("T2", "A", "1", "2023-01-01 10:59:59"),
                         ("T3", "A", "1", "2023-01-01 11:59:59"), ("T4", "A", "1", "2023-01-01 12:00:29")])
    got = [(r.transaction_id, r.gap_minutes, r.tx_count) for r in fraud.short_interval_transactions(t).collect()]
    assert got == [("T4", 0, 3), ("T2", 59, 1)]


def test_short_interval_tie_break_by_id(spark):
    t = tx_frame(spark, [("T1", "A", "1", "2023-01-01 10:00:00"), ("T2", "A", "1", "2023-01-01 10:00:00")])
    got = [(r.transaction_id, r.gap_minutes, r.tx_count) for r in fraud.short_interval_transactions(t).collect()]
    assert got == [("T2", 0, 1)]


def test_short_interval_skips_null_times(spark):
    t = tx_frame(spark, [("T0", "A", "1", None), ("T1", "A", "1", "2023-01-01 10:00:00"),
                         ("T2", "A", "1", "2023-01-01 10:10:00")])
    got = [(r.transaction_id, r.tx_count) for r in fraud.short_interval_transactions(t).collect()]
    assert got == [("T2", 1)]


def test_negative_balance_uses_account_maximum(spark):
    bronze = spark.createDataFrame(
        [("X", "-5", "1", "30", "Clerk"), ("X", "10", "1", "30", "Clerk"), ("Y", "-5", "9", "30", "Clerk"),
         ("Y", "-2", "10", "30", "Clerk")],
        "account_id string, account_balance string, login_attempts string, customer_age string, customer_occupation string",
    )
    accounts = silver.build_accounts(bronze)
    neg = fraud.negative_balance_accounts(accounts).collect()
    assert [(r.account_id, r.balance) for r in neg] == [("Y", D("-2.00"))]
    assert {r.account_id: r.login_attempts for r in accounts.collect()}["Y"] == 10


def test_typing_merges_number_spellings(spark):
    fields = [f.name for f in TYPED_TRANSACTIONS.fields]
    bronze = spark.createDataFrame(
        [("T1", "A", "M", "D", amt, "Debit", "2023-01-01 10:00:00", "5", "ATM", "30", "Clerk", "1", "x", "City", "1.1.1.1", "1")
         for amt in ("1.0", "1.00", " 1 ")],
        ", ".join(f"{n} string" for n in [
            "transaction_id", "account_id", "merchant_id", "device_id", "transaction_amount", "transaction_type",
            "transaction_date", "transaction_duration", "channel", "customer_age", "customer_occupation",
            "account_balance", "previous_transaction_date", "location", "ip_address", "login_attempts"]),
    )
    typed = silver.build_transactions(bronze)
    assert typed.columns == fields and typed.count() == 1


def test_channel_counts_differ_on_null(spark):
    t = tx_frame(spark, [("T1", "A", "1", "2023-01-01 10:00:00", None), ("T2", "A", "1", "2023-01-01 11:00:00", None)])
    assert fraud.channel_volume(t).collect()[0].tx_count == 0
    assert reports.channel_share(t).collect()[0].tx_count == 2


def test_type_total_above_zero_only(spark):
    t = tx_frame(spark, [("T1", "A", "0.00", None, "ATM", "Reversal"), ("T2", "A", "0.01", None, "ATM", "Debit")])
    assert [r.transaction_type for r in reports.approved_type_totals(t).collect()] == ["Debit"]


def test_account_city_share_per_city(spark):
    volume = spark.createDataFrame(
        [("X", D("10"), "C1"), ("X", D("30"), "C2"), ("Y", D("60"), "C1")],
        "account_id string, total_amount decimal(20,2), city string",
    )
    assert sorted(r.market_share for r in reports.account_city_share(volume).collect()) == ["10.00%", "30.00%", "60.00%"]
    zero = spark.createDataFrame([("X", D("0"), "C1")], "account_id string, total_amount decimal(20,2), city string")
    assert reports.account_city_share(zero).collect()[0].market_share is None


def test_city_rank_ties_leave_gap(spark):
    locs = spark.createDataFrame([(1, "ip", "A"), (2, "ip", "B"), (3, "ip", "C")], "location_id long, ip_address string, city string")
    t = tx_frame(spark, [("T1", "X", "100", None, "ATM", "Debit", 1), ("T2", "X", "100", None, "ATM", "Debit", 2),
                         ("T3", "X", "50", None, "ATM", "Debit", 3)])
    assert sorted((r.city, r.ranking) for r in reports.city_ranking(t, locs).collect()) == [("A", 1), ("B", 1), ("C", 3)]


def test_type_shares_round_half_up(spark):
    t = tx_frame(spark, [("T0", "X", "1", None, "ATM", "Credit")] + [(f"T{i}", "X", "1", None, "ATM", "Debit") for i in range(1, 32)])
    got = {r.transaction_type: r.percentage for r in reports.type_distribution(t).collect()}
    assert got == {"Credit": "3.13%", "Debit": "96.88%"}


def test_high_value_mean_is_rounded_first(spark):
    t = tx_frame(spark, [("T1", "X", "10.00", None), ("T2", "Y", "10.01", None)])
    assert reports.high_value_accounts(t).count() == 0


def test_city_average_ticket_rounds_exactly(spark):
    locs = spark.createDataFrame([(1, "ip", "A")], "location_id long, ip_address string, city string")
    t = tx_frame(spark, [("T1", "X", "0.02", None), ("T2", "X", "0.03", None)])
    assert reports.city_average_ticket(t, locs).collect()[0].avg_ticket == D("0.03")


def test_monthly_trend_previous_present_month(spark):
    t = tx_frame(spark, [("T1", "X", "10.00", "2023-01-05 10:00:00"), ("T2", "X", "30.00", "2023-03-05 10:00:00")])
    got = [(r.month, r.previous_volume) for r in reports.monthly_trend(t).collect()]
    assert got == [("2023-01", None), ("2023-03", D("10.00"))]


def test_weekday_profile_has_seven_rows(spark):
    t = tx_frame(spark, [("T1", "X", "1", "2023-01-02 10:00:00")])
    rows = reports.weekday_profile(t).collect()
    assert [r.weekday for r in rows] == list(range(7)) and rows[0].percentage == "100.00%"


def test_customer_statement_keeps_customers_without_transfers(spark):
    # A tiny ledger, made up for the test: one busy account, one owner without transfers, one without accounts.
    customers = spark.createDataFrame(
        [(11, "Iva", "71", dt.date(1984, 7, 9)), (12, "Tom", "72", dt.date(2001, 2, 3)), (13, "Uma", "73", None)],
        "customer_id long, name string, tax_id string, birth_date date",
    )
    accounts = spark.createDataFrame(
        [(501, "Ativo", D("72.10"), "poupanca", dt.date(2019, 8, 14), 11), (502, "Inativo", D("0.35"), "corrente", None, 12)],
        "account_id long, status string, balance decimal(10,2), account_type string, opened_on date, customer_id long",
    )
    transfers = spark.createDataFrame(
        [(90, ts("2023-03-12 02:30:00"), D("18.75"), "Boleto", 502, "Pendente", "aluguel", 501),
         (91, ts("2023-03-14 11:05:09"), D("6.20"), "DOC", 777, "Recusada", None, 501)],
        "transfer_id long, ts timestamp_ntz, amount decimal(10,2), transfer_type string, to_account_id long, "
        "status string, description string, from_account_id long",
    )
    rows = [tuple(r) for r in ledger.customer_statement(customers, accounts, transfers).collect()]
    assert rows[:2] == [("Iva", "poupanca", "2023-03-14 11:05:09", D("6.20"), "Recusada"),
                        ("Iva", "poupanca", "2023-03-12 02:30:00", D("18.75"), "Pendente")]
    assert sorted(rows[2:]) == [("Tom", "corrente", "N/A", D("0.00"), "N/A"), ("Uma", "N/A", "N/A", D("0.00"), "N/A")]
    # The Sunday night transfer is outside banking hours, the one on Tuesday morning is not.
    assert [r.transfer_id for r in ledger.transfer_hours_audit(transfers).collect()] == [90]


def test_account_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(7, "corrente", None, 1)], "account_id long, account_type string, opened_on date, customer_id long")
    row = ledger.apply_account_defaults(batch).collect()[0]
    assert (row.status, row.balance) == ("Ativo", D("0.00"))
    explicit = spark.createDataFrame(
        [(7, None, None, "corrente", None, 1)],
        "account_id long, status string, balance decimal(10,2), account_type string, opened_on date, customer_id long",
    )
    row = ledger.apply_account_defaults(explicit).collect()[0]
    assert (row.status, row.balance) == (None, None)
