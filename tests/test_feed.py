"""Raw feed reading, quality measures and cleaning."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from txlens.functions.parse import is_negative_amount, is_readable_non_negative
from txlens.operators import bronze, quality
from txlens.plans import queries
from txlens.schemas import FEED_FIELDS, FEED_HEADERS
from txlens.sources.feed import raw_feed, read_feed_csv
from txlens.sources.tables import FEED, read_table


def _write_csv(folder, name, headers, rows):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(headers)
        w.writerows(rows)


def test_csv_reads_by_header_in_any_order(spark):
    # Two made-up delivery files with different column orders.
    folder = tempfile.mkdtemp(prefix="txlens-csv-")
    record = [f"v_{f}" for f in FEED_FIELDS]
    record[4] = "NA"  # a missing-value token
    record[13] = 'São "Paulo", centro'  # quotes and commas survive
    _write_csv(folder, "a.csv", list(FEED_HEADERS), [record, record])
    order = list(reversed(range(16)))
    headers_b = [FEED_HEADERS[i].lower().replace(" ", "_") for i in order]
    _write_csv(folder, "b.csv", headers_b, [[record[i] for i in order]])
    df = read_feed_csv(spark, folder)
    assert df.columns == [*FEED_FIELDS, "source_file"]
    rows = df.collect()
    assert len(rows) == 3
    assert sorted(r.source_file for r in rows) == ["a.csv", "a.csv", "b.csv"]
    for r in rows:
        assert r.transaction_amount is None
        assert r.location == 'São "Paulo", centro'
        assert r.transaction_id == "v_transaction_id" and r.login_attempts == "v_login_attempts"


def test_cleaning_accounts_for_every_row(spark, sf001):
    feed = raw_feed(read_table(spark, sf001, FEED))
    total = feed.count()
    kept = bronze.bronze_transactions(feed).count()
    rejected = quality.rejected_rows(feed).agg(F.sum("rows")).collect()[0][0]
    assert kept + rejected == total
    negatives = quality.drop_negative_amounts(feed).count()
    dropped = feed.count() - negatives
    assert dropped > 0


def test_quality_report_agrees_with_single_measures(spark, sf001):
    report = queries.feed_quality_report(spark, sf001).collect()[0]
    assert report.null_cells == queries.feed_null_cells(spark, sf001).collect()[0][0]
    assert report.duplicate_rows == queries.feed_duplicate_rows(spark, sf001).collect()[0][0]
    assert report.negative_amounts == queries.feed_negative_amounts(spark, sf001).collect()[0][0]
    assert report.rows_read == read_table(spark, sf001, FEED).count()


def test_bronze_is_rerun_stable(spark, sf001):
    a = queries.drop_duplicate_rows(spark, sf001)
    b = queries.drop_duplicate_rows(spark, sf001)
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_stage_bronze_shares_one_load_time(spark, sf001):
    staged = queries.stage_bronze(spark, sf001)
    assert staged.select("loaded_at").distinct().count() == 1
    assert staged.count() == read_table(spark, sf001, FEED).count()


def test_csv_ignores_any_number_of_other_columns(spark):
    # Two made-up files, one with a single extra column and one wider than the export by twenty.
    folder = tempfile.mkdtemp(prefix="txlens-csv-")
    record = [f"v_{f}" for f in FEED_FIELDS]
    _write_csv(folder, "one.csv", [*FEED_HEADERS, "Notes"], [[*record, "call back"]])
    _write_csv(folder, "wide.csv", [*[f"Extra {i}" for i in range(20)], *FEED_HEADERS], [["x"] * 20 + record])
    rows = read_feed_csv(spark, folder).collect()
    assert sorted(r.source_file for r in rows) == ["one.csv", "wide.csv"]
    assert all([r[f] for f in FEED_FIELDS] == record for r in rows)


def test_amount_signs_have_no_size_limit(spark):
    texts = ["1e30", "-1e30", "-0.00000000001", "-0.00", " 12.5 ", "+3", ".5", "-.5", "1,5", "abc", "", None, "1" * 60]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [tuple(r) for r in df.select(is_negative_amount("a"), is_readable_non_negative("a")).collect()]
    below = {"-1e30", "-0.00000000001", "-.5"}
    readable = {"1e30", "-0.00", " 12.5 ", "+3", ".5", "1" * 60}
    assert got == [(t in below, t in readable) for t in texts]
