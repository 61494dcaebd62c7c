"""Whole jobs over a small made-up table: what they save, replace and reuse."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketlens.operators import churn_models, features, retention, rfm, segmentation
from basketlens.operators.cleaning import clean_transactions
from basketlens.plans import churn, cleaning, ingest, retention as retention_jobs, segments
from basketlens.session import output_path
from basketlens.sources.csv_exports import EXPORT_LINE_HEADERS, write_headed_csv

from helpers import raw_lines, rows_of
from test_io import _header_row, _workbook


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Two years of made-up purchases by 90 buyers, a third of whom stop early."""
    rnd = random.Random(5)
    rows = []
    for buyer in range(90):
        last = 12 if buyer % 3 == 0 else 24
        for i in range(2 + buyer % 7 * 3):
            month = rnd.randrange(last)
            when = f"{2010 + month // 12}-{month % 12 + 1:02d}-{rnd.randrange(1, 28):02d} 10:00:00"
            rows.append((f"{buyer}-{i}", 1 + buyer % 5, when, f"{1 + buyer % 11}.50", float(100 + buyer)))
    folder = str(tmp_path_factory.mktemp("shop"))
    raw_lines(spark, rows).write.parquet(f"{folder}/retail_lines.parquet")
    return folder


@pytest.fixture(autouse=True)
def few_rounds(monkeypatch):
    monkeypatch.setitem(churn_models.TUNED_BOOSTED_PARAMS, "rounds", 3)
    monkeypatch.setitem(churn_models.SCRIPT_BOOSTED_PARAMS, "rounds", 3)


def test_reports_load_the_saved_model(spark, shop, monkeypatch):
    tested = churn.boosted_model_tuned(spark, shop).count()
    monkeypatch.setattr(churn, "fit_boosted", lambda *a, **k: pytest.fail("the saved model was not used"))
    report = churn.boosted_classification_report(spark, shop).collect()
    assert sum(r["support"] for r in report if r["row"] in ("0", "1")) == tested
    shares = [r["importance"] for r in churn.rank_features(spark, shop).collect()]
    assert sum(shares) == pytest.approx(1) and shares == sorted(shares)

    scored = retention_jobs.churn_report(spark, shop)
    assert scored.count() == 90 and scored.where("churn_probability between 0 and 1").count() == 90
    vips = retention_jobs.vip_outreach(spark, shop).orderBy("rank").collect()
    flagged = sorted(((-r["monetary"], r["customer_id"]) for r in scored.where("prediction = 1").collect()))
    assert [(-r["monetary"], r["customer_id"]) for r in vips] == flagged[:200]
    listed = {r["customer_id"] for r in vips}
    safe = {r["customer_id"] for r in retention_jobs.safe_loyalists(spark, shop).collect()}
    ruled = {r["customer_id"] for r in retention_jobs.retention_lists(spark, shop).collect()}
    assert not safe & (listed | ruled) and len(safe | listed | ruled) == 90


def test_model_is_fitted_anew_for_other_lines(spark, shop, tmp_dir):
    clean = clean_transactions(spark.read.parquet(f"{shop}/retail_lines.parquet"))
    path = os.path.join(tmp_dir, "model")
    churn.tuned_model(clean, path)
    first = spark.read.parquet(f"{path}/fitted_on").first()
    churn.tuned_model(clean.where("customer_id != '101'"), path)
    assert spark.read.parquet(f"{path}/fitted_on").first() != first


def test_second_run_replaces_saved_segments(spark, shop):
    for _ in range(2):
        segments.segment_customers(spark, shop)
    saved = output_path(spark, shop, "segments_csv")
    back = spark.read.option("header", "true").csv(saved)
    assert back.count() == 90 and back.columns[:2] == ["Customer ID", "Recency"]
    assert {r[0] for r in back.select("Segment").distinct().collect()} == set(segmentation.SEGMENT_NAMES)


def _month_starts(first, last):
    months = [datetime(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    return [m for m in months if first < m <= last]


def test_segment_migration_counts_every_buyer(spark, shop):
    lines = clean_transactions(spark.read.parquet(f"{shop}/retail_lines.parquet")).collect()
    snapshots = _month_starts(min(r.invoice_ts for r in lines), max(r.invoice_ts for r in lines))
    got = segments.segment_migration(spark, shop).collect()
    assert {r.snapshot for r in got} == set(snapshots[1:])
    total = lambda s, side: sum((Counter({r[side]: r.customers}) for r in got if r.snapshot == s and r[side]), Counter())
    for before, after in zip(snapshots[1:], snapshots[2:]):
        assert total(before, "to_segment") == total(after, "from_segment")
        buyers = {r.customer_id for r in lines if r.invoice_ts < after}
        assert sum(r.customers for r in got if r.snapshot == after) == len(buyers)


def test_monthly_rfm(spark):
    rows = [("1", 1, "2010-01-05 10:00:00", "2", 7.0), ("2", 2, "2010-03-01 00:00:00", "2", 7.0), (None, 1, "2010-01-31 23:59:00", "1", 8.0),
            ("3", 1, "2010-02-10 00:00:00", "5", 8.0), ("4", 1, "2010-04-01 00:00:00", "1", 9.0)]
    got = rfm.monthly_rfm(features.invoice_rollup(clean_transactions(raw_lines(spark, rows))))
    month = lambda m: datetime(2010, m, 1)
    assert rows_of(got) == [
        (month(2), "7", 26, 1, 2.0), (month(3), "7", 54, 1, 2.0), (month(3), "8", 19, 1, 6.0), (month(4), "7", 31, 2, 6.0), (month(4), "8", 50, 1, 6.0),
    ]


def test_past_reports_cover_every_earlier_buyer(spark, shop):
    lines = clean_transactions(spark.read.parquet(f"{shop}/retail_lines.parquet")).collect()
    last = max(r.invoice_ts for r in lines)
    got = retention_jobs.churn_report_at_cutoff(spark, shop).collect()
    for days in retention_jobs.REPORT_CUTOFF_DAYS:
        cutoff = last - timedelta(days=days)
        own = [r for r in got if r.cutoff == cutoff]
        known = {r.customer_id for r in lines if r.invoice_ts < cutoff}
        stayed = {r.customer_id for r in lines if cutoff <= r.invoice_ts <= cutoff + timedelta(days=90)}
        assert sum(r.customers for r in own) == len(known)
        assert sum(r.customers * r.observed_churn for r in own) == pytest.approx(len(known - stayed))
        assert all(0 <= r.predicted_churn <= 1 for r in own)
    assert len({r.cutoff for r in got}) == 4


def test_shape_and_scaler_are_saved(spark, shop):
    assert cleaning.load_and_preview(spark, shop).count() == 5
    lines = spark.read.parquet(f"{shop}/retail_lines.parquet").count()
    assert tuple(spark.read.parquet(output_path(spark, shop, "raw_shape")).first()) == (lines, 11)
    segments.standardize_rfm(spark, shop)
    scaler = spark.read.parquet(output_path(spark, shop, "rfm_scaler")).first()
    assert scaler["recency_log_std"] > 0 and scaler["monetary_log_mean"] > 0


def test_training_from_exports_to_a_model_path(spark, shop, tmp_dir):
    exports, model = os.path.join(tmp_dir, "exports"), os.path.join(tmp_dir, "model")
    clean = clean_transactions(spark.read.parquet(f"{shop}/retail_lines.parquet"))
    # The exports write times to the second.
    text = clean.withColumn("invoice_ts", F.date_format("invoice_ts", "yyyy-MM-dd HH:mm:ss"))
    write_headed_csv(text, exports, EXPORT_LINE_HEADERS)
    report = {r["row"]: r for r in churn.train_from_exports(spark, exports, model).collect()}
    rate = spark.read.parquet(f"{model}/churn_rate").first()
    assert 0 < rate["churn_rate"] < 1
    assert report["0"]["support"] + report["1"]["support"] == -(-rate["customers"] // 5)


def test_sliding_window_tests_on_the_latest_snapshot(spark, shop, tmp_dir):
    clean = clean_transactions(spark.read.parquet(f"{shop}/retail_lines.parquet"))
    got = churn.sliding_window_model(clean, os.path.join(tmp_dir, "model"))
    snapshots = retention.sliding_snapshots(clean)
    last = snapshots.agg(F.max("cutoff")).first()[0]
    keys = ["cutoff", "customer_id", "is_churn"]
    assert rows_of(got, keys) == rows_of(snapshots.where(F.col("cutoff") == F.lit(last)), keys)
    with pytest.raises(ValueError):
        churn.sliding_window_model(clean.where("invoice_ts < '2011-02-01'"), os.path.join(tmp_dir, "none"))


def test_second_purchase_at_the_edges_of_its_window(spark):
    far = ("9", 1, "2010-12-31 10:00:00", "1", 9.0)  # puts the cutoff at 2 October
    first = "2010-01-01 10:00:00"
    rows = [far]
    for buyer, second in [(1, "2010-02-15 10:00:00"), (2, "2010-02-15 10:00:01"), (3, first), (4, "2010-01-01 10:00:01")]:
        rows += [(f"{buyer}a", 1, first, "1", float(buyer)), (f"{buyer}b", 1, second, "1", float(buyer))]
    rows += [("4c", 1, "2010-12-01 00:00:00", "1", 4.0)]
    got = retention.second_purchase_churn(clean_transactions(raw_lines(spark, rows)))
    assert rows_of(got) == [(False, 2, 2, 1.0), (True, 2, 1, 0.5)]


def test_workbook_folder_to_csv_folder(spark, tmp_dir):
    line = lambda n, qty, text: (n, [("A", 5000 + n), ("B", "22A"), ("C", text), ("D", qty), ("E", 40148.5), ("F", 2.5), ("G", 77.0)])
    folder, out = os.path.join(tmp_dir, "books"), os.path.join(tmp_dir, "csv")
    os.mkdir(folder)
    for name in ("a", "b"):
        with open(f"{folder}/{name}.xlsx", "wb") as f:
            f.write(_workbook([("Year 2009-2010", [_header_row(), line(2, 3, "two\nlines"), line(3, -1, "returned")])]))
    for _ in range(2):
        got = ingest.clean_workbook_folder(spark, folder, out).collect()
    assert [(r["description"], r["quantity"], r["customer_id"], float(r["total_price"])) for r in got] == [("two\nlines", 3, "77", 7.5)] * 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.clean_workbook_folder(spark, f"{folder}/missing", out)
