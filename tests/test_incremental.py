"""Streams and monthly merges agree with the batch jobs, across restarts."""

import math
import os
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.streaming import clean_stream, messages, upsert

from helpers import raw_lines


def _lines(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        month = 1 + i % 6
        cust = None if i % 17 == 0 else float(100 + i % 23) if i % 29 else float("nan")
        qty = -3 if i % 13 == 0 else (i % 7)
        inv = None if i % 31 == 0 else f"{5000 + i // 3}"
        rows.append((inv, qty, f"2010-{month:02d}-{1 + i % 27:02d} {i % 24:02d}:00:00",
                     f"{rnd.uniform(0, 9):.3f}", cust))
    df = raw_lines(spark, rows)
    # Land each line one to three months after its invoice: late lines included.
    return df.withColumn("loaded_at", F.col("invoice_date") + F.make_ym_interval(F.lit(0), F.col("row_num") % 3 + 1))


def _land(lines, landing, months):
    month = F.date_format("loaded_at", "yyyy-MM")
    for m in months:
        lines.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)


def test_clean_stream_survives_restart(spark, tmp_dir):
    lines = _lines(spark)
    months = upsert.landing_months(lines)
    landing, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "sink", "ckpt"))
    _land(lines, landing, months[:3])
    clean_stream.start_clean_lines_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    clean_stream.start_clean_lines_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(lines, landing, months[3:])
    clean_stream.start_clean_lines_stream(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    got = clean_stream.read_clean_sink(spark, sink)
    expect = cleaning.clean_transactions(lines)
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_monthly_merge_matches_recompute_and_reruns_are_noops(spark, tmp_dir):
    lines = _lines(spark)
    store = os.path.join(tmp_dir, "store")
    month = F.date_format("loaded_at", "yyyy-MM")
    first, second, *rest = upsert.landing_months(lines)
    landed = lambda *months: lines.where(month.isin(*months))
    upsert.merge_landed(landed(first), store)
    upsert.merge_landed(landed(second).where("quantity > 3"), store)  # corrected by the next one
    for months in ([second], rest, [first], rest[-1:]):
        upsert.merge_landed(landed(*months), store)
    got = upsert.stored_rfm(spark, store)
    clean = cleaning.clean_transactions(lines)
    expect = clean.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("total_price").cast("double").alias("monetary"),
    )
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_messages_are_sent_once_whatever_the_batches(spark, tmp_dir, files):
    """Compared with a plain reading of the rules, over stops and restarts."""
    lines = _lines(spark)
    clock = raw_lines(spark, [("1", 1, "2011-03-01 00:00:00", "1.0", None)])  # no buyer, but it tells the time
    landing, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "sink", "ckpt"))
    months = upsert.landing_months(lines)
    for part in (months[:2], months[2:5], months[5:]):
        _land(lines, landing, part)
        messages.start_retention_messages(spark, landing, sink, ckpt, max_files_per_trigger=files).awaitTermination()
    for _ in range(2):
        clock.coalesce(1).write.mode("append").parquet(landing)
        messages.start_retention_messages(spark, landing, sink, ckpt).awaitTermination()
    known = {}
    for r in cleaning.clean_transactions(lines).collect():
        times = known.setdefault(r.customer_id, {})
        times[r.invoice_ts] = min(r.loaded_at, times.get(r.invoice_ts, r.loaded_at))
    expect = []
    for buyer, times in known.items():
        for time in times:
            for name, days in (("welcome_back", 45), ("we_miss_you", 60)):
                due = time + timedelta(days=days)
                landed = [t for t, at in times.items() if at <= due]
                if time in landed and (len(landed) == 1 if name == "welcome_back" else time == max(landed)):
                    expect.append((name, buyer, time, due))
    got = [tuple(r) for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == sorted(expect)
    assert {m[0] for m in got} == {"welcome_back", "we_miss_you"}


def test_messages_of_many_buyers_are_found_in_one_go():
    """Ten made-up buyers bought on day 0, the even ones again on day 50."""
    day = messages.DAY
    buyers = np.array([*range(10), *range(0, 10, 2)])
    times = np.array([0] * 10 + [50 * day] * 5)
    found = {name: sorted(places.tolist()) for name, places, _ in messages.due_messages(buyers, times, times + 1, 0, 61 * day)}
    assert found == {"welcome_back": list(range(10)), "we_miss_you": [1, 3, 5, 7, 9]}
