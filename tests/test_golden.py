"""Hand-worked fixture covering the cleaning and feature rules."""

import pytest

from basketlens.operators import anchors, cleaning, features, profile
from basketlens.operators import rfm as rfm_ops

from helpers import raw_lines, rows_of, ts

# Invented invoice lines; each row exercises one rule.
GOLDEN = [
    ("1001", 2, "2010-01-10 09:00:00", "5.00", 101.0),
    ("1001", 2, "2010-01-10 09:00:00", "5.00", 101.0),  # a genuine repeated line
    ("1002", 1, "2010-09-01 23:00:00", "40.00", 101.0),  # 8 elapsed days, 9 calendar days before the cutoff
    ("1003", 3, "2010-12-09 20:00:00", "10.00", 101.0),  # latest clean line
    ("1004", 10, "2010-03-01 12:00:00", "1.25", 102.0, '7" frame, red'),
    ("C1005", -10, "2010-12-20 10:00:00", "1.25", 102.0),  # return: not netted, does not move anchors
    ("1006", 4, "2010-06-15 08:30:00", "2.50", 103.0),
    ("1007", 1, "2010-09-10 20:00:00", "7.00", 103.0),  # exactly at the cutoff
    ("1008", 5, "2010-09-10 19:59:00", "3.00", 104.0),  # one minute before the cutoff
    ("1009", 6, "2010-11-01 10:00:00", "2.00", 105.0),  # first seen in the target window
    ("1010", 1, "2010-05-05 10:00:00", "9.00", None),  # anonymous
    ("1011", 1, "2010-10-05 10:00:00", "0.00", 104.0),  # free item is not activity
    ("1012", 0, "2010-04-04 10:00:00", "4.00", 106.0),  # zero quantity
]


@pytest.fixture()
def clean(spark):
    return cleaning.clean_transactions(raw_lines(spark, GOLDEN))


def test_cleaning_keeps_nine_lines(clean):
    assert clean.count() == 9


def test_anchors(clean):
    assert anchors.reference_date(clean).first()[0] == ts("2010-12-10 20:00:00")
    assert anchors.cutoff_date(clean).first()[0] == ts("2010-09-10 20:00:00")


def test_rfm(clean):
    got = rows_of(rfm_ops.rfm(clean), ["customer_id", "recency", "frequency", "monetary"])
    assert got == [
        ("101", 1, 3, 90.0),
        ("102", 284, 1, 12.5),
        ("103", 91, 2, 17.0),
        ("104", 91, 1, 15.0),
        ("105", 39, 1, 12.0),
    ]


def test_churn_features(clean):
    got = features.notebook_features(clean).collect()
    by_id = {r["customer_id"]: r for r in got}
    assert sorted(by_id) == ["101", "102", "103", "104"]
    expect = {
        "101": (8, 2, 60.0, 20.0, 5 / 3, 0),
        "102": (193, 1, 12.5, 12.5, 10.0, 1),
        "103": (87, 1, 10.0, 10.0, 4.0, 0),
        "104": (0, 1, 15.0, 15.0, 5.0, 1),
    }
    for cid, (rec, freq, mon, avg_total, avg_qty, churn) in expect.items():
        r = by_id[cid]
        assert (r["recency"], r["frequency"], r["is_churn"]) == (rec, freq, churn)
        assert r["monetary"] == pytest.approx(mon)
        assert r["avg_line_total"] == pytest.approx(avg_total)
        assert r["avg_quantity"] == pytest.approx(avg_qty)


def test_churn_rate_text(clean):
    r = profile.churn_rate(features.churn_labels(clean)).first()
    assert (r["customers"], r["churn_rate"], r["churn_rate_text"]) == (4, 0.5, "50.00%")


def test_rejected_partition_the_input(spark):
    raw = raw_lines(spark, GOLDEN)
    rejected = cleaning.rejected_lines(raw)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["anonymous", "non_positive_price", "non_positive_quantity", "non_positive_quantity"]
    assert rejected.count() + cleaning.clean_transactions(raw).count() == raw.count()


def test_target_lines_never_change_features(spark, clean):
    base = rows_of(features.rfm_at_cutoff(clean))
    extra = list(GOLDEN) + [("2001", 50, "2010-10-01 10:00:00", "100.00", 101.0)]
    more = cleaning.clean_transactions(raw_lines(spark, extra))
    assert rows_of(features.rfm_at_cutoff(more)) == base


def test_percent_text_rounds_half_up(spark):
    df = spark.createDataFrame([(57, 80), (1, 8), (2, 3), (0, 5)], "n bigint, d bigint")
    got = [r[0] for r in df.select(profile.percent_text(df.n, df.d)).collect()]
    assert got == ["71.25%", "12.50%", "66.67%", "0.00%"]
