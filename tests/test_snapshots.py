"""Monthly churn snapshots, worked out by hand."""

import pytest

from basketlens.operators.cleaning import clean_transactions
from basketlens.operators.retention import sliding_snapshots
from helpers import raw_lines, ts


@pytest.fixture(scope="module")
def snapshots(spark):
    lines = [
        # Buyer 1 spans the data, so that February and March 2011 are the only cutoffs:
        # nine months after May 2010, and three before the last line.
        ("A1", 1, "2010-05-31 23:59:00", "1.000", 1.0),
        ("A9", 1, "2011-06-01 00:00:00", "1.000", 1.0),
        # One invoice with lines in June, October and on both sides of midnight into February.
        ("B1", 1, "2010-06-01 00:00:00", "2.000", 2.0),
        ("B1", 2, "2010-10-05 10:00:00", "2.000", 2.0),
        ("B1", 1, "2011-01-31 23:59:00", "8.000", 2.0),
        ("B1", 1, "2011-02-01 00:00:00", "16.000", 2.0),
        ("B2", 1, "2011-01-31 00:00:00", "32.000", 2.0),
        (None, 1, "2011-01-01 00:00:00", "64.000", 2.0),
        # Bought in May 2010 only: in the first snapshot's history, and no longer in the next one's.
        ("C1", 1, "2010-05-01 00:00:00", "5.000", 3.0),
        ("C1", 1, "2010-05-01 00:00:00", "5.000", 3.0),
        # Comes back at the last moment of the first target window.
        ("D1", 1, "2010-12-31 12:00:00", "7.000", 4.0),
        ("D2", 1, "2011-04-30 23:59:00", "7.000", 4.0),
        # First seen in the target window.
        ("E1", 1, "2011-03-15 00:00:00", "9.000", 5.0),
    ]
    rows = sliding_snapshots(clean_transactions(raw_lines(spark, lines))).collect()
    return {(r.cutoff, r.customer_id): tuple(r)[2:] for r in rows}


def test_every_snapshot(snapshots):
    february, march = ts("2011-02-01 00:00:00"), ts("2011-03-01 00:00:00")
    assert snapshots == {
        (february, "1"): (245, 1, 1.0, 1),
        (february, "2"): (0, 2, 2.0 + 4.0 + 8.0 + 32.0 + 64.0, 0),
        (february, "3"): (276, 1, 10.0, 1),
        (february, "4"): (31, 1, 7.0, 0),
        (march, "2"): (28, 2, 2.0 + 4.0 + 8.0 + 16.0 + 32.0 + 64.0, 1),
        (march, "4"): (60 - 1, 1, 7.0, 0),
    }
