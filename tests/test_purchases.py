"""Silences, offers, returns and expected purchases, against plain versions."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import lifetime, purchases
from basketlens.operators.cleaning import clean_transactions
from basketlens.sources.tables import RETAIL_LINES_SCHEMA

from helpers import raw_lines


def _line(customer, when, quantity, stock="10001", place=2, price="1.500", file="a.xlsx"):
    return ("1", stock, "ITEM", quantity, when, Decimal(price), customer, "United Kingdom", file, place, when)


def test_repurchase_curve_by_hand(spark):
    rows = [("1", 1, f"2010-01-{d} 10:00:00", "1.0", c) for d, c in [("01", 1.0), ("01", 1.0), ("03", 1.0), ("01", 2.0), ("05", 3.0)]]
    got = purchases.repurchase_curve(clean_transactions(raw_lines(spark, rows))).collect()
    # First silences last 2 days (ended), 4 (open) and 0 (open); the later one 2 (open).
    assert sorted(map(tuple, got)) == [
        (False, 1, 1, 0, 1.0), (False, 2, 1, 0, 1.0),
        (True, 1, 2, 0, 1.0), (True, 2, 2, 1, 0.5), (True, 3, 1, 0, 0.5), (True, 4, 1, 0, 0.5),
    ]


def _net_plainly(rows):
    """Cancels unit by unit, as a clerk would."""
    sold = [[r, 0] for r in rows if r[3] > 0 and r[5] > 0]
    for back in sorted((r for r in rows if r[3] < 0), key=lambda r: r[4]):
        for _ in range(-back[3]):
            open_sales = [s for s in sold if s[0][6] == back[6] and s[0][1] == back[1] and s[0][4] <= back[4] and s[1] < s[0][3]]
            if open_sales:
                max(open_sales, key=lambda s: (s[0][4], s[0][8], s[0][9]))[1] += 1
    return sorted((r[6], r[1], r[4], r[8], r[9], r[3], n) for r, n in sold)


@pytest.mark.parametrize("seed", range(3))
def test_net_sales_equal_unit_by_unit_cancelling(spark, seed):
    draw = random.Random(seed)
    start = datetime(2010, 1, 1)
    rows = [
        _line(float(draw.randint(1, 2)), start + timedelta(hours=draw.randint(0, 9)), draw.choice([-4, -2, -1, 1, 2, 5]),
              draw.choice(["10001", "10002"]), i, draw.choice(["0.000", "1.500"]) if i % 9 == 0 else "1.500", draw.choice("ab"))
        for i in range(120)
    ]
    rows += [r for r in rows[:12]]  # rows landed twice
    got = purchases.net_sales(spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).repartition(5)).collect()
    found = sorted((float(r.customer_id), r.stock_code, r.invoice_ts, r.source_file, r.row_num, r.quantity, r.returned_quantity) for r in got)
    assert found == _net_plainly(rows)
    assert all(r.net_total == (r.quantity - r.returned_quantity) * r.price for r in got)
    assert any(0 < r.returned_quantity < r.quantity for r in got)


def test_offers_leave_out_services(spark):
    day = lambda n: datetime(2010, 1, n)
    rows = [_line(1.0, day(1), 1, "1A"), _line(1.0, day(2), 1, "2B"), _line(1.0, day(2), 1, "POST"), _line(1.0, day(3), 1, "3C")]
    rows += [_line(2.0, day(1), 1, "1A"), _line(2.0, day(2), 1, "POST")]
    rows += [_line(3.0, day(1), 9, "1A"), _line(3.0, day(1), 9, "1A"), _line(3.0, day(1), 9, "9Z"), _line(4.0, day(1), 9, "POST")]
    got = purchases.second_purchase_offers(clean_transactions(spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)))
    assert list(map(tuple, got.collect())) == [("3", 1, "2B", 0.25)]


def test_buyers_do_not_meet_every_product_in_rows(spark):
    """Pairs of buyers and products on offer are scored inside tasks, not as rows of a join."""
    day = lambda n: datetime(2010, 1, n)
    rows = [_line(1.0, day(1), 1, f"1{i}") for i in range(3)] + [_line(1.0, day(2), 1, f"2{i:02d}") for i in range(60)]
    rows += [_line(2.0 + c, day(1), 1, f"1{i}") for c in range(30) for i in range(3)]
    offers = purchases.second_purchase_offers(clean_transactions(spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)))
    got = sorted((int(r.customer_id), r["rank"], r.stock_code, r.score) for r in offers.collect())
    assert got == [(2 + c, i + 1, f"2{i:02d}", 1.0) for c in range(30) for i in range(5)]
    plan = offers._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and plan.count("Join Inner") == 1  # shares with their starters


PARAMS = np.array([0.8, 20.0, 1.2, 3.0])


def _simulate(buyers, params, known, horizon, seed=3):
    """Histories and later purchases of invented buyers, event by event."""
    draw = np.random.default_rng(seed)
    r, alpha, a, b = params
    rows = []
    for _ in range(buyers):
        rate, stops = draw.gamma(r) / alpha, draw.beta(a, b)
        length, now, x, seen, later = int(draw.integers(*known)), 0.0, 0, 0.0, 0
        active = draw.random() >= stops
        while active:
            now += draw.exponential(1 / max(rate, 1e-12))
            if now > length + horizon:
                break
            x, seen, later = (x + 1, now, later) if now <= length else (x, seen, later + 1)
            active = draw.random() >= stops
        rows.append((x, seen, length, later))
    return np.array(rows)


def test_purchase_model_is_recovered_and_predicts(spark):
    rows = _simulate(20000, PARAMS, (200, 600), 90)
    data = spark.createDataFrame([(int(x), float(s), float(k), 1) for x, s, k, _ in rows], "x long, seen double, known double, buyers long")
    found = lifetime.fit_purchase_model(data.repartition(4).cache())
    x, seen, known = rows[:, 0].astype(int), rows[:, 1], rows[:, 2]
    mean = lambda p: lifetime.log_likelihood(x, seen, known, np.log(p)).mean()
    draw = np.random.default_rng(1)
    assert all(mean(found) >= mean(found * np.exp(draw.normal(0, s, 4))) - 1e-12 for s in (0.3, 0.03, 0.003) for _ in range(100))
    assert mean(found) >= mean(PARAMS)
    expected = lifetime.active_chance(x, seen, known, found) * lifetime.purchases_if_active(x, known, found, 90)
    assert expected.sum() == pytest.approx(rows[:, 3].sum(), rel=0.05)
    often = x >= 5
    assert expected[often].sum() == pytest.approx(rows[often, 3].sum(), rel=0.07)


def test_expected_purchases_equal_an_integral():
    x, known, days = np.array([0, 3, 40]), np.array([10, 300, 700]), 90
    got = lifetime.purchases_if_active(x, known, PARAMS, days)
    r, alpha, a, b = PARAMS
    draw = np.random.default_rng(5)
    for i in range(3):
        rate = draw.gamma(r + x[i], size=400_000) / (alpha + known[i])
        stops = draw.beta(a, b + x[i] + 1, size=400_000)
        assert got[i] == pytest.approx((-np.expm1(-rate * stops * days) / stops).mean(), rel=0.02)


def test_lifetime_value_of_all_buyers(spark):
    rows = [("1", 1, f"2010-{m:02d}-{1 + c % 9:02d} 10:00:00", "2.0", float(c)) for c in range(40) for m in range(1, 2 + c % 7)]
    clean = clean_transactions(raw_lines(spark, rows))
    got = {r.customer_id: r for r in lifetime.lifetime_value(clean).collect()}
    assert len(got) == 40 and got["6"].repeat_purchases == 6
    assert all(0 <= r.active_probability <= 1 and r.expected_spend == pytest.approx(2 * r.expected_purchases) for r in got.values())
    assert lifetime.lifetime_value(clean.where(F.lit(False))).count() == 0
