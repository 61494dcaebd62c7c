"""Expected future purchases of each buyer.

The model, with time in days: an active buyer purchases at random at a constant
rate of its own, and after every purchase, the first included, stops for good
with a probability of its own.  Rates follow a gamma distribution (shape ``r``,
rate ``alpha``), stopping probabilities a beta distribution (``a``, ``b``).
This is the modified beta-geometric / negative binomial model (MBG/NBD).

All that a buyer's purchases say about it is their number after the first
(``x``), the days from first to last (``seen``) and from first to now
(``known``), so the fit works on counts of buyers by these three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.anchors import latest

HORIZON_DAYS = 90
#: Logarithms of the four parameters stay within this distance of zero.
FARTHEST = 12.0
STEP = 1e-3


def buyer_histories(clean: DataFrame) -> DataFrame:
    """``customer_id, x, seen, known, spend``; a purchase is a day with a line."""
    by_day = clean.groupBy("customer_id", F.col("invoice_ts").cast("date").alias("day")).agg(F.sum("total_price").alias("spend"))
    last = latest(clean, "invoice_ts").cast("date")
    return by_day.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("x"),
        F.datediff(F.max("day"), F.min("day")).alias("seen"),
        F.datediff(last, F.min("day")).alias("known"),
        F.sum("spend").cast("double").alias("spend"),
    )


def log_likelihood(x: np.ndarray, seen: np.ndarray, known: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Of each history, given the logarithms of ``r, alpha, a, b``."""
    r, alpha, a, b = np.exp(logs)
    steps = np.arange(x.max(initial=0))
    rises = np.append(0, np.cumsum(np.log(r + steps) + np.log(b + steps) - np.log(a + b + steps)))
    stopped = np.log(a) - (r + x) * np.log(alpha + seen)
    active = np.log(b + x) - (r + x) * np.log(alpha + known)
    return rises[x] + r * np.log(alpha) - np.log(a + b + x) + np.logaddexp(stopped, active)


def _mean_likelihoods(counts: DataFrame, points: np.ndarray) -> np.ndarray:
    """The mean log-likelihood at each point, in one pass over the counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, seen, known, buyers = (rows[c].to_numpy() for c in ("x", "seen", "known", "buyers"))
            sums = [float(buyers @ log_likelihood(x, seen, known, p)) for p in points]
            yield pd.DataFrame({"point": range(len(points)), "total": sums, "buyers": int(buyers.sum())})

    sums = counts.mapInPandas(run, "point int, total double, buyers long").groupBy("point")
    found = sums.agg((F.sum("total") / F.sum("buyers")).alias("mean")).collect()  # a row for each point
    return np.array([row["mean"] for row in sorted(found, key=lambda row: row["point"])])


def _slopes(values: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and matrix of second derivatives from the values around a point."""
    here, up, down, both, neither = values[0], values[1:5], values[5:9], values[9:15], values[15:21]
    bends = np.diag((up - 2 * here + down) / STEP**2)
    for (i, j), high, low in zip(pairs, both, neither):
        bends[i, j] = bends[j, i] = (high - up[i] - up[j] + 2 * here - down[i] - down[j] + low) / (2 * STEP**2)
    return (up - down) / (2 * STEP), bends


def fit_purchase_model(counts: DataFrame, most_passes: int = 100) -> np.ndarray:
    """``r, alpha, a, b`` of greatest likelihood.

    ``counts`` has a row for each ``x, seen, known`` with its number of
    ``buyers``.  Damped Newton steps from the best point of a coarse grid; each
    pass over the counts gives the values around one point.  Raises
    ``RuntimeError`` if the steps don't settle."""
    pairs = list(combinations(range(4), 2))
    unit = np.eye(4) * STEP
    both = np.array([unit[i] + unit[j] for i, j in pairs])
    around = np.vstack([np.zeros((1, 4)), unit, -unit, both, -both])
    grid = np.array(list(product((-1.0, 1.0), (1.0, 3.0, 5.0), (-2.0, 0.0), (0.0, 2.0))))
    point = grid[_mean_likelihoods(counts, grid).argmax()]
    values, damping = _mean_likelihoods(counts, point + around), 1e-3
    for _ in range(most_passes):
        slope, bends = _slopes(values, pairs)
        sizes, axes = np.linalg.eigh(bends)
        move = axes @ ((axes.T @ slope) / (np.abs(sizes) + damping))
        move *= min(1.0, 2.0 / np.abs(move).max(initial=1e-300))
        target = np.clip(point + move, -FARTHEST, FARTHEST)
        if np.abs(target - point).max() < 1e-6:
            return np.exp(point)
        tried = _mean_likelihoods(counts, target + around)
        if tried[0] >= values[0]:
            point, values, damping = target, tried, damping / 10
        elif damping > 1e3:
            return np.exp(point)  # no step of any length is better
        else:
            damping = max(damping, 1e-9) * 10
    raise RuntimeError(f"the purchase model did not settle in {most_passes} passes")


def active_chance(x: np.ndarray, seen: np.ndarray, known: np.ndarray, params: np.ndarray) -> np.ndarray:
    """The chance that a buyer with this history has not stopped."""
    r, alpha, a, b = params
    odds = np.log(a) - np.log(b + x) + (r + x) * np.log((alpha + known) / (alpha + seen))
    return 1 / (1 + np.exp(np.minimum(odds, 700)))


def purchases_if_active(x: np.ndarray, known: np.ndarray, params: np.ndarray, days: int) -> np.ndarray:
    """Purchases expected in the next ``days`` of a buyer that is active now.

    If it never stopped, their number would be negative binomial.  The one after
    ``j`` others takes place if there are more than ``j`` such and the buyer
    stopped after none of the ``j``.  Summed until nothing can be added."""
    r, alpha, a, b = params
    shape, b = r + x, b + x + 1
    share = days / (alpha + known + days)
    exactly = np.exp(shape * np.log1p(-share))
    more, going, total, j = 1 - exactly, np.ones(len(x)), np.zeros(len(x)), 0
    while (more > 1e-13).any():
        total += np.maximum(more, 0) * going
        going = going * (b + j) / (a + b + j)
        exactly = exactly * share * (shape + j) / (j + 1)
        more, j = more - exactly, j + 1
    return total


def lifetime_value(clean: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Each buyer's chance of being active and what it will buy in ``days``.

    Returns ``customer_id, repeat_purchases, active_probability,
    expected_purchases, expected_spend``; spend is expected at the buyer's mean
    per purchase.  No buyers give no rows.  Writes checkpoints, so the session's
    checkpoint folder must be set."""
    histories = buyer_histories(clean).checkpoint()
    counts = histories.groupBy("x", "seen", "known").agg(F.count(F.lit(1)).alias("buyers")).checkpoint()
    params = np.ones(4) if counts.isEmpty() else fit_purchase_model(counts)

    @F.pandas_udf("active double, purchases double")
    def outlook(x: pd.Series, seen: pd.Series, known: pd.Series) -> pd.DataFrame:
        x, seen, known = x.to_numpy(), seen.to_numpy(), known.to_numpy()
        active = active_chance(x, seen, known, params)
        return pd.DataFrame({"active": active, "purchases": active * purchases_if_active(x, known, params, days)})

    value: Column = F.col("o.purchases") * F.col("spend") / (F.col("x") + 1)
    return histories.withColumn("o", outlook("x", "seen", "known")).select(
        "customer_id",
        F.col("x").alias("repeat_purchases"),
        F.col("o.active").alias("active_probability"),
        F.col("o.purchases").alias("expected_purchases"),
        value.alias("expected_spend"),
    )
