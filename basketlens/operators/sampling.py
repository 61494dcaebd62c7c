"""Hold-out split, bounded samples and row weights.

The split ranks buyers by a seeded 64-bit hash of their id and puts the
lowest ceil(fraction x n) in test.  It needs no global sort: the hash's top
bits define ordered buckets, a small per-bucket count table (at most
``buckets`` rows) gives each bucket's offset, and buyers are ranked only
within their bucket.  The result depends on the data and seed only, never on
partitioning or row order, and never on features or labels.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_BUCKETS = 4096


def _bucket_bits(buckets: int) -> int:
    bits = max(1, int(math.ceil(math.log2(max(2, buckets)))))
    return min(bits, 20)


def _ranked(rows: DataFrame, seed: int, key: str, buckets: int) -> DataFrame:
    """``rows`` plus ``_rank``, their place from 1 in the order of a seeded hash."""
    bits = _bucket_bits(buckets)
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key))).withColumn(
        "_b", F.shiftright("_h", 64 - bits)
    )
    per_bucket = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2**bits rows: a running sum over them is small and bounded.
    offsets = per_bucket.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    return hashed.join(F.broadcast(offsets), "_b").withColumn("_rank", F.col("_off") + rank).drop("_h", "_b", "_off")


def holdout_split(
    features: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "customer_id",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``features`` plus ``is_test``: exactly ceil(test_fraction x n) rows in test."""
    n = features.select(F.count(F.lit(1))).scalar()
    # Exact decimal arithmetic: ceil(0.2 x 15) must be 3, not 4.
    n_test = F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(test_fraction))))
    return _ranked(features, seed, key, buckets).withColumn("is_test", F.col("_rank") <= n_test).drop("_rank")


def with_folds(
    rows: DataFrame, folds: int, seed: int = DEFAULT_SEED, key: str = "customer_id", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """``rows`` plus ``fold``, from 0, dealt out at random: sizes differ by at most 1."""
    return _ranked(rows, seed, key, buckets).withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def label_sample(rows: DataFrame, rows_each: int, label: str = "is_churn", seed: int = DEFAULT_SEED, key: str = "customer_id") -> DataFrame:
    """About ``rows_each`` rows of each label, chosen by a seeded hash of their
    key; all rows of labels that have no more.

    Bounds what a model is fitted on, and with it the size of trees that grow
    until they tell all rows apart."""
    counts = rows.groupBy(label).agg((F.lit(float(rows_each)) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(1 << 30)) / float(1 << 30)
    # One row per class: a bounded broadcast.
    return rows.join(F.broadcast(counts), label).where(place < F.col("_share")).select(*rows.columns)


def balanced_weights(train: DataFrame, label: str = "is_churn") -> DataFrame:
    """Row weight n / (k x n_c) from the training rows only.

    ``n`` is the number of rows, ``k`` the number of distinct labels and
    ``n_c`` the rows of the row's label; each label's weights sum to n / k.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    n = counts.select(F.sum("_nc")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    # One row per class: a bounded broadcast.
    return train.join(F.broadcast(counts), label).withColumn(
        "weight", (n / (k * F.col("_nc"))).cast("double")
    ).drop("_nc")


def positive_weights(features: DataFrame, label: str = "is_churn", weight: float = 1.5) -> DataFrame:
    """Fixed weights: ``weight`` for churners (label 1), 1.0 otherwise."""
    return features.withColumn(
        "weight", F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0))
    )
