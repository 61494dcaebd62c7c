import math

from pyspark.sql import functions as F

from basketlens.operators import metrics, sampling


def _preds(spark):
    # 4 true negatives, 2 false positives, 1 false negative, 3 true positives.
    pairs = [(0, 0)] * 4 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] * 3
    return spark.createDataFrame([(f"c{i}", a, p) for i, (a, p) in enumerate(pairs)],
                                 "customer_id string, is_churn int, prediction int")


def test_classification_report_fixture(spark):
    rep = {r["row"]: r for r in metrics.classification_report(_preds(spark)).collect()}
    assert list(rep) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    expect = {
        "0": (0.8, 0.666667, 0.727273, 6),
        "1": (0.6, 0.75, 0.666667, 4),
        "macro avg": (0.7, 0.708333, 0.69697, 10),
        "weighted avg": (0.72, 0.7, 0.70303, 10),
    }
    for row, (p, r, f, s) in expect.items():
        got = rep[row]
        assert (round(got["precision"], 6), round(got["recall"], 6), round(got["f1"], 6), got["support"]) == (
            p, r, f, s)
    acc = rep["accuracy"]
    assert acc["precision"] is None and acc["recall"] is None
    assert acc["f1"] == 0.7 and acc["support"] == 10


def test_confusion_matrix_has_every_cell(spark):
    df = spark.createDataFrame([("a", 0, 0), ("b", 0, 0)], "customer_id string, is_churn int, prediction int")
    got = sorted(tuple(r) for r in metrics.confusion_matrix(df).collect())
    assert got == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_zero_division_gives_zero(spark):
    df = spark.createDataFrame([("a", 0, 0)], "customer_id string, is_churn int, prediction int")
    rep = {r["row"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0


def _customers(spark, n):
    return spark.createDataFrame([(f"{100000 + i}", i % 2) for i in range(n)], "customer_id string, is_churn int")


def test_holdout_size_is_exact(spark):
    for n in (1, 5, 15, 16, 997):
        split = sampling.holdout_split(_customers(spark, n))
        assert split.where("is_test").count() == math.ceil(n / 5)
        assert split.count() == n


def test_holdout_ignores_partitioning_and_labels(spark):
    base = _customers(spark, 500)
    a = {r["customer_id"] for r in sampling.holdout_split(base).where("is_test").collect()}
    shuffled = base.repartition(13).withColumn("is_churn", 1 - F.col("is_churn"))
    b = {r["customer_id"] for r in sampling.holdout_split(shuffled).where("is_test").collect()}
    assert a == b
    c = {r["customer_id"] for r in sampling.holdout_split(base, seed=7).where("is_test").collect()}
    assert c != a


def test_balanced_weights_sum_per_label(spark):
    df = spark.createDataFrame([(str(i), 1 if i < 3 else 0) for i in range(10)], "customer_id string, is_churn int")
    w = sampling.balanced_weights(df)
    sums = {r[0]: r[1] for r in w.groupBy("is_churn").agg(F.sum("weight")).collect()}
    assert math.isclose(sums[0], 5.0) and math.isclose(sums[1], 5.0)
    assert {r["weight"] for r in w.where("is_churn = 1").collect()} == {10 / (2 * 3)}


def test_positive_weights(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0)], "customer_id string, is_churn int")
    got = {r["customer_id"]: r["weight"] for r in sampling.positive_weights(df).collect()}
    assert got == {"a": 1.5, "b": 1.0}
