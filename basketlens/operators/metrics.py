"""Binary classification metrics as small DataFrames.

Each metric is one aggregate pass producing four cell counts, then a few
rows built from them; a zero denominator gives 0.  Rows carry no weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cell_counts(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    a = F.col(actual)
    p = F.col(predicted)
    return pred.agg(
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
    )


def confusion_matrix(pred: DataFrame, actual: str = "is_churn", predicted: str = "prediction") -> DataFrame:
    """Four rows, one per (actual, predicted) in {0,1} x {0,1}, empty cells 0."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("count"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return _cell_counts(pred, actual, predicted).select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(pred: DataFrame, actual: str = "is_churn", predicted: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'.

    Columns: row, precision, recall, f1, support.  The accuracy row holds the
    accuracy in ``f1`` with null precision and recall.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    s0 = tn + fp
    s1 = tp + fn
    n = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tn + tp, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, n),
            _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f0 * s0 + f1 * s1, n),
            n,
        ),
    )
    return _cell_counts(pred, actual, predicted).select(F.inline(rows))


def headline_scores(pred: DataFrame, actual: str = "is_churn", predicted: str = "prediction") -> DataFrame:
    """One row: accuracy, recall and precision of class 1, and row count."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return _cell_counts(pred, actual, predicted).select(
        _ratio(tn + tp, n).alias("accuracy"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp, tp + fp).alias("precision"),
        n.cast("long").alias("test_rows"),
    )


CONFUSION_MATRIX_SQL = """
WITH pred AS ({pred}), grid AS (
  SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted))
SELECT g.actual, g.predicted, CAST(count(p.is_churn) AS BIGINT) AS count
FROM grid g LEFT JOIN pred p ON p.is_churn = g.actual AND p.prediction = g.predicted
GROUP BY g.actual, g.predicted
"""

CLASSIFICATION_REPORT_SQL = """
WITH pred AS ({pred}),
c AS (SELECT count(*) FILTER (WHERE is_churn = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE is_churn = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE is_churn = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE is_churn = 1 AND prediction = 1) AS tp FROM pred),
m AS (SELECT *, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1
      FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
"""
