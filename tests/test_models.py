import random

import pytest
from pyspark.sql import functions as F

from basketlens.operators import churn_models, metrics, sampling
from basketlens.operators.features import NOTEBOOK_FEATURES
from basketlens.plans import churn
from basketlens.plans.churn import fit_boosted, fit_forest, holdout_predictions
from basketlens.session import output_path
from basketlens.sources import sinks


def _planted(spark, n=1000, seed=5):
    """Made-up buyers: churn is frequency <= 2 with 5% of labels flipped."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        freq = rnd.randint(1, 6)
        label = 1 if freq <= 2 else 0
        if rnd.random() < 0.05:
            label = 1 - label
        rows.append((f"{i:05d}", rnd.randint(0, 300), freq, rnd.uniform(10, 5000), rnd.uniform(1, 20),
                     rnd.uniform(1, 100), label))
    df = spark.createDataFrame(
        rows, "customer_id string, recency bigint, frequency bigint, monetary double, avg_quantity double, "
              "avg_line_total double, is_churn int")
    return sampling.holdout_split(df).checkpoint()


def test_forest_learns_planted_signal(spark):
    split = _planted(spark)
    pred = holdout_predictions(fit_forest(split), split)
    scores = metrics.headline_scores(pred).first()
    assert scores["test_rows"] == 200
    assert scores["accuracy"] > 0.85
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert pred.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_boosted_learns_and_reloads(spark, tmp_dir):
    split = _planted(spark)
    model = fit_boosted(split)
    pred = holdout_predictions(model, split)
    assert metrics.headline_scores(pred).first()["accuracy"] > 0.85
    imp = churn_models.feature_importance(model, NOTEBOOK_FEATURES, spark)
    ranked = churn_models.rank_features(imp).orderBy(F.desc("rank")).collect()
    assert ranked[0]["feature"] == "frequency"
    assert abs(sum(r["importance"] for r in ranked) - 1.0) < 1e-9
    path = sinks.save_model(model, f"{tmp_dir}/model")
    sinks.save_model(model, path)
    again = holdout_predictions(sinks.load_model(path), split)
    a = {r["customer_id"]: (r["probability"], r["prediction"]) for r in pred.collect()}
    b = {r["customer_id"]: (r["probability"], r["prediction"]) for r in again.collect()}
    assert a == b


def test_forest_stops_growing_with_the_buyers(spark):
    """Trees that tell all rows apart grow with the rows they learn from."""
    nodes = lambda n, rows_each: fit_forest(_planted(spark, n), rows_each=rows_each).stages[-1].totalNumNodes
    assert nodes(1500, 10_000) > 1.8 * nodes(500, 10_000)
    assert nodes(1500, 100) < 1.2 * nodes(500, 100)


def test_label_sample(spark):
    rows = spark.range(9000).selectExpr("cast(id as string) as customer_id", "if(id < 200, 1, 0) as is_churn", "id as value")
    sample = sampling.label_sample(rows, 1000)
    assert sample.columns == rows.columns
    counts = {r["is_churn"]: r["count"] for r in sample.groupBy("is_churn").count().collect()}
    assert counts[1] == 200 and 850 < counts[0] < 1150
    assert sample.exceptAll(sampling.label_sample(rows.repartition(7), 1000)).isEmpty()


def test_compared_models_share_a_holdout_and_the_boosted_one_is_saved(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["model"]: r.asDict() for r in churn.compare_churn_models(spark, folder).collect()}
    split = churn.notebook_split(churn.scan_clean_csv(spark, folder))
    buyers = split.count()
    assert set(got) == {"forest", "boosted"}
    assert {r["test_rows"] for r in got.values()} == {-(-buyers // 5)}
    saved = sinks.load_model(output_path(spark, folder, "churn_boosted_compared"))
    rows = [(r["is_churn"], r["prediction"]) for r in holdout_predictions(saved, split).collect()]
    hits, found, churned = (sum(map(f, rows)) for f in (lambda r: r == (1, 1), lambda r: r[1] == 1, lambda r: r[0] == 1))
    assert got["boosted"]["accuracy"] == pytest.approx(sum(a == b for a, b in rows) / len(rows))
    assert got["boosted"]["recall"] == pytest.approx(hits / churned if churned else 0)
    assert got["boosted"]["precision"] == pytest.approx(hits / found if found else 0)
    assert all(0 <= r[c] <= 1 for r in got.values() for c in ("accuracy", "recall", "precision"))


def test_tuning_compares_settings_on_even_folds(spark, data_root, tmp_dir):
    split = churn.notebook_split(churn.clean_lines(spark, f"{data_root}/sf0.001"))
    train = split.where("not is_test")
    sizes = [r["count"] for r in sampling.with_folds(train, 3).groupBy("fold").count().collect()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1 and sum(sizes) == train.count()
    rows = churn.tune_boosted(split, f"{tmp_dir}/best", [(2, 0.3, 2), (1, 0.3, 2), (1, 0.05, 1)]).collect()
    best = [r for r in rows if r["chosen"]]
    assert len(rows) == 3 and len(best) == 1
    order = lambda r: (-r["recall"], -r["precision"], r["rounds"], r["depth"], r["learning_rate"])
    assert best == [min(rows, key=order)]
    saved = sinks.load_model(f"{tmp_dir}/best")
    assert len(saved.stages[-1].trees) == best[0]["rounds"]
    scores = spark.read.parquet(f"{tmp_dir}/best/test_scores").first()
    assert scores["test_rows"] == split.count() - train.count()


def test_first_rounds_equal_a_shorter_fit(spark):
    split = _planted(spark, 300)
    fitted = lambda rounds: fit_boosted(split, params=churn_models.TUNED_BOOSTED_PARAMS | {"rounds": rounds, "max_depth": 2})
    scores = lambda model: {r["customer_id"]: r["probability"] for r in holdout_predictions(model, split).collect()}
    assert scores(churn_models.first_rounds(fitted(5), 3)) == pytest.approx(scores(fitted(3)), abs=1e-12)


def test_settings_that_differ_in_rounds_share_their_fits(spark, tmp_dir, monkeypatch):
    fits = []
    fit = churn.fit_boosted
    monkeypatch.setattr(churn, "fit_boosted", lambda *a, **b: fits.append(b["params"]["rounds"]) or fit(*a, **b))
    churn.tune_boosted(_planted(spark, 200), f"{tmp_dir}/best", [(1, 0.3, 2), (2, 0.3, 2)])
    assert fits[:3] == [2, 2, 2] and len(fits) == 4
