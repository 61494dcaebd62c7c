import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import segmentation
from basketlens.operators import rfm as rfm_ops
from basketlens.plans import segments


def _planted(spark, seed=3):
    rnd = random.Random(seed)
    groups = [(300, 1, 50.0), (60, 5, 800.0), (5, 30, 10000.0)]
    rows = []
    for g, (r, f, m) in enumerate(groups):
        for i in range(100):
            jitter = lambda v: v * (1 + rnd.uniform(-0.1, 0.1))
            rows.append((f"{g}-{i:03d}", max(1, int(round(jitter(r)))), max(1, int(round(jitter(f)))), jitter(m)))
    return spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, monetary double")


def test_standardize_has_zero_mean_unit_variance(spark):
    z = segmentation.standardize(rfm_ops.with_logs(_planted(spark)))
    stats = z.agg(*[F.avg(c) for c in segmentation.Z_COLUMNS], *[F.var_pop(c) for c in segmentation.Z_COLUMNS]).first()
    for v in stats[:3]:
        assert abs(v) < 1e-9
    for v in stats[3:]:
        assert v == pytest.approx(1.0)


def test_constant_column_scores_zero(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0), ("b", 1.0, 4.0, 5.0)],
                               "customer_id string, recency_log double, frequency_log double, monetary_log double")
    z = segmentation.standardize(df)
    assert {r["recency_z"] for r in z.collect()} == {0.0}


def test_kmeans_recovers_planted_segments(spark):
    rfm = _planted(spark)
    z = segmentation.standardize(rfm_ops.with_logs(rfm))
    fit = segmentation.kmeans_fit(z, k=3, restarts=3)
    clustered = segmentation.kmeans_clusters(z, fit)
    named = segmentation.name_segments(segmentation.cluster_profile(clustered))
    seg = segmentation.assign_segments(clustered, named)
    by_group = {}
    for r in seg.collect():
        by_group.setdefault(r["customer_id"][0], set()).add(r["segment"])
    assert by_group == {"0": {"Hibernating"}, "1": {"Potential Loyalists"}, "2": {"Champions"}}
    assert fit.restart_costs[fit.chosen] == min(fit.restart_costs)
    # Every buyer sits nearest the mean of its own cluster.
    means = {r["cluster"]: [r[c] for c in segmentation.Z_COLUMNS]
             for r in clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in segmentation.Z_COLUMNS]).collect()}
    for r in clustered.collect():
        d = {k: sum((r[c] - m[i]) ** 2 for i, c in enumerate(segmentation.Z_COLUMNS)) for k, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


def test_k1_cost_is_3n(spark):
    z = segmentation.standardize(rfm_ops.with_logs(_planted(spark)))
    fit = segmentation.kmeans_fit(z, k=1, restarts=1)
    assert fit.cost == pytest.approx(3 * 300)


@pytest.mark.parametrize("start_points", [40, 20_000])
def test_every_k_settles_on_means(spark, monkeypatch, start_points):
    """Whether starts settle on few points or all, each centre is in the end the
    mean of all points nearest it, and the cost is what these are apart."""
    monkeypatch.setattr(segmentation, "START_POINTS", start_points)
    z = segmentation.standardize(rfm_ops.with_logs(_planted(spark))).repartition(3)
    points = np.array([[r[c] for c in segmentation.Z_COLUMNS] for r in z.collect()])
    fits = segmentation.kmeans_fits(z, range(1, 11), restarts=4)
    assert list(fits) == list(range(1, 11))
    for k, fit in fits.items():
        distance = ((points[:, None] - np.array(fit.centres)) ** 2).sum(2)
        own = distance.argmin(1)
        assert fit.cost == pytest.approx(distance.min(1).sum())
        assert fit.cost == min(fit.restart_costs) and len(fit.restart_costs) == 4
        for i in set(own):
            assert np.allclose(points[own == i].mean(0), fit.centres[i], atol=1e-6)
    costs = [fit.cost for fit in fits.values()]
    assert costs[0] == pytest.approx(900) and costs[2] < 0.05 * costs[0]
    assert costs == sorted(costs, reverse=True)


def test_fewer_distinct_points_than_clusters(spark):
    same = spark.createDataFrame([(str(i), 1.0 * (i % 2)) for i in range(9)], "customer_id string, z double")
    assert segmentation.kmeans_fit(same, k=4, restarts=2, cols=["z"]).cost == 0
    assert segmentation.kmeans_fit(same.limit(0), k=2, restarts=2, cols=["z"]).cost == 0


def test_elbow_curve(spark, data_root):
    curve = {r["k"]: r["inertia"] for r in segments.elbow_curve(spark, f"{data_root}/sf0.001").collect()}
    buyers = segments.standardize_rfm(spark, f"{data_root}/sf0.001").count()
    assert list(curve) == list(range(1, 11))
    assert curve[1] == pytest.approx(3 * buyers) and max(curve.values()) == curve[1]


def test_naming_needs_three_clusters(spark):
    profile = spark.createDataFrame([(0, 1, 1.0, 1.0, 5.0), (1, 1, 1.0, 1.0, 6.0)],
                                    "cluster int, customers bigint, recency double, frequency double, monetary double")
    with pytest.raises(Exception):
        segmentation.name_segments(profile).collect()
