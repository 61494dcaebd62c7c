"""Faults that must be reported, not passed over."""

import pytest

from basketlens.operators.cleaning import keep_sales
from basketlens.operators import segmentation


def test_unsettled_clusters_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(segmentation, "START_POINTS", 5)
    points = spark.createDataFrame([(str(i), float(i * i)) for i in range(60)], "customer_id string, z double")
    with pytest.raises(RuntimeError, match="settled"):
        segmentation.kmeans_fit(points, k=3, cols=["z"], max_steps=1)


def test_sales_filter_reaches_the_scan(spark, tmp_dir):
    path = f"{tmp_dir}/lines"
    spark.createDataFrame([(1, 2.0), (None, 1.0), (-1, 3.0)], "quantity long, price double").write.parquet(path)
    kept = keep_sales(spark.read.parquet(path))
    assert kept.count() == 1
    assert "GreaterThan(quantity,0)" in kept._jdf.queryExecution().toString()
