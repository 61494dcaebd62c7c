"""Segmentation jobs: z-scored log RFM, clustering, naming and profiles.

The ``fixed_centre`` reports use three fixed centres in z-space, a stand-in
whose result can be stated exactly; ``kmeans_*`` and ``segment_customers``
fit k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import features, segmentation
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.anchors import earliest
from basketlens.plans.common import clean_lines
from basketlens.session import output_path, work_dir
from basketlens.sources import sinks


def scored_buyers(clean: DataFrame) -> DataFrame:
    """Kept buyers with raw RFM, log values and z-scores.

    The buyer table is checkpointed, so that the lines are read for it once
    and not again for the statistics and each step of a clustering."""
    work_dir(clean.sparkSession)
    return segmentation.standardize(rfm_ops.with_logs(rfm_ops.rfm(clean)).checkpoint())


def _fixed_segments(clean: DataFrame) -> DataFrame:
    clustered = segmentation.fixed_centre_clusters(scored_buyers(clean))
    named = segmentation.name_segments(segmentation.cluster_profile(clustered))
    return segmentation.assign_segments(clustered, named)


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of log recency, frequency and monetary (population deviation).

    The means and deviations are saved as the one-row table ``rfm_scaler``,
    with which ``segmentation.standardize`` scores later buyers."""
    work_dir(spark)
    logs = rfm_ops.with_logs(rfm_ops.rfm(clean_lines(spark, data_dir))).checkpoint()
    path = sinks.write_parquet(segmentation.scaler_stats(logs), output_path(spark, data_dir, "rfm_scaler"))
    return segmentation.standardize(logs, spark.read.parquet(path)).select("customer_id", *segmentation.Z_COLUMNS)


def fixed_centre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept buyer assigned to the nearest of three fixed centres."""
    z = scored_buyers(clean_lines(spark, data_dir))
    return segmentation.fixed_centre_clusters(z).select("customer_id", "cluster", "distance")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw RFM per fixed-centre cluster."""
    z = scored_buyers(clean_lines(spark, data_dir))
    return segmentation.cluster_profile(segmentation.fixed_centre_clusters(z))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment names of the fixed-centre clusters by ascending mean spend."""
    z = scored_buyers(clean_lines(spark, data_dir))
    return segmentation.name_segments(segmentation.cluster_profile(segmentation.fixed_centre_clusters(z)))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment name of each kept buyer through its fixed-centre cluster."""
    return _fixed_segments(clean_lines(spark, data_dir)).select("customer_id", "cluster", "segment")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per fixed-centre segment, largest first."""
    return segmentation.segment_counts(_fixed_segments(clean_lines(spark, data_dir)))


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log coordinates and segment of each kept buyer (the 3-D view's data)."""
    return _fixed_segments(clean_lines(spark, data_dir)).select(
        "customer_id", *segmentation.LOG_COLUMNS, "segment"
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of each fixed-centre segment."""
    clean = clean_lines(spark, data_dir)
    return segmentation.churn_by_segment(_fixed_segments(clean), features.churn_labels(clean))


def _kmeans(clean: DataFrame, k: int = segmentation.DEFAULT_K):
    z = scored_buyers(clean)
    return z, segmentation.kmeans_fit(z, k=k)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters, best of ten seeded starts."""
    z, fit = _kmeans(clean_lines(spark, data_dir))
    return segmentation.kmeans_clusters(z, fit).select("customer_id", "cluster")


def kmeans_restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each of the ten seeded starts for k = 3 and the one kept."""
    _, fit = _kmeans(clean_lines(spark, data_dir))
    return segmentation.restart_costs(fit, spark)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest within-cluster sum of squares for k = 1..10."""
    z = scored_buyers(clean_lines(spark, data_dir))
    rows = [(k, fit.cost) for k, fit in segmentation.kmeans_fits(z, range(1, 11)).items()]
    return spark.createDataFrame(rows, "k int, inertia double")


SEGMENTS_CSV_HEADERS = [
    ("customer_id", "Customer ID"),
    ("recency", "Recency"),
    ("frequency", "Frequency"),
    ("monetary", "Monetary"),
    ("cluster", "Cluster"),
    ("segment", "Segment"),
    ("recency_log", "Recency_Log"),
    ("frequency_log", "Frequency_Log"),
    ("monetary_log", "Monetary_Log"),
]


def _named_clusters(clean: DataFrame):
    """Clustered buyers, the fitted clustering and the segment name of each cluster."""
    z, fit = _kmeans(clean)
    clustered = segmentation.kmeans_clusters(z, fit)
    return clustered, fit, segmentation.name_segments(segmentation.cluster_profile(clustered))


def segment_table(clean: DataFrame) -> DataFrame:
    """The segments table: RFM, k-means cluster, segment name and logs."""
    clustered, _, named = _named_clusters(clean)
    return segmentation.assign_segments(clustered, named).select(*[c for c, _ in SEGMENTS_CSV_HEADERS])


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers with k-means and save the segments table as a headed CSV."""
    path = output_path(spark, data_dir, "segments")
    segments = spark.read.parquet(sinks.write_parquet(segment_table(clean_lines(spark, data_dir)), path))
    sinks.write_csv(segments, output_path(spark, data_dir, "segments_csv"), SEGMENTS_CSV_HEADERS)
    return segments


def invoices_as_lines(invoices: DataFrame) -> DataFrame:
    """An invoice rollup in place of its lines, where only RFM is wanted."""
    return invoices.select("customer_id", "invoice", "invoice_ts", F.col("spend").alias("total_price"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers moved between segments, or stayed, from month to month.

    The segments are those of ``segment_customers``: its scaling, cluster means
    and names are fitted once on all lines and serve every month, so a buyer
    moves only by its own purchases or silence."""
    work_dir(spark)
    invoices = features.invoice_rollup(clean_lines(spark, data_dir)).checkpoint()
    clustered, fit, named = _named_clusters(invoices_as_lines(invoices))
    logs = rfm_ops.with_logs(rfm_ops.monthly_rfm(invoices))
    placed = segmentation.nearest_centre(segmentation.standardize(logs, segmentation.scaler_stats(clustered)), fit.centres)
    first = F.add_months(F.trunc(earliest(invoices, "invoice_ts").cast("date"), "MONTH"), 1).cast("timestamp_ntz")
    return segmentation.segment_moves(segmentation.assign_segments(placed, named)).where(F.col("snapshot") > first)
