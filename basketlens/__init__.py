"""basketlens: retail purchase analytics on Spark.

Cleans invoice lines, builds per-buyer recency / frequency / monetary (RFM)
tables, segments buyers with k-means, builds point-in-time churn features and
labels, trains and evaluates tree models, and produces retention lists.

Every operator is a ``DataFrame -> DataFrame`` function built from the
DataFrame API and MLlib, so Catalyst plans the work and it runs unchanged on a
laptop or a cluster.
"""

__version__ = "0.1.0"
