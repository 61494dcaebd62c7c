"""DataFrame -> DataFrame operators: cleaning, RFM, churn features, sampling,
metrics, segmentation, models and retention lists."""
