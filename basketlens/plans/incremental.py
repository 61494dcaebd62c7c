"""Incremental jobs: monthly merges into a stored per-buyer RFM table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.common import raw_lines
from basketlens.session import scratch_path
from basketlens.streaming import upsert


def rfm_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing months into a stored RFM table: the months so far, then the
    latest one as it lands, and again, to show that this changes nothing."""
    lines, store = raw_lines(spark, data_dir), scratch_path(spark, "rfm_store")
    *earlier, last = upsert.landing_months(lines) or [None]
    if earlier:
        upsert.merge_landed(lines.where(~F.coalesce(upsert.landed_in(last), F.lit(False))), store)
    for _ in range(2):
        upsert.merge_landed(lines.where(upsert.landed_in(last)) if last else lines, store)
    return upsert.stored_rfm(spark, store)
