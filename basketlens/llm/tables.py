"""Reading the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id):
    """Whether a document is kept for evaluation: every fourth by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def hash_sample(rows: DataFrame, by: str, rows_each: int) -> DataFrame:
    """About ``rows_each`` rows of each value of ``by``, chosen by a hash of
    the whole row; all rows of values that have no more.

    The counts come from one small aggregate, so no value's rows meet in a
    task, and the same rows are chosen on every run."""
    counts = rows.groupBy(by).count().withColumn("_share", F.lit(float(rows_each)) / F.col("count"))
    shares = {r[by]: r["_share"] for r in counts.collect() if r[by] is not None}
    if not shares:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(by)]
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the session's context."""
    return work_dir(spark)
