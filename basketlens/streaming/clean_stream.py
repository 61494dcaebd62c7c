"""Continuous cleaning of landing invoice lines.

A Structured Streaming file source reads Parquet files as they land, oldest
first; each micro-batch is cleaned with the batch cleaning expressions and
appended to a Parquet sink.  The checkpoint folder records which files each
batch read, and the file sink commits each batch in its own log, so a
stopped and restarted job resumes where it stopped and appends every batch
exactly once.  Late lines are kept: nothing here depends on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.cleaning import clean_transactions
from basketlens.sources.tables import RETAIL_LINES_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream (declared schema, oldest files first)."""
    reader = spark.readStream.schema(RETAIL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_clean_lines_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start cleaning ``landing_dir`` into ``sink_dir``.

    ``available_now`` processes everything landed so far (in batches of
    ``max_files_per_trigger`` files) and stops; otherwise the query runs on a
    ``processing_time`` trigger until stopped.
    """
    cleaned = clean_transactions(landing_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_clean_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of the cleaning stream's sink."""
    return spark.read.parquet(sink_dir)
