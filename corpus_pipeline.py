"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept and returns the columns of documents; the last returns the
pieces of packed training windows.  ``run`` writes each stage's result as
Parquet under the session's shared folder and reads it for the next one, so a
lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import language_id, mixing, packing, personal_data, similar_documents
from basketlens.llm.tables import table
from basketlens.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, which have no language, and names the
    likeliest language of those that have no ``lang``.  All others stay."""
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 per cent of its five-word sequences."""
    return similar_documents.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _measured(personal_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and drops documents until sources have their target weights."""
    return _measured(mixing.repeat_documents(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the corpus into training windows."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("similar documents", drop_similar),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
