"""Jobs over a folder of corpus tables: each takes (spark, data_dir) and
returns one row per document, page, piece or neighbour, with short digests in
place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import fingerprints, language_id, mixing, nearest, packing, pages, personal_data
from basketlens.llm import repeated_passages, similar_documents, toxicity, url_rules
from basketlens.llm.tables import checkpoint_folder, held_out, table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.identify(docs, F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with those of an
    edited copy and of another document."""
    return fingerprints.edit_sensitivity(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more
    that came earlier."""
    left = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share 85 per cent of their four-word
    sequences, directly or through others, for every document."""
    found = similar_documents.link_documents(table(spark, data_dir, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic, learned from labelled
    documents that are not held out, and its toxic passages."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_from_labels(docs, labels.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", toxicity.toxicity(docs, F.col("text"), model).alias("judged"))
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "judged.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    checkpoint_folder(spark)
    docs = table(spark, data_dir, "documents")
    rows = mixing.sized(docs).select("doc_id", "source", "size", "hash").checkpoint()
    mixed = mixing.mix(rows, mixing.mixing_plan(rows))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact patterns' spans by
    kind, a digest of them, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training windows of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), packing.default_tokenizer())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, data_dir, "pages").select("page_id", "url", pages.visible_text(F.col("html")).alias("text"))


#: Which sites' pages to take: host, path and verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules let each page in, and the rule that says so.
    Pages that no rule names are let in."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


# DuckDB statement: every page against every rule.
PAGE_VERDICTS_SQL = """
WITH part AS (
  SELECT page_id, translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages),
rules(site, start, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path, rule.found AS rule, coalesce(rule.verdict, 'allow') AS verdict
FROM (SELECT part.*, (
        SELECT {'found': arg_max(site || start, length(site || start)), 'verdict': arg_max(verdict, length(site || start))}
        FROM rules WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)) AS rule
      FROM part)
"""
