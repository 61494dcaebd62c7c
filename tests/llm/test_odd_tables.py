"""Every corpus operator and pipeline stage on odd tables: nulls in any column,
repeated rows and ids, a very long text, extra columns named like those that
the operators use themselves, and no rows at all."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import fingerprints, language_id, mixing, nearest, packing, pages, personal_data
from basketlens.llm import repeated_passages, similar_documents, toxicity

CLASHING = ["size", "hash", "text_hash", "document", "found", "spans", "copy", "taken", "node", "of", "left", "lang_pred", "score"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic int, " + ", ".join(
    f"`{c}` string" for c in CLASHING
)
LONG = "a river runs by the old mill, and nobody minds. " * 20_000


@pytest.fixture(scope="module", params=["rows", "none"])
def docs(spark, request):
    plain = "one two three four five six seven"
    texts = [
        (None, None, None, None), (None, "", "en", "a"), (None, plain, "en", None), (None, plain, "en", None),
        (1, plain, "en", "a"), (1, plain, "en", "a"), (1, "eins zwei drei", "de", "b"), (2, None, "de", "b"),
        (3, " \t\n ", None, "b"), (4, LONG, "en", "a"), (5, "\x00 \U0001f600 é 中文 12", "en", ""), (-6, "x", "de", "a"),
    ]
    rows = [(*t, None, i % 2, *["1"] * len(CLASHING)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return table if request.param == "rows" else table.limit(0)


def _ids(table):
    return Counter(r[0] for r in table.select("doc_id").collect())


def test_operators_return_every_row(docs):
    ids = _ids(docs)
    language = language_id.identify(docs, F.col("text"), language_id.fit_languages(docs))
    toxic = toxicity.toxicity(docs, F.col("text"), toxicity.fit_from_labels(docs, docs))
    scored = docs.select("doc_id", language.alias("language"), toxic.alias("toxicity")).collect()
    assert Counter(r.doc_id for r in scored) == ids
    assert all(0 <= r.language.score <= 1 and 0 <= r.toxicity.score <= 1 for r in scored)
    assert _ids(fingerprints.edit_sensitivity(docs)) == ids
    assert _ids(repeated_passages.remove_repeats(docs)) == ids
    assert _ids(personal_data.find_personal_data(docs)) == ids
    assert _ids(similar_documents.link_documents(docs)) == ids
    facts = mixing.sized(docs.select("doc_id", "text", "source"))
    assert _ids(mixing.mix(facts, mixing.mixing_plan(facts))) == ids
    assert docs.select("doc_id", pages.visible_text(F.col("text"))).count() == sum(ids.values())


def test_repeated_rows_are_one_document_with_similar_ones(docs):
    kept = similar_documents.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = Counter(r.text for r in kept.select("text").collect())
    assert all(n == 1 for text, n in texts.items() if text and text.strip())


def test_neighbours(spark, docs):
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, None]), (None, [1.0, 1.0]), (4, []), (5, [2.0]), (6, [1e-200, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest.nearest(table if docs.count() else table.limit(0), table.where("vec_id < 4"), 5)
    found = [(r.query_id, r["rank"], r.vec_id) for r in got.orderBy("query_id", "rank").collect()]
    assert found == ([(1, 1, 2), (1, 2, 6), (2, 1, 1), (2, 2, 6)] if docs.count() else [])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages(spark, docs):
    *filters, (_, last) = corpus_pipeline.STAGES
    for name, stage in filters:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns, name
        assert set(_ids(got)) <= set(_ids(docs)), name
    pieces = last(spark, docs, "")
    assert set(_ids(pieces)) == set(_ids(docs))
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(f"n > {packing.WINDOW}").isEmpty()
