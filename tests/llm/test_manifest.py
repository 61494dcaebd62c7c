"""The manifest's hash tree against one built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketlens.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, width):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + width]) for i in range(0, len(nodes), width)]
    return nodes[0]


@pytest.mark.parametrize("width, levels", [(2, 10), (2, 2), (3, 2), (5, 1)])
def test_every_proof_leads_to_the_root(spark, monkeypatch, width, levels):
    monkeypatch.setattr(manifest, "WIDTH", width)
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 70, "B": 13, "é": 27, "one": 1}
    rows = [(i % 40 if i % 9 else None, f"text {i % 60}", k, "x") for k, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id int, text string, lang string, node string").repartition(5)
    build = lambda t: manifest.build(t, manifest.record(F.col("id"), F.col("text")), F.col("lang"), F.col("id"))
    built = build(table)
    got = built.select("*", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    record = lambda *values: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    subroots = {}
    for k in sorted(sizes, key=lambda k: (k is not None, (k or "").encode())):
        own = sorted((r[0] is not None, r[0] or 0, record(*r[:2])) for r in rows if r[2] == k)
        subroots[k] = root_of([leaf for *_, leaf in own], width)
    root = root_of(list(subroots.values()), width)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.folded) == (record(r.row.id, r.row.text), subroots[r.row.lang], root, root)
    changed = build(table.withColumn("text", F.when(F.col("lang") == "one", "other").otherwise(F.col("text"))))
    assert changed.first().root != root


def test_no_rows_and_one(spark):
    table = spark.createDataFrame([(1, None)], "id int, lang string")
    build = lambda t: manifest.build(t, manifest.record(F.col("id")), F.col("lang"), F.col("id"))
    assert build(table.limit(0)).isEmpty()
    only = build(table).first()
    assert only.leaf == only.subroot == only.root == sha("1:1") and only.proof == []
    assert build(table).select(manifest.siblings_digest(F.col("proof"))).first()[0] == sha()


def test_records_keep_values_apart(spark):
    values = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("ab", None), ("-", "ab"), (None, None), ("é", "b")]
    table = spark.createDataFrame(values, "x string, y string")
    assert table.select(manifest.record(F.col("x"), F.col("y"))).distinct().count() == len(values)
