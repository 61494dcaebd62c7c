"""Site rules against a plain search through all of them."""

import random

import duckdb
import pytest

from basketlens.llm import jobs, url_rules

RULES = "host string, path string, verdict string"


def plain(url, rules, otherwise):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = lambda text, marks: min([text.index(m) for m in marks if m in text], default=len(text))
        host, rest = rest[: ends(rest, "/?#")], rest[ends(rest, "/?#") :]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = rest[: ends(rest, "?#")]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    *_, verdict, rule = max(fits, default=(0, 0, otherwise, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_longest_rule(spark, partitions):
    draw = random.Random(partitions)
    host = lambda n: ".".join(draw.choices(["a", "b", "aa", "b-a", "É"], k=draw.randint(1, n)))
    path = lambda n: "".join(draw.choices(["/a", "/b", "/", "a", "."], k=draw.randint(0, n)))
    rules = list({(host(3), path(3)): draw.choice(["allow", "block"]) for _ in range(150)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    urls = [draw.choice(["http://", "x://"]) + host(5).upper() + path(6) + draw.choice(["", "?q=://a/b", "#/a"]) for _ in range(500)]
    urls += ["http://a.b/a"] * 300 + [None, None, "", "a.b/a", "://", "http://.", "http://" + "a." * 5000 + "b/" + "a" * 50_000, "x\n://a/b"]
    table = spark.createDataFrame([(i % 90, u, "x", "y") for i, u in enumerate(urls)], "id int, url string, host string, row string")
    listed = spark.createDataFrame(rules + [rules[0], (None, "/", "block"), ("a", "/", None)], RULES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [(r.row.id, r.row.url, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(table, listed, otherwise="review").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = [(i % 90, u, *plain(u, rules, "review")) for i, u in enumerate(urls)]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert {w[-1] for w in want} == {"allow", "block", "review"}


def test_no_rows(spark):
    none, rules = spark.createDataFrame([], "url string"), spark.createDataFrame([], RULES)
    assert url_rules.judge(none, rules).isEmpty()
    one = spark.createDataFrame([("http://a/",)], "url string")
    assert [tuple(r)[1:] for r in url_rules.judge(one, rules).collect()] == [("a", "/", None, "allow")]


def test_conflicting_rules_block(spark):
    rules = spark.createDataFrame([("a", None, "allow"), ("a", "", "block")], RULES)
    assert url_rules.judge(spark.createDataFrame([("http://a",)], "url string"), rules).first().verdict == "block"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts(spark, data_root, folder):
    got = {tuple(r) for r in jobs.page_verdicts(spark, f"{data_root}/{folder}").collect()}
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW pages AS SELECT * FROM '{data_root}/{folder}/pages.parquet'")
        assert got == set(db.sql(jobs.PAGE_VERDICTS_SQL).fetchall())
