"""Runs of repeated words against a search through all periods."""

import random
import time

import pytest
from pyspark.sql import functions as F

from basketlens.llm import periodic_runs


def plain_runs(words):
    found = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(24, 3 * p) and not any(words[i : j + p - d] == words[i + d : j + p] for d in range(1, p)):
                found.append((i, length, p))
            i = j + 1
    return sorted(found)


def test_lyndon_lengths():
    draw = random.Random(3)
    for _ in range(300):
        words = draw.choices(range(draw.randint(1, 4)), k=draw.randint(0, 18))
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(j - i for j in range(i + 1, len(words) + 1) if lyndon(words[i:j])) for i in range(len(words))]
        assert periodic_runs.lyndon_lengths(words).tolist() == want


def test_runs(spark):
    draw, texts = random.Random(4), [None, "", " \t\n", "one", " ".join(["one"] * 23), "\n".join(["one"] * 24)]
    for _ in range(150):
        words = []
        while len(words) < draw.randint(10, 300):
            part = [str(draw.randrange(draw.choice([2, 5, 1000]))) + "é" for _ in range(draw.randint(1, 14))]
            words += part * draw.randint(1, 8) + part[: draw.randint(0, len(part))]
        texts += ["  ".join(words)] * draw.randint(1, 2)
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "id int, text string, runs string, kept string")
    got = table.select("id", periodic_runs.find_runs(F.col("text")).alias("found")).collect()
    assert len(got) == len(texts)
    for r in got:
        words = (texts[r.id] or "").split()
        runs = plain_runs(words)
        gone = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert [tuple(x) for x in r.found.runs] == runs
        assert r.found.kept == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert spark.createDataFrame([], "t string").select(periodic_runs.find_runs(F.col("t"))).isEmpty()


@pytest.mark.parametrize("period", [1, 3, 5000])
def test_long_runs_take_time_in_proportion(period):
    part = [b"%d" % i for i in range(period)]
    seconds = []
    for words in (30_000, 240_000):
        began = time.process_time()
        found = periodic_runs.word_runs(part * (words // period))
        seconds.append(time.process_time() - began)
        assert found.tolist() == [[0, words // period * period, period]]
    assert seconds[1] < 25 * max(seconds[0], 0.1)
