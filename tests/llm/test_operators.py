"""Corpus operators against plain versions of what they compute, on small
tables made up here."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import fingerprints, language_id, mixing, nearest, packing, pages, personal_data
from basketlens.llm import repeated_passages, similar_documents, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, found string"


def _texts(seed: int = 5) -> list:
    """Invented texts: copies, near copies, shared passages, null, empty and long ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, texts = text(60), [None, "", " \t\n", "one", "one two", "One  two", text(6000)]
    for _ in range(25):
        own = text(draw.randint(5, 200))
        texts += [own, own, own + " end"] if draw.random() < 0.4 else [own + "\n" + passage + " " + text(9)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "en", f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return sorted((r.doc_id, r.text) for r in docs.collect())


def test_repeated_passages(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_CHARS", 5000)
    monkeypatch.setattr(repeated_passages, "BATCH_CHARS", 9000)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        assert got[doc_id] == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))


@pytest.mark.parametrize("bound, most", [("GROUP", 4), ("GROUP_GRAMS", 300)])
def test_similar_documents(docs, rows, monkeypatch, bound, most):
    monkeypatch.setattr(similar_documents, bound, most)  # families of several groups
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.link_documents(docs, 4, 85).collect()}
    sets, roots = {}, {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        roots[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {k: low if v == high else v for k, v in roots.items()}
    assert got == {k: (len(sets[k]), roots[k]) for k in sets}
    kept = similar_documents.keep_one_of_each(docs, 4, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, v in roots.items() if k == v)


def test_edited_texts(docs, rows):
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs, 4).collect()}
    ring = rows[::-1]
    assert len(got) == len(ring)
    for (doc_id, text), (_, after) in zip(ring, ring[1:] + ring[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    prints = docs.select(fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    near = {(r.query, r.fingerprint) for r in fingerprints.search(prints, prints, 3, 5).collect()}
    values = {int(r.fingerprint, 16) for r in prints.collect()}
    assert {(int(a, 16), int(b, 16)) for a, b in near} == {
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= 3
    }


def test_nearest(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((600, 12)).round(3)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    data = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = nearest.nearest(data, data.where("vec_id % 20 = 0"), 10, block=250).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert np.allclose([r[2] for r in own], [scores[r[1]] for r in own])
        hits += len({r[1] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_nearest_is_exact_when_all_vectors_are_verified(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 40)) * np.exp(draw.standard_normal(1500))[:, None]
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(data, data.where("vec_id % 50 = 0"), 10, block=600, share=1).collect()
    found = {(r.query_id, r.rank): r.vec_id for r in got}
    for q in range(0, 1500, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert [found[q, i] for i in range(1, 11)] == np.argsort(-scores)[:10].tolist()


@pytest.mark.parametrize("lengths", ["one long", "spread"])
def test_nearest_among_unequal_lengths(spark, lengths):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "one long":
        vectors[7] *= 50
    else:
        vectors *= np.exp(draw.standard_normal(4000))[:, None]
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(data, data.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for q in range(0, 4000, 100):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.95 * 400


def test_mix(docs, rows):
    facts = mixing.sized(docs)
    got = mixing.mix(facts, mixing.mixing_plan(facts)).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in got)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 10)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 960.0, None: 30.0}


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "é a@b.co_d@e.f, x@y", "1.2.3.4.5 256.1.1.1", "4111 1111 1111 1111 and 4111111111111112", "+1 (222) 333-4444.", None,
    ]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(data).select("doc_id", personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert got == {0: "email:2:8,email:8:14", 1: "ip:0:7", 2: "card:0:19", 3: "phone:0:17", 4: ""}
    assert personal_data.redact(data).where("doc_id = 2").first().text == "[CARD] and 4111111111111112"


def plain_spans(text):
    """Personal data by the patterns alone, one kind after the other."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, (pattern, passes)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if passes(m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_exact_patterns(spark, data_root):
    draw = random.Random(8)
    parts = ["4111 1111 1111 1111", "+1 (222) 333-4444", "a.b@c.d-e", "1.2.3.4", "256.1.1.1", "5500-0000 0000 0004", " ", "é", ".", "+", "@", "-", "7", "x"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(2000)]  # made-up data
    rows = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.unionByName(spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text"))
    found = personal_data.find_personal_data(rows).select("doc_id", personal_data.spans_text(F.col("base")).alias("base"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    wrong = [(texts[r.doc_id], r.base) for r in found.collect() if r.base != plain_spans(texts[r.doc_id])]
    assert not wrong


def test_contexts_find_unseen_numbers(spark):
    # Invented phone numbers; the last one has no country code.
    texts = [f"call +1 222 333 {4000 + i}" for i in range(20)] + ["call 5550123 now"]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(data).where("doc_id = 20").first()
    assert not found.base and [(s.kind, s.start, s.end) for s in found.spans] == [("phone", 5, 12)]


def test_contexts_find_whole_numbers_and_addresses(spark):
    # Invented numbers and addresses; the card numbers of the first texts have right check digits.
    cards = [f"4111 1111 {i:04d} " for i in range(20)]
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    cards = [next(c + f"{n:04d}" for n in range(1000, 1010) if luhn((c + f"{n:04d}").replace(" ", ""))) for c in cards]
    texts = [f"call +1 222 333 {4000 + i} or card {c} or write a{i}@example.com" for i, c in enumerate(cards)]
    cases = {
        "call 555 123 4567, now": "call [PHONE], now",
        "call (555) 123-4567 now": "call [PHONE] now",
        "call 12 34 56 78": "call [PHONE]",
        "card 4111 1111 1111 1112.": "card [CARD].",
        "write jane@localhost.": "write [EMAIL].",
        "call jane@localhost": "call jane@localhost",
        "call 5550123 10.0.0.1 x": "call [PHONE] [IP] x",
        "call 5550123 10:30": "call [PHONE] 10:30",
    }
    data = spark.createDataFrame(list(enumerate([*texts, *cases])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(data).collect()}
    assert [got[20 + i] for i in range(len(cases))] == list(cases.values())


def test_finds_lead_to_new_contexts(spark):
    # Invented numbers: "hotline" stands before no exact match, but before numbers that "call" finds.
    texts = [f"please call +1 222 333 {4000 + i}" for i in range(60)]
    texts += [f"{word} 555{1000 + i}" for i in range(10) for word in ("please call", "our hotline")]
    cases = {"our hotline 5559999": [("phone", 12, 19)], "room 5559999": []}
    data = spark.createDataFrame(list(enumerate([*texts, *cases])), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(data).collect()}
    assert [got[80 + i] for i in range(2)] == list(cases.values())


def test_long_texts_take_time_in_proportion(spark):
    """A text of a megabyte of numbers, addresses and words, all made up."""
    part = lambda i: f"word{i} +1 222 333 {4000 + i % 5000} a{i}@example.com é 1.2.3.{i % 300} {i} ({i * 7})"
    seconds = []
    for n in (2_000, 16_000):
        data = spark.createDataFrame([(1, " ".join(map(part, range(n))))], "doc_id long, text string")
        began = time.time()
        text = personal_data.redact(data).first().text
        seconds.append(time.time() - began)
        assert text.count("[PHONE]") == text.count("[EMAIL]") == n
        assert text.startswith("word0 [PHONE] [EMAIL] é [IP] 0 (0) word1 ")
    assert seconds[1] < 20 * max(seconds[0], 2)


def test_long_toxic_text():
    places = range(0, 100_000_000, 100)
    began = time.process_time()
    assert len(toxicity.segments(places, [1.0] * len(places))) == len(places)
    assert time.process_time() - began < 60


def test_long_runs_of_numbers(spark):
    data = spark.createDataFrame([(1, "call " + "12 345 " * 50_000)], "doc_id long, text string")
    assert personal_data.find_personal_data(data).first().spans == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pack(docs, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(docs, packing.default_tokenizer(), window=256).toPandas()
    for doc_id, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own, at = pieces[pieces.doc_id == doc_id].sort_values("start"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert zlib.crc32(ids[piece.start : at].tobytes()) == piece.ids_crc32
        assert at == len(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 256 and own.length.sum().bit_count() == 1


def test_languages(spark):
    draw = random.Random(2)
    words = {"aa": ["ba", "na", "bana", "ana"], "bb": ["tik", "tok", "kit", "otik"]}
    rows = [(k, " ".join(draw.choices(v, k=20))) for k, v in words.items() for _ in range(60)]
    data = spark.createDataFrame(rows + [(None, "tok tik tok"), ("aa", None), ("aa", "12 !")], "lang string, text string")
    model = language_id.fit_languages(data.limit(100))
    got = data.select("lang", "text", language_id.identify(data, F.col("text"), model).alias("x")).select("*", "x.*").collect()
    assert [r.lang_pred for r in got[-3:]] == ["bb", "und", "und"]
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in got[:-3])
    none = language_id.fit_languages(data.limit(0))
    assert data.select(language_id.identify(data, F.col("text"), none)["lang_pred"]).distinct().collect()[0][0] == "und"


def test_toxicity(spark):
    draw = random.Random(3)
    plain = lambda: draw.choices(["tree", "river", "stone", "cloud", "walk"], k=40)
    texts = [(i, " ".join(plain() + (["nasty", "vile"] if i % 4 == 0 else []) + plain()), int(i % 4 == 0)) for i in range(200)]
    data = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(data, data)
    got = data.select("toxic", "text", toxicity.toxicity(data, F.col("text"), model).alias("x")).select("*", "x.*").collect()
    assert all(r.predicted == r.toxic for r in got)
    bad = next(r for r in got if r.toxic)
    assert bad.text[bad.passages[0].start : bad.passages[0].end].strip() == "nasty vile"


def test_repeated_clean_text_makes_no_common_word_toxic(spark):
    # Invented texts; copies of one clean text are a third of all.
    draw = random.Random(3)
    plain = lambda: draw.choices(["tree", "river", "stone", "cloud", "walk"], k=40)
    texts = [(" ".join(plain() + (["nasty", "vile"] if i % 2 else []) + plain()), i % 2) for i in range(400)]
    texts += [texts[0]] * 200
    data = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(data, data)
    got = data.select("toxic", "text", toxicity.toxicity(data, F.col("text"), model).alias("x")).select("*", "x.*").collect()
    assert len(model.words) == 2 and all(r.predicted == r.toxic for r in got)
    assert {r.text[p.start : p.end].strip() for r in got for p in r.passages} == {"nasty vile"}


def test_segments_match_all_splits():
    """Maximal segments: the best one first, then the best of what is left on either side."""
    draw = random.Random(4)

    def split(scores, start):
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-12:
            return []
        a, b = -best[2], best[3]
        return [*split(scores[:a], start), (start + a, start + b), *split(scores[b:], start + b)]

    for _ in range(200):
        scores = [draw.choice([-1.0, -1.0, draw.uniform(0.1, 3)]) for _ in range(12)]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.segments(places, [scores[i] for i in places], drift=-1.0)
        assert [x[:2] for x in got] == split(scores, 0)


def test_page_text():
    html = "<head><title>t</title></head><p>a<b>b</b> c<p hidden>x</p><ul><li>1<li>2<ol><li>q<li>r</ol></ul>"
    html += "<table><tr><td>ab<td>c<tr><td>d<td>eee</table><script>no</script>&amp;<br>z<pre>\n a  b\n</pre>"
    assert pages.page_text(html) == "ab c\n\n- 1\n- 2\n  1. q\n  2. r\n\nab  c\nd   eee\n\n&\nz\n\n a  b"
    assert pages.page_text(None) == ""


@pytest.mark.parametrize(
    "html, text",
    [
        ("<ul><li hidden>a<li>b</ul>text", "- b\n\ntext"),
        ("<ul><li hidden>a<li hidden>b<li>c</ul>text", "- c\n\ntext"),
        ('<p style="display:none">a<div>b</div>c', "b\nc"),
        ("<table><tr><td hidden>a<td>b<tr hidden><td>c<tr><td>d</table>e", "b\nd\n\ne"),
        ("a<svg/>b<math/>c", "abc"),
        ("a<svg><path/><g></svg>b<svg><g><p>c", "ab\n\nc"),
        ("<div hidden><div>a</div><b><div>b</b>c</div>d</div>e", "e"),
        ("<b>a<div hidden>b</b>c</div>d", "ad"),
        ("<p>a<template><p>b<li>c</template>d", "ad"),
        ("<head><title>a<p>b</title><script>'<p>'</script><meta><p>c", "c"),
        ("<head><title>a</title></head><body>b<br/>c", "b\nc"),
    ],
)
def test_hidden_elements_end_like_others(html, text):
    assert pages.page_text(html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ("so <math><mi>x</mi> <mo>=</mo>\n<mfrac><mn>1</mn><mn>2</mn></mfrac></math>.", "so x=1 2."),
        ("<math><semantics><mi>y</mi><annotation>\\y</annotation></semantics></math>", "y"),
        ("a<svg><title>t</title><style>s</style><g> <text>north <tspan>pole</tspan></text></g><text>south</text></svg>b", "a north pole south b"),
        ("<svg><foreignObject><p>in<p>side</foreignObject></svg>", "in\n\nside"),
        ("size <select><option>S<option selected>M<option>L</select> only", "size M only"),
        ("<select><option disabled>S<option>M</select>", "M"),
        ("<select><option hidden selected>pick one<option>M</select>", "pick one"),
        ("<select multiple><optgroup label=all><option>S<option>M<optgroup label=no><option>L</select>", "all\nS\nM\nno\nL"),
        ("<select hidden><option>S</select>a", "a"),
        ("say <textarea>a &amp; <b></textarea>!", "say a & <b>!"),
        ("<textarea>\na\n  b</textarea>c", "a\n  b\nc"),
        ("<textarea>a<p>b", "a<p>b"),
    ],
)
def test_fields_formulas_and_drawings_show_their_text(html, text):
    assert pages.page_text(html) == text
