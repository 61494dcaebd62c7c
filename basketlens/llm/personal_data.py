"""Personal data: exact patterns, extended by bootstrapped contexts.

Addresses, IP numbers, card numbers and phone numbers are found by patterns
and checks.  They are the seeds of a second search: the word before a seed, and
the two words before it, are lexical patterns, and all numbers and addresses in
the texts are instances.  In the graph of patterns and instances, a pattern is
as reliable as its instances are credible on average, and an instance is as
credible as its best pattern; seeds are certain.  What reliable patterns find
makes further patterns reliable in the next round.  After the last one,
instances of reliable patterns that no exact pattern covers are reported too.

Everything is built from DataFrame functions, and takes time in proportion to
the length of a text, or hardly more.  Positions count code points; ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import checkpoint_folder

KINDS = ("email", "ip", "card", "phone")
# A match can begin only where no longer one would, which the look-behinds say
# at once instead of trying every position of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
_IN_WORD, _WORD_START = r"[^\x20\x09-\x0D]", r"(?<![^\x20\x09-\x0D])"
#: Digits, perhaps with separators in between, up to the end of a word or its closing punctuation.  IP numbers stand alone.
_GROUP = (
    r"(?![0-9]++(?:\.[0-9]++){3})\(*+[0-9]++(?:[().+/-]++[0-9]++)*+"
    r"(?=[^\x20\x09-\x0D\p{L}0-9]*+(?![^\x20\x09-\x0D]))"
)
#: Anything that may be an identifier: a word with an @ inside, a run of digit
#: groups, or another word with a digit (numbers need ``LEAST_DIGITS``, which is checked later).
INSTANCE = _WORD_START + (
    rf"(?:[^\x20\x09-\x0D@]++@{_IN_WORD}*[^\x20\x09-\x0D.,;:!?@]"
    rf"|\+?{_GROUP}(?:\)?\x20{{1,2}}(?:[/-]\x20)?{_GROUP})*+"
    rf"|[^\x20\x09-\x0D0-9]*+[0-9]{_IN_WORD}*+)"
)
LEAST_DIGITS = 4
#: Rounds of scoring, the reliability from which a pattern counts, and the
#: distinct credible instances that it must have.
ROUNDS, RELIABLE, LEAST_SEEDS = 3, 0.8, 5
#: Code points of the blocks that a long text is cut from.
BLOCK = 1024
_SPAN = "array<struct<start:int,end:int,kind:string,value:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combines each value of an array with all before it, over distances that double."""
    distances = F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda d: d < F.size(values))
    step = lambda done, d: F.transform(done, lambda x, i: F.when(i >= d, combine(x, F.get(done, i - d))).otherwise(x))
    return F.aggregate(distances, values, step)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches: what lies between them and they
    themselves, laid end to end, give the positions.  ``before`` is the text
    since the start of the match before."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def located(found: Column) -> Column:
        lengths = F.transform(found["hits"], lambda x, i: F.length(F.get(found["gaps"], i)) + F.length(x))
        return _let(
            _let(lengths, lambda each: _running(each, lambda a, b: a + b)),
            lambda ends: F.transform(
                found["hits"],
                lambda x, i: F.struct(
                    (F.get(ends, i) - F.length(x)).alias("start"),
                    F.get(ends, i).alias("end"),
                    F.lit(kind).alias("kind"),
                    x.alias("value"),
                    F.concat(F.coalesce(F.get(found["hits"], i - 1), F.lit("")), F.get(found["gaps"], i)).alias("before"),
                ),
            ),
        )

    return _let(F.struct(hits.alias("hits"), gaps.alias("gaps")), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit is doubled."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i) % 10 + F.floor(value(i) / 10).cast("int")) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        number = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int")
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(number(part) <= 255, F.lit(False)))
    digits = _digits(value)
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def exact_spans(text: Column) -> dict[str, Column]:
    """For each kind, the spans in a text that match its pattern and pass its check."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(_SPAN)
    passing = lambda kind: lambda x: _passes(kind, x["value"])
    return {
        kind: F.when(
            F.contains(text, F.lit("@")) if kind == "email" else text.rlike(NEEDS[kind]),
            F.filter(_spans(text, PATTERNS[kind], kind), passing(kind)),
        ).otherwise(none)
        for kind in KINDS
    }


def _contexts(before: Column) -> Column:
    """The last word of a text and its last two, in lower case, if it has them."""
    word, gap = _IN_WORD + "++", r"[\x20\x09-\x0D]"
    last = lambda words: F.lower(F.regexp_extract(before, f"{_WORD_START}({words}){gap}*+$", 1))
    return F.array_remove(F.array(last(word), last(f"{word}{gap}++{word}")), "")


def _uncovered(base: Column, loose: Column) -> Column:
    """The spans of ``loose`` that no span of ``base`` overlaps."""
    start, end = lambda x: x["start"], lambda x: x["end"]
    mark = lambda spans, place: F.transform(spans, lambda x, i: F.struct(start(x), place(i).alias("place"), end(x)))
    every = F.array_sort(F.concat(mark(base, lambda i: F.lit(-1)), mark(loose, lambda i: i)))
    known = lambda x, value, other: F.when(x["place"] < 0, value(x)).otherwise(F.lit(other))

    def free(spans: Column) -> Column:
        ended = _let(F.transform(spans, lambda x: known(x, end, 0)), lambda v: _running(v, F.greatest))
        begins = _let(F.reverse(F.transform(spans, lambda x: known(x, start, 2**31 - 1))), lambda v: F.reverse(_running(v, F.least)))
        near = F.struct(ended.alias("ended"), begins.alias("begins"))
        is_free = lambda near: lambda x, i: (x["place"] >= 0) & (F.get(near["ended"], i) <= start(x)) & (F.get(near["begins"], i) >= end(x))
        return _let(near, lambda near: F.filter(spans, is_free(near)))

    left = F.transform(_let(every, free), lambda x: F.get(loose, x["place"]))
    return F.when((F.size(base) == 0) | (F.size(loose) == 0), loose).otherwise(left)


def _fits(value: Column, kind: Column) -> Column:
    """Whether an instance can be of a kind: only addresses have an @."""
    return F.contains(value, F.lit("@")) == (kind == "email")


def reliable_patterns(instances: DataFrame) -> DataFrame:
    """Scores a table of ``context``, ``value`` and ``kind`` (null if unknown).

    Returns the patterns (``context``, ``kind``) that are reliable after the
    last round.  Both sides of the graph are aggregated before they meet, so a
    frequent word is one row for each distinct instance."""
    edges = instances.groupBy("context", "value").agg(F.max("kind").alias("known"))
    sizes = edges.groupBy("context").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= LEAST_SEEDS)
    edges = edges.join(sizes, "context").checkpoint()
    trust = exact = edges.where("known is not null").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    for i in range(ROUNDS):
        if i:
            fitting = edges.where("known is null").join(patterns, "context").where(_fits(F.col("value"), F.col("kind")))
            trust = exact.unionByName(fitting.groupBy("value", "kind").agg(F.max("score").alias("trust")))
        patterns = (
            edges.join(trust, "value")
            .groupBy("context", "kind")
            .agg((F.sum("trust") / F.max("size")).alias("score"), F.count(F.lit(1)).alias("credible"))
            .where((F.col("score") >= RELIABLE) & (F.col("credible") >= LEAST_SEEDS))
            .select("context", "kind", "score")
        )
    return patterns.select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds to each document of ``doc_id`` and ``text`` the arrays ``base`` (spans of
    the exact patterns) and ``spans`` (those and the spans that contexts add),
    each sorted by start and then by kind as listed in ``KINDS``.

    Returns ``doc_id``, ``text_hash``, ``base`` and ``spans``; a null text is
    empty, and repeated rows are kept as they are."""
    checkpoint_folder(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], order[x["kind"]].alias("place"), x["end"], x["kind"], x["value"]))),
        lambda x: F.struct(x["start"], x["end"], x["kind"], x["value"]),
    )
    exact = exact_spans(F.col("text"))
    loose = F.when(text.rlike(f"@|(?:[0-9][^0-9]*+){{{LEAST_DIGITS}}}"), _spans(text, INSTANCE, "?")).otherwise(F.array().cast(_SPAN))
    enough = lambda x: F.contains(x["value"], F.lit("@")) | (F.length(_digits(x["value"])) >= LEAST_DIGITS)
    with_contexts = lambda spans: F.transform(
        spans, lambda x: F.struct(x["start"], x["end"], x["kind"], x["value"], _contexts(x["before"]).alias("contexts"))
    )
    found = (
        docs.select("doc_id", "text", F.concat(*exact.values()).alias("base"), F.filter(loose, enough).alias("loose"))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            with_contexts(F.col("base")).alias("base"),
            with_contexts(_uncovered(F.col("base"), F.col("loose"))).alias("loose"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    each = found.select("row", F.explode(F.concat("base", "loose")).alias("x")).select("row", "x.*")
    each = each.withColumn("context", F.explode("contexts")).drop("contexts")
    patterns = reliable_patterns(each.select("context", "value", F.when(F.col("kind") != "?", F.col("kind")).alias("kind")))
    more = (
        each.where("kind = '?'")
        .drop("kind")
        .join(patterns, "context")
        .where(_fits(F.col("value"), F.col("kind")))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end", "kind", "value")).alias("more"))
    )
    plain = F.transform("base", lambda x: F.struct(x["start"], x["end"], x["kind"], x["value"]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return found.join(more, "row", "left").select(
        "doc_id",
        "text_hash",
        ordered(plain).alias("base"),
        ordered(F.concat(plain, F.coalesce("more", none))).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as
    in ``[EMAIL]``.  Spans that overlap are replaced together.  All other
    columns, and texts without personal data, stay as they are."""
    found = (
        find_personal_data(docs)
        .where(F.size("spans") > 0)
        .select("doc_id", "text_hash", "spans")
        .dropDuplicates(["doc_id", "text_hash"])
    )
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("text").alias("text_hash"))
    text = F.col("document")["text"]
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def part(blocks: Column, start: Column, end: Column) -> Column:
        """The text between two positions, out of the blocks that hold it."""
        first = F.floor(start / BLOCK).cast("int")
        held = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * BLOCK + 1, end - start)

    def replaced(known: Column) -> Column:
        # Each span's text ends where all before it have ended.
        done = lambda i: F.coalesce(F.get(known["ends"], i - 1), F.lit(0))
        parts = F.transform(
            "spans",
            lambda x, i: F.when(
                x["start"] >= done(i), F.concat(part(known["blocks"], done(i), x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
            ).otherwise(F.lit("")),
        )
        return F.concat(F.array_join(parts, ""), part(known["blocks"], done(F.size("spans")), F.length(text)))

    ends = _let(F.transform("spans", lambda x: x["end"]), lambda v: _running(v, F.greatest))
    new_text = F.when(F.col("spans").isNull(), text).otherwise(_let(F.struct(blocks.alias("blocks"), ends.alias("ends")), replaced))
    same = F.col("document.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("rows.text_hash") == F.col("found.text_hash"))
    return (
        rows.alias("rows")
        .join(found.alias("found"), same, "left")
        .select(*[(new_text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
    )
