"""Mixing sources to target weights without sorting.

Every document has a hash.  A histogram of words by source and hash bucket
shows up to which bucket a source's budget reaches: first among runs of
buckets, then within the run where the budget ends.  Only that bucket is looked
at more closely, to find the exact hash.  Whether and
how often a document is taken then follows from its own hash and its source's
row in a small plan, so the documents are filtered where they are.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import checkpoint_folder

#: Times that a source may be repeated.
MOST_REPEATS = 3
#: Leading hash bits that make a bucket, and those that make a run of buckets.
BUCKET_BITS, RUN_BITS = 16, 8
#: Ways into which the documents of each source are split when they meet the plan.
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in the order of their code points, null last, weigh 1, 2, 3, 1 ...
    and share all words by weight.  None gets more than ``most`` times its
    size; what is left goes to the others by weight.

    The share of a unit of weight rises until all words are given out.  Sources
    reach their limit in the order of limit over weight, so running sums over
    the sources (one row each) tell where the share stops."""
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_limit = every.orderBy("full_at", "weight", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("source_size")
    share = (F.sum(size).over(every) - F.coalesce(F.sum(most * size).over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("full_at", most * size / F.col("weight"))
        .withColumn("share", share)
        # The first source that does not reach its limit fixes the share; later ones find less.
        .withColumn("level", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(every))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), most * size).cast("double"))
        .select("source", "source_size", "target")
    )


def mixing_plan(rows: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source of ``rows`` (source, size, hash): its size, target,
    the ``repeats`` that all its documents get, the ``last_hash`` up to which
    they get one more, and the words ``part`` that documents with just that
    hash get of it."""
    bucket = F.shiftright("hash", 64 - BUCKET_BITS)
    buckets = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    plan = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), most)
    size = F.col("source_size")
    plan = plan.withColumn("repeats", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)).withColumn(
        "budget", F.round(F.col("target") - F.col("repeats") * size).cast("long")
    )

    def boundary(steps: DataFrame, step: str) -> DataFrame:
        """The step of each source in which its budget ends, and what is left
        of the budget there."""
        ends = F.sum("words").over(Window.partitionBy("source").orderBy(step))
        left = F.col("budget") - ends + F.col("words")
        return steps.withColumn("left", left).where((F.col("left") > 0) & (F.col("left") <= F.col("words")))

    def budgets(ended: DataFrame, step: str) -> DataFrame:
        return ended.select(F.col("source").alias("of"), F.col(step).alias("last_step"), F.col("left").alias("budget"))

    own = F.col("source").eqNullSafe(F.col("of"))
    run = F.shiftright("bucket", BUCKET_BITS - RUN_BITS)
    # A source has at most 256 runs, and 256 buckets in its last one.
    runs = buckets.groupBy("source", run.alias("run")).agg(F.sum("words").alias("words"))
    last_runs = budgets(boundary(runs.join(plan.select(F.col("source").alias("of"), "budget"), own), "run"), "run")
    last_buckets = budgets(boundary(buckets.join(last_runs, own & (run == F.col("last_step"))), "bucket"), "bucket")
    hashes = (
        rows.join(last_buckets, own & (bucket == F.col("last_step")))
        .groupBy("source", "hash", "budget")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    )
    last = boundary(hashes, "hash").select(
        F.col("source").alias("of"), F.col("hash").alias("last_hash"), F.floor(F.col("left") / F.col("rows")).alias("part")
    )
    return plan.join(last, own, "left").select(
        F.col("source").alias("of"), "source_size", "target", "repeats", "last_hash", "part"
    )


def mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to rows that have
    ``source``, ``size`` and ``hash``: the words that the mix takes of each,
    repeats counted.  At most one document of a source is taken in part."""
    more = (
        F.when(F.col("hash") < F.col("last_hash"), F.col("size"))
        .when(F.col("hash") == F.col("last_hash"), F.least("part", "size"))
        .otherwise(0)
    )
    # A source's documents are spread over several copies of its row of the plan.
    salted = plan.withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod("hash", F.lit(SALTS)).cast("int")
    return rows.join(salted, F.col("source").eqNullSafe(F.col("of")) & (salt == F.col("of_salt"))).withColumn(
        "taken", (F.col("repeats") * F.col("size") + more).cast("long")
    )


def sized(docs: DataFrame) -> DataFrame:
    """Adds each document's ``size`` in words and its ``hash``, which depends
    on its id and text alone.  A null text has no words."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("hash", F.xxhash64("doc_id", "text"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it whole, and
    the start of those it takes in part.  Columns and ids stay as they are."""
    checkpoint_folder(docs.sparkSession)
    # The plan is made in several passes, which need not count words again.
    facts = sized(docs.select("doc_id", "text", "source")).select("source", "size", "hash").checkpoint()
    plan = mixing_plan(facts)
    # Other columns may have names that are used here, so all travel as one.
    kept = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "source")
    taken = mix(sized(kept), plan).where("taken > 0")
    # Splitting before white space keeps every character of the part.
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    start = F.array_join(F.slice(words, 1, F.col("left").cast("int")), "")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    text = F.when(F.col("left") < F.col("size"), start).otherwise(F.col("text"))
    return (
        taken.withColumn("copy", copies)
        .withColumn("left", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
        .select("document", text.alias("new_text"))
        .select(*[(F.col("new_text") if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
    )
