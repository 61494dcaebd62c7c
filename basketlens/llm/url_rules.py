"""Judges web addresses by rules that allow or block sites and parts of them.

A host is written backwards, so that ``www.example.com`` becomes
``com.example.www.``.  In that order a host and all its subdomains lie next to
each other, and a rule is an interval of keys.  Addresses and rules are cut
into ranges of keys, each rule going to every range that it reaches into, and
each range is swept once in order.  The sweep keeps a stack of the hosts with
rules that enclose the current address: hosts are left when the keys move past
them, and what is on the stack is nested.

A host's rules are kept in order of path, each with a link to the next shorter
one that encloses it, so the longest fitting one is found by bisection however
many rules a host has.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Addresses looked at for each range, to place its ends.
SAMPLED = 50
#: Characters of a key that such an end holds at most.
END_CHARS = 200


def host_and_path(url: Column) -> Column:
    """An address's host, in lower case, and path; both are empty for null
    and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.struct(lower.alias("host"), part(2).alias("path"))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a full stop."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class _Host:
    """The rules of one host, added in order of path."""

    def __init__(self, key: str) -> None:
        self.key, self.paths, self.rules, self.within = key, [], [], []

    def _enclosing(self, at: int, path: str) -> int:
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.within[at]
        return at

    def add(self, path: str, rule: tuple[str, str]) -> None:
        self.within.append(self._enclosing(len(self.paths) - 1, path))
        self.paths.append(path)
        self.rules.append(rule)

    def longest(self, path: str) -> tuple[str, str] | None:
        at = self._enclosing(bisect_right(self.paths, path) - 1, path)
        return self.rules[at] if at >= 0 else None


def _sweep(otherwise: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Host] = []
        for batch in batches:
            places, rules, verdicts = [], [], []
            columns = [batch[c].to_pylist() for c in ("key", "path", "host", "verdict")]
            for i, (key, path, host, verdict) in enumerate(zip(*columns)):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Host(key))
                    stack[-1].add(path, (host + path, verdict))
                    continue
                fitting = filter(None, (level.longest(path) for level in reversed(stack)))
                rule, verdict = max(fitting, key=lambda found: len(found[0]), default=(None, otherwise))
                places.append(i)
                rules.append(rule)
                verdicts.append(verdict)
            own = batch.take(pa.array(places, pa.int64()))
            judged = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays([own["row"], own["host"], own["path"], *judged], ["row", "host", "path", "rule", "verdict"])

    return run


def _range_ends(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that part ``keys`` into ranges of similar size.  A frequent key can
    end several ranges, which then share its rows."""
    share = min(1.0, SAMPLED * ranges / max(1, keys.count()))
    found = sorted(r[0] for r in keys.sample(share, 7).select(F.substring("key", 1, END_CHARS)).collect())
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if found else []


def judge(urls: DataFrame, rules: DataFrame, column: str = "url", otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each address, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the address's path starts with the rule's.  The longest
    is that with most characters of host and path; of equally long ones the
    one with the longer host.  If a rule is listed with several verdicts, the
    last by name holds, so ``block`` outdoes ``allow``.  Rules without a host
    or verdict are left out; a null path is an empty one.

    Returns ``row`` (a struct of all columns of ``urls``), ``host``, ``path``,
    ``rule`` and ``verdict``, one row for each of ``urls``.  Where no rule fits,
    ``rule`` is null and ``verdict`` is ``otherwise``; so for null addresses."""
    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = urls.select(F.struct(*urls.columns).alias("row"), host_and_path(F.col(column)).alias("at"))
    rows = rows.select("row", "at.host", "at.path", F.lit(None).cast("string").alias("verdict"), host_key(F.col("at.host")).alias("key"))
    ends = _range_ends(rows, ranges)

    @F.pandas_udf("int")
    def place(keys: pd.Series, draw: pd.Series) -> pd.Series:
        low = [bisect_left(ends, k) for k in keys]
        return pd.Series([a + d % (bisect_right(ends, k, a) - a + 1) for k, a, d in zip(keys, low, draw)], dtype="int32")

    @F.pandas_udf("array<int>")
    def reach(keys: pd.Series) -> pd.Series:
        last = lambda k: bisect_right(ends, k, key=lambda end: end[: len(k)])
        return pd.Series([list(range(bisect_left(ends, k), last(k) + 1)) for k in keys])

    listed = rules.where("host is not null and verdict is not null").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    listed = listed.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", host_key(F.col("host")))
    listed = listed.select(F.lit(None).cast(rows.schema["row"].dataType).alias("row"), "*", F.explode(reach("key")).alias("range"))
    spread = F.pmod(F.xxhash64("row"), F.lit(1 << 30))
    ordered = (
        rows.withColumn("range", place("key", spread))
        .unionByName(listed)
        .repartitionById(ranges, "range")
        .sortWithinPartitions("key", F.col("verdict").isNull(), "path")
    )
    text = lambda name: T.StructField(name, T.StringType())
    schema = T.StructType([rows.schema["row"], *map(text, ("host", "path", "rule", "verdict"))])
    return ordered.drop("range").mapInArrow(_sweep(otherwise), schema)
