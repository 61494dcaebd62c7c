"""SimHash fingerprints of documents and search within a Hamming radius.

A text's terms are its pairs of neighbouring words (a single word stands for
itself).  Each distinct term's hash votes on every bit of the fingerprint
with weight 1 + ln(count); a bit is set where the votes are positive.  The
share of equal bits of two fingerprints grows with the share of common terms:
about one half for unrelated texts, one for equal texts.

``search`` finds all fingerprints within a radius through tables keyed by
combinations of bit blocks: fingerprints that differ in at most ``radius``
bits agree wholly in at least ``blocks - radius`` of ``blocks`` blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.hashing import U64, WHITE_SPACE, byte_codes, mix, text_blocks, window_hashes, word_hashes

BITS = 256
_CODES = byte_codes(WHITE_SPACE)
_SEEDS = mix(np.arange(1, BITS // 64 + 1, dtype=np.uint64))
_PLACES = 256 * np.arange(BITS // 8)
#: Votes of a byte value on its eight bits.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def simhash(terms: np.ndarray) -> np.ndarray:
    """The fingerprint of term hashes, as bytes; all zero without terms."""
    terms, counts = np.unique(terms, return_counts=True)
    if not len(terms):
        return np.zeros(BITS // 8, np.uint8)
    votes = mix(terms[:, None] ^ _SEEDS).view(np.uint8)
    weights = np.repeat(1 + np.log(counts), BITS // 8)
    # How often each byte value stands at each place says all about its bits.
    tally = np.bincount((votes + _PLACES).ravel(), weights, 32 * BITS).reshape(-1, 256)
    return np.packbits((tally @ _SIGNS).ravel() > 0)


def fingerprint_array(texts: pa.Array) -> np.ndarray:
    """Fingerprints of an Arrow column of texts, a row of bytes each."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, data, offsets in text_blocks(texts):
        words, first, _ = word_hashes(data, offsets, WHITE_SPACE, _CODES)
        for i in range(len(offsets) - 1):
            own = words[first[i] : first[i + 1]]
            out[row + i] = simhash(window_hashes(own, 2) if len(own) > 1 else own)
    return out


def to_hex(prints: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes().hex() for p in prints], pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text in hexadecimal; null counts as empty."""
    return F.arrow_udf(lambda texts: to_hex(fingerprint_array(texts)), "string")(text)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(1, dtype=np.int64) / BITS


def search(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of a distinct query fingerprint and a distinct fingerprint of
    ``prints`` that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; other columns are not read.
    Returns ``query``, ``fingerprint`` and ``distance``.  Copies share a
    fingerprint and so cost nothing; join the result back for their ids."""
    if not 0 <= radius < blocks <= BITS // 4:
        raise ValueError("radius must be at least 0 and less than the number of blocks")
    digits = BITS // 4
    cuts = [digits * i // blocks for i in range(blocks + 1)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        part = lambda i: F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i])
        tables = [
            F.concat(F.lit(f"{t}:"), *[part(i) for i in chosen])
            for t, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        rows = rows.select(F.col("fingerprint").alias(name)).dropna().distinct()
        return rows.select(name, F.explode(F.array(*tables)).alias("key"))

    words = range(1, digits + 1, 8)
    number = lambda name, at: F.conv(F.substring(name, at, 8), 16, 10).cast("long")
    distance = sum((F.bit_count(number("query", i).bitwiseXOR(number("fingerprint", i))) for i in words), F.lit(0))
    return (
        keyed(queries, "query")
        .join(keyed(prints, "fingerprint"), "key")
        .select("query", "fingerprint", distance.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


# --- how fingerprints tell an edited text from another one -------------------


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order; each bucket ends with the first row of the next."""
    carried = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if carried is not None:
            rows = pa.concat_tables([carried, rows])
        guest = rows["guest"].to_numpy()
        carried = None if guest[-1] else rows.slice(len(rows) - 1)
        for start in range(0, len(rows) - 1, 500):
            part = rows.slice(start, 501)
            own = np.flatnonzero(~guest[start : start + len(part) - 1])
            if not len(own):
                continue
            texts = [t or "" for t in part["text"].to_pylist()]
            edited = []
            for i in own:
                cut = len(texts[i]) // 3
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            prints = fingerprint_array(part["text"].combine_chunks())
            changed = fingerprint_array(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].combine_chunks().take(pa.array(own)),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    to_hex(prints[own]),
                    to_hex(changed),
                    pa.array(likeness(prints[own], changed)),
                    pa.array(likeness(prints[own], prints[own + 1])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def edit_sensitivity(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Compares each document's fingerprint with that of an edited text and
    that of another document.

    Documents are taken by descending ``doc_id``, nulls last and ties by text,
    in a ring.  The edited text is the document with its last third replaced
    by the start of the next document's text.  A null text is empty.

    Ranges of ids, bounded by quantiles, are dealt out so that texts are
    shuffled once; the first document of a range is also sent to the range
    before it, as its last document's next one."""
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest))
    shares = [i / partitions for i in range(1, partitions)]
    quantiles = F.percentile_approx(place, shares, 100 * partitions) if shares else F.array().cast("array<long>")
    first, bounds = docs.agg(F.max(place), quantiles).first()
    heads = np.array([first if first is not None else lowest, *sorted({b for b in bounds or [] if b != first}, reverse=True)])
    n = len(heads)

    @F.arrow_udf("array<int>")
    def buckets(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        own = n - 1 - np.searchsorted(heads[::-1], ids, "left")
        pairs = zip(own.tolist(), (heads[own] == ids).tolist())
        return pa.array([[b, (b - 1) % n + n] if head else [b] for b, head in pairs], pa.list_(pa.int32()))

    dealt = docs.select("doc_id", "text", place.alias("place")).withColumn("bucket", F.explode(buckets("place")))
    return (
        dealt.withColumn("guest", F.col("bucket") >= n)
        .withColumn("bucket", F.col("bucket") % n)
        .repartitionById(n, F.col("bucket"))
        .sortWithinPartitions("bucket", "guest", F.desc("place"), "text")
        .select("doc_id", "text", "guest")
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
