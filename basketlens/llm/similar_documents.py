"""Links between documents whose sets of word n-grams are similar.

Documents with equal sets are one node.  Nodes that agree in a band of minimum
hashes are candidates; with enough bands, a pair at the threshold is missed
with a probability below ``MISSED``.  Candidates that hang together form a
family, and a family is partitioned into groups of bounded size.

Each pair of groups is compared by one task.  It builds the union of the
groups' n-grams and bounds what a document can have in common with any other
by how much of it lies in the union of the others.  Only documents that could
reach the threshold are opened: their exact overlaps come from products of
document-by-n-gram matrices.  A task returns one edge per linked document, not
all links, which is enough to connect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.hashing import U64, WHITE_SPACE, byte_codes, mix, text_blocks, window_hashes, word_hashes
from basketlens.llm.tables import checkpoint_folder

WIDTH, PERCENT = 5, 80
#: Minimum hashes in a band, and the probability with which a link may be missed.
ROWS, MISSED = 5, 1e-8
#: Documents, and n-grams in all of them, in a group, and in a task that compares several small families.
GROUP, GROUP_GRAMS = 1024, 1_000_000
#: Columns of the matrices that are multiplied at a time.
COLUMNS = 4096
_CODES = byte_codes(WHITE_SPACE, fold_case=True)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, offsets in text_blocks(texts):
        words, first, _ = word_hashes(data, offsets, WHITE_SPACE, _CODES)
        for i in range(len(offsets) - 1):
            own = words[first[i] : first[i + 1]]
            yield np.unique(window_hashes(own, min(width, len(own)))) if len(own) else own


def _bands(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def _describe(width: int, bands: int):
    draw = np.random.default_rng(11).integers(0, 1 << 63, bands * ROWS, dtype=np.uint64) * U64(2) + U64(1)
    lanes = np.array([[1], [2]], np.uint64)
    tags = np.arange(bands, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for grams in shingle_sets(batch.column(1), width):
                sizes.append(len(grams))
                if not len(grams):
                    nodes.append(None)
                    keys.append(None)
                    continue
                nodes.append(mix(grams ^ mix(lanes)).sum(1, dtype=np.uint64).tobytes())
                least = np.full(len(draw), ~U64(0))
                for start in range(0, len(grams), 1024):
                    np.minimum(least, (draw[:, None] * grams[start : start + 1024]).min(1), out=least)
                keys.append(mix(window_hashes(least, ROWS)[::ROWS] ^ mix(tags)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "keys"],
            )

    return run


def _reach(links: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links can reach."""
    labels = np.arange(len(links))
    while True:
        nearer = np.minimum(labels, np.where(links, labels, len(links)).min(1))
        nearer = nearer[nearer]
        if (nearer == labels).all():
            return labels
        labels = nearer


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets linked across the two groups, which may be
    the same one.  ``left`` and ``right`` say who belongs to them."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    # N-grams that only one set has can't be common to two.
    shared = np.bincount(column, minlength=len(grams)) > 1
    bound = np.bincount(owner[shared[column]], minlength=len(sets))
    opened = np.flatnonzero(100 * bound >= percent * sizes)
    if len(opened) < 2:
        return []
    row = np.full(len(sets), -1)
    row[opened] = np.arange(len(opened))
    keep = shared[column] & (row[owner] >= 0)
    number = np.cumsum(shared) - 1
    owner, column = row[owner[keep]], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(opened), len(opened)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        matrix = np.zeros((len(opened), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        matrix[owner[a:b], column[a:b] - start] = 1
        common += matrix @ matrix.T
    common = common.astype(np.int64)
    own = sizes[opened]
    links = 100 * common >= percent * (own[:, None] + own - common)
    across = left[opened][:, None] & right[opened]
    links &= across | across.T
    return [(int(opened[i]), int(opened[j])) for i, j in enumerate(_reach(links)) if i != j]


def _compare(width: int, percent: int):
    def run(cell: pa.Table) -> pa.Table:
        place = np.stack([cell[c].to_numpy() for c in ("family_hash", "row", "column", "group")])
        order = np.lexsort(place[::-1])
        cell, place = cell.take(pa.array(order)), place[:, order]
        sets = list(shingle_sets(cell["text"], width))
        nodes = cell["node"].to_pylist()
        starts = np.flatnonzero(np.append(True, (place[:3, 1:] != place[:3, :-1]).any(0)))
        found = []
        for a, b in zip(starts, np.append(starts[1:], len(nodes))):
            left, right = place[3, a:b] == place[1, a:b], place[3, a:b] == place[2, a:b]
            found += [(nodes[a + i], nodes[a + j]) for i, j in linked(sets[a:b], left, right, percent)]
        return pa.table([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    return run


def link_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Finds the groups of documents that links connect.

    Words are runs without ASCII white space, with A-Z lower-cased; a text of
    fewer than ``width`` words has its whole sequence as its only n-gram.  Two
    documents link if their sets have at least ``percent`` per cent of their
    union in common.  Null texts and those without words link with nothing.

    Returns for each row of ``docs`` its ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to (its own included),
    and ``text_hash`` and ``stays``: whether it has the smallest id of all
    documents that links connect."""
    checkpoint_folder(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    text_hash = F.xxhash64("text").alias("text_hash")
    described = (
        docs.select("doc_id", "text", text_hash)
        .mapInArrow(
            _describe(width, _bands(percent)),
            "doc_id long, text_hash long, n_shingles long, node binary, keys array<long>",
        )
        .checkpoint()
    )
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("least_id"), F.first("keys").alias("keys"), F.max("n_shingles").alias("grams")
    )
    # Each node has many keys, so they are told apart by a short hash here.
    tag = F.xxhash64("node").alias("tag")
    keys = nodes.select(tag, F.explode("keys").alias("key"))
    least = keys.groupBy("key").agg(F.min("tag").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = keys.join(least, "key").where("tag != least").select(F.col("tag").alias("a"), F.col("least").alias("b"))
    families = connected_components(candidates).withColumnRenamed("node", "tag")

    # Where each document is compared: a family's groups meet in pairs.
    families = families.join(nodes.select(tag, "node", "grams"), "tag").drop("tag").checkpoint()
    share = F.greatest(F.count(F.lit(1)) / GROUP, F.sum("grams") / GROUP_GRAMS)
    sizes = families.groupBy("root").agg(F.ceil(share).cast("int").alias("groups"))
    tasks = max(1, int(families.agg(share).first()[0] or 0))
    group = F.pmod(F.xxhash64("node"), F.col("groups").cast("long")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    places = (
        families.join(sizes, "root")
        .select("node", F.xxhash64("root").alias("family_hash"), "groups", group.alias("group"), other.alias("other"))
        .withColumn("row", F.least("group", "other"))
        .withColumn("column", F.greatest("group", "other"))
        .withColumn(
            "task",
            F.when(F.col("groups") == 1, F.pmod("family_hash", F.lit(tasks))).otherwise(
                F.xxhash64("family_hash", "row", "column")
            ),
        )
        .join(nodes.select("node", "first.doc_id", "first.text_hash"), "node")
        .drop("groups", "other")
    )
    texts = docs.withColumn("text_hash", text_hash)
    same = F.col("p.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("p.text_hash") == F.col("t.text_hash"))
    links = (
        texts.alias("t")
        .join(places.alias("p"), same)
        .select("task", "family_hash", "row", "column", "group", "node", "text")
        .groupBy("task")
        .applyInArrow(_compare(width, percent), "a binary, b binary")
    )
    linked_nodes = connected_components(links)
    rooted = nodes.join(linked_nodes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min("first").alias("stays"))
    of_node = rooted.select("node", "root").join(components, "root").drop("root")
    alone = F.col("node").isNull()
    is_first = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_hash") == F.col("stays.text_hash"))
    return described.join(of_node, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_hash",
        (alone | is_first).alias("stays"),
    )


def keep_one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents without those that links connect to one of a smaller id.

    Rows equal in id and text count as one.  All columns stay as they are."""
    key = lambda doc_id: F.xxhash64(F.col(doc_id).cast("long"), "text_hash").alias("key")
    found = link_documents(docs, width, percent).where("stays").select(key("doc_id"))
    # Columns of the documents may have any name, so they travel as one.  They are
    # shuffled once: what the join has put together by key serves the window too.
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("text").alias("text_hash"))
    kept = rows.select("*", key("document.doc_id")).join(found, "key", "left_semi")
    once = Window.partitionBy("key", "document.doc_id", "text_hash").orderBy(F.lit(0))
    return kept.withColumn("copy", F.row_number().over(once)).where("copy = 1").select("document.*")
