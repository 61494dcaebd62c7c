"""Approximate nearest neighbours by collision counting.

Vectors are hashed by many single projections, each kept as a sorted array.
A query opens a window around its own place in every array; a vector that
falls into enough windows is a candidate and is verified by its true inner
product.  If too few qualify, all windows are widened (virtual rehashing) and
counted again, until the whole array is covered.

Largest inner products become nearest neighbours by one more component that
brings all vectors to the same length.  That component must stay small for
collisions to tell inner products apart, so vectors of similar length share an
index.  Indexes are searched from the longest vectors on, until no vector left
can be long enough.

Vectors are dealt into blocks by a hash of their id, as are the queries.  Each
pair of blocks is searched by one task, so that memory is bounded whatever the
table's size, and the best of each query's blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
#: At least as many as the vectors have components, and one.
PROJECTIONS = 65
CELLS = 256
#: Share of the windows that a candidate must fall into.
COLLISIONS = 0.85
#: Candidates to verify in a block before windows stop growing: this many for
#: each neighbour wanted, and this share of the block.
PER_NEIGHBOUR, SHARE = 8, 0.08
#: How many times longer than the shortest the longest vector of an index may be.
SPREAD = 1.25
_RESULT = "query_id long, vec_id long, score double"


class CollisionIndex:
    """The projections of one block of vectors.

    The range of each projection's sorted values is cut into cells of equal
    width.  A window is a run of cells around the query's own, so widening it
    only changes how far a cell may be, and nothing is hashed again."""

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest, dims = np.sqrt(norms.max()), vectors.shape[1] + 1
        draw = np.random.default_rng(7)
        # Projections at right angles repeat the least of each other.
        self.axes = np.hstack([np.linalg.qr(draw.standard_normal((dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))])
        self.axes = self.axes[:, : max(PROJECTIONS, dims)]
        places = (np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]) @ self.axes).T
        ends = np.sort(places, axis=1)[:, [0, -1]]
        self.low, self.cell = ends[:, :1], max((ends[:, 1] - ends[:, 0]).max(), 1e-300) / (CELLS - 1)
        self.cells = ((places - self.low) / self.cell).astype(np.uint8)
        self.need = int(np.ceil(COLLISIONS * len(self.cells)))
        self.width = 8

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that collide often enough with the query in the narrowest
        windows that give at least ``wanted``, or all rows."""
        if wanted >= self.cells.shape[1]:
            return np.arange(self.cells.shape[1])
        place = (query * (self.longest / np.linalg.norm(query)) @ self.axes[:-1])[:, None]
        own = np.clip((place - self.low) / self.cell, 0, CELLS - 1).astype(np.uint8)
        away = np.maximum(self.cells, own) - np.minimum(self.cells, own)
        hits = lambda width: np.add.reduce(away <= width, axis=0, dtype=np.uint8 if len(away) < 256 else np.uint32) >= self.need
        found = hits(self.width)
        while self.width and np.count_nonzero(found) >= wanted:
            self.width -= 1
            found = hits(self.width)
        while np.count_nonzero(found) < wanted:
            self.width += 1
            found = hits(self.width)
        return np.flatnonzero(found)


def _search(k: int, share: float):
    def run(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"].to_numpy()
        dims = len(cell["vector"][0])
        vectors = cell["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        ids = cell["vec_id"].to_numpy()
        base, base_ids = vectors[~is_query], ids[~is_query]
        out = []
        if len(base) and is_query.any():
            lengths = np.linalg.norm(base, axis=1)
            shell = np.floor(np.log(lengths.max() / lengths) / np.log(SPREAD))
            shells = [np.flatnonzero(shell == s) for s in np.unique(shell)]
            indexes = [(rows, lengths[rows].max(), CollisionIndex(base[rows])) for rows in shells]
            for query, query_id in zip(vectors[is_query], ids[is_query]):
                found, scores = np.zeros(0, np.int64), np.zeros(0)
                for rows, longest, index in indexes:
                    if len(found) == k and scores[-1] > longest * np.linalg.norm(query) * (1 + 1e-9):
                        break
                    more = rows[index.candidates(query, int(PER_NEIGHBOUR * k + share * len(rows)) + 1)]
                    more = more[base_ids[more] != query_id]
                    found, scores = np.append(found, more), np.append(scores, base[more] @ query)
                    best = np.lexsort((base_ids[found], -scores))[:k]
                    found, scores = found[best], scores[best]
                out.append((np.full(len(found), query_id), base_ids[found], scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK_VECTORS, share: float = SHARE
) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query.

    ``share`` of an index, at least, is verified for each query.  With 1 every
    vector is, and the result is exact.

    Both inputs have ``vec_id`` and ``embedding``.  A query is not its own
    neighbour.  Null and zero vectors and those that hold a null or non-finite
    component take no part, vectors are compared with those of their own
    length, and rows that repeat an id count once (the smallest vector).
    Returns ``query_id, rank, vec_id, score``, ties by ``vec_id``."""

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (
            rows.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )

    base, asked = usable(vectors), usable(queries)
    # Counts before the checks for usable vectors are cheap and bound them.
    n_base, n_asked = (max(1, -(-rows.count() // block)) for rows in (vectors, queries))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = (
        base.withColumn("is_query", F.lit(False)).withColumn("row", place(n_base)).withColumn("column", every(n_asked))
    ).unionByName(
        asked.withColumn("is_query", F.lit(True)).withColumn("column", place(n_asked)).withColumn("row", every(n_base))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cells.withColumn("dims", F.size("vector"))
        .groupBy("row", "column", "dims")
        .applyInArrow(_search(k, share), _RESULT)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
