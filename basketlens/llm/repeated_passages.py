"""Removes passages that an earlier document, or an earlier place of the same
one, already has.

A window is ``WINDOW`` consecutive words.  To find equal windows without
comparing all of them, shorter anchors are hashed only at positions whose
remainder modulo ``PERIOD`` lies in a difference cover.  For any two positions
there is a shift below the period that takes both into the cover, so two equal
windows always share an anchor at the same offset.  Windows around anchors that
several blocks of documents have are then compared whole.

Blocks hold a few megabytes of text.  A block sends each hash once, in batches
keyed by hash range, so a passage that all documents share costs one entry for
each block.  The texts are shuffled once, and all three passes read them from
that shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.hashing import U64, WHITE_SPACE, byte_codes, text_blocks, window_hashes, word_hashes

WINDOW = 20
#: All differences modulo 13 occur between these remainders.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Characters of text in a block, and characters of text for each batch of hashes.
BLOCK_CHARS, BATCH_CHARS = 4_000_000, 20_000_000
_CODES = byte_codes(WHITE_SPACE)
_LAST = np.iinfo(np.int64).max
_BATCHES = "batch long, block long, ids binary, hashes binary"


class _Block:
    """The words of a block's documents, in order of id and text."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.texts = self.rows["text"].combine_chunks()
        words, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        total = 0
        for _, data, offsets in text_blocks(self.texts):
            hashes, own, _ = word_hashes(data, offsets, WHITE_SPACE, _CODES)
            words.append(hashes)
            first.append(own[1:] + total)
            total += len(hashes)
        self.words, self.first = np.concatenate(words), np.concatenate(first)
        sizes = np.diff(self.first)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.position = np.arange(total) - self.first[self.document]
        self.left = sizes[self.document] - self.position  # words from here to the end

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``width`` words start that lie in one document, and their hashes."""
        places = np.flatnonzero(self.left >= width)
        return places, window_hashes(self.words, width)[places]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        places, hashes = self.runs(ANCHOR)
        chosen = np.isin(self.position[places] % PERIOD, COVER)
        return places[chosen], hashes[chosen]


def _batches(block: int, hashes: np.ndarray, ids: np.ndarray, batches: int) -> pa.Table:
    """Distinct sorted ``hashes`` with what belongs to each, cut by hash range."""
    batch = (hashes >> U64(32)) * U64(batches) >> U64(32)
    cuts = np.searchsorted(batch, np.arange(batches + 1, dtype=np.uint64))
    own = np.flatnonzero(np.diff(cuts))
    cut = lambda values: [values[cuts[i] : cuts[i + 1]].tobytes() for i in own]
    return pa.table(
        [pa.array(own), pa.array(np.full(len(own), block)), pa.array(cut(ids), pa.binary()), pa.array(cut(hashes), pa.binary())],
        ["batch", "block", "ids", "hashes"],
    )


def _gathered(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)


def _send_anchors(batches: int) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        hashes = np.unique(_Block(rows).anchors()[1])
        return _batches(rows["block"][0].as_py(), hashes, np.zeros(0, np.int64), batches)

    return run


def _send_windows(batches: int) -> Callable:
    """Sends the windows that hold an anchor known to other blocks, with the
    first document that has each."""

    def run(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(rows) or not len(shared):
            return _batches(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), batches)
        block = _Block(rows)
        anchors, hashes = block.anchors()
        marks = np.zeros(len(block.words) + PERIOD + 1, np.int64)
        marks[anchors[np.isin(hashes, _gathered(shared))] + 1] = 1
        upto = np.cumsum(marks)
        places, windows = block.runs(WINDOW)
        held = upto[places + PERIOD] > upto[places]
        windows, at = np.unique(windows[held], return_index=True)
        ids = block.rows["doc_id"].fill_null(_LAST).to_numpy()[block.document[places[held][at]]]
        return _batches(rows["block"][0].as_py(), windows, ids, batches)

    return run


def _return_shared(later_only: bool) -> Callable:
    """Tells blocks which of their hashes other blocks have too, or only
    those that another block has in an earlier document."""

    def run(rows: pa.Table) -> pa.Table:
        hashes, blocks = _gathered(rows), rows["block"].to_numpy()
        sizes = np.array([len(h) // 8 for h in rows["hashes"].to_pylist()])
        owner = np.repeat(np.arange(len(rows)), sizes)
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64) if later_only else owner
        order = np.lexsort((ids, hashes))
        same = np.append(False, hashes[order][1:] == hashes[order][:-1])
        if not later_only:
            same[:-1] |= same[1:]
        told = np.sort(order[same])
        cuts = np.searchsorted(owner[told], np.arange(len(rows) + 1))
        lists = [hashes[told[a:b]].tobytes() for a, b in itertools.pairwise(cuts)]
        keep = [i for i, x in enumerate(lists) if x]
        return pa.table([pa.array(blocks[keep]), pa.array([lists[i] for i in keep], pa.binary())], ["block", "hashes"])

    return run


def _remove(rows: pa.Table, known: pa.Table) -> pa.Table:
    names = ["doc_id", "n_words", "n_removed", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    if not len(rows):
        return pa.table([pa.array([], k) for k in kinds], names)
    block = _Block(rows)
    places, windows = block.runs(WINDOW)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    if len(known):
        again |= np.isin(windows, _gathered(known))
    edges = np.zeros(len(block.words) + 1, np.int64)
    edges[places[again]] += 1
    edges[places[again] + WINDOW] -= 1
    kept = np.cumsum(edges)[:-1] == 0
    sizes, texts = np.diff(block.first), []
    for i, text in enumerate(block.texts):
        # bytes.split() parts at just the ASCII white space that separates words.
        words = (text.as_py() or "").encode().split()
        texts.append(b" ".join(itertools.compress(words, kept[block.first[i] : block.first[i + 1]])).decode())
    before = np.append(0, np.cumsum(~kept))
    removed = before[block.first[1:]] - before[block.first[:-1]]
    return pa.table([block.rows["doc_id"], pa.array(sizes), pa.array(removed), pa.array(texts, pa.string())], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes each word covered by a window whose words also start earlier.

    Words are runs without ASCII white space.  Earlier means a smaller
    ``doc_id`` (null is last; rows that repeat an id follow each other by
    text) or an earlier word of the same document.  All windows are judged on
    the texts as they come in.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words
    that stay, joined by one space.  A null text has no words."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, batches = chars // BLOCK_CHARS + 1, chars // BATCH_CHARS + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    by_block = lambda: docs.select(F.col("doc_id").cast("long"), "text", block).groupBy("block")
    shared = "block long, hashes binary"
    anchors = by_block().applyInArrow(_send_anchors(batches), _BATCHES)
    common = anchors.groupBy("batch").applyInArrow(_return_shared(False), shared)
    windows = by_block().cogroup(common.groupBy("block")).applyInArrow(_send_windows(batches), _BATCHES)
    known = windows.groupBy("batch").applyInArrow(_return_shared(True), shared)
    return by_block().cogroup(known.groupBy("block")).applyInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept string"
    )
