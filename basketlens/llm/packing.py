"""Packing tokenised documents into training windows.

Documents arrive online.  Full windows are cut off long documents first; the
rest goes where the sum, over fill levels, of the squared number of partly
filled windows ends up smallest.  That keeps the levels varied, so that most
pieces find a window which they fill exactly.  Windows still open at the end
of a task are poured together: pieces are cut to fill windows whole, and the
last one is cut into lengths that are powers of two, which need no padding.

Tasks pack on their own, so nothing is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers

from basketlens.llm.hashing import WHITE_SPACE, byte_codes, text_blocks, word_hashes

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Partly filled windows that a task holds before it pours them together.
OPEN_WINDOWS = 2048
#: Distinct words whose ids a worker remembers, about 100 MB.
CACHED_WORDS = 500_000

_AS_WRITTEN, _ANY_CASE = byte_codes(WHITE_SPACE), byte_codes(WHITE_SPACE, fold_case=True)
_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])
#: Stands between words that are encoded together.
_MARK = "\x01"


def _stops(data: np.ndarray) -> np.ndarray:
    """Full stops and commas between an ASCII letter or digit and white space.
    They are tokens of their own, so the word before them is a known one more
    often without them."""
    out = np.zeros(len(data), bool)
    out[1:-1] = _STOP[data[1:-1]] & _PLAIN[data[:-2]] & WHITE_SPACE[data[2:]]
    return out


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words across
    white space and folds case, such as BPE with word ends.

    Words are told apart by their hashes.  Each distinct one is encoded once
    and its ids are kept, so long texts cost a few array operations.  New
    words of Latin script are normalised here and encoded together, with a
    mark between them; others, and any that may hold the mark or the name of a
    special token, go through the tokenizer one by one."""

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.joined = Tokenizer.from_file(path)
        self.joined.normalizer = normalizers.Sequence([])
        (self.mark,) = self.joined.encode(_MARK, add_special_tokens=False).ids
        self.words: dict[int, bytes] = {}

    def _learn(self, words: dict[int, str]) -> None:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        plain, texts = [], []
        for h, w in words.items():
            if w.isascii() or max(w) < "\u0250":
                if "<|" not in w and _MARK not in w:
                    plain.append(h)
                    texts.append(w)
                    continue
            ids = self.whole.encode(w, add_special_tokens=False).ids
            self.words[h] = np.array(ids, "<u4").tobytes()
        for i in range(0, len(plain), 5000):
            text = f" {_MARK} ".join([*texts[i : i + 5000], ""])
            if not text.isascii():
                text = unicodedata.normalize("NFC", text)
            ids = np.array(self.joined.encode_batch_fast([text.lower()], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark)
            raw, starts = ids.tobytes(), (4 * np.append(0, ends[:-1] + 1)).tolist()
            self.words.update(
                (h, raw[a:b]) for h, a, b in zip(plain[i : i + 5000], starts, (4 * ends).tolist(), strict=True)
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; those of a null text are none."""
        for _, data, offsets in text_blocks(texts):
            # Names of special tokens hold "<|" and are matched as written.
            codes = _AS_WRITTEN if b"<|" in data.tobytes() else _ANY_CASE
            hashes, first, starts = word_hashes(data, offsets, WHITE_SPACE, codes, _stops(data))
            distinct, where, at = np.unique(hashes, return_index=True, return_inverse=True)
            keys, ends = distinct.tolist(), np.append(starts[1:], len(data))
            known = [self.words.get(h) for h in keys]
            new = {
                keys[i]: data[starts[where[i]] : ends[where[i]]].tobytes().decode().strip(" \t\n\v\f\r")
                for i, ids in enumerate(known)
                if ids is None
            }
            if new:
                self._learn(new)
                known = [self.words[h] if ids is None else ids for h, ids in zip(keys, known)]
            flat = np.frombuffer(b"".join(known), "<u4")
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            begins = np.cumsum(sizes) - sizes
            total = np.append(0, np.cumsum(sizes[at]))
            ids = flat[np.repeat(begins[at] - total[:-1], sizes[at]) + np.arange(total[-1])]
            for a, b in zip(total[first[:-1]].tolist(), total[first[1:]].tolist()):
                yield ids[a:b]


class Packer:
    """Places pieces of documents into windows, by the sum of squares."""

    def __init__(self, first_id: int, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> None:
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.levels = np.zeros(window + 1, np.int64)  # partly filled windows at each fill
        self.at: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // 4
            self.done.append((doc, start, length, zlib.crc32(ids), total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, size = len(ids) // 4, 4 * self.window
        for start in range(0, len(ids) - size + 1, size):
            self._close([(doc, start // 4, ids[start : start + size], total)])
        rest = total % self.window
        if not rest:
            return
        piece = (doc, total - rest, ids[4 * (total - rest) :], total)
        # What moving a window from fill h to h + rest adds to the sum of squares.
        # A full window leaves the levels, and a new one only enters them.
        before = self.levels[: self.window + 1 - rest]
        change = 2 * (self.levels[rest:] - before) + 2
        change[-1] = 1 - 2 * before[-1]
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[rest] + 1
        fill = int(change[::-1].argmin())
        fill = len(change) - 1 - fill  # of equal choices, the fullest window
        pieces = []
        if fill:
            pieces = self.at[fill].pop()
            self.levels[fill] -= 1
        pieces.append(piece)
        if fill + rest == self.window:
            self._close(pieces)
            return
        self.at.setdefault(fill + rest, []).append(pieces)
        self.levels[fill + rest] += 1
        if self.levels.sum() > self.most:
            self.pour()

    def pour(self) -> None:
        """Closes all open windows without padding."""
        pieces = [p for fill in sorted(self.at, reverse=True) for own in self.at[fill] for p in own]
        self.at.clear()
        self.levels[:] = 0
        left = sum(len(p[2]) // 4 for p in pieces)
        room = lambda: self.window if left >= self.window else 1 << (left.bit_length() - 1)
        own, free = [], room() if left else 0
        for doc, start, ids, total in pieces:
            while ids:
                cut = ids[: 4 * free]
                own.append((doc, start, cut, total))
                start, ids = start + len(cut) // 4, ids[len(cut) :]
                free -= len(cut) // 4
                left -= len(cut) // 4
                if not free:
                    self._close(own)
                    own, free = [], room() if left else 0

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


_ENCODERS: dict[str, WordEncoder] = {}  # one for each worker process and file
_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Packs ``doc_id`` and ``text`` into windows of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that executors can read.
    ``window`` is a power of two.  Each document's ids are followed by
    ``end_id``; a null or empty text is just that id.  Returns one row for
    each piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  Repeated rows are packed as often as they occur."""
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
        packer = Packer(TaskContext.get().partitionId() << 33, window)

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.take())) or [[]] * len(_COLUMNS)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COLUMNS)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    packer.add(doc, ids.tobytes() + end)
            yield out()
        packer.pour()
        yield out()

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in _COLUMNS))


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
