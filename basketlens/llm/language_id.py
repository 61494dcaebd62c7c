"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: for every context of up to
``ORDER`` bytes, how often each byte followed.  A byte unseen in a context
escapes to the next shorter one; the probability of an escape is the
context's number of distinct followers over its total plus that number.
With these counts frozen, a text's code length in bits is exact for each
language, and the language with the shortest code wins.

The trees of all languages are compiled into one table from byte n-grams to
rows of code lengths, so a text is scored by vectorised look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.hashing import U64, text_blocks
from basketlens.llm.tables import hash_sample

ORDER = 4
#: Expected number of labelled texts of each language that a model learns from.
TEXTS_PER_LANGUAGE = 1500
#: Bits a byte costs when no model knows anything.
UNIFORM_BITS = 8.0
#: Confidence is that of this many bytes of evidence at most.
EVIDENCE_BYTES = 200
UNDETERMINED = "und"
_TAG = 8 * (ORDER + 1)  # the n-gram's length stands above its bytes


class _Table:
    """An open-addressed hash table from n-grams to row numbers."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(len(keys) * 2.5).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)  # 0 is no n-gram: all are tagged
        self.rows = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.rows[slots] < 0
            where, which = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[which]
            self.keys[where], self.rows[where] = keys[left[placed]], left[placed]
            rest = np.ones(len(left), bool)
            rest[placed] = False
            left, slots = left[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * U64(0x9E3779B97F4A7C15)) >> U64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers; -1 for unknown keys."""
        slots = self._slots(keys)
        out = self.rows[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & (out >= 0))
        while len(open_):
            slots_ = (slots[open_] + 1) & ((1 << self.bits) - 1)
            slots[open_] = slots_
            out[open_] = self.rows[slots_]
            open_ = open_[(self.keys[slots_] != keys[open_]) & (out[open_] >= 0)]
        return out


def _tagged(grams: np.ndarray, length: int) -> np.ndarray:
    return (grams & U64((1 << 8 * length) - 1)) | U64(length << _TAG)


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text after ``ORDER`` spaces, and their offsets."""
    n = len(offsets) - 1
    shift = ORDER * np.arange(1, n + 1)
    out = np.full(len(data) + ORDER * n, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data
    return out, np.append(offsets[:-1] + shift, len(out))


def _grams(padded: np.ndarray, start: int, end: int) -> np.ndarray:
    """The ``ORDER`` + 1 bytes that end at each position."""
    out = padded[start - ORDER : end - ORDER].astype(np.uint64)
    for k in range(ORDER - 1, -1, -1):
        out <<= U64(8)
        out |= padded[start - k : end - k]
    return out


@dataclass
class LanguageModel:
    """Frozen context trees: code lengths of known n-grams, a column for each
    language, and escape costs of known contexts."""

    languages: list[str]
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def tables(self) -> tuple[_Table, _Table]:
        if "_tables" not in self.__dict__:
            self._tables = _Table(self.grams), _Table(self.contexts)
        return self._tables

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of each text under each language's model."""
        known, contexts = self.tables()
        out = np.zeros((len(column), len(self.languages)))
        for row, data, offsets in text_blocks(column, 1 << 18):
            padded, starts = _padded(data, offsets)
            if not len(data):
                continue
            grams = _grams(padded, ORDER, len(padded))  # those that end in padding don't count
            cost = self.bits[known.find(_tagged(grams, ORDER + 1))]
            self._escape(grams, cost, known, contexts)
            for i in range(ORDER):
                cost[starts[1:-1] - 2 * ORDER + i] = 0
            full = np.diff(offsets) > 0
            out[row + np.flatnonzero(full)] = np.add.reduceat(cost, (starts[:-1] - ORDER)[full], axis=0)
        return out

    def _escape(self, grams: np.ndarray, cost: np.ndarray, known: _Table, contexts: _Table) -> None:
        """Fills in the costs of n-grams that no language knows whole."""
        open_ = np.flatnonzero(known.find(_tagged(grams, ORDER + 1)) < 0)
        cost[open_] = 0
        for length in range(ORDER, -1, -1):
            if not len(open_):
                return
            own = grams[open_]
            at = contexts.find(_tagged(own >> U64(8), length))
            cost[open_] += np.where(at[:, None] < 0, 0, self.escapes[at])
            if not length:
                cost[open_] += UNIFORM_BITS
                return
            at = known.find(_tagged(own, length))
            cost[open_[at >= 0]] += self.bits[at[at >= 0]]
            open_ = open_[at < 0]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for language in sorted(set(languages)):
            texts = batch.column(1).filter(pa.array(languages == language))
            for _, data, offsets in text_blocks(texts):
                if not len(data):
                    continue
                padded, starts = _padded(data, offsets)
                inside = np.ones(len(padded), bool)
                for i in range(1, ORDER + 1):
                    inside[starts[:-1] - i] = False
                grams, counts = np.unique(_grams(padded, ORDER, len(padded))[inside[ORDER:]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["language", "gram", "n"],
                )


def fit_languages(
    texts: DataFrame, text: str = "text", language: str = "lang", texts_each: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learns the context trees from labelled texts.

    About ``texts_each`` whole texts of each language are read, so the model
    has a bounded size.  Null texts and languages are left out; without any
    labelled text the model knows no language."""
    rows = texts.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    counts = (
        hash_sample(rows, "language", texts_each)
        .mapInArrow(_count_grams, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    # Millions of rows name a few languages: each name is made a Python object once.
    names = counts["language"].combine_chunks().dictionary_encode()
    found = names.dictionary.to_pylist()
    languages = sorted(found)
    column = np.array([languages.index(x) for x in found], np.int64)[names.indices.to_numpy()]
    return compile_trees(languages, column, counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy())


def compile_trees(languages: list[str], column: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Turns counts of n-grams of ``ORDER`` + 1 bytes into code lengths."""
    if not languages:
        none = np.zeros(0, np.uint64)
        return LanguageModel([], none, np.zeros((0, 0), np.float32), none, np.zeros((0, 0), np.float32))
    all_grams, all_bits, all_contexts, all_escapes = [], [], [], []
    shorter, bits = None, None
    for length in range(1, ORDER + 2):
        keys, at = np.unique(_tagged(grams, length), return_inverse=True)
        n = np.zeros((len(keys), len(languages)))
        np.add.at(n, (at, column), counts)
        own = keys & U64((1 << _TAG) - 1)
        contexts, of = np.unique(_tagged(own >> U64(8), length - 1), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, n)
        np.add.at(kinds, of, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            hit = -np.log2(n / (total + kinds)[of])
        rest = UNIFORM_BITS if shorter is None else bits[np.searchsorted(shorter, _tagged(own, length - 1))]
        bits, shorter = np.where(n > 0, hit, escapes[of] + rest), keys
        all_grams.append(keys)
        all_bits.append(bits)
        all_contexts.append(contexts)
        all_escapes.append(escapes)
    stack = lambda parts: np.concatenate(parts).astype(np.float32)
    return LanguageModel(
        languages, np.concatenate(all_grams), stack(all_bits), np.concatenate(all_contexts), stack(all_escapes)
    )


def identify(texts: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A struct for each text: ``lang_pred`` (the language with the shortest
    code, ``und`` for null, for texts without a letter and if no language was
    learned; ties go to the first by name), ``score`` (its probability among
    the learned languages on at most ``EVIDENCE_BYTES`` bytes of evidence; 0
    for ``und``) and ``bits_per_byte`` (null for ``und``)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))

    def best(column: pa.Array, letters: pa.Array) -> pa.Array:
        model = shared.value
        known = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
        names = np.array([*model.languages, UNDETERMINED], object)
        if not model.languages:
            costs = np.zeros((len(column), 1))
        else:
            costs = model.code_lengths(column)
        size = np.maximum(1, pa.compute.binary_length(column.cast(pa.large_string()).fill_null("")).to_numpy())
        winner = np.where(known, costs.argmin(1), len(names) - 1)
        least = costs.min(1)
        scale = np.log(2) * np.minimum(1, EVIDENCE_BYTES / size)
        score = np.where(known, 1 / np.exp((least[:, None] - costs) * scale[:, None]).sum(1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names[winner], pa.string()), pa.array(score), pa.array(least / size, mask=~known)],
            ["lang_pred", "score", "bits_per_byte"],
        )

    # Not deterministic for the optimiser only, which would else score a text
    # again for each use of the result.
    scored = F.arrow_udf(best, "lang_pred string, score double, bits_per_byte double").asNondeterministic()
    return scored(text, has_letter)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language: null texts and those without a
    letter go.  A null ``lang`` is filled in; nothing else changes."""
    found = docs.select(F.struct(*docs.columns).alias("document"), identify(docs, F.col("text"), model).alias("found"))
    lang = F.coalesce(F.col("document")["lang"], F.col("found.lang_pred"))
    return found.where(F.col("found.lang_pred") != UNDETERMINED).select(
        *[(lang if c == "lang" else F.col("document")[c]).alias(c) for c in docs.columns]
    )
