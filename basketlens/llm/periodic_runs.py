"""Finds stretches of text that repeat themselves: runs of words with a period.

Every run starts over at the longest Lyndon word of one of its positions, under
one of two opposite orders of the words.  (A Lyndon word is smaller than all of
its own endings.)  These lengths come from grouping the endings of a text, the
first phase of a suffix sorter: endings start out grouped by first word, groups
are taken from the greatest down, and each takes the nearest earlier endings
that are still in a lower group and appends itself to what they have in common.
When a group's turn comes, its common beginning is the longest Lyndon word.

Each such word is then extended to both sides as far as the text repeats with
its length.  How far two places of a text agree is looked up in names for all
its stretches of 1, 2, 4, 8 ... words.

Ordinary prose has no sequence of eight words twice, but a long run has one at
nearly every word.  So all of this is done only where sequences recur at
``LEAST_RECURRING`` places or more in a row, which leaves out no run.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.llm.hashing import U64, WHITE_SPACE, byte_codes, mix, text_blocks, window_hashes, word_hashes

#: A run has at least this many words, and repeats its period this often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
SEQUENCE = 8
#: A run of L words with period q has L - q - 7 sequences that recur q words later.
LEAST_RECURRING = LEAST_WORDS - LEAST_WORDS // LEAST_REPEATS - SEQUENCE + 1
_CODES = byte_codes(WHITE_SPACE)
_KIND = "struct<runs: array<struct<start: long, length: long, period: long>>, kept: string>"


def lyndon_lengths(words: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position of a
    text whose words are given by numbers in their order."""
    number = {word: i for i, word in enumerate(sorted(set(words)))}
    members: list[list[int]] = [[] for _ in number]
    group = [-1, *(number[w] for w in words)]  # positions count from 1; 0 stands before the text
    for i, g in enumerate(group[1:], 1):
        members[g].append(i)
    size = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    lengths = np.ones(len(words) + 1, np.int64)
    earlier = list(range(len(words) + 1))  # the nearest position up to here that is in a lower group
    current = len(members) - 1
    while current >= 0:
        own, length = [i for i in members[current] if group[i] == current], size[current]
        members[current] = []
        lengths[own] = length
        for i in own:
            earlier[i] = i - 1
        times: dict[int, int] = defaultdict(int)
        for i in own:
            while earlier[i] != i:
                earlier[i] = i = earlier[earlier[i]]
            times[i] += 1
        times.pop(0, None)
        moved = defaultdict(list)
        for i, n in times.items():
            moved[n, group[i]].append(i)
        # More repeats come after fewer, so they are put next to their old group first.
        for (n, old), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new, above = len(members), higher[old]
            members.append(places)
            size.append(size[old] + n * length)
            lower.append(old)
            higher.append(above)
            higher[old] = new
            if above >= 0:
                lower[above] = new
            for i in places:
                group[i] = new
        current = lower[current]
    return lengths[1:]


class _Agreement:
    """How far the words at two places of a text agree, for many pairs at once."""

    def __init__(self, words: np.ndarray) -> None:
        self.names = [words.astype(np.int32)]
        width = 1
        while 2 * width <= len(words):
            last = self.names[-1].astype(np.int64)
            pairs = last[:-width] * (last.max() + 1) + last[width:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def onwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from ``a`` and from the later ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = np.flatnonzero(b + done < len(names))
            same = fits[names[a[fits] + done[fits]] == names[b[fits] + done[fits]]]
            done[same] += 1 << level
        return done

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words before the earlier ``a`` and before ``b``."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, width = self.names[level], 1 << level
            fits = np.flatnonzero(a - done >= width)
            same = fits[names[a[fits] - done[fits] - width] == names[b[fits] - done[fits] - width]]
            done[same] += width
        return done


def word_runs(words: list[bytes]) -> np.ndarray:
    """All runs in a list of words as rows of start, length and period."""
    number = {word: i for i, word in enumerate(sorted(set(words)))}
    text = np.array([number[w] for w in words], np.int64)
    places = np.arange(len(text))
    agree, found = _Agreement(text), []
    for order in (text, -text):
        period = lyndon_lengths(order.tolist())
        inside = places + period < len(text)
        a, p = places[inside], period[inside]
        before = agree.back(a, a + p)
        length = before + p + agree.onwards(a, a + p)
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * p)
        found.append(np.stack([a - before, length, p], 1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _suspects(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of first and end word of the places that may hold runs, in order."""
    sizes = np.diff(first)
    end = np.repeat(first[1:], sizes)
    own = mix(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) + U64(1))
    places = np.flatnonzero(np.arange(len(hashes)) + SEQUENCE <= end)
    keys = window_hashes(hashes, SEQUENCE)[places] ^ own[places]
    order = np.argsort(keys, kind="stable")
    recurs = np.zeros(len(hashes) + 2, np.int8)
    again = keys[order][1:] == keys[order][:-1]
    recurs[places[order[:-1][again]] + 1] = 1
    edges = np.flatnonzero(np.diff(recurs))
    begin, stop = edges[::2], edges[1::2]
    enough = stop - begin >= LEAST_RECURRING
    begin, stop = begin[enough], stop[enough]
    # A run ends a period and seven words after its last recurring sequence.
    period = (stop - begin + SEQUENCE - 1) // (LEAST_REPEATS - 1)
    stop = np.maximum.accumulate(np.minimum(stop + SEQUENCE - 1 + period, end[begin])) if len(begin) else stop
    alone = np.append(True, begin[1:] >= stop[:-1])[: len(begin)]
    return np.stack([begin[alone], stop[np.append(alone[1:], True)[: len(begin)]]], 1)


def _judge(texts: pa.Array) -> pa.Array:
    runs, kept = [], []
    for _, data, offsets in text_blocks(texts):
        hashes, first, starts = word_hashes(data, offsets, WHITE_SPACE, _CODES)
        suspects = _suspects(hashes, first)
        bounds = np.searchsorted(suspects[:, 0], first)
        for i in range(len(offsets) - 1):
            # bytes.split() parts at just the ASCII white space that separates words.
            words = data[offsets[i] : offsets[i + 1]].tobytes().split()
            found = [np.zeros((0, 3), np.int64)]
            for a, b in (suspects[bounds[i] : bounds[i + 1]] - first[i]).tolist():
                found.append(word_runs(words[a:b]) + [a, 0, 0])
            found = np.concatenate(found)
            if len(found):
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                words = [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]
            runs.append(found)
            kept.append(b" ".join(words).decode())
    counts = np.cumsum([0, *map(len, runs)])
    columns = np.concatenate([np.zeros((0, 3), np.int64), *runs]).T
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)
    return pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], ["runs", "kept"])


def find_runs(text: Column) -> Column:
    """A struct for each text: its ``runs`` and what is ``kept`` of it if each
    run is cut to its first period.

    Words are what ASCII white space separates.  A run is a stretch of words in
    which words a period apart are equal; the period is the smallest such, the
    stretch has ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods at least,
    and no word beside it continues it.  ``runs`` has its ``start`` (word
    number from 0), ``length`` and ``period`` in words, in that order.
    ``kept`` has the words joined by one space.  A null text is an empty one:
    no runs, and nothing kept."""
    return F.arrow_udf(_judge, _KIND)(text)
