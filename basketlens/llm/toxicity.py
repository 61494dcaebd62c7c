"""Toxicity by maximum-scoring segments.

Words score their log-odds between toxic and other texts, counted by the texts
that hold them and shrunk by a Dirichlet prior in proportion to their overall
frequency.  Only words that are significantly more common in toxic texts score
above zero; all others score a small negative constant, so that passages end
where toxic words thin out.  A linear scan finds every maximal segment.  Under the score's extreme-value law, a text of n words has
``K n exp(-lambda S)`` segments of score S by chance: ``lambda`` follows from
the word frequencies of texts that are not toxic, ``K`` from their best
segments.  The evidence of significant passages is summed, and a logistic
curve turns the sum into the probability of the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.hashing import NOT_ALPHANUMERIC, byte_codes, text_blocks, word_hashes
from basketlens.llm.tables import checkpoint_folder, hash_sample

#: Expected number of labelled texts of each class that a model learns from.
TEXTS_PER_CLASS = 4000
#: Weight of the prior, in texts.
PRIOR_TEXTS = 2.0
#: Log-likelihood ratio (G) from which a word's excess in toxic texts counts.
LEAST_G = 20.0
#: What a word without evidence scores.
DRIFT = -0.1
THRESHOLD = 0.3
_CODES = byte_codes(NOT_ALPHANUMERIC, fold_case=True)


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of the words that score
    scores: np.ndarray
    rate: float = 1.0  # lambda of the extreme-value law
    scale: float = 1.0  # K
    slope: float = 0.0  # of the logistic curve
    offset: float = -3.0

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]], np.ndarray, bytes]]:
        """For each text: its number of words, its maximal segments as (first
        word, end word, score), and what locates them in the text."""
        for _, data, offsets in text_blocks(texts):
            hashes, first, starts = word_hashes(data, offsets, NOT_ALPHANUMERIC, _CODES)
            at = np.searchsorted(self.words, hashes)
            at[at == len(self.words)] = 0
            hits = np.flatnonzero(self.words[at] == hashes) if len(self.words) else np.zeros(0, np.int64)
            bounds = np.searchsorted(hits, first)
            for i in range(len(offsets) - 1):
                own = hits[bounds[i] : bounds[i + 1]]
                found = segments((own - first[i]).tolist(), self.scores[at[own]].tolist()) if len(own) else []
                begin, end = offsets[i], offsets[i + 1]
                text = data[begin:end].tobytes() if found else b""
                yield int(first[i + 1] - first[i]), found, starts[first[i] : first[i + 1]] - begin, text

    def evidence(self, words: int, found: list[tuple[int, int, float]]) -> tuple[float, list]:
        """The summed evidence of the significant passages, and these."""
        chance = np.log(self.scale * max(words, 1))
        significant = [p for p in found if self.rate * p[2] > chance]
        return sum(self.rate * p[2] - chance for p in significant), significant

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(evidence))))


def segments(places: list[int], scores: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text in which the words at ``places``
    have positive ``scores`` and every other word scores ``drift``.

    Candidates are kept as (start, end, total before, total after, link).  The
    link leads to the last candidate that began on a lower total.  A new one
    reaches back to that, if it also ends higher, and swallows everything
    between them; what links pass over is never looked at again."""
    total, done, kept = 0.0, 0, []
    for place, score in zip(places, scores):
        low = total + drift * (place - done)
        total, done = low + score, place + 1
        start, j = place, len(kept) - 1
        while j >= 0:
            if kept[j][2] >= low:
                j = kept[j][4]
            elif kept[j][3] >= total:
                break
            else:
                start, _, low, _, link = kept[j]
                del kept[j:]
                j = link
        kept.append((start, place + 1, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in kept]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column(0)):
            hashes, first, _ = word_hashes(data, offsets, NOT_ALPHANUMERIC, _CODES)
            for i in range(len(offsets) - 1):
                words = np.unique(hashes[first[i] : first[i + 1]]).view(np.int64)
                label = np.full(len(words), labels[row + i], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(label)], ["word", "label"])


def fit_sample(sample: DataFrame, weights: dict[int, float]) -> ToxicityModel:
    """Learns from a bounded table of ``text`` and ``label``.  ``weights`` says how many texts each text of a class stands for."""
    toxic = F.col("label") == 1
    # A text that is repeated often counts once, in the totals as in the words' counts.
    distinct = sample.dropDuplicates()
    clean_words = F.when(~toxic, F.size(F.split("text", r"\s+")))
    totals = distinct.agg(F.sum(toxic.cast("int")), F.sum((~toxic).cast("int")), F.sum(clean_words)).first()
    n_a, n_b, words_of_clean = (float(x or 0) for x in totals)
    a, b = F.col("a"), F.col("b")
    share = n_a / max(n_a + n_b, 1)
    excess = lambda own, share: F.when(own > 0, own * F.log(own / ((a + b) * share))).otherwise(0.0)
    odds = lambda own, n: F.log((own + PRIOR_TEXTS * share_of) / (n + PRIOR_TEXTS - own - PRIOR_TEXTS * share_of))
    share_of = (a + b) / (n_a + n_b + 1)
    scored = (
        distinct.mapInArrow(_count_words, "word long, label int")
        .groupBy("word")
        .agg(F.sum(toxic.cast("double")).alias("a"), F.sum((~toxic).cast("double")).alias("b"))
        .where((a > (a + b) * share) & (2 * (excess(a, share) + excess(b, 1 - share)) >= LEAST_G))
        .withColumn("score", odds(a, n_a) - odds(b, n_b))
        .where("score > 0")
        .toPandas()
        if 0 < share < 1
        else pd.DataFrame({"word": [], "a": [], "b": [], "score": []})
    )
    words = scored["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = ToxicityModel(words[order], scored["score"].to_numpy(float)[order])
    if len(words):
        model.rate = _rate(scored["score"].to_numpy(float), (scored["b"].to_numpy(float) + 0.5) / (1.0 + words_of_clean))
    _calibrate(sample, model, weights)
    return model


def _rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over ordinary words."""
    rest = max(1 - shares.sum(), 1e-9)
    mean = lambda x: (shares * np.exp(x * scores)).sum() + rest * np.exp(x * DRIFT)
    low, high = 0.0, 1.0
    while mean(high) < 1:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(high, 0.05)


def _calibrate(sample: DataFrame, model: ToxicityModel, weights: dict[int, float]) -> None:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(n, found) for n, found, _, _ in model.passages(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in texts], pa.int64()), pa.array([[p[2] for p in found] for _, found in texts], pa.list_(pa.float64()))],
                ["label", "n", "found"],
            )

    rows = sample.select("text", "label").mapInArrow(best, "label int, n long, found array<double>").collect()
    clean = [r for r in rows if r.label != 1]
    chance = sum(max(r.n, 1) * np.exp(-model.rate * max(r.found, default=0.0)) for r in clean)
    model.scale = max(len(clean), 1) / max(chance, 1e-9)
    label = np.array([float(r.label == 1) for r in rows])
    if not len(rows) or label.min() == label.max():
        model.offset = 6.0 if len(rows) and label.min() == 1 else -6.0
        return
    weight = np.array([weights.get(r.label, 1.0) for r in rows])
    x = np.log1p([model.evidence(r.n, [(0, 0, s) for s in r.found])[0] for r in rows])
    design = np.stack([np.ones(len(x)), x], 1)
    beta = np.zeros(2)
    for _ in range(50):  # Newton steps with a weak penalty
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (label - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, gradient), -2, 2)
    model.offset, model.slope = float(beta[0]), max(0.0, float(beta[1]))


def fit_from_labels(docs: DataFrame, labels: DataFrame, texts_each: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``texts_each`` whole texts of each class are read, which bounds the
    model and what is broadcast; the shares of the classes are corrected for.
    A document labelled more than once is toxic if any label says so."""
    marks = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    counts = {r.label: r["count"] for r in marks.groupBy("label").count().collect()}
    chosen = F.broadcast(hash_sample(marks, "label", texts_each))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").where("text is not null")
    checkpoint_folder(docs.sparkSession)
    return fit_sample(sample.checkpoint(), {k: max(1.0, n / texts_each) for k, n in counts.items()})


def toxicity(texts: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """A struct for each text: ``score`` (the probability of being toxic),
    ``predicted`` (1 from ``THRESHOLD`` on) and ``passages``, an array of the
    significant toxic passages' ``start`` and ``end`` (code points, end
    exclusive) and ``score``.  A null text is an empty one."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def judge(column: pa.Array) -> pa.Array:
        evidence, passages = [], []
        for n, found, starts, data in shared.value.passages(column):
            total, found = shared.value.evidence(n, found)
            evidence.append(total)
            # Code points before each byte: all bytes but those that continue one.
            before = np.append(0, np.cumsum(np.frombuffer(data, np.int8) >= -64)) if found else None
            place = lambda w: int(before[starts[w]] if w < len(starts) else before[-1])
            passages.append([{"start": place(a), "end": place(b), "score": s} for a, b, s in found])
        score = shared.value.probability(np.array(evidence))
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)), pa.array(passages, kind)],
            ["score", "predicted", "passages"],
        )

    return F.arrow_udf(
        judge, "score double, predicted int, passages array<struct<start int, end int, score double>>"
    )(text)
