"""Severity of toxic text by cumulative-link ordinal regression.

One weight vector scores a text, and ordered thresholds cut the score into
grades: P(grade > k) = sigmoid(score - threshold k).  All thresholds share the
weights.  The result is the expected severity, the sum of these probabilities.

Features are sparse: how often a word, or a beginning of words, occurs.  Only
those are kept whose documents are most unevenly split between harmless and
toxic training texts, so a text is scored by the few of its words that matter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .memory import small_batches

WORD = re.compile(r"[^\W\d_]+")
BITS = 22
BEGINNINGS = (4, 5, 6, 7)
#: Labelled documents that a model is fitted on at most, and the features that it keeps.
TRAINING_ROWS = 8_000
FEATURES = 300
#: Words whose features a worker remembers.
KEPT_WORDS = 150_000
#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.5


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its beginnings."""
    parts = [f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return tuple(zlib.crc32(p.encode()) >> (32 - BITS) for p in parts)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their counts."""
    counts: Counter[int] = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        for f in word_features(word):
            counts[f] += n
    return np.fromiter(counts, np.int32, len(counts)), np.fromiter(counts.values(), np.int32, len(counts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Weights by feature, and thresholds in rising order."""

    weights: dict[int, float]
    thresholds: np.ndarray
    _words: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str) -> float:
        found = []
        for word in WORD.findall(text.lower()):
            own = self._words.get(word)
            if own is None:
                own = tuple(f for f in word_features(word) if f in self.weights)
                if len(self._words) < KEPT_WORDS:
                    self._words[word] = own
            if own:
                found.append(own)
        return sum(self.weights[f] * np.log1p(n) for f, n in Counter(chain.from_iterable(found)).items())

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade of each score, from 0 to the number of thresholds."""
        return _sigmoid(np.asarray(scores, float).reshape(-1, 1) - self.thresholds).sum(axis=1)

    def severity(self, text: Column | str) -> Column:
        """Expected grade of a text column; null texts count as empty."""

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.expected(np.array([self.score(t) for t in texts])), dtype=float)

        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(F.coalesce(text, F.lit("")))


def telling_features(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, most: int = FEATURES) -> np.ndarray:
    """The features with the largest chi-squared statistic between toxic and other rows."""
    size = 1 << BITS
    inside, outside = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for (found, _), bad in zip(rows, toxic):
        (inside if bad else outside)[found] += 1
    share = toxic.mean()
    common = np.flatnonzero(inside + outside >= 3)
    inside, seen = inside[common], inside[common] + outside[common]
    worth = (inside - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    best = np.argsort(-worth, kind="stable")[:most]
    return np.sort(common[best[worth[best] > 0]])


def severity_grades(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Grades from labels that only say toxic or not: 0 for other texts, 2 for
    toxic texts that use telling features more often than the median toxic
    text, 1 for the rest."""
    telling = np.zeros(1 << BITS, bool)
    telling[telling_features(rows, toxic)] = True
    uses = np.array([counts[telling[found]].sum() for found, counts in rows], float)
    middle = np.median(uses[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (uses > middle), 0)


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, l2: float = 3e-5,
                steps: int = 300, rate: float = 0.1) -> OrdinalModel:
    """Fit on texts' features and their grades (0, 1, ...) by full-batch Adam
    on the likelihood.  Without rows, or with grade 0 alone, the model gives a
    severity of 0 to every text."""
    n, levels = len(rows), int(grades.max(initial=0))
    if levels == 0 or (grades > 0).all():
        return OrdinalModel({}, np.array([-30.0 if levels else 30.0] * max(levels, 1)))
    used = telling_features(rows, grades > 0)
    place = np.full(1 << BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    kept = [place[f] >= 0 for f, _ in rows]
    row = np.repeat(np.arange(n), [k.sum() for k in kept])
    column = place[np.concatenate([f[k] for (f, _), k in zip(rows, kept)])]
    value = np.log1p(np.concatenate([c[k] for (_, c), k in zip(rows, kept)]))
    share = np.clip((np.arange(levels) < grades[:, None]).mean(axis=0), 1e-4, 1 - 1e-4)
    first = np.log(1 / share - 1)
    # After the weights: the first threshold, and the logarithms of the steps between thresholds, so they keep their order.
    theta = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def thresholds() -> np.ndarray:
        return theta[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(theta[len(used) + 1 :]))])

    for step in range(1, steps + 1):
        weights = theta[: len(used)]
        scores = np.bincount(row, value * weights[column], n)
        above = np.hstack([np.ones((n, 1)), _sigmoid(scores[:, None] - thresholds()), np.zeros((n, 1))])
        upper, lower = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance / n, lower * (1 - lower) / chance / n
        edges = np.array([up[grades == k + 1].sum() - low[grades == k].sum() for k in range(levels)])
        gaps = np.cumsum(edges[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, value * (low - up)[row], len(used)) + l2 * weights, gaps[:1],
                                gaps[1:] * np.exp(theta[len(used) + 1 :])])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(dict(zip(used.tolist(), theta[: len(used)].tolist())), thresholds())


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> OrdinalModel:
    """Fit on at most ``most`` labelled documents, those whose ids have the
    smallest hashes.

    Labels are grades from 0, or just 0 and 1; then toxic texts are graded by
    ``severity_grades``.  Null labels, labels of absent documents and null
    texts are left out.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label >= 0")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                found = [text_features(t) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "features": [f for f, _ in found], "counts": [c for _, c in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    joined = given.join(F.broadcast(chosen), "id").select("id", "label", "text")
    found = joined.mapInPandas(extract, f"id {kind}, label int, features array<int>, counts array<int>").toArrow()
    found = found.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    features, counts = (found[c].combine_chunks() for c in ("features", "counts"))
    edges = features.offsets.to_numpy()
    flat = features.values.to_numpy(), counts.values.to_numpy()
    rows = [(flat[0][a:b], flat[1][a:b]) for a, b in zip(edges, edges[1:])]
    grades = found["label"].to_numpy().astype(np.int64)
    return fit_ordinal(rows, severity_grades(rows, grades > 0) if grades.max(initial=0) == 1 else grades)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, threshold: float = TOXIC_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``severity`` (expected grade) and
    ``toxic`` (whether that reaches ``threshold``)."""
    return small_batches(docs).select(id_col, model.severity(text_col).alias("severity")).withColumn("toxic", F.col("severity") >= threshold)


def drop_toxic(docs: DataFrame, model: OrdinalModel, threshold: float = TOXIC_FROM, text_col: str = "text") -> DataFrame:
    """``docs`` without the toxic ones."""
    return small_batches(docs).where(model.severity(text_col) < threshold)
