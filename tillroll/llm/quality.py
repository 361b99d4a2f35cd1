"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence is its own make-up (letters, capitals,
symbols, digits, repeated words, length) and that of the lines before and
after it; the chain adds how likely neighbouring lines are alike. A
document's quality is the mean marginal chance of its lines being good,
weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import bucket, labelled_sample
from tillroll.llm.rolling import RangeHash, flatten, slices
from tillroll.llm.shingles import word_bounds

SAMPLE_ROWS = 6_000
STEPS = 150
GOOD = 0.7

_FEATURES = 7


def _byte_class(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.int32)


_LETTER = _byte_class(lambda b: chr(b).isalpha() if b < 128 else True)
_CAPITAL = _byte_class(lambda b: 65 <= b <= 90)
_DIGIT = _byte_class(lambda b: 48 <= b <= 57)
_SYMBOL = _byte_class(lambda b: b < 128 and b > 32 and not chr(b).isalnum() and chr(b) not in ".,'-")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and each text's number of lines."""
    flat, bounds = flatten(texts)
    breaks = np.flatnonzero(flat == 10)
    owner = np.searchsorted(bounds, breaks, "right") - 1
    counts = np.bincount(owner, minlength=len(bounds) - 1) + 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    length = np.maximum(ends - starts, 0)
    size = np.maximum(length, 1)

    def share(of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(of[flat])])
        return (total[ends] - total[starts]) / size

    first, last = word_bounds(flat, bounds)
    words = RangeHash(flat, lower=True).of(first, last)
    again = np.zeros(len(words) + 1)
    again[1:len(words)] = words[1:] == words[:-1]
    again = np.concatenate([[0], np.cumsum(again[:len(words)])])
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = high - low
    own = np.stack([share(_LETTER), share(_CAPITAL), share(_DIGIT), share(_SYMBOL),
                    (again[high] - again[low]) / np.maximum(count, 1), np.log1p(count),
                    length / np.maximum(count, 1) / 20], axis=1)
    return own, length, counts


def _with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Adds the features of the lines before and after (zeros at a text's ends)."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1)


@dataclass
class LineField:
    """Weights of the chain: features that speak for a good line, and for alike neighbours."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    alike: float = 0.0
    cut: float = 0.5

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each line being good, and of it being like the line before."""
        score = ((features - self.centre) / self.scale) @ self.weights
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        longest = counts[order]
        ahead, behind = np.zeros((len(score), 2)), np.zeros((len(score), 2))
        stay = np.array([[self.alike, 0.0], [0.0, self.alike]])
        own = np.stack([np.zeros_like(score), score], axis=1)

        def step(message: np.ndarray) -> np.ndarray:
            joint = np.logaddexp(message[:, :1] + stay[0], message[:, 1:] + stay[1])
            return joint - joint.max(axis=1, keepdims=True)

        active = len(order)
        for t in range(1, int(longest[0]) if len(order) else 0):
            active = int(np.searchsorted(-longest, -t, "left"))
            at = starts[:active] + t
            ahead[at] = step(ahead[at - 1] + own[at - 1])
            last = starts[:active] + longest[:active] - 1 - t
            behind[last] = step(behind[last + 1] + own[last + 1])
        total = ahead + own + behind
        good = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50)))
        alike = np.zeros(len(score))
        if len(score) > 1:
            left, right = (ahead + own)[:-1], (own + behind)[1:]
            same = np.logaddexp(left[:, 0] + right[:, 0], left[:, 1] + right[:, 1]) + self.alike
            other = np.logaddexp(left[:, 0] + right[:, 1], left[:, 1] + right[:, 0])
            alike[1:] = 1 / (1 + np.exp(np.clip(other - same, -50, 50)))
            alike[np.cumsum(counts)[:-1]] = 0
        return good, alike

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted share of good lines, moved so that 0.7 divides good from bad."""
        return self.quality_of(*line_features(texts))

    def quality_of(self, own: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The same from lines' features."""
        if not len(counts):
            return np.zeros(0)
        good, _ = self.marginals(_with_neighbours(own, counts), counts)
        weight = np.maximum(length, 1)
        starts = np.cumsum(counts) - counts
        mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        return np.where(mean < self.cut, GOOD * mean / self.cut,
                        GOOD + (1 - GOOD) * (mean - self.cut) / (1 - self.cut))


def fit(sample: pa.Table) -> LineField:
    """Maximum likelihood for lines that carry their document's label (``text, label``)."""
    labels = sample.column("label").to_numpy()
    parts = [line_features(part.column("text")) for part in slices(iter(sample.to_batches()))]
    own, length, counts = (np.concatenate(columns) for columns in zip(*parts))
    features = _with_neighbours(own, counts)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    centre[0], scale[0] = 0, 1
    field = LineField(centre, scale, np.zeros(features.shape[1]))
    target = np.repeat(labels, counts).astype(float)
    # Every document counts alike, however many lines it has.
    weight = np.repeat(1 / counts, counts) / len(counts)
    inner = np.ones(len(target))
    inner[np.cumsum(counts) - counts] = 0
    scaled = (features - centre) / scale
    mean, spread = np.zeros(len(field.weights) + 1), np.zeros(len(field.weights) + 1)
    for step in range(1, STEPS + 1):
        good, alike = field.marginals(features, counts)
        slope = np.append(scaled.T @ ((target - good) * weight) - 1e-4 * field.weights,
                          ((inner - alike) * weight).sum() - 1e-2 * field.alike)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        field.weights = field.weights + change[:-1]
        field.alike = float(np.clip(field.alike + change[-1], 0, 4))
    field.cut = GOOD
    scores = field.quality_of(own, length, counts)
    cuts = np.linspace(0.05, 0.95, 91)
    bad, fine = scores[labels == 0], scores[labels == 1]
    if len(bad) and len(fine):
        balance = [(bad < c).mean() + (fine >= c).mean() for c in cuts]
        best = cuts[np.flatnonzero(np.isclose(balance, max(balance)))]
        field.cut = float(best[len(best) // 2])
    return field


def fit_sample(sample: DataFrame) -> LineField:
    """Fits a field to a bounded labelled sample (``text, label``)."""
    table = sample.select("text", "label").toArrow()
    if not table.num_rows:
        width = 3 * _FEATURES + 1
        return LineField(np.zeros(width), np.ones(width), np.zeros(width))
    return fit(table)


def _scoring(field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(field.value.quality(part.column("text")))],
                names=["doc_id", "score"])
    return run


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` for every whole text, 0 to 1; a null text counts as one empty line.

    Only the text counts. Rows without doc_id are scored too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scoring(shared), "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = bucket(F.col("doc_id"), 4) == 2
    field = fit_sample(labelled_sample(docs, labels, "quality", ~held_out, SAMPLE_ROWS))
    return quality_scores(docs, field).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= GOOD).cast("int").alias("predicted"))
