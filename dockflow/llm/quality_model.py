"""Text quality classifier: naive Bayes features in a linear support vector machine.

A text is described by which character n-grams (one to three bytes, hashed) occur in it, and by
how many tenths of its word trigrams are repeats of earlier ones.  Each indicator is scaled by the log ratio of its smoothed frequencies in the two classes, and a linear
hinge-loss model is fitted on these by dual coordinate descent.  A logistic curve, fitted on rows
that the margin has not seen, turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches

BITS = 16
SPREAD = np.uint32(2654435761)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text's byte n-grams and of its tenths of repeated word trigrams."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    seen = np.zeros(1 << BITS, bool)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, 4):
        if len(data) < n:
            break
        code = (code[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        seen[(code + np.uint32(n)) * SPREAD >> np.uint32(32 - BITS)] = True
    words = (text or "").split()
    if len(words) > 2:
        repeated = 1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
        seen[np.arange(7, 7 + int(10 * repeated), dtype=np.uint32) * SPREAD >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(seen).astype(np.uint16)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram bucket, and the logistic curve over the margin."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias)

    def probability(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << BITS))
    for found, y in zip(rows, good):
        counts[int(y), found] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit_margin(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the least hinge loss, by dual coordinate descent."""
    ratio = log_count_ratios(rows, good)
    values = [np.append(ratio[r] / np.sqrt(max(len(r), 1)), 1.0) for r in rows]
    sides = np.where(good, 1.0, -1.0)
    norm = np.array([v @ v for v in values])
    weight, dual, random = np.zeros((1 << BITS) + 1), np.zeros(len(rows)), np.random.default_rng(0)
    places = [np.append(r.astype(np.int64), 1 << BITS) for r in rows]
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = sides[i] * (weight[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norm[i], 0.0), cost)
            if new != dual[i]:
                weight[places[i]] += (new - dual[i]) * sides[i] * values[i]
                dual[i] = new
    return (weight[:-1] * ratio).astype(np.float64), float(weight[-1])


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve (Platt), by Newton steps with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * theta)
        theta = theta + np.clip(step, -5, 5)
    return float(theta[0]), float(theta[1])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, drawn by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good).  Null labels and labels without a
    document are skipped; with one class only, every score is the smoothed share of good rows.
    """
    drawn = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    buckets = F.pandas_udf(lambda texts: texts.map(lambda t: ngrams(t).tobytes()), "binary")
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", buckets("text").alias("found")).collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.found)))
    found = [np.frombuffer(r.found, np.uint16) for r in rows]
    good = np.array([r.quality == 1 for r in rows], bool)
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    later = np.arange(len(rows)) % 5 == 4
    if not later.any() or len(set(good[~later].tolist())) < 2:
        later[:] = False
    weights, bias = fit_margin([f for f, x in zip(found, later) if not x], good[~later])
    model = QualityModel(weights, bias, 1.0, 0.0)
    judged = later if later.any() else ~later
    margins = np.array([model.margin(f) for f, x in zip(found, judged) if x])
    return QualityModel(weights, bias, *fit_curve(margins, good[judged]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is good; null counts as empty.  Rows stay as they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(batch.schema.names.index("text")).to_pylist()
            scores = pa.array([model.probability(ngrams(t)) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType(list(docs.schema)).add("score", "double"))
