"""Score text quality with a factorisation machine over hashed words and the structure of the text.

Besides a weight, every feature has a short vector, and each pair of features
counts with the product of their vectors.  The sum over all pairs is half of
(sum of vectors) squared minus the sum of squared vectors, so a text is scored
in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.near_duplicates import shingle_set
from tidepool.llm.quality_rules import TextFacts
from tidepool.llm.texts import SLICE, ddl, record_batch, scan_texts

WORDS = 2048  # buckets of hashed words
FACTORS = 6
TRAIN_ROWS = 6000  # labelled documents that a model is fitted on


def structure(text: str | None) -> list[float]:
    """Shares and sizes, all near 0 to 1."""
    t = TextFacts(text)
    words, letters = max(1, t.n_words), max(1, t.capitals + t.small)
    stutter = sum(a == b for a, b in zip(t.words, t.words[1:], strict=False))
    marks = t._among(b"!?")
    digits = t._among(b"0123456789")
    share = lambda n, of: min(1.0, n / of)
    return [
        np.log1p(t.n_words) / 10, share(t.word_chars, 15 * words), share(t.n_symbols, words), float(t.n_symbols > 5), share(t.n_dup_lines, max(1, len(t.lines))),
        share(t.n_repeat_words, words), float(5 * t.n_repeat_words > words), share(stutter, words), float(stutter > 4), share(t.capitals, letters),
        float(5 * t.capitals > letters), share(marks, words), float(marks > 9), share(digits, max(1, len(t.text))), float(t.n_words < 10),
    ]


STRUCTURE = len(structure(""))
FEATURES = WORDS + STRUCTURE


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: distinct words by bucket, scaled to length 1, then the structure."""
    buckets = np.bincount((shingle_set(text, 1) >> np.uint64(53)).astype(np.int64), minlength=WORDS)
    own = np.flatnonzero(buckets)
    values = np.sqrt(buckets[own] / max(1, buckets.sum()))
    return np.append(own, np.arange(WORDS, FEATURES)), np.append(values, structure(text))


class FactorisationMachine:
    def __init__(self, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, FACTORS))

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Chance of label 1."""
        parts = self.vectors[numbers] * values[:, None]
        pairs = (parts.sum(0) ** 2 - (parts**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[numbers] @ values + pairs, -30, 30))))

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 20, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
        """Adam on the log loss over dense ``rows``; the rarer label weighs more, at most five times."""
        share = np.clip(labels.mean(), 0.1, 0.9) if len(labels) else 0.5
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        random = np.random.default_rng(2)
        params = [np.zeros(1), self.weights, self.vectors]
        means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                x, square = rows[pick], rows[pick] ** 2
                sums = x @ self.vectors
                pairs = (sums**2 - square @ self.vectors**2).sum(1) / 2
                error = (1 / (1 + np.exp(-np.clip(params[0] + x @ self.weights + pairs, -30, 30))) - labels[pick]) * weight[pick] / len(pick)
                gradients = [error.sum(keepdims=True), x.T @ error, x.T @ (error[:, None] * sums) - (square.T @ error)[:, None] * self.vectors]
                step += 1
                for p, g, m, s in zip(params, gradients, means, squares, strict=True):
                    g = g + decay * p
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        self.bias = float(params[0][0])
        return self


def learn_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on the documents of at most ``TRAIN_ROWS`` rows (doc_id, quality) of ``labels``, chosen by a hash of the id.

    Rows without a label are left out; without any rows every score is 0.5.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    columns = {"quality": "long", "numbers": "array<long>", "values": "binary"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [features(text) for text in part.column(1).to_pylist()]
                yield record_batch(columns, [part.column(0), [n for n, _ in rows], [v.tobytes() for _, v in rows]])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("long"), "text")
    found = sorted((tuple(r) for r in rows.mapInArrow(run, ddl(columns)).collect()), key=lambda r: bytes(r[2]))
    matrix = np.zeros((len(found), FEATURES), np.float32)
    for k, (_, numbers, values) in enumerate(found):
        matrix[k, numbers] = np.frombuffer(values)
    return FactorisationMachine().fit(matrix, np.array([r[0] for r in found], float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``score`` from 0 to 1 for every document; null texts are scored as empty ones."""
    return scan_texts(docs, {"score": "double"}, lambda: lambda text: (model.score(*features(text)),))
