"""A quality classifier: support vectors on naive Bayes features.

A text is described by which byte n-grams it holds. Each such indicator is
scaled by the log-ratio of its frequency in good and bad documents, as a naive
Bayes classifier would weigh it, and a linear classifier with hinge loss is fit
on the scaled indicators by dual coordinate descent. Repetition shows in
n-grams too, because a word equal to the one before it is read as ``=``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tidemark.llm.common import fold, sample_by_label, table

PAIRS = 1 << 16  # one feature per pair of bytes, and as many for hashed triples
FEATURES = 2 * PAIRS
# Labelled documents that training uses: about this many of each label.
DOCS_PER_LABEL = 2000
PASSES = 20
COST = 1.0
THRESHOLD = 0.3
_REPEATED = re.compile(rb"(?<!\S)(\S+)(?:\s+\1(?!\S))+")


def _mark_repeats(match: re.Match) -> bytes:
    return match[1] + b" =" * (len(match[0].split()) - 1)


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams that a text holds."""
    data = (text or "").encode("utf-8", "replace")
    read = np.frombuffer(_REPEATED.sub(_mark_repeats, data), np.uint8).astype(np.uint32)
    held = np.zeros(FEATURES, bool)
    if len(read) > 1:
        pairs = read[:-1] << 8 | read[1:]
        held[pairs] = True
        triples = (pairs[:-1] << 8 | read[2:]) * np.uint32(2654435761)
        held[PAIRS + (triples >> 16)] = True
    return np.flatnonzero(held)


@dataclass
class QualityModel:
    """Weights of the n-grams, and the line that turns a margin into log-odds."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * _margin(features(text), self.scale, self.weights) + self.offset, -500, 500))))


def _margin(held: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> float:
    values = scale[held]
    return float(values @ weights[held] / max(np.linalg.norm(values), 1e-9)) + float(weights[-1])


def _fit_margins(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios, and the weights of the scaled, length-normalised indicators."""
    counts = np.ones((2, FEATURES))
    for held, label in zip(rows, labels):
        counts[label, held] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    # The last weight is the bias; classes of any size weigh the same.
    weights = np.zeros(FEATURES + 1)
    signs = np.where(labels == 1, 1.0, -1.0)
    limit = COST * len(labels) / (2 * np.bincount(labels, minlength=2))[labels]
    values = [scale[held] / max(np.linalg.norm(scale[held]), 1e-9) for held in rows]
    squares = [float(v @ v) + 1 for v in values]
    dual = np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            slack = signs[i] * (values[i] @ weights[rows[i]] + weights[-1]) - 1
            moved = min(max(dual[i] - slack / squares[i], 0), limit[i]) - dual[i]
            if moved:
                dual[i] += moved
                weights[rows[i]] += moved * signs[i] * values[i]
                weights[-1] += moved * signs[i]
    return scale, weights


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit the classifier, and calibrate it on margins of documents that a fit on the other half gave."""
    margins = np.empty(len(rows))
    half = np.arange(len(rows)) % 2
    for part in range(2):
        scale, weights = _fit_margins([r for r, h in zip(rows, half) if h != part], labels[half != part])
        margins[half == part] = [_margin(r, scale, weights) for r, h in zip(rows, half) if h == part]
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's method for the regularised logistic fit
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        given = np.stack([margins, np.ones(len(margins))])
        step = np.linalg.solve((given * (p * (1 - p))) @ given.T + 0.1 * np.eye(2), given @ (labels - p) - 0.1 * np.array([slope - 1, offset]))
        slope, offset = slope + step[0], offset + step[1]
        if abs(step).max() < 1e-6:
            break
    return QualityModel(*_fit_margins(rows, labels), slope, offset)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel | None:
    """Train on about ``DOCS_PER_LABEL`` labelled documents of each label, 0 and 1.

    Returns ``None`` if fewer than two documents of either label are left.
    Other labels, null ones included, are ignored.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = sample_by_label(known, "id", "label", DOCS_PER_LABEL).select("id", "label")

    @F.pandas_udf(BinaryType())
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.int32).tobytes())

    # The sample is bounded, so it can go to every executor.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = sorted(texts.select("id", "label", describe("text").alias("held")).collect())
    found = np.array([r.label for r in rows], dtype=np.int64)
    if len(rows) < 4 or np.bincount(found, minlength=2).min() < 2:
        return None
    return fit([np.frombuffer(r.held, np.int32) for r in rows], found)


def with_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good.

    Null texts count as empty and get what the model says of no n-grams.
    Without a model every text gets 0.5. An input column named like the new one
    is replaced.
    """

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) if model else 0.5 for t in texts], dtype=float)

    return docs.withColumn(out_col, score.asNondeterministic()(F.col(text_col)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all ``documents``, learned from the ``labels`` of four fifths of them.

    ``held_out`` marks the documents whose labels training never saw.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train(docs, labels.where(~held_out))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
