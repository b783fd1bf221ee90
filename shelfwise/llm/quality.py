"""Score text quality with a Naive Bayes support vector machine.

A text is the set of its byte n-grams, hashed to a fixed number of features, and of the
n-grams of its rhythm: which words repeat the word before them.
Each feature is scaled by the log ratio of its counts in good and bad texts, and
a linear model with hinge loss is fitted to the scaled features by dual
coordinate descent.  A logistic curve, fitted to texts that the model has not
seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASHED = 1 << 18
GRAM_BYTES = (2, 4)
#: Words in an n-gram of the rhythm.
RHYTHM = 8
FEATURES = HASHED + (1 << RHYTHM)
#: Bytes hashed at a time.
CHUNK = 1 << 20
EPOCHS = 20
#: Largest weight of a text in the model.
COST = 1.0


def features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text."""
    encoded = (text or "").encode()
    data = np.frombuffer(encoded, np.uint8)
    present = np.zeros(FEATURES, bool)
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK + max(GRAM_BYTES) - 1].astype(np.uint32)
        for n in GRAM_BYTES:
            gram = np.zeros(max(0, len(part) - n + 1), np.uint32)
            for j in range(n):
                gram = gram << np.uint32(8) | part[j : len(part) - n + 1 + j]
            present[(gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - 18)] = True
    words = encoded.split()
    if len(words) > 1:
        again = np.fromiter(map(eq, words, words[1:]), np.int32, len(words) - 1)
        again = np.r_[np.zeros(RHYTHM - 1, np.int32), again]
        present[HASHED + sum(again[j : len(again) - RHYTHM + 1 + j] << j for j in range(RHYTHM))] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the features and the logistic curve over their mean."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.weights[FEATURES])

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def _support_vectors(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Feature weights; the last is the constant."""
    counts = np.ones((2, FEATURES))
    for found, y in zip(texts, good, strict=True):
        counts[int(y), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, constant = np.zeros(FEATURES), 0.0
    alpha, sign = np.zeros(len(texts)), np.where(good, 1.0, -1.0)
    scaled = [ratio[found] / np.sqrt(max(1, len(found))) for found in texts]
    norms = np.array([x @ x + 1 for x in scaled])
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            found, x = texts[i], scaled[i]
            gradient = sign[i] * (weights[found] @ x + constant) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0), COST)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[found] += step * x
                constant += step
                alpha[i] = new
    return np.append(weights * ratio, constant)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a little ridge and smoothed labels."""
    x = np.column_stack([margins, np.ones(len(margins))])
    n = good.sum()
    y = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - 1e-3 * beta
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 1e-3 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-6), float(beta[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_training_texts: int = 8_000, id_column: str = "doc_id",
    text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """Fit the model to the texts that ``labels`` marks 1 (good) or 0 (bad).

    It learns from ``max_training_texts`` labelled rows at most, drawn by a hash of the
    id, whose features are brought to the driver.  Rows without a label or an id
    are not used.  Without texts of both classes, every text scores by how common class 1 is.
    """
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("good"))
        .where("id is not null and good in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_training_texts)
    )
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"id": batch["id"], "good": batch["good"], "found": [features(t).tobytes() for t in batch["text"]]}
            )

    rows = texts.join(F.broadcast(chosen), "id").mapInPandas(read, "id long, good int, found binary").toPandas()
    rows = rows.sort_values(["id", "good", "found"], ignore_index=True)
    good = rows["good"].to_numpy() == 1
    found = [np.frombuffer(x, np.int32) for x in rows["found"]]
    if good.all() or not good.any():
        odds = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
        return QualityModel(np.zeros(FEATURES + 1), 1.0, float(odds))
    half = np.zeros(len(found), bool)
    half[np.argsort(good, kind="stable")[::2]] = True
    margins = np.zeros(len(found))
    for seen in (half, ~half):
        part = QualityModel(_support_vectors([f for f, s in zip(found, seen, strict=True) if s], good[seen]), 1, 0)
        margins[~seen] = [part.margin(f) for f, s in zip(found, seen, strict=True) if not s]
    return QualityModel(_support_vectors(found, good), *_logistic(margins, good))


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column | str], Column]:
    """A function from a text column to its score (0 to 1, higher for better texts); null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(features(t)) for t in texts], dtype=float)

    return F.pandas_udf(score, "double")
