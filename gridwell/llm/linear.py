"""A linear text classifier over hashed character n-grams.

Features are the distinct n-grams of a text's UTF-8 bytes, hashed to a fixed number of buckets.
Feature extraction and scoring run in Arrow batches on the executors and read whole texts; the
weights are fitted on the driver from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BITS = 20
ORDERS = (4, 7)
#: Texts are hashed in pieces of this many bytes, so memory does not follow the text's length.
PIECE = 1 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class LinearModel:
    """Weights per hashed n-gram. ``fold_case`` lower-cases A-Z before hashing."""

    weights: np.ndarray
    bias: float
    fold_case: bool = True


def ngram_buckets(text: bytes, fold_case: bool) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, which is padded with a space on both sides."""
    longest = max(ORDERS)
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    for start in range(0, len(padded), PIECE):
        piece = padded[start : start + PIECE + longest - 1]
        codes = (_FOLD[piece] if fold_case else piece).astype(np.uint64)
        for order in ORDERS:
            starts = min(PIECE, len(codes) - order + 1)
            if starts <= 0:
                continue
            packed = np.full(starts, order, np.uint64)
            for i in range(order):
                packed = (packed << np.uint64(8)) | codes[i : i + starts]
            yield ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def distinct_buckets(text: bytes, fold_case: bool) -> np.ndarray:
    seen = np.zeros(1 << BITS, bool)
    for buckets in ngram_buckets(text, fold_case):
        seen[buckets] = True
    return np.flatnonzero(seen).astype(np.int32)


def sample_features(texts: DataFrame, fold_case: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct buckets and labels of the rows (``text``, ``label`` double) of a bounded sample."""

    def extract(batches):
        for batch in batches:
            features = [distinct_buckets((t or "").encode(), fold_case).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch["label"]], ["features", "label"])

    rows = texts.select("text", F.col("label").cast("double").alias("label"))
    table = rows.mapInArrow(extract, "features binary, label double").toArrow()
    features = [np.frombuffer(f.as_buffer(), np.int32) for f in table["features"]]
    labels = table["label"].to_numpy()
    # Any fixed order will do: it makes the sums of a fit come out alike every time.
    order = sorted(range(len(features)), key=lambda i: (labels[i], len(features[i]), features[i][-16:].tolist()))
    return [features[i] for i in order], labels[order]


def log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes log ratio, per bucket, of its share among positive and negative texts, and how
    many standard errors it is away from zero."""
    positive, negative = np.ones(1 << BITS), np.ones(1 << BITS)
    for found, label in zip(features, labels, strict=True):
        positive[found] += label
        negative[found] += 1 - label
    ratio = np.log(positive / (labels.sum() + 2)) - np.log(negative / ((1 - labels).sum() + 2))
    return ratio, np.abs(ratio) / np.sqrt(1 / positive + 1 / negative)


def fit(
    features: list[np.ndarray],
    labels: np.ndarray,
    scaled: bool = True,
    fold_case: bool = True,
    penalty: float = 1e-2,
    steps: int = 100,
    least_evidence: float = 3.0,
) -> LinearModel:
    """Logistic regression on binary features, by accelerated gradient descent.

    ``labels`` may be probabilities. Only buckets whose log-count ratio is ``least_evidence``
    standard errors from zero are used; ``scaled`` multiplies each feature by that ratio. Both
    classes get the same total weight, so 0.5 is the score of a text that speaks for neither,
    however rare one class is. Without labels of both classes the model scores every text alike.
    """
    full = np.zeros(1 << BITS, np.float32)
    share = float(labels.mean()) if len(labels) else 0.5
    if not 0 < share < 1 or not len(labels):
        return LinearModel(full, float(np.log((share + 0.01) / (1.01 - share))), fold_case)
    ratio, evidence = log_count_ratios(features, labels)
    useful = evidence >= least_evidence
    used = np.flatnonzero(useful)
    features = [np.searchsorted(used, found[useful[found]]) for found in features]
    column = np.concatenate(features)
    row = np.repeat(np.arange(len(labels)), [len(found) for found in features])
    scale = ratio[used] if scaled else np.ones(len(used))
    values, n = scale[column], len(labels)
    balance = labels / (2 * share) + (1 - labels) / (2 * (1 - share))

    def gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, values * (balance * errors)[row], len(used)) / n

    # The step follows from the largest eigenvalue of the curvature, found by power iteration.
    probe, norm = np.ones(len(used)), 1.0
    for _ in range(10):
        probe = gradient(np.bincount(row, values * probe[column], n))
        norm = float(np.linalg.norm(probe)) or 1.0
        probe = probe / norm
    rate, momentum, bias = 1 / (0.3 * norm + penalty), 1.0, 0.0
    weights = ahead = np.zeros(len(used))
    for _ in range(steps):
        margin = np.bincount(row, values * ahead[column], n) + bias
        errors = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels
        moved = ahead - rate * (gradient(errors) + penalty * ahead)
        bias -= float((balance * errors).mean())
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, weights, momentum = moved + (momentum - 1) / after * (moved - weights), moved, after
    full[used] = weights * scale
    return LinearModel(full, float(bias), fold_case)


def score_text(model: LinearModel, used: np.ndarray, text: bytes) -> float:
    """Probability of the positive class; ``used`` marks the buckets with a weight."""
    found = np.empty(0, np.int64)
    for buckets in ngram_buckets(text, model.fold_case):
        hits = buckets[used[buckets]]
        if len(hits):
            found = np.unique(np.concatenate([found, hits]))
    margin = float(model.weights[found].sum(dtype=np.float64)) + model.bias
    return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def with_score(rows: DataFrame, model: LinearModel, least: float | None = None, after: str | None = None) -> DataFrame:
    """``rows`` with the text in their last column replaced by its score, a double.

    With ``least``, rows that score less are left out, and so is the last column. Tasks get the
    model by broadcast; it has a fixed size of 2**BITS weights. A null text scores like an empty one.
    ``after`` names a column whose text goes before the last one, so that no row holds it twice.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights = shared.value
        used = weights.weights != 0
        for batch in batches:
            parts = [batch[after], batch.columns[-1]] if after else [batch.columns[-1]]
            texts = ("".join(t.as_py() or "" for t in row) for row in zip(*parts, strict=True))
            scores = np.array([score_text(weights, used, t.encode()) for t in texts], float)
            if least is None:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], batch.schema.names)
            else:
                kept = batch.filter(pa.array(scores >= least))
                yield pa.RecordBatch.from_arrays(kept.columns[:-1], schema=pa.schema(list(batch.schema)[:-1]))

    fields = rows.schema.fields[:-1]
    if least is None:
        fields = [*fields, StructField(rows.columns[-1], DoubleType())]
    return rows.mapInArrow(score, StructType(fields))
