"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling.

Each hashed n-gram counts once per text, multiplied by its log-count ratio:
how much more often toxic training texts hold it than other ones. A logistic
regression on these scaled features gives the score. N-grams that say little
have ratios near zero, so long harmless texts do not add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.char_ngrams import bounded_sample, ngram_bins
from folio.llm.storage import stored
from folio.llm.workers import releasing

BITS, SIZES = 18, (4, 5)


class ToxicityModel(NamedTuple):
    """``weights`` already holds each feature's log-count ratio times its coefficient."""

    weights: np.ndarray
    bias: float


class _Features:
    """The distinct features of a text, found without sorting."""

    def __init__(self):
        self.last = np.zeros(len(SIZES) << BITS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        bins = np.concatenate([ngram_bins(text, n, BITS) + (k << BITS) for k, n in enumerate(SIZES)])
        places = np.arange(len(bins), dtype=np.int32)
        self.last[bins] = places
        return bins[self.last[bins] == places]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(texts: list[str], toxic: np.ndarray, rounds: int, penalty: float) -> tuple[np.ndarray, float]:
    """Fit by full-batch Adam steps on the features that several texts hold."""
    features, size = _Features(), len(SIZES) << BITS
    order = np.argsort(-toxic, kind="stable")
    toxic = toxic[order]
    rows = [features(texts[i]).astype(np.int32) for i in order]
    yes, both = np.ones(size, np.int64), np.full(size, 2)
    # Counted and thinned out text by text: all features in one array would take several times the memory.
    for row, is_toxic in zip(rows, toxic):
        both[row] += 1
        if is_toxic:
            yes[row] += 1
    ratio = np.log(yes / (toxic.sum() + 2)) - np.log((both - yes) / (len(toxic) - toxic.sum() + 2))
    # Keep what toxic texts hold far more or less often than chance: five standard deviations.
    expected = both * toxic.mean()
    ratio[(both < 5) | (np.abs(yes - expected) < 5 * np.sqrt(expected))] = 0
    useful = np.abs(ratio) > 0.7
    rows = [row[useful[row]] for row in rows]
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    del rows
    names, flat = np.unique(flat, return_inverse=True)
    scale = ratio[names]
    value = scale[flat]
    weight, bias = np.zeros(len(names)), np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, rounds + 1):
        margin = np.bincount(owner, weight[flat] * value, len(toxic)) + bias
        error = (_sigmoid(margin) - toxic) / len(toxic)
        slope = np.append(np.bincount(flat, error[owner] * value, len(names)) + penalty * weight, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    out = np.zeros(size, np.float32)
    out[names] = weight * scale
    return out, float(bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    rows_per_label: int = 3000,
    rounds: int = 150,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Learn from at most ``rows_per_label`` toxic and as many other labelled documents.

    ``labels`` has one row per document with ``label`` 1 or 0; other values
    and documents without a text are left out. The bound keeps the fit to
    one task of fixed size, and the intercept is set back to the share of
    toxic rows among all of ``labels``. Without both kinds of rows every
    text scores 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("toxic"))
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return ToxicityModel(np.zeros(len(SIZES) << BITS, np.float32), -40.0)
    chosen = bounded_sample(known, key, "toxic", rows_per_label)
    # At most twice rows_per_label narrow rows, so small enough to broadcast.
    sample = stored(
        docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "toxic"),
        "toxicity-sample",
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights, bias = _fit(rows["text"].tolist(), rows["toxic"].to_numpy(float), rounds, penalty)
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    model = sample.groupBy().applyInPandas(fit, "weights binary, bias double").first()
    if model is None:
        return ToxicityModel(np.zeros(len(SIZES) << BITS, np.float32), -40.0)
    taken = {k: min(v, rows_per_label) for k, v in shares.items()}
    shift = np.log(shares[1] / shares[0]) - np.log(taken[1] / taken[0])
    return ToxicityModel(np.frombuffer(model["weights"], "<f4"), model["bias"] + float(shift))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null and empty texts score as a text without n-grams. Columns of
    ``docs`` with these names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double, predicted int"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, (weights, bias) = _Features(), shared.value
        for batch in batches:
            sums = np.array([weights[features(t.as_py())].sum(dtype=float) for t in batch.column(text)], float)
            score = _sigmoid(sums + bias)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                [*(f.name for f in kept), "score", "predicted"],
            )

    return docs.mapInArrow(releasing(rate), schema)
