"""Language identification by the nearest of several clustered centroids per language.

A text is a vector of character trigram weights: the square root of each
trigram's count times its inverse document frequency, scaled to length one.
Every language's training vectors are clustered, because one language holds
several kinds of text, and a text takes the language of the centroid with
the highest cosine. A text that is farther from every centroid than nearly
all training texts are is rejected as not being in any learned language.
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

UNKNOWN = "und"
BITS, N = 14, 3
# Texts turned into dense vectors at once: 8 MB of scratch memory.
_ROWS = 1 << 7


class LanguageModel(NamedTuple):
    """``centroids`` holds one row per cluster, of the language in ``languages`` at the same place."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: float


def _vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(out, texts):
        row += np.bincount(ngram_bins(text, N, BITS), minlength=1 << BITS)
    np.sqrt(out, out=out)
    out *= idf
    # The norm makes copies of what it gets, so it gets a few rows at a time.
    for start in range(0, len(out), _ROWS):
        rows = out[start : start + _ROWS]
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return out


def _clusters(vectors: np.ndarray, count: int, rounds: int = 8, least_share: float = 0.05) -> np.ndarray:
    """Spherical k-means, started from the vectors farthest from the centroids chosen so far.

    Clusters with less than ``least_share`` of the vectors are left out:
    they gather mislabelled texts, which would draw in texts of another language.
    """
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) for k in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centroids)
    members = np.bincount(np.argmax(vectors @ centroids.T, axis=1), minlength=len(centroids))
    return centroids[members >= min(members.max(), least_share * len(vectors))]


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = 1000,
    clusters: int = 4,
) -> LanguageModel:
    """Learn centroids from at most ``rows_per_language`` labelled rows of each language.

    Rows with a null language or text are left out. The bound keeps the
    fit's cost and memory fixed whatever the size of ``labelled``; which rows
    are taken depends only on their keys. Without any usable row the model
    knows no language and rejects every text.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    chosen = bounded_sample(usable.select(key, lang), key, lang, rows_per_language)
    # At most rows_per_language ids of each language, so small enough to broadcast.
    sample = stored(
        usable.select(key, F.col(lang).alias("lang"), F.col(text).alias("text"))
        .join(F.broadcast(chosen.select(key).distinct()), key, "left_semi")
        .select("lang", "text"),
        "language-sample",
    )

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for value in batch.column("text").to_pylist():
                counts[np.unique(ngram_bins(value, N, BITS))] += 1
                texts += 1
        bins = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bin": np.append(bins, -1), "texts": np.append(counts[bins], texts)})

    found = sample.mapInArrow(releasing(seen), "bin long, texts long").groupBy("bin").agg(F.sum("texts").alias("texts")).collect()
    counts = {row["bin"]: row["texts"] for row in found}
    total = counts.pop(-1, 0)
    idf = np.full(1 << BITS, np.log(total + 1.0) + 1, np.float32)
    for number, texts in counts.items():
        idf[number] = np.log((total + 1) / (texts + 1)) + 1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(rows["text"].tolist(), idf)
        centroids = _clusters(vectors, clusters)
        near = np.quantile((vectors @ centroids.T).max(axis=1), 0.001)
        return pd.DataFrame(
            {"lang": rows["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in centroids], "near": near}
        )

    learned = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary, near double").collect()
    learned.sort(key=lambda row: (row["lang"], row["centroid"]))
    # Half of what all but one in a thousand training texts reach: short texts and new topics stay, foreign ones go.
    return LanguageModel(
        [row["lang"] for row in learned],
        np.array([np.frombuffer(row["centroid"], "<f4") for row in learned], np.float32).reshape(-1, 1 << BITS),
        idf,
        min((row["near"] for row in learned), default=2.0) / 2,
    )


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its
    cosine, from 0 to 1. ``accepted`` is false when that cosine is below the
    model's least cosine. A text that is null or has no letter gets ``und``,
    0 and false. Columns of ``docs`` with these names are replaced.
    """
    added = ("lang_pred", "score", "accepted")
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string, score double, accepted boolean"]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        languages, centroids, idf, _ = shared.value
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        if not languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = _vectors(texts, idf) @ centroids.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float) * lettered
        return [languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                names, score = label(batch.column(text).to_pylist())
                accepted = (score >= shared.value.least_cosine) & (np.array(names) != UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    [*(f.name for f in kept), *added],
                )

    return docs.mapInArrow(releasing(identify), schema)
