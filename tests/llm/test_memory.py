"""Steps that read texts keep their scratch memory small and give it back."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from folio.llm import language_id, toxicity, workers


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _texts(count: int, letters: int) -> list[str]:
    # Made-up words.
    draw = random.Random(5)
    return ["".join(draw.choices("abcdefghij ", k=letters)) for _ in range(count)]


def test_text_vectors_take_little_more_memory_than_they_have():
    idf = np.ones(1 << language_id.BITS, np.float32)
    peak = _peak(lambda: language_id._vectors(_texts(1000, 50), idf))
    assert peak < 1.5 * 1000 * idf.nbytes


def test_fitting_toxicity_takes_little_more_memory_than_the_features():
    texts, toxic = _texts(1500, 4000), np.arange(1500) % 2.0
    find = toxicity._Features()
    features = sum(len(find(text)) for text in texts) * 4
    assert _peak(lambda: toxicity._fit(texts, toxic, 1, 1e-4)) < 2.5 * features + (50 << 20)


def test_workers_release_memory_after_their_last_batch(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(workers, "pa", SimpleNamespace(default_memory_pool=lambda: pool))

    def same(batches):
        for batch in batches:
            events.append("batch")
            yield batch

    batches = [pa.record_batch({"x": [1]}), pa.record_batch({"x": [2]})]
    assert list(workers.releasing(same)(iter(batches))) == batches
    assert events == ["batch", "batch", "released"]
