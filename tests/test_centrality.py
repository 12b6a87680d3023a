"""Sentence centrality against a dense solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from folio.operators import centrality
from folio.operators.centrality import central_sentences, sentence_centrality
from folio.operators.tfidf import TfidfCorpus, sentence_vectors
from folio.plans import queries as q
from folio.session import stored


def dense(vectors: list[dict[str, float]]) -> np.ndarray:
    terms = sorted(set().union(*vectors))
    x = np.array([[v.get(t, 0.0) for t in terms] for v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    similar = x @ x.T
    return np.linalg.solve(np.eye(len(x)) - 0.85 * similar / similar.sum(axis=0), np.full(len(x), 0.15 / len(x)))


def check(rows: list) -> dict:
    """Compare every book's centralities with the dense solution; the books' rows."""
    books = {}
    for r in rows:
        books.setdefault(r.asin, []).append(r)
    for own in books.values():
        wanted = dense([{e.term: e.tfidf for e in r.tfidf_vector} for r in own])
        found = np.array([r.centrality for r in own])
        assert np.allclose(found, wanted, rtol=1e-6) and abs(found.sum() - 1) < 1e-8
        assert {r.n for r in own} == {len(own)}
    return books


@pytest.mark.parametrize("large", [3, 50_000])
def test_books_of_any_size_are_solved_exactly(spark, large):
    # Reviews made up for the test: repeated sentences, a missing book key, one word in every sentence.
    texts = ["Slow river story book. A river book.", "Great plot twist book. Slow plot book!", "A river book.", "Great great book ending here."]
    docs = [(i, "A", texts[i % 4]) for i in range(6)] + [(6, "B", texts[0]), (7, None, texts[1]), (8, "C", "and the")]
    corpus = TfidfCorpus(spark.createDataFrame(docs, "review_id long, asin string, text string"), ["the", "and"])
    central = sentence_centrality(sentence_vectors(corpus.scores, (*corpus.keys, "asin")), large=large)
    assert set(check(central.collect())) == {"A", "B", None}
    best = central_sentences(central, corpus.features).where("asin = 'A'").orderBy("sentence_rank").collect()
    # Copies are shown once.
    assert [r.sentence_rank for r in best] == [1, 2, 3] and len({r.sentence for r in best}) == 3


def test_steps_for_large_books_keep_terms_not_sentences(spark, monkeypatch):
    written = []

    def watched(df, name):
        table = stored(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(centrality, "stored", watched)
    monkeypatch.setattr(centrality, "BLOCK", 30)
    words = ["river", "story", "plot", "twist"]
    docs = [(i, 0, "A", [(words[i % 4], 1.0), (words[(i + i // 4) % 4] + "s", 0.5 + i % 3)]) for i in range(100)]
    vectors = spark.createDataFrame(docs, "review_id long, sentence_pos int, asin string, tfidf_vector array<struct<term:string,tfidf:double>>")
    check(sentence_centrality(vectors, large=50).collect())
    assert written[-centrality.STEPS :] == [8] * centrality.STEPS


def test_summaries_of_all_books(spark, data_root):
    folder = f"{data_root}/sf0.01"
    corpus = q.prepared_corpus(spark, folder)
    central = sentence_centrality(sentence_vectors(corpus.scores, (*corpus.keys, "asin")))
    texts = {(r.review_id, r.sentence_pos): r.sentence for r in corpus.features.collect()}
    wanted = []
    for asin, rows in check(central.collect()).items():
        candidates = {}
        for r in rows:
            text = texts[r.review_id, r.sentence_pos]
            vector = tuple(map(tuple, r.tfidf_vector))
            if vector not in candidates or text.encode() < candidates[vector][1].encode():
                candidates[vector] = (-round(r.n * r.centrality, 4), text)
        best = sorted(candidates.values(), key=lambda c: (c[0], c[1].encode()))[:3]
        wanted += [(asin, rank, text) for rank, (_, text) in enumerate(best, 1)]
    found = q.summarize_books(spark, folder).collect()
    assert sorted((r.asin, r.sentence_rank, r.sentence) for r in found) == sorted(wanted)
