"""Estimates and per-book summaries, checked against exact brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from folio.operators.text import _remove_by_join, remove_stop_words, tokenize
from folio.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_vocabulary_estimate_within_five_percent(spark, folder):
    estimate = q.approx_vocabulary_size(spark, folder).first()["vocabulary_estimate"]
    exact = q.document_frequency(spark, folder).count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_top_terms_by_df(spark, folder):
    top = {r["term"]: r["df_estimate"] for r in q.approx_top_terms_by_df(spark, folder).collect()}
    exact = {r["term"]: r["df"] for r in q.document_frequency(spark, folder).collect()}
    s = q.review_corpus(spark, folder).tokenized.count()
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    assert all(abs(top[t] - exact[t]) <= 0.001 * s for t in top)
    assert all(exact[t] >= kth - 0.002 * s for t in top)
    assert all(t in top for t, d in exact.items() if d > kth + 0.002 * s)


def test_text_length_quantiles(spark, folder):
    row = q.approx_text_length_quantiles(spark, folder).first()
    lengths = sorted(
        r["n"]
        for r in q.drop_invalid_reviews_query(spark, folder).select(F.length("text").alias("n")).collect()
    )
    n = len(lengths)
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        value = row[name]
        assert value in lengths
        lo = lengths.index(value)
        hi = n - 1 - lengths[::-1].index(value)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_hot_books(spark, folder):
    got = {r["asin"]: r["n_reviews_estimate"] for r in q.approx_hot_books(spark, folder).collect()}
    counts = {r["asin"]: r["n_reviews"] for r in q.book_review_counts(spark, folder).collect()}
    n = sum(counts.values())
    assert all(a in got for a, c in counts.items() if c > 0.01 * n)
    assert all(counts[a] > 0.009 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_top_terms_per_book_brute_force(spark, folder):
    corpus = q.review_corpus(spark, folder)
    sums = defaultdict(float)
    for r in corpus.scores.select("asin", "term", "tfidf").collect():
        sums[(r["asin"], r["term"])] += r["tfidf"]
    per_book = defaultdict(list)
    for (asin, term), score in sums.items():
        per_book[asin].append((-score, term))
    got = {(r["asin"], r["term_rank"]): (r["term"], r["score"]) for r in q.top_terms_per_book(spark, folder).collect()}
    assert len(got) == sum(min(10, len(v)) for v in per_book.values())
    for asin, items in per_book.items():
        items.sort()
        for rank, (neg, term) in enumerate(items[:10], 1):
            got_term, got_score = got[(asin, rank)]
            assert abs(got_score + neg) < 1e-9
            if got_term != term:
                # Only a floating-point tie may reorder terms.
                assert abs(sums[(asin, got_term)] + neg) < 1e-9


def test_key_sentences_brute_force(spark, folder):
    attached = q.review_corpus(spark, folder).attached().collect()
    per_book = defaultdict(list)
    for r in attached:
        score = sum(e["tfidf"] for e in r["tfidf_vector"])
        per_book[r["asin"]].append((-score, r["review_id"], r["sentence_pos"]))
    got = Counter()
    for r in q.key_sentences_per_book(spark, folder).collect():
        got[r["asin"]] += 1
        expected = sorted(per_book[r["asin"]])[r["sentence_rank"] - 1]
        assert abs(-expected[0] - r["score"]) < 1e-9
    assert got == Counter({a: min(3, len(v)) for a, v in per_book.items()})


def test_stop_words_by_join_equal_inline(spark):
    rows = [(1, 0, "the good book was not the best book"), (1, 1, "and this"), (2, 0, "zebra the zebra")]
    sentences = spark.createDataFrame(rows, "review_id bigint, sentence_pos int, sentence string")
    tokens = tokenize(sentences)
    words = spark.createDataFrame([(w,) for w in ["the", "and", "this", "was", "not", "good"]], "word string")
    inline = {(r["review_id"], r["sentence_pos"]): r["tokens"] for r in remove_stop_words(tokens, words).collect()}
    joined = {
        (r["review_id"], r["sentence_pos"]): r["tokens"]
        for r in _remove_by_join(tokens, words, "tokens", ["review_id", "sentence_pos"]).collect()
    }
    assert inline == joined
    assert joined[(1, 0)] == ["book", "best", "book"] and joined[(1, 1)] == []
