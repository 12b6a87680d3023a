"""Sentence TF-IDF on a hand-worked corpus built here."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from folio.operators.tfidf import TfidfCorpus, flatten_book_vectors
from folio.session import discard

STOP = ["the", "and", "for", "this", "that", "with", "was", "not", "good"]
CORPUS = [
    (1, "A", "Great book, great story! Loved it. The story was slow."),
    (2, "A", "This was not good."),
    (3, "B", "Slow book overall."),
    (4, "C", "Too short"),
]


def _corpus(spark):
    docs = spark.createDataFrame(CORPUS, "review_id bigint, asin string, text string")
    return TfidfCorpus(docs, STOP)


def test_n_counts_tokenless_sentences(spark):
    c = _corpus(spark)
    assert c.features.count() == 4
    assert c.tokenized.count() == 3


def test_hand_worked_scores(spark):
    c = _corpus(spark)
    got = {(r["review_id"], r["sentence_pos"], r["term"]): r["tfidf"] for r in c.scores.collect()}
    expected = {
        (1, 0, "book"): 0.127706, (1, 0, "great"): 0.458145, (1, 0, "story"): 0.127706,
        (1, 1, "slow"): 0.255413, (1, 1, "story"): 0.255413,
        (3, 0, "book"): 0.170275, (3, 0, "overall"): 0.305430, (3, 0, "slow"): 0.170275,
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6
    idf = {r["term"]: r["idf"] for r in c.idf.collect()}
    assert abs(idf["great"] - math.log(5 / 2)) < 1e-12
    assert abs(idf["book"] - math.log(5 / 3)) < 1e-12


def test_books_schema_and_counts(spark):
    books = _corpus(spark).by_book()
    assert books.schema.simpleString() == (
        "struct<asin:string,reviews:array<array<struct<sentence:string,"
        "tfidf_vector:array<struct<term:string,tfidf:double>>>>>,num_reviews:bigint>"
    )
    got = {r["asin"]: r["num_reviews"] for r in books.collect()}
    assert got == {"A": 1, "B": 1}
    flat = flatten_book_vectors(books)
    assert flat.count() == 8


def test_term_in_every_sentence_scores_zero(spark):
    docs = spark.createDataFrame([(1, "x", "alpha beta gamma. alpha delta here.")], "review_id bigint, asin string, text string")
    c = TfidfCorpus(docs, [])
    scores = {(r["sentence_pos"], r["term"]): r["tfidf"] for r in c.scores.collect()}
    # N = 2 and alpha is in both sentences: ln(3/3) = 0, and the entry stays.
    assert scores[(0, "alpha")] == 0.0 and scores[(1, "alpha")] == 0.0


def test_identical_reviews_count_separately(spark):
    docs = spark.createDataFrame(
        [(1, "x", "Same words in here."), (2, "x", "Same words in here."), (3, "x", "Other words here.")],
        "review_id bigint, asin string, text string",
    )
    c = TfidfCorpus(docs, [])
    df = {r["term"]: r["df"] for r in c.doc_freq.collect()}
    assert df["same"] == 2 and df["words"] == 3
    books = c.by_book().collect()
    assert books[0]["num_reviews"] == 3


def test_nesting_from_scores_equals_nesting_of_attached(spark, data_root):
    from folio.operators.tfidf import nest_by_review
    from folio.plans import queries as q

    corpus = q.review_corpus(spark, f"{data_root}/sf0.01")
    fused = corpus.by_review()
    joined = nest_by_review(corpus.attached())
    assert fused.schema.simpleString() == joined.schema.simpleString()
    key = lambda df: sorted((r["review_id"], r["asin"], str(r["sentences"])) for r in df.collect())
    assert key(fused) == key(joined)


def test_a_kept_corpus_gives_the_same_scores_until_it_is_discarded(spark):
    docs = spark.createDataFrame(CORPUS, "review_id bigint, asin string, text string")
    plain = {(r["review_id"], r["sentence_pos"], r["term"]): r["tfidf"] for r in TfidfCorpus(docs, STOP).scores.collect()}
    kept = TfidfCorpus(docs, STOP, keep=True)
    assert len(kept.features.inputFiles()) > 0
    assert {(r["review_id"], r["sentence_pos"], r["term"]): r["tfidf"] for r in kept.scores.collect()} == plain
    kept.discard()
    assert not Path(kept.folder.removeprefix("file:")).exists()
    with pytest.raises(ValueError):
        discard(spark, kept.folder.rpartition("/")[0])


def test_document_frequency_bounds(spark, data_root):
    from pyspark.sql import functions as F

    from folio.plans import queries as q

    corpus = q.review_corpus(spark, f"{data_root}/sf0.01")
    n = corpus.features.count()
    low, high = corpus.doc_freq.agg(F.min("df"), F.max("df")).first()
    assert 1 <= low and high <= n


def test_building_plans_runs_no_job(spark, data_root):
    from folio.plans import jobs
    from folio.plans import queries as q

    sc = spark.sparkContext
    sc.setJobGroup("plan-building", "building plans only")
    try:
        raw = q.book_reviews(spark, f"{data_root}/sf0.01")
        sample = jobs.sample_books(raw, target=500)
        cleaned = jobs.preprocess_reviews(sample.sample, "reviewText", validate=False, dedupe=False)
        corpus = TfidfCorpus(cleaned, STOP)
        corpus.by_book()
        sample.funnel
        assert list(sc.statusTracker().getJobIdsForGroup("plan-building")) == []
    finally:
        sc.setJobGroup(None, None)


def test_common_and_rare_terms_score_alike(spark):
    n = 3000
    docs = spark.range(n).selectExpr(
        "id as review_id", "'A' as asin", "concat('everywhere twice', translate(cast(id div 2 as string), '0123456789', 'abcdefghij'), 'xx') as text"
    )
    corpus = TfidfCorpus(docs, [])
    got = corpus.scores.groupBy("review_id").pivot("term", ["everywhere"]).agg({"tfidf": "max"}).collect()
    assert len(got) == n and all(r["everywhere"] == 0 for r in got)
    rare = corpus.scores.where("term <> 'everywhere'").collect()
    assert len(rare) == n and all(abs(r["tfidf"] - math.log((n + 1) / 3) / 2) < 1e-12 for r in rare)


def test_no_array_is_sorted_by_a_function(spark):
    """Spark calls the comparing function of array_sort for every pair, where sort_array knows the order."""
    reviews = spark.createDataFrame([(1, "b", "A good book. A good read, good all through.")], "review_id long, asin string, text string")
    plan = TfidfCorpus(reviews, ["all"]).by_book()._jdf.queryExecution().toString()
    assert "sort_array" in plan and "array_sort" not in plan
