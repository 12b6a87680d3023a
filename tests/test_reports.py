"""Reports survive empty input and keep their laws; plans stay in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.operators import reports
from folio.operators.tfidf import TfidfCorpus
from folio.plans import jobs


def test_empty_reports(spark):
    empty = spark.createDataFrame([], "review_id bigint, asin string, text string, text_length int")
    assert tuple(reports.text_length_stats(empty).first()) == (0, None, None, None)
    assert tuple(reports.reviews_per_book_stats(empty).first()) == (0, None, None, None)
    corpus = TfidfCorpus(empty, [])
    counts = reports.corpus_counts(corpus, empty).first()
    assert tuple(counts) == (0, 0, 0, 0, 0, 0)
    assert tuple(reports.tokens_per_sentence_stats(corpus.tokenized).first()) == (None, None, None)


def test_funnel_laws(spark, data_root):
    from folio.plans import queries as q

    f = q.sampling_funnel(spark, f"{data_root}/sf0.01").first()
    assert f["valid_reviews"] >= f["eligible_reviews"] >= f["capped_reviews"] >= f["selected_reviews"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, data_root):
    from folio.plans import queries as q

    folder = f"{data_root}/sf0.001"
    for fn in (q.tfidf_by_book, q.sample_books, q.review_features_end_to_end, q.top_terms_per_book):
        plan = _plan(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_book_limits_before_the_shuffle(spark, data_root):
    from folio.plans import queries as q

    folder = f"{data_root}/sf0.001"
    for fn in (q.cap_reviews_per_book, q.top_terms_per_book, q.key_sentences_per_book):
        df = fn(spark, folder)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan, fn.__name__


def test_results_do_not_depend_on_partitions(spark, data_root):
    from folio.plans import queries as q

    folder = f"{data_root}/sf0.01"
    before = sorted(tuple(r) for r in q.sample_books(spark, folder).select("review_id", "asin").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in q.sample_books(spark, folder).select("review_id", "asin").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_staged_and_single_plan_agree(spark, data_root):
    from folio.plans import queries as q

    folder = f"{data_root}/sf0.01"
    raw = q.book_reviews(spark, folder)
    words = q.stop_words(spark, folder)
    one = jobs.review_features(raw, words, target=500)
    sample = jobs.sample_books(raw, target=500).sample
    cleaned = jobs.preprocess_reviews(sample, "reviewText", validate=False, dedupe=False)
    staged = jobs.tfidf_by_book(cleaned, words).by_book()
    key = lambda df: sorted((r["asin"], r["num_reviews"]) for r in df.collect())
    assert key(one.books) == key(staged)
    assert all(r["num_reviews"] <= 200 for r in one.books.collect())
    assert one.books.agg(F.max("num_reviews")).first()[0] <= 200


def test_sentences_per_review_same_from_tokens_or_vectors(spark, data_root):
    from folio.plans import queries as q

    corpus = q.prepared_corpus(spark, f"{data_root}/sf0.01")
    a = reports.sentences_per_review_stats(corpus.tokenized).first()
    b = reports.sentences_per_review_stats(corpus.attached()).first()
    assert tuple(a) == tuple(b)
