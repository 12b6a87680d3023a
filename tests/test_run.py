"""The file-based jobs: staged runs write folders that the next job reads."""

from __future__ import annotations

import os
from pathlib import Path

from folio.plans import jobs, run
from folio.plans import queries as q


def test_three_jobs_through_files(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    stop_file = os.path.join(scratch, "stop.txt")
    with open(stop_file, "w", encoding="utf-8") as fh:
        fh.write("the\nand\nfor\nthis\nthat\nwith\nwas\nnot\ngood\n")
    sample_dir, clean_dir, books_dir = (os.path.join(scratch, n) for n in ("sample", "clean", "books"))

    funnel = run.run_sample_books(spark, f"{folder}/book_reviews.parquet", sample_dir, target=500)
    assert funnel["selected_reviews"] >= 500 or funnel["selected_reviews"] == funnel["capped_reviews"]
    # A rerun after a stop gives the same sample.
    first = sorted(r["review_id"] for r in spark.read.json(sample_dir).collect())
    run.run_sample_books(spark, f"{folder}/book_reviews.parquet", sample_dir, target=500)
    assert sorted(r["review_id"] for r in spark.read.json(sample_dir).collect()) == first
    assert len([f for f in os.listdir(sample_dir) if f.startswith("part-")]) == 1

    stats = run.run_preprocess_reviews(spark, sample_dir, clean_dir)
    figures = run.run_tfidf_by_book(spark, clean_dir, books_dir, stop_file)
    assert figures["sentences"] >= figures["tokenized_sentences"]

    staged = {r["asin"]: r["num_reviews"] for r in spark.read.json(books_dir).collect()}
    words = spark.createDataFrame([(w,) for w in "the and for this that with was not good".split()], "word string")
    one = jobs.review_features(q.book_reviews(spark, folder), words, target=500).books
    assert staged == {r["asin"]: r["num_reviews"] for r in one.collect()}
    assert stats["reviews"] == spark.read.json(clean_dir).count()


def test_missing_stop_list_still_runs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    clean_dir = os.path.join(scratch, "clean")
    jobs_out = q.cleaned_reviews(spark, folder)
    jobs_out.write.json(clean_dir)
    figures = run.run_tfidf_by_book(spark, clean_dir, os.path.join(scratch, "books"), os.path.join(scratch, "none.txt"))
    assert figures["output_books"] > 0


def test_raw_files_to_book_vectors_with_the_default_stop_list(spark, scratch):
    # Reviews made up for the test; every line comes twice and one is cut off.
    lines = ['{"asin": "B1", "text": "The plot %d was slow, but the characters were worth it. You don\'t regret it."}' % i for i in range(12)]
    Path(scratch, "raw.jsonl").write_text("\n".join([*lines, *lines, lines[0][:30]]))
    figures = run.run_review_features_from_jsonl(spark, f"{scratch}/raw.jsonl", f"{scratch}/books", f"{scratch}/stages")
    assert figures["lines_quarantined"] == 1 and figures["selected_reviews"] == 24
    book = spark.read.json(f"{scratch}/books").first()
    terms = {e["term"] for review in book["reviews"] for s in review for e in s["tfidf_vector"]}
    assert book["num_reviews"] == 24 and "plot" in terms and not terms & {"the", "was", "don", "but"}
    assert spark.read.json(f"{scratch}/stages/cleaned").count() == 24
