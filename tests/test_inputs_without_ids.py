"""File-based jobs on raw JSON Lines that carry no review ids, and strict parsing of such lines."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from folio.plans import run


def test_every_review_passes_through_the_three_jobs(spark, scratch):
    # Reviews made up for the test, some of them identical.
    lines = [
        json.dumps({"asin": f"B{i % 3}", "text": f"The book number {i % 40} has a plot worth reading twice over.", "rating": 4.0})
        for i in range(120)
    ]
    Path(scratch, "raw").mkdir()
    Path(scratch, "raw", "books.jsonl").write_text("\n".join(lines))
    Path(scratch, "stop.txt").write_text("the\n")
    run.run_sample_books_from_jsonl(spark, f"{scratch}/raw", f"{scratch}/sample", f"{scratch}/bad")
    run.run_preprocess_reviews(spark, f"{scratch}/sample", f"{scratch}/cleaned")
    run.run_tfidf_by_book(spark, f"{scratch}/cleaned", f"{scratch}/books", f"{scratch}/stop.txt")
    assert spark.read.json(f"{scratch}/sample").count() == 120
    assert spark.read.json(f"{scratch}/cleaned").count() == 120
    assert spark.read.json(f"{scratch}/books").agg(F.sum("num_reviews")).first()[0] == 120
    run.run_sample_books(spark, f"{scratch}/raw", f"{scratch}/again", input_format="json")
    assert spark.read.json(f"{scratch}/again").count() == 120
    assert not spark._jsparkSession.sharedState().cacheManager().cachedData().size()
