"""Readers and writers: JSON lines parsing, stop words, ids, single-file writes."""

from __future__ import annotations

import os

from folio.operators.reviews import assign_review_ids
from folio.sources.stopwords import clean_stop_words, load_stop_words

# Made-up review lines for the test, some deliberately cut off or mistyped.
LINES = [
    ("f1", 1, '{"rating": 5, "helpful_vote": "12", "text": "caf\\u00e9", "asin": null, "format": "x"}'),
    ("f1", 2, '{"rating": "4.0", "helpful_vote": 3, "title": "t", "text": "a"'),
    ("f1", 3, "   "),
    ("f1", 4, ""),
    ("f1", 5, "[1,2]"),
    ("f2", 1, '{"helpful_vote": 3, "images": ["a"], "verified_purchase": true, "timestamp": 1635053514250}'),
    ("f2", 2, '{"asin": "B1", "text": "x"} trailing'),
    ("f2", 3, '{"asin": "B1", "text": "x"}'),
    ("f2", 4, '{"asin": "B1", "text": "x"}'),
]


def test_stop_words_clean(spark):
    lines = spark.createDataFrame(
        [(" The ",), ("",), ("the",), ("\tMy\t",), ("# two words",), ("RÄTSEL",)], "line string"
    )
    words = sorted(r["word"] for r in clean_stop_words(lines).collect())
    assert words == ["# two words", "my", "rätsel", "the"]


def test_missing_stop_word_file_gives_empty_list(spark, scratch, caplog):
    words = load_stop_words(spark, os.path.join(scratch, "missing.txt"))
    assert words.count() == 0
    assert any("stop words" in m for m in caplog.messages)


def test_stop_word_file(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" The \n\nthe\nAnd\n")
    assert sorted(r["word"] for r in load_stop_words(spark, path).collect()) == ["and", "the"]


def test_ids_unique_and_stable(spark, scratch):
    rows = [("A", "same text", 9)] * 5 + [("B", f"text {i}", 6) for i in range(50)]
    spark.createDataFrame(rows, "asin string, text string, text_length bigint").repartition(3).write.parquet(
        os.path.join(scratch, "prepared")
    )
    read = lambda: spark.read.parquet(os.path.join(scratch, "prepared"))
    first = assign_review_ids(read())
    ids = [r["review_id"] for r in first.collect()]
    assert len(ids) == 55 and len(set(ids)) == 55
    again = {(r["review_id"], r["asin"], r["text"]) for r in assign_review_ids(read().repartition(7)).collect()}
    assert {(r["review_id"], r["asin"], r["text"]) for r in first.collect()} == again
