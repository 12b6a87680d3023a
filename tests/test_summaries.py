"""How well summaries cover headlines, against plain Python over whole tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from folio.operators.summaries import headline_recall, opening_sentences_per_group
from folio.plans import queries as q


def test_headline_recall_equals_counting_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stop = {r.word for r in q.stop_words(spark, folder).collect()}

    def tokens(text):
        return [t for t in re.findall("[a-z0-9]{3,}", (text or "").lower()) if t not in stop]

    headlines = defaultdict(list)
    for r in q.drop_invalid_reviews_query(spark, folder).collect():
        headlines[r.asin].append(Counter(tokens(r.title)))
    votes = {r.review_id: r.helpful_up for r in q.normalize_reviews(spark, folder).collect()}
    first = defaultdict(list)
    for r in q.split_sentences(spark, folder).where("sentence_pos = 0").collect():
        first[r.asin].append((-votes[r.review_id], r.review_id, r.sentence))
    key = defaultdict(list)
    for r in q.key_sentences_per_book(spark, folder).collect():
        key[r.asin].append(r.sentence)
    wanted = {}
    for asin, sentences in key.items():
        total = sum(sum(h.values()) for h in headlines[asin])
        for method, chosen in (("key", sentences), ("lead", [s for *_, s in sorted(first[asin])[:3]])):
            summary = Counter(t for s in chosen for t in tokens(s))
            if total:
                wanted[asin, method] = (sum(summary.values()), sum((h & summary).total() for h in headlines[asin]) / total)
    found = {(r.asin, r.method): (r.summary_tokens, r.headline_recall) for r in q.evaluate_summaries(spark, folder).collect()}
    assert len(wanted) > 100 and found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(v) for k, v in wanted.items())


def test_summaries_and_headlines_without_words(spark):
    # Made-up words: book B has no headline words, and one summary of A is empty.
    summaries = spark.createDataFrame(
        [("A", "key", ["x", "x", "y"]), ("A", "key", ["x"]), ("A", "lead", []), ("B", "key", ["x"])], "asin string, method string, tokens array<string>"
    )
    headlines = spark.createDataFrame([("A", ["x", "x", "z"]), ("A", ["y"]), ("B", [])], "asin string, tokens array<string>")
    got = {tuple(r) for r in headline_recall(summaries, headlines).collect()}
    assert got == {("A", "key", 4, 0.75), ("A", "lead", 0, 0.0)}
    reviews = [("A", 3, "Short. This is long enough.", 1), ("A", 2, "No.", 9), ("A", 1, "The first of equals. More follows.", 1), ("A", 4, None, 5)]
    rows = spark.createDataFrame(reviews, "asin string, review_id long, text string, helpful_up int")
    assert [r.sentence for r in opening_sentences_per_group(rows, 1).collect()] == ["The first of equals."]
