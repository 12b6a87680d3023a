"""Terms of praise and criticism, common phrases and sample means, against plain Python over whole tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from folio.operators.contrast import contrasting_terms
from folio.operators.phrases import common_phrases
from folio.operators.reports import sample_bias
from folio.plans import queries as q


def test_praise_and_criticism_equal_counting_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.01"
    terms = defaultdict(set)
    for r in q.remove_stop_words(spark, folder).collect():
        terms[r.review_id] |= set(r.tokens)
    ratings = {r.review_id: r.rating for r in q.book_reviews(spark, folder).select("review_id", "rating").collect()}
    kinds = defaultdict(lambda: ([], []))
    for r in q.cleaned_reviews(spark, folder).collect():
        rating = ratings[r.review_id]
        if rating is not None and not math.isnan(rating) and (rating >= 4 or 1 <= rating <= 2):
            kinds[r.asin][rating < 4].append(terms[r.review_id])
    wanted = {}
    for asin, (praise, criticism) in kinds.items():
        if praise and criticism:
            p, c = (Counter(t for own in side for t in own) for side in (praise, criticism))
            lean = {t: p[t] / len(praise) - c[t] / len(criticism) for t in p | c}
            for side, sign in (("praise", 1), ("criticism", -1)):
                kept = sorted((-round(sign * v, 9), t) for t, v in lean.items() if sign * v > 1e-12)[:10]
                wanted |= {(asin, side, i): t for i, (_, t) in enumerate(kept, 1)}
    found = q.praise_and_criticism_terms(spark, folder).collect()
    assert {(r.asin, r.side, r.term_rank): r.term for r in found} == wanted and len(found) == len(wanted)


def test_books_need_reviews_of_both_kinds(spark):
    # Made-up reviews: book B has no critical one.
    rows = [("A", 5.0, ["x", "y"]), ("A", 1.0, ["y"]), ("A", 3.0, ["z"]), ("A", None, ["z"]), ("B", 5.0, ["x"])]
    df = spark.createDataFrame(rows, "asin string, rating double, terms array<string>")
    found = contrasting_terms(df, F.col("rating") >= 4, F.col("rating") <= 2).collect()
    assert [tuple(r) for r in found] == [("A", "praise", 1, "x", 1.0, 0.0)]


def test_phrases_equal_counting_by_hand(spark, data_root):
    sentences = [r.tokens for r in q.prepared_corpus(spark, f"{data_root}/sf0.01").tokenized.select("tokens").collect()]
    pairs = Counter(p for s in sentences for p in zip(s, s[1:]))
    n, starts, ends = sum(pairs.values()), Counter(), Counter()
    for (a, b), o in pairs.items():
        starts[a] += o
        ends[b] += o
    wanted = {}
    for (a, b), o in pairs.items():
        f, s = starts[a], ends[b]
        cells = [(o, f * s), (f - o, f * (n - s)), (s - o, (n - f) * s), (n - f - s + o, (n - f) * (n - s))]
        strength = 2 * sum(x * math.log(x * n / e) for x, e in cells if x)
        if o >= 5 and o * n > f * s and strength > 10.83:
            wanted[a, b] = (o, round(strength, 6))
    found = q.common_phrases(spark, f"{data_root}/sf0.01").collect()
    assert {(r.first_term, r.second_term): (r.occurrences, round(r.strength, 6)) for r in found} == wanted and wanted
    few = spark.createDataFrame([(["fun", "fun", "fun"],), ([],), (["one"],)], "tokens array<string>")
    assert [tuple(r)[:3] for r in common_phrases(few, 1, -1.0).collect()] in ([], [("fun", "fun", 2)])


def test_sample_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.measure: r for r in q.sample_bias_report(spark, folder).collect()}
    for column, rows in (("valid_mean", q.drop_invalid_reviews_query(spark, folder)), ("sample_mean", q.sample_books(spark, folder))):
        rows = rows.collect()
        rated = [r.rating for r in rows if r.rating is not None]
        wanted = {
            "rating": sum(rated) / len(rated),
            "text_length": sum(len(r.text) for r in rows) / len(rows),
            "helpful_votes": sum(r.helpful_vote or 0 for r in rows) / len(rows),
            "verified": sum(bool(r.verified_purchase) for r in rows) / len(rows),
        }
        assert all(math.isclose(found[m][column], v, rel_tol=1e-9) for m, v in wanted.items())
    none = spark.createDataFrame([], "rating double, text_length int, helpful_votes int, verified int")
    assert {tuple(r)[1:] for r in sample_bias(none, none).collect()} == {(None, None)}
    assert sample_bias(none, none).count() == 4
