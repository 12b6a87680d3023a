"""Edge cases of cleaning, sentence splitting and tokenizing, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions.text import clean_text, sentence_array, token_array, utf16_length, without_words
from folio.functions.tfidf import with_term_frequency

CLEAN_CASES = [
    (None, ""),
    ("", ""),
    ("end.<br />Next one", "end.Next one"),
    ("a < b and c > d", "a d"),
    ("<> x", "<> x"),
    ("<script>x=1</script>hi", "x=1hi"),
    ("Tom &amp; Jerry", "Tom &amp; Jerry"),
    ("see http://x.io/a, ok", "see ok"),
    ("ht<b>tp://x y", "y"),
    ("awwww so cute", "a so cute"),
    ("HTTP://X.IO http", "HTTP://X.IO http"),
    ("a b \t\n c", "a b c"),
    ("\x01 a \x01", "a"),
    ("a\x0bb", "a b"),
    ("no break", "no break"),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,expected", CLEAN_CASES)
def test_clean_text(spark, raw, expected):
    assert _one(spark, raw, clean_text) == expected


SENTENCE_CASES = [
    ("", []),
    ("Great book! Loved it. Highly recommend to everyone.", ["Great book!", "Highly recommend to everyone."]),
    ("Dr. Smith wrote this well.", ["Smith wrote this well."]),
    ('He said "stop." Then he left.', ['He said "stop." Then he left.']),
    ("Wait... what happened here?!", ["what happened here?!"]),
    ("123456789. 12345678.", ["123456789."]),
    ("\U0001F600" * 5, ["\U0001F600" * 5]),
    ("Tabs\tafter.\tNext sentence here.", ["Tabs\tafter.", "Next sentence here."]),
]


@pytest.mark.parametrize("text,expected", SENTENCE_CASES)
def test_sentences(spark, text, expected):
    assert _one(spark, text, sentence_array) == expected


def test_null_text_has_no_sentences(spark):
    df = spark.createDataFrame([(None,)], "x string")
    assert df.select(F.explode(sentence_array("x"))).count() == 0


def test_utf16_length_counts_astral_twice(spark):
    assert _one(spark, "a\U0001F600", utf16_length) == 3


TOKEN_CASES = [
    ("", []),
    ("Don't re-read THE café's 1984 edition", ["don", "read", "the", "caf", "1984", "edition"]),
    ("naïve Über İstanbul", ["ber", "stanbul"]),
    ("book book great", ["book", "book", "great"]),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokens(spark, text, expected):
    assert _one(spark, text, token_array) == expected


def test_stop_words_keep_order_and_repeats(spark):
    stop = ["the", "and", "for", "this", "that", "with", "was", "not", "good"]
    df = spark.createDataFrame([(["this", "book", "was", "book", "not", "great"],)], "t array<string>")
    assert df.select(without_words("t", stop).alias("t")).first()["t"] == ["book", "book", "great"]
    assert df.select(without_words("t", []).alias("t")).first()["t"] == ["this", "book", "was", "book", "not", "great"]


def test_term_frequency(spark):
    df = spark.createDataFrame([(["book", "book", "great"],), ([],), (None,)], "tokens array<string>")
    maps = [r["tf"] for r in with_term_frequency(df).collect()]
    assert maps[0] == pytest.approx({"book": 2 / 3, "great": 1 / 3})
    assert maps[1] == {} and maps[2] == {}


def test_term_frequency_matches_counting(spark):
    import random

    rng = random.Random(7)
    rows = [([rng.choice("abcdefgh") * 3 for _ in range(rng.randint(1, 40))],) for _ in range(200)]
    df = spark.createDataFrame(rows, "tokens array<string>")
    for r in with_term_frequency(df).collect():
        toks = r["tokens"]
        expected = {t: toks.count(t) / len(toks) for t in set(toks)}
        assert r["tf"].keys() == expected.keys()
        assert all(abs(r["tf"][k] - v) < 1e-12 for k, v in expected.items())
        assert abs(sum(r["tf"].values()) - 1.0) < 1e-9
