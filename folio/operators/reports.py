"""One-row statistics reports.

Each report is a lazy one-row DataFrame. Figures from different inputs are
combined with scalar subqueries, which Spark evaluates once each: no cross
join and nothing collected while the plan is built. Empty inputs give a
count of 0 and null averages, minimums and maximums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1)).cast("bigint")).scalar()


def text_length_stats(reviews: DataFrame, length_col: str = "text_length") -> DataFrame:
    """reviews, avg/min/max text length."""
    n = F.col(length_col)
    return reviews.agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(n).cast("double").alias("avg_text_length"),
        F.min(n).cast("int").alias("min_text_length"),
        F.max(n).cast("int").alias("max_text_length"),
    )


def size_stats(sizes: DataFrame, size_col: str, count_name: str, prefix: str, suffix: str = "") -> DataFrame:
    """count, avg/min/max of a per-group size column."""
    n = F.col(size_col)
    return sizes.agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.avg(n).cast("double").alias(f"avg_{prefix}{suffix}"),
        F.min(n).cast("bigint").alias(f"min_{prefix}{suffix}"),
        F.max(n).cast("bigint").alias(f"max_{prefix}{suffix}"),
    )


def reviews_per_book_stats(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """books, avg/min/max reviews per book over a review table."""
    sizes = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return size_stats(sizes, "__n", "books", "reviews_per_book")


def vectorized_reviews_per_book_stats(books: DataFrame) -> DataFrame:
    """books, avg/min/max num_reviews over the nested book output."""
    return size_stats(books, "num_reviews", "books", "reviews_per_book")


def tokens_per_sentence_stats(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """avg/min/max tokens (repeats counted) over sentences with tokens."""
    n = F.size(tokens)
    return tokenized.agg(
        F.avg(n).cast("double").alias("avg_tokens"),
        F.min(n).cast("int").alias("min_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
    )


def sentences_per_review_stats(sentences: DataFrame, review_key: str = "review_id") -> DataFrame:
    """avg/min/max vectorized sentences per surviving review.

    ``sentences`` holds one row per vectorized sentence: the attached
    vectors, or equally the sentences with tokens (every token is a term
    with a document frequency, so a sentence has a vector exactly when it
    has a token). The latter needs no scoring join.
    """
    per_review = sentences.groupBy(review_key).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    return per_review.agg(
        F.avg(n).cast("double").alias("avg_sentences"),
        F.min(n).cast("bigint").alias("min_sentences"),
        F.max(n).cast("bigint").alias("max_sentences"),
    )


def corpus_counts(corpus, reviews: DataFrame) -> DataFrame:
    """Corpus size at each stage of TF-IDF, from input reviews to output books.

    ``corpus`` is a :class:`folio.operators.tfidf.TfidfCorpus`. A sentence has
    a vector exactly when it has a token, so nothing is scored here.
    """
    sentence_figures = corpus.features.agg(
        F.count(F.lit(1)).cast("bigint").alias("sentences"),
        F.count_if(F.size("tokens") > 0).cast("bigint").alias("tokenized_sentences"),
    )
    return sentence_figures.select(
        _count(reviews).alias("input_reviews"),
        "sentences",
        "tokenized_sentences",
        _count(corpus.doc_freq).alias("vocabulary"),
        F.col("tokenized_sentences").alias("vectorized_sentences"),
        _count(corpus.tokenized_books()).alias("output_books"),
    )


def sample_bias(valid: DataFrame, sample: DataFrame) -> DataFrame:
    """How far a sample's means differ from those of all valid reviews: ``measure``, ``valid_mean``, ``sample_mean``.

    Both tables have the measures as columns ``rating``, ``text_length``,
    ``helpful_votes`` and ``verified``. Nulls are left out, and a mean over
    nothing is null.
    """
    measures = ["rating", "text_length", "helpful_votes", "verified"]
    means = [
        rows.agg(*(F.avg(m).alias(m) for m in measures)).select(F.lit(side).alias("side"), "*")
        for side, rows in (("valid", valid), ("sample", sample))
    ]
    long = means[0].union(means[1]).unpivot("side", measures, "measure", "mean")
    return long.groupBy("measure").agg(*(F.max(F.when(F.col("side") == s, F.col("mean"))).alias(f"{s}_mean") for s in ("valid", "sample")))


def preview_books(books: DataFrame, n: int = 3, key: str = "asin") -> DataFrame:
    """The first ``n`` books by key with their review counts (a bounded top-n)."""
    return books.select(key, "num_reviews").orderBy(key).limit(n)


def sampling_funnel(
    valid: DataFrame,
    eligible: DataFrame,
    selected: DataFrame,
) -> DataFrame:
    """Reviews and books surviving each sampling step.

    ``valid`` holds one row per valid review; ``eligible`` one row per
    eligible book with valid_reviews and capped_reviews; ``selected`` one row
    per taken book with capped_reviews.
    """
    eligible_figures = eligible.agg(
        F.coalesce(F.sum("valid_reviews"), F.lit(0)).cast("bigint").alias("eligible_reviews"),
        F.count(F.lit(1)).cast("bigint").alias("eligible_books"),
        F.coalesce(F.sum("capped_reviews"), F.lit(0)).cast("bigint").alias("capped_reviews"),
    )
    selected_figures = selected.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum("capped_reviews"), F.lit(0)).cast("bigint").alias("s"),
    )
    return eligible_figures.select(
        _count(valid).alias("valid_reviews"),
        "eligible_reviews",
        "eligible_books",
        "capped_reviews",
        selected_figures.select("n").scalar().alias("selected_books"),
        selected_figures.select("s").scalar().alias("selected_reviews"),
    )
