"""Per-book summaries: key terms, key sentences and opening sentences, and how well a summary covers headlines.

The summaries are top-k per book. Spark plans ``row_number() <= k`` with a
per-partition ``WindowGroupLimit`` before the shuffle, so even a very large
book sends at most k candidates per input partition to its ranking task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import sentence_array
from folio.functions.tfidf import vector_weight
from folio.operators.sampling import cap_per_group


def top_terms_per_group(scores: DataFrame, k: int = 10, group_key: str = "asin") -> DataFrame:
    """Each book's k terms with the highest summed tfidf; ties by term.

    ``scores`` carries the book key on every (sentence, term) row, so the sum
    is a plain partial aggregate per (book, term).
    """
    summed = scores.groupBy(group_key, "term").agg(F.sum("tfidf").alias("score"))
    # Sums differ in their last digits with the order of their parts, which must not decide ties.
    w = Window.partitionBy(group_key).orderBy(F.round("score", 9).desc(), F.col("term"))
    return (
        summed.withColumn("term_rank", F.row_number().over(w))
        .where(F.col("term_rank") <= k)
        .select(group_key, F.col("term_rank").cast("int"), "term", "score")
    )


def key_sentences_per_group(attached: DataFrame, k: int = 3, group_key: str = "asin") -> DataFrame:
    """Each book's k sentences with the highest vector weight; ties by review id, then position."""
    scored = attached.withColumn("score", vector_weight("tfidf_vector"))
    w = Window.partitionBy(group_key).orderBy(F.round("score", 9).desc(), "review_id", "sentence_pos")
    return (
        scored.withColumn("sentence_rank", F.row_number().over(w))
        .where(F.col("sentence_rank") <= k)
        .select(group_key, F.col("sentence_rank").cast("int"), "review_id", "sentence_pos", "sentence", "score")
    )


def opening_sentences_per_group(reviews: DataFrame, k: int = 3, group_key: str = "asin") -> DataFrame:
    """The first sentence of each of a book's k most helpful reviews that have one; ties by review id.

    ``reviews`` has ``review_id``, ``text`` and ``helpful_up``.
    """
    opening = F.get(sentence_array("text"), F.lit(0)).alias("sentence")
    first = reviews.select(group_key, "review_id", "helpful_up", opening).where("sentence is not null")
    return cap_per_group(first, group_key, max_rows=k).select(group_key, "review_id", "sentence")


def _counted(tokens: str) -> Column:
    """The different words of a short list, each with its number of occurrences."""
    return F.transform(
        F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.size(F.filter(tokens, lambda x: x == t)).alias("n"))
    )


def headline_recall(summaries: DataFrame, headlines: DataFrame, group_key: str = "asin") -> DataFrame:
    """The share of a book's headline words that each of its summaries has too.

    Both tables have the book key and ``tokens``; ``summaries`` has one row per
    sentence and names its ``method``. A word of a headline counts as often as
    the whole summary has it, at most. Books whose headlines have no words are
    left out. Equal words are added up where headlines are read, so a book with
    most of all headlines loads no single task.
    """
    totals = headlines.groupBy(group_key).agg(F.sum(F.size("tokens")).alias("__all")).where("__all > 0")
    said = headlines.select(group_key, F.inline(_counted("tokens"))).groupBy(group_key, "term", "n").agg(F.count("*").alias("__times"))
    words = summaries.select(group_key, "method", F.explode("tokens").alias("term"))
    covered = (
        words.groupBy(group_key, "method", "term")
        .agg(F.count("*").alias("__has"))
        .join(said, [group_key, "term"])
        .groupBy(group_key, "method")
        .agg(F.sum(F.col("__times") * F.least("n", "__has")).alias("__matched"))
    )
    sizes = summaries.groupBy(group_key, "method").agg(F.sum(F.size("tokens")).alias("summary_tokens"))
    return (
        sizes.join(totals, group_key)
        .join(covered, [group_key, "method"], "left")
        .select(group_key, "method", "summary_tokens", (F.coalesce("__matched", F.lit(0)) / F.col("__all")).alias("headline_recall"))
    )
