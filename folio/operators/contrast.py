"""Terms that set one kind of a book's reviews apart from the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import sentence_array, token_array, with_computed
from folio.operators.text import remove_stop_words


def review_terms(reviews: DataFrame, stop_words: DataFrame | list[str], text: str = "text", key: str = "review_id") -> DataFrame:
    """Add ``terms``: the different tokens of each review's sentences, without stop words."""
    tokens = F.array_distinct(F.flatten(F.transform(sentence_array(text), lambda sentence: token_array(sentence))))
    return remove_stop_words(with_computed(reviews, "terms", tokens), stop_words, "terms", (key,))


def contrasting_terms(reviews: DataFrame, praise: Column, criticism: Column, k: int = 10, group: str = "asin") -> DataFrame:
    """Per book the ``k`` terms most typical of praise and the ``k`` most typical of criticism.

    ``reviews`` has ``terms``; ``praise`` and ``criticism`` say which reviews
    count as which, and all others are left out. ``praise_share`` is the share
    of a book's praising reviews that have the term. Terms are ranked by the
    difference of the two shares, rounded to 9 decimals, and ties by term. Only
    books with reviews of both kinds appear.

    Reviews are counted where they are read, so a book with most of all
    reviews sends one row per term from each task.
    """
    sides = reviews.where(praise | criticism).select(group, praise.alias("good"), "terms")
    # The null term stands for the review itself.
    rows = sides.select(group, "good", F.explode(F.concat("terms", F.array(F.lit(None).cast("string")))).alias("term"))
    counts = rows.groupBy(group, "term").agg(F.count_if("good").alias("p"), F.count_if(~F.col("good")).alias("c"))
    totals = counts.where("term is null and p > 0 and c > 0").select(group, F.col("p").alias("all_p"), F.col("c").alias("all_c"))
    shares = counts.where("term is not null").join(totals, group)
    # Compared as whole numbers, so that equal shares never differ by rounding.
    above = F.col("p") * F.col("all_c") - F.col("c") * F.col("all_p")
    shares = shares.where(above != 0).select(
        group,
        F.when(above > 0, "praise").otherwise("criticism").alias("side"),
        "term",
        (F.col("p") / F.col("all_p")).alias("praise_share"),
        (F.col("c") / F.col("all_c")).alias("criticism_share"),
    )
    strength = F.round(F.abs(F.col("praise_share") - F.col("criticism_share")), 9)
    best = Window.partitionBy(group, "side").orderBy(strength.desc(), "term")
    ranked = shares.withColumn("term_rank", F.row_number().over(best)).where(F.col("term_rank") <= k)
    return ranked.select(group, "side", "term_rank", "term", "praise_share", "criticism_share")
