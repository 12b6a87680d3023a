"""Pairs of neighboring terms that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The log-likelihood ratio that chance exceeds in one of a thousand cases.
BEYOND_CHANCE = 10.83


def common_phrases(tokens: DataFrame, least: int = 5, strength: float = BEYOND_CHANCE, column: str = "tokens") -> DataFrame:
    """``first_term``, ``second_term``, ``occurrences`` and ``strength`` of pairs seen together ``least`` times or more.

    ``strength`` is the log-likelihood ratio of the pair's two-by-two table
    against independent terms. Pairs are counted where they are read; how often
    a term starts or ends a pair is summed from those counts, not from the
    sentences again.
    """
    # Pairs without a second term are those of a sentence's last token.
    pairs = F.zip_with(column, F.slice(column, 2, F.greatest(F.size(column), F.lit(1))), lambda a, b: F.struct(a.alias("first_term"), b.alias("second_term")))
    rows = tokens.where(F.size(column) > 1).select(F.explode(pairs).alias("pair")).select("pair.*").where("second_term is not null")
    counts = rows.groupBy("first_term", "second_term").agg(F.count("*").alias("o"))
    starts = counts.groupBy("first_term").agg(F.sum("o").alias("f"))
    ends = counts.groupBy("second_term").agg(F.sum("o").alias("s"))
    n = counts.agg(F.sum("o")).scalar().cast("double")
    found = counts.where(F.col("o") >= least).join(starts, "first_term").join(ends, "second_term").withColumn("n", n)
    o, f, s, total = (F.col(c).cast("double") for c in ("o", "f", "s", "n"))

    def cell(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (
        cell(o, f * s / total)
        + cell(f - o, f * (total - s) / total)
        + cell(s - o, (total - f) * s / total)
        + cell(total - f - s + o, (total - f) * (total - s) / total)
    )
    together = found.where(o > f * s / total).select("first_term", "second_term", F.col("o").alias("occurrences"), ratio.alias("strength"))
    return together.where(F.col("strength") > strength)
