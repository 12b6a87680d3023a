"""Approximate corpus and skew figures from mergeable sketches.

Each estimate is one aggregate: Spark builds a sketch per partition and
merges the sketches, so no step sorts or collects the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vocabulary_size(tokens_df: DataFrame, tokens: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """Estimate distinct terms with HyperLogLog++ (relative standard deviation ``rsd``)."""
    terms = tokens_df.select(F.explode(tokens).alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("vocabulary_estimate"))


def approx_quantiles(
    df: DataFrame,
    value,
    quantiles: dict[str, float],
    accuracy: int = 10_000,
    cast: str = "int",
) -> DataFrame:
    """One row of approximate quantiles; each is a value present in the data.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, accuracy)
    return df.agg(q.alias("__q")).select(
        *[F.col("__q")[i].cast(cast).alias(name) for i, name in enumerate(quantiles)]
    )


def approx_text_length_quantiles(lengths: DataFrame, length: str = "length") -> DataFrame:
    """p50, p90 and p99 of text lengths."""
    return approx_quantiles(lengths, F.col(length), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def top_terms_by_df(doc_freq: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms in the most sentences, with their sentence counts.

    ``doc_freq`` comes from a partial aggregate (map-side combined per
    term), and the top-k runs as a bounded per-partition selection, so the
    counts returned are exact, well within any approximate bound.
    """
    return doc_freq.orderBy(F.col("df").desc(), F.col("term")).limit(k).select(
        "term", F.col("df").cast("bigint").alias("df_estimate")
    )


def hot_groups(sizes: DataFrame, total, share: float = 0.01, key: str = "asin", size_col: str = "n_reviews") -> DataFrame:
    """Groups holding more than ``share`` of ``total`` rows, with their counts.

    ``sizes`` comes from a map-side combined count per key, so even the
    hottest key costs one row per partition in the shuffle; ``total`` is a
    scalar-subquery column.
    """
    return sizes.where(F.col(size_col) > F.lit(share) * total).select(
        key, F.col(size_col).cast("bigint").alias("n_reviews_estimate")
    )
