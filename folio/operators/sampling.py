"""Cluster sampling of whole books to a review budget.

The plan never ranks the whole corpus and never loops on the driver:

* book sizes come from a partial (map-side combined) count, so a hot book
  costs one small row per partition before the shuffle;
* a book's capped size is ``least(n, max_rows)``, known from the counts;
* books are ordered by a seeded hash and positioned with bucketed running
  sums (see :mod:`folio.operators.ordering`);
* the cap window runs only where needed and Spark plans it with a
  per-partition top-k (``WindowGroupLimit``) ahead of the shuffle, so a hot
  book sends at most ``max_rows`` rows per input partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.ordering import ordered_positions

# Broadcast a selected-book or selected-review list only up to this many rows.
MAX_BROADCAST_ROWS = 200_000

# A group is large when it holds at least one row in this many, so there are at most this many.
LARGE_ONE_IN = 1000


def group_sizes(df: DataFrame, key: str = "asin", out: str = "n_reviews") -> DataFrame:
    """Rows per group, one row per distinct key (compared exactly)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def eligible_groups(
    sizes: DataFrame,
    key: str = "asin",
    size_col: str = "n_reviews",
    min_rows: int = 10,
    max_rows: int = 200,
) -> DataFrame:
    """Groups with at least ``min_rows`` rows, with their valid and capped sizes."""
    return sizes.where(F.col(size_col) >= min_rows).select(
        key,
        F.col(size_col).cast("bigint").alias("valid_reviews"),
        F.least(F.col(size_col), F.lit(max_rows)).cast("bigint").alias("capped_reviews"),
    )


def filter_min_group_size(df: DataFrame, eligible: DataFrame, key: str = "asin") -> DataFrame:
    """Keep all rows of eligible groups (a semi join on the key).

    ``eligible`` comes from :func:`eligible_groups`. The rows of large groups
    are found by a broadcast of their few keys and never shuffled.
    """
    total = eligible.agg(F.sum("valid_reviews")).scalar()
    is_large = F.col("valid_reviews") * LARGE_ONE_IN >= total
    large = F.broadcast(eligible.where(is_large).select(key))
    others = df.join(large, key, "left_anti").join(eligible.where(~is_large).select(key), key, "left_semi")
    return df.join(large, key, "left_semi").unionByName(others)


def rank_within_groups(
    df: DataFrame,
    key: str,
    order: list[Column],
    max_rows: int,
    rank_col: str = "helpful_rank",
) -> DataFrame:
    """Keep each group's first ``max_rows`` rows in ``order``, with their 1-based rank.

    ``row_number`` never lets ties push a group past ``max_rows``.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= max_rows)


def cap_per_group(
    df: DataFrame,
    key: str = "asin",
    votes: str = "helpful_up",
    tiebreak: str = "review_id",
    max_rows: int = 200,
    rank_col: str = "helpful_rank",
) -> DataFrame:
    """Keep each group's ``max_rows`` most helpful rows; ties go to the smaller id."""
    return rank_within_groups(df, key, [F.col(votes).desc(), F.col(tiebreak).asc()], max_rows, rank_col)


def permutation_key(key: str, seed: int) -> Column:
    """A pseudo-random 64-bit sort key that depends only on the seed and the key."""
    return F.xxhash64(F.lit(f"{seed}:"), F.col(key))


def shuffle_groups(eligible: DataFrame, key: str = "asin", seed: int = 42) -> DataFrame:
    """Give each eligible group a 1-based ``position`` in a seeded random order.

    The order depends only on the seed and the key: not on sizes, row order
    or partitioning. Keeps every input column.
    """
    hashed = eligible.withColumn("__order", permutation_key(key, seed))
    return ordered_positions(hashed, "__order", [key]).drop("__order")


def select_groups_to_budget(
    eligible: DataFrame,
    key: str = "asin",
    size_col: str = "capped_reviews",
    target: int = 10000,
    seed: int = 42,
) -> DataFrame:
    """Take groups in shuffled order while the sizes taken before them sum below ``target``.

    Output: key, position, the size and ``reviews_before``. The group that
    reaches the target is kept whole; a target of 0 or less takes nothing.
    """
    hashed = eligible.withColumn("__order", permutation_key(key, seed))
    placed = ordered_positions(hashed, "__order", [key], value=size_col, before_col="reviews_before")
    return placed.where(F.col("reviews_before") < target).select(key, "position", size_col, "reviews_before")


def budget_group_bound(target: int, min_rows: int, max_rows: int) -> int:
    """Most groups the budget can take: every capped size is at least min(min_rows, max_rows)."""
    smallest = max(1, min(min_rows, max_rows))
    return max(0, math.ceil(target / smallest))


def keep_selected_groups(
    df: DataFrame, selected: DataFrame, key: str = "asin", bound: int | None = None
) -> DataFrame:
    """Keep the rows of the selected groups (a semi join on the key).

    When ``bound`` proves the selection small, it is broadcast; otherwise
    Spark chooses the join at run time.
    """
    right = selected.select(key)
    if bound is not None and bound <= MAX_BROADCAST_ROWS:
        right = F.broadcast(right)
    return df.join(right, key, "left_semi")
