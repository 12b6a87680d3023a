"""Column expressions for term statistics computed inside one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import with_computed


def with_term_frequency(df: DataFrame, tokens: str = "tokens", out: str = "tf") -> DataFrame:
    """Add ``out``: a map of each distinct token to its share of the row's tokens.

    No shuffle is needed. Most sentences repeat no token, so each of theirs has
    an equal share. For the others, counts come from sorting the token array
    and measuring runs of equal tokens, which costs O(n log n) in the number of
    tokens. An empty or null token array gives an empty map.
    """
    sorted_col = "__tf_sorted"
    ends_col = "__tf_run_ends"
    n = F.size(F.col(tokens))
    staged = df.withColumn(sorted_col, F.sort_array(F.coalesce(F.col(tokens), F.array().cast("array<string>"))))
    s = F.col(sorted_col)
    # Index (0-based) of the last element of each run of equal tokens; null if none is repeated.
    run_ends = F.when(
        F.size(F.array_distinct(s)) < F.size(s),
        F.filter(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda i: (i == F.size(s) - 1) | (F.element_at(s, i + 1) != F.element_at(s, i + 2)),
        ),
    )
    staged = with_computed(staged, ends_col, run_ends)
    e = F.col(ends_col)
    entries = F.transform(
        e,
        lambda end, j: F.struct(
            F.element_at(s, end + 1).alias("key"),
            ((end - F.when(j == 0, F.lit(-1)).otherwise(F.element_at(e, j))) / n).alias("value"),
        ),
    )
    equal = F.map_from_arrays(s, F.array_repeat(F.when(n > 0, 1 / n), F.size(s)))
    tf_map = F.when(e.isNull(), equal).otherwise(F.map_from_entries(entries)).cast("map<string,double>")
    return with_computed(staged, out, tf_map).drop(sorted_col, ends_col)


def vector_weight(vector: Column | str) -> Column:
    """Sum of the ``tfidf`` fields of a sparse vector (0.0 for an empty one)."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x["tfidf"])
