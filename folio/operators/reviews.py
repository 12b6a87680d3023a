"""Row-level review operators: de-duplication, validation, normalization, ids.

All are narrow transformations (no shuffle) except ``dedupe_records`` and
``assign_review_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import clean_text, code_point_length, with_computed
from folio.session import new_run_dir


def dedupe_records(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Keep one row per ``key``; re-delivered copies of a record are identical.

    Spark plans this as a sort aggregate with a map-side partial step, so a
    key delivered many times is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def validity(asin: str = "asin", text: str = "text"):
    """Predicate of a valid review: a non-null book key and a text not blank.

    Only U+0020 counts as blank (Spark's ``trim``): a text of a tab and a
    newline is valid, and so is an empty-string key.
    """
    return F.col(asin).isNotNull() & F.col(text).isNotNull() & (F.length(F.trim(F.col(text))) > 0)


def invalid_reason(asin: str = "asin", text: str = "text"):
    """Why a review is invalid ('missing asin', 'missing text', 'blank text'), else null."""
    return (
        F.when(F.col(asin).isNull(), F.lit("missing asin"))
        .when(F.col(text).isNull(), F.lit("missing text"))
        .when(F.length(F.trim(F.col(text))) == 0, F.lit("blank text"))
    )


def drop_invalid_reviews(df: DataFrame, asin: str = "asin", text: str = "text") -> DataFrame:
    """Keep reviews with a book key and a non-blank text; columns unchanged."""
    return df.where(validity(asin, text))


def helpful_votes(votes: str = "helpful_vote"):
    """Helpful votes as a 32-bit integer; null, unparsable or out of range give 0."""
    return F.coalesce(F.col(votes).try_cast("int"), F.lit(0))


def normalize_reviews(
    df: DataFrame,
    text: str = "text",
    title: str = "title",
    rating: str = "rating",
    votes: str = "helpful_vote",
) -> DataFrame:
    """Add reviewText, summary, overall, helpful_up and helpful_total.

    All input columns are kept. ``overall`` is the rating as a double;
    ``helpful_up`` and ``helpful_total`` are both the helpful votes as int.
    """
    up = helpful_votes(votes)
    return df.withColumns(
        {
            "reviewText": F.col(text),
            "summary": F.col(title),
            "overall": F.col(rating).try_cast("double"),
            "helpful_up": up,
            "helpful_total": up,
        }
    )


def filter_by_length(
    df: DataFrame,
    text: str = "text",
    min_chars: int = 50,
    max_chars: int = 2000,
    length_col: str = "text_length",
) -> DataFrame:
    """Add the text's length in code points and keep lengths in [min_chars, max_chars]."""
    return df.withColumn(length_col, code_point_length(text)).where(
        F.col(text).isNotNull()
        & (F.col(text) != "")
        & F.col(length_col).between(min_chars, max_chars)
    )


def clean_reviews(
    df: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("review_id", "asin"),
    min_chars: int = 50,
    max_chars: int = 2000,
) -> DataFrame:
    """Clean ``text`` and keep non-empty cleaned texts within the length range.

    Output: the ``keep`` columns, the cleaned ``text`` and ``text_length``.
    The cleaned text is computed once in a projection and the length filter
    runs on its result, so the regex chain is not copied into the filter.
    """
    cleaned = with_computed(df.select(*keep, text), "text", clean_text(text))
    return filter_by_length(cleaned, "text", min_chars, max_chars).select(*keep, "text", "text_length")


def assign_review_ids(df: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Give every row read from Parquet files a stable, unique 64-bit id.

    The id is the row's position in the input: rows of earlier files (by
    path) first, then ``_metadata.row_index`` within the file. Identical rows
    get different ids, and the ids do not depend on partitioning or timing,
    only on the files. ``df`` must come straight from a Parquet read so the
    hidden ``_metadata`` column is available.

    Cost: one aggregate of row counts per file (no data columns are read) and
    a broadcast join of the per-file offsets; the file count is bounded by
    the listing Spark already holds on the driver.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = per_file.select(
        "__file",
        (F.sum("__rows").over(_file_order()) - F.col("__rows")).alias("__offset"),
    )
    return (
        located.join(F.broadcast(offsets), "__file")
        .select((F.col("__offset") + F.col("__row")).alias(id_col), *df.columns)
    )


def with_review_ids(df: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``df`` with a unique id in every row, for input of any format that may come without ids.

    Ids that are all there stay. If none is there, every row gets a new one,
    identical rows included, and the result is written once to the shared
    folder so that later steps all see the same ids. Ids on only some rows
    raise an error: de-duplication would merge the others.
    """
    if id_col in df.columns:
        rows, ids = df.agg(F.count("*"), F.count(id_col)).first()
        if rows == ids:
            return df
        if ids:
            raise ValueError(f"{rows - ids} of {rows} reviews have no {id_col}")
    path = new_run_dir(df.sparkSession, "review-ids")
    df.withColumn(id_col, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_order():
    from pyspark.sql import Window

    # The window has one row per input file; files are ordered by path.
    return Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
