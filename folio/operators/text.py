"""Table-level text operators: sentences, tokens and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import sentence_array, token_array, with_computed, without_words
from folio.sources.stopwords import stop_word_list


def split_sentences(
    df: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("review_id", "asin"),
    min_chars: int = 10,
    pos_col: str = "sentence_pos",
    out: str = "sentence",
) -> DataFrame:
    """One row per kept sentence: the ``keep`` columns, 0-based position and sentence.

    Positions count only kept sentences, in text order. Texts with no kept
    sentence give no rows.
    """
    return df.select(
        *keep, F.posexplode(sentence_array(text, min_chars)).alias(pos_col, out)
    ).withColumn(pos_col, F.col(pos_col).cast("int"))


def tokenize(df: DataFrame, sentence: str = "sentence", out: str = "tokens", min_len: int = 3) -> DataFrame:
    """Add the ordered lower-case ASCII word tokens of at least ``min_len`` characters."""
    return with_computed(df, out, token_array(sentence, min_len))


def remove_stop_words(
    df: DataFrame,
    stop_words: DataFrame | list[str],
    tokens: str = "tokens",
    row_key: tuple[str, ...] = ("review_id", "sentence_pos"),
) -> DataFrame:
    """Remove listed words from ``tokens``, keeping the order and repeats of the rest.

    A list of up to ``MAX_INLINE_WORDS`` words is inlined as a hash-set test
    inside the projection (no shuffle). A longer list is applied with a
    distributed anti join on the exploded tokens, keyed by ``row_key``.
    """
    words = stop_words if isinstance(stop_words, list) else stop_word_list(stop_words)
    if words is not None:
        return with_computed(df, tokens, without_words(tokens, words))
    return _remove_by_join(df, stop_words, tokens, list(row_key))


def _remove_by_join(df: DataFrame, words: DataFrame, tokens: str, row_key: list[str]) -> DataFrame:
    exploded = df.select(*row_key, F.posexplode(tokens).alias("__pos", "__tok"))
    kept = exploded.join(words.select(F.col("word").alias("__tok")), "__tok", "left_anti")
    regrouped = kept.groupBy(*row_key).agg(
        F.array_sort(F.collect_list(F.struct("__pos", "__tok"))).alias("__kept")
    )
    return (
        df.join(regrouped, row_key, "left")
        .withColumn(tokens, F.coalesce(F.transform("__kept", lambda x: x["__tok"]), F.array().cast("array<string>")))
        .drop("__kept")
    )


def drop_tokenless(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Keep rows with at least one token."""
    return df.where(F.size(tokens) > 0)
