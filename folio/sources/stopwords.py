"""Stop-word lists: read from a file or a table, cleaned to distinct lower-case words."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.text import strip_edges, token_array

log = logging.getLogger(__name__)

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

# Largest list turned into an in-expression hash set; larger lists are joined.
MAX_INLINE_WORDS = 50_000


def clean_stop_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct word: ends stripped of control characters, lower-cased.

    Empty lines are dropped; inner spaces stay, so a line of two words is one
    entry. Lower-casing is Spark's, which follows Unicode and not the locale.
    """
    word = F.lower(strip_edges(F.col(line_col)))
    return lines.select(word.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Spark's own list of English stop words, in the form that tokens have: ``don't`` gives ``don``."""
    listed = spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords("english")], WORD_SCHEMA)
    return listed.select(F.explode(token_array("word")).alias("word")).distinct()


def load_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text stop-word file (one word per line) into a word table.

    A missing or unreadable file logs a warning and gives an empty table, so a
    job can run without a stop list.
    """
    try:
        lines = spark.read.text(path)
        lines.schema  # resolve now so a missing path fails here
    except AnalysisException as exc:
        log.warning("could not read stop words from %s (%s); using an empty list", path, exc)
        return spark.createDataFrame([], WORD_SCHEMA)
    return clean_stop_words(lines, "value")


def stop_word_list(words: DataFrame, limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """Return the words as a sorted list when there are at most ``limit``, else None.

    Only a bounded number of rows ever reaches the driver: at most
    ``limit + 1`` are fetched. Callers fall back to a join when this is None.
    """
    rows = words.select("word").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["word"] for r in rows)
