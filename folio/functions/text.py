"""Column expressions for review text: cleaning, sentence splitting, tokenizing.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so the work stays in the JVM and inside whole-stage codegen
where Spark allows it. Regular expressions are Java patterns: ``\\s`` and
``\\S`` are ASCII-only there, which is the behaviour the rules below rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters at or below U+0020 at either end of a string (the JVM's String.trim rule).
_EDGE_CONTROL = "".join(map(chr, range(0x21)))
# An HTML-like tag: '<', one or more characters other than '>', then '>'.
_TAG = r"<[^>]+>"
# A link: 'http' or 'www' (case-sensitive, anywhere) with the non-white-space run after it.
_LINK = r"http\S+|www\S+"
# A run of ASCII white space (space, tab, newline, vertical tab, form feed, carriage return).
_WHITESPACE_RUN = r"\s+"
# A sentence boundary: white space that directly follows '.', '!' or '?'.
_SENTENCE_BREAK = r"(?<=[.!?])\s+"
# Characters outside the Basic Multilingual Plane, which take two UTF-16 code units.
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add (or replace) column ``name`` = ``expr``, evaluated exactly once per row.

    The value is produced by a one-element ``explode``. Catalyst pushes
    filters through projections by copying the projected expression into the
    filter, so a later filter on an expensive column (a regex chain, a token
    array) would evaluate it twice; it does not push filters on a generated
    column below the generator.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array(expr)).alias(name))


def strip_edges(c: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(_EDGE_CONTROL))


def clean_text(c: Column | str) -> Column:
    """Strip tags and links, collapse white space and trim; null becomes ''.

    Steps run in this order: tags are removed without leaving a space, then
    links, then each ASCII white-space run becomes one space, then control
    characters and spaces are stripped from both ends. Entities stay encoded
    and no-break spaces survive.
    """
    out = F.coalesce(_col(c), F.lit(""))
    out = F.regexp_replace(out, _TAG, "")
    out = F.regexp_replace(out, _LINK, "")
    out = F.regexp_replace(out, _WHITESPACE_RUN, " ")
    return strip_edges(out)


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.length(_col(c))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (a character above U+FFFF counts 2)."""
    c = _col(c)
    return F.length(c) + F.regexp_count(c, F.lit(_ASTRAL))


def sentence_array(c: Column | str, min_chars: int = 10) -> Column:
    """Split text into sentences after '.', '!' or '?' followed by white space.

    Punctuation stays with its sentence. Each piece is trimmed of control
    characters and kept when it has at least ``min_chars`` UTF-16 units.
    Null text gives null, which explodes to no rows.
    """
    pieces = F.split(_col(c), _SENTENCE_BREAK, -1)
    trimmed = F.transform(pieces, strip_edges)
    # UTF-16 units are counted only where there are too few characters.
    return F.filter(trimmed, lambda s: (F.length(s) > 0) & ((F.length(s) >= min_chars) | (utf16_length(s) >= min_chars)))


def token_array(c: Column | str, min_len: int = 3) -> Column:
    """Lower-case the text and return its runs of a-z/0-9 of at least ``min_len``.

    Lower-casing follows Unicode rules independent of locale, then every
    character outside a-z and 0-9 separates tokens, so "café's" gives "caf".
    Order and repeats are kept. Null text gives an empty array.
    """
    if min_len < 1:
        raise ValueError("min_len must be at least 1")
    pattern = F.lit("[a-z0-9]{%d,}" % min_len)
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(c)), pattern, 0),
        F.array().cast("array<string>"),
    )


def without_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop every token that is in ``words``, keeping order and repeats of the rest.

    ``isin`` with more than a handful of values becomes a hash-set lookup, so
    the cost per token does not grow with the list.
    """
    tokens = _col(tokens)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*words))
