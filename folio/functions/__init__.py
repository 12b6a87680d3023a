"""Column-level building blocks shared by the operators."""

from folio.functions.text import (
    clean_text,
    code_point_length,
    sentence_array,
    strip_edges,
    token_array,
    utf16_length,
    with_computed,
    without_words,
)
from folio.functions.tfidf import vector_weight, with_term_frequency

__all__ = [
    "clean_text",
    "code_point_length",
    "sentence_array",
    "strip_edges",
    "token_array",
    "utf16_length",
    "vector_weight",
    "with_computed",
    "with_term_frequency",
    "without_words",
]
