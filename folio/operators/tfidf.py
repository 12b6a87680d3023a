"""Sentence-level TF-IDF: each sentence is a document.

    tf(term, s)  = occurrences of term in s / tokens in s
    df(term)     = sentences whose tokens contain term
    idf(term)    = ln((N + 1) / (df + 1)), N = every kept sentence, tokenless included
    tfidf        = tf * idf   (no vector normalization; 0.0 scores are kept)

Term frequencies are computed inside each row (no shuffle). Document
frequencies use a partial aggregate, so common terms are combined per
partition before the shuffle. N is a scalar subquery, evaluated once by
Spark and used as a constant. The score join on ``term`` is split: the
few terms found in a large share of all sentences are broadcast, so their
rows stay where they are, and only rarer terms may be shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.tfidf import with_term_frequency
from folio.operators.text import remove_stop_words, split_sentences, tokenize
from folio.session import discard, new_run_dir, stored_at

VECTOR_TYPE = "array<struct<term:string,tfidf:double>>"

# A term is common when at least one sentence in this many has it. There are at most this many
# times the average number of different terms in a sentence, however large the corpus is.
COMMON_ONE_IN = 1000


def sentence_features(
    docs: DataFrame,
    stop_words: DataFrame | list[str],
    text: str = "text",
    keep: tuple[str, ...] = ("review_id", "asin"),
    doc_key: str = "review_id",
    min_chars: int = 10,
    min_len: int = 3,
) -> DataFrame:
    """Per-sentence table: ``keep`` columns, sentence_pos, sentence, tokens and tf.

    Every kept sentence has a row, including those left without tokens
    (empty ``tokens``, empty ``tf``).
    """
    sentences = split_sentences(docs, text, keep, min_chars)
    tokens = tokenize(sentences, "sentence", "tokens", min_len)
    tokens = remove_stop_words(tokens, stop_words, "tokens", row_key=(doc_key, "sentence_pos"))
    return with_term_frequency(tokens, "tokens", "tf")


def sentence_count(features: DataFrame) -> Column:
    """N, the number of sentence rows, as a scalar-subquery column."""
    return features.agg(F.count(F.lit(1)).cast("bigint")).scalar()


def term_frequency(features: DataFrame, keys: tuple[str, ...] = ("review_id", "sentence_pos")) -> DataFrame:
    """One row per sentence and distinct term: the keys, term and tf."""
    return features.select(*keys, F.explode("tf").alias("term", "tf"))


def document_frequency(features: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per term: the number of sentences containing it (once per sentence)."""
    terms = features.select(F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(doc_freq: DataFrame, n_sentences: Column) -> DataFrame:
    """Add idf = ln((N + 1) / (df + 1)) to each term's document frequency."""
    idf = F.log((n_sentences.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0))
    return doc_freq.select("term", "df", idf.alias("idf"))


def join_terms(tf_rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Join rows of terms with ``terms``, one row per term with at least its ``idf``.

    Common terms, known by their low idf, would each load one task of a
    shuffle join, so they are joined by a broadcast of bounded size.
    """
    is_common = F.col("idf") <= math.log(COMMON_ONE_IN)
    common = F.broadcast(terms.where(is_common))
    rare = tf_rows.join(common, "term", "left_anti").join(terms.where(~is_common), "term")
    return tf_rows.join(common, "term").unionByName(rare)


def tfidf_scores(tf_rows: DataFrame, idf: DataFrame, keys: tuple[str, ...] = ("review_id", "sentence_pos")) -> DataFrame:
    """Score each (sentence, term) as tf * idf: the keys, term and tfidf."""
    return join_terms(tf_rows, idf.select("term", "idf")).select(*keys, "term", (F.col("tf") * F.col("idf")).alias("tfidf"))


def sentence_vectors(scores: DataFrame, keys: tuple[str, ...] = ("review_id", "sentence_pos")) -> DataFrame:
    """One sparse vector per sentence: its {term, tfidf} entries sorted by term."""
    return scores.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("term", "tfidf"))).cast(VECTOR_TYPE).alias("tfidf_vector")
    )


def attach_vectors(
    sentences: DataFrame,
    vectors: DataFrame,
    keys: tuple[str, ...] = ("review_id", "sentence_pos"),
    group_key: str = "asin",
) -> DataFrame:
    """Join each vector to its sentence text and book; sentences without a vector drop out."""
    return sentences.select(*keys, group_key, "sentence").join(vectors, list(keys)).select(
        keys[0], group_key, *keys[1:], "sentence", "tfidf_vector"
    )


def nest_by_review(attached: DataFrame, review_key: str = "review_id", group_key: str = "asin") -> DataFrame:
    """One row per review: its {sentence, tfidf_vector} records in text order."""
    return attached.groupBy(review_key, group_key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("sentence_pos", "sentence", "tfidf_vector"))),
            lambda x: F.struct(x["sentence"].alias("sentence"), x["tfidf_vector"].alias("tfidf_vector")),
        ).alias("sentences")
    )


def nest_scores_by_review(
    scores: DataFrame,
    features: DataFrame,
    keys: tuple[str, ...] = ("review_id", "sentence_pos"),
    group_key: str = "asin",
) -> DataFrame:
    """The result of :func:`nest_by_review` built straight from the scores, with one shuffle less.

    Scores and sentence texts are each grouped by (review, book), so both
    sides come out partitioned alike and their join needs no further
    shuffle; each review's sentences are then assembled inside its row. This
    replaces the join of every sentence vector to its text and the regrouping
    of the joined rows by review, which moves all the vectors a second time.
    The work inside a row grows with sentences times terms of one review.
    """
    review_key, pos = keys
    entries = scores.groupBy(review_key, group_key).agg(
        F.sort_array(F.collect_list(F.struct(pos, "term", "tfidf"))).alias("__entries")
    )
    texts = features.where(F.size("tokens") > 0).groupBy(review_key, group_key).agg(
        F.sort_array(F.collect_list(F.struct(pos, "sentence"))).alias("__texts")
    )
    sentences = F.transform(
        "__texts",
        lambda t: F.struct(
            t["sentence"].alias("sentence"),
            F.transform(
                F.filter("__entries", lambda e: e[pos] == t[pos]),
                lambda e: F.struct(e["term"].alias("term"), e["tfidf"].alias("tfidf")),
            ).alias("tfidf_vector"),
        ),
    )
    return texts.join(entries, [review_key, group_key]).select(
        review_key, group_key, sentences.alias("sentences")
    )


def nest_by_book(nested: DataFrame, review_key: str = "review_id", group_key: str = "asin") -> DataFrame:
    """One row per book: its reviews' sentence arrays (by review id) and their number.

    A book's row holds all its surviving reviews, so the row grows with the
    book; the sampling cap bounds it in the end-to-end job.
    """
    return nested.groupBy(group_key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(review_key, "sentences"))),
            lambda x: x["sentences"],
        ).alias("reviews"),
        F.count(F.lit(1)).cast("bigint").alias("num_reviews"),
    )


class TfidfCorpus:
    """The stages of sentence TF-IDF over one set of documents, built lazily.

    ``docs`` must have a unique ``doc_key`` per document; ``group_key`` (the
    book) is carried along for nesting. Each attribute is a DataFrame that
    Spark evaluates only when an action asks for it.

    The sentence table feeds N, the document frequencies, the scores and the
    join back to sentence texts. With ``keep=True`` it is written once, when
    the corpus is built, to a folder of the application in the cluster's
    shared storage. So texts are split and tokenized once, also if executors
    are lost, each use reads only the columns it needs, and nothing stays in
    the executors' memory. The folder goes with the application, or earlier
    with :meth:`discard`.
    """

    def __init__(
        self,
        docs: DataFrame,
        stop_words: DataFrame | list[str],
        text: str = "text",
        doc_key: str = "review_id",
        group_key: str | None = "asin",
        min_chars: int = 10,
        min_len: int = 3,
        keep: bool = False,
    ):
        self.doc_key = doc_key
        self.group_key = group_key
        self.keys = (doc_key, "sentence_pos")
        columns = (doc_key,) if group_key is None else (doc_key, group_key)
        self.features = sentence_features(docs, stop_words, text, columns, doc_key, min_chars, min_len)
        self.folder = None
        if keep:
            self.folder = new_run_dir(docs.sparkSession, "sentences")
            self.features = stored_at(self.features, self.folder)
        self.n_sentences = sentence_count(self.features)
        self.tokenized = self.features.where(F.size("tokens") > 0)
        self.doc_freq = document_frequency(self.tokenized)
        self.idf = inverse_document_frequency(self.doc_freq, self.n_sentences)
        # Score rows carry the book key too, for per-book summaries without a join.
        carry = self.keys if group_key is None else (*self.keys, group_key)
        self.tf = term_frequency(self.tokenized, carry)
        self.scores = tfidf_scores(self.tf, self.idf, carry)

    def tokenized_books(self) -> DataFrame:
        """One row per book of the nested output with its number of reviews, without any scores.

        Every token is a term with a score, so a sentence is in the output exactly when it has a token.
        """
        reviews = self.tokenized.select(self.group_key, self.doc_key).distinct()
        return reviews.groupBy(self.group_key).agg(F.count("*").cast("bigint").alias("num_reviews"))

    def discard(self) -> None:
        """Delete the kept sentence table; nothing built on this corpus can be read afterwards."""
        if self.folder is not None:
            discard(self.features.sparkSession, self.folder)

    def vectors(self) -> DataFrame:
        return sentence_vectors(self.scores, self.keys)

    def attached(self) -> DataFrame:
        if self.group_key is None:
            raise ValueError("attaching vectors needs a group key")
        return attach_vectors(self.features, self.vectors(), self.keys, self.group_key)

    def by_review(self) -> DataFrame:
        if self.group_key is None:
            raise ValueError("nesting by review needs a group key")
        return nest_scores_by_review(self.scores, self.features, self.keys, self.group_key)

    def by_book(self) -> DataFrame:
        return nest_by_book(self.by_review(), self.doc_key, self.group_key)


def flatten_book_vectors(books: DataFrame, group_key: str = "asin") -> DataFrame:
    """Nested book output back to flat rows: book, sentence, term and tfidf."""
    reviews = books.select(group_key, F.explode("reviews").alias("__sentences"))
    sentences = reviews.select(group_key, F.explode("__sentences").alias("__s"))
    entries = sentences.select(
        group_key, F.col("__s.sentence").alias("sentence"), F.explode("__s.tfidf_vector").alias("__e")
    )
    return entries.select(group_key, "sentence", F.col("__e.term").alias("term"), F.col("__e.tfidf").alias("tfidf"))
