"""Named queries over a folder of review tables.

Each function takes a session and a folder holding the Parquet tables
(``book_reviews``, ``review_jsonl``, ``stop_word_lines``,
``prepared_reviews``, ``documents``, ``pages``) and returns a DataFrame.
They are thin: the work is in :mod:`folio.operators` and
:mod:`folio.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import clean_text as clean_text_col
from folio.functions.text import code_point_length
from folio.operators import approx, phrases, reports, summaries
from folio.operators.centrality import central_sentences, sentence_centrality
from folio.operators.contrast import contrasting_terms, review_terms
from folio.operators.reviews import (
    assign_review_ids,
    dedupe_records,
    drop_invalid_reviews,
    filter_by_length as filter_by_length_op,
    invalid_reason,
    normalize_reviews as normalize_reviews_op,
)
from folio.operators.sampling import (
    eligible_groups,
    filter_min_group_size,
    group_sizes,
    select_groups_to_budget,
    shuffle_groups,
    cap_per_group,
)
from folio.operators.text import remove_stop_words as remove_stop_words_op
from folio.operators.text import split_sentences as split_sentences_op
from folio.operators.text import tokenize
from folio.operators.tfidf import TfidfCorpus, flatten_book_vectors as flatten_op, sentence_vectors as sentence_vectors_op
from folio.operators.partitioning import spread_partitions
from folio.operators.turning_points import turning_points
from folio.plans import jobs
from folio.session import new_run_dir, stored
from folio.sources.stopwords import clean_stop_words
from folio.sources.tables import (
    BOOK_REVIEW_SCHEMA,
    JSONL_LINE_SCHEMA,
    PREPARED_REVIEW_SCHEMA,
    STOP_WORD_LINE_SCHEMA,
    read_table,
)

# Default parameters of the sampling job.
TARGET, MIN_ROWS, MAX_ROWS, SEED = 10000, 10, 200, 42

# Star ratings that praise a book, and ones that criticize it. Spark orders NaN above all numbers.
FAVORABLE = "rating >= 4 and not isnan(rating)"
CRITICAL = "rating between 1 and 2"

SAMPLE_COLUMNS = [f.name for f in BOOK_REVIEW_SCHEMA.fields] + [
    "reviewText",
    "summary",
    "overall",
    "helpful_up",
    "helpful_total",
]


# ---------------------------------------------------------------- inputs


def book_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_reviews", BOOK_REVIEW_SCHEMA)


def distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """book_reviews with re-delivered copies removed: one row per review_id."""
    return dedupe_records(book_reviews(spark, folder))


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stop_words(read_table(spark, folder, "stop_word_lines", STOP_WORD_LINE_SCHEMA))


def prepared_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """prepared_reviews with a stable review_id per row, spread over the cores."""
    scan = read_table(spark, folder, "prepared_reviews", PREPARED_REVIEW_SCHEMA)
    return spread_partitions(assign_review_ids(scan), "review_id", scan=scan)


def cleaned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2 over book_reviews: valid, cleaned, length-filtered, one row per review_id."""
    return jobs.preprocess_reviews(spread_partitions(book_reviews(spark, folder), "review_id"))


def rated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned reviews with their star rating."""
    raw = spread_partitions(book_reviews(spark, folder), "review_id")
    return jobs.preprocess_reviews(raw, keep=("review_id", "asin", "rating"))


def review_corpus(spark: SparkSession, folder: str, keep: bool = True) -> TfidfCorpus:
    """Sentence TF-IDF over the cleaned book_reviews; results that read the sentences once need not keep them."""
    return TfidfCorpus(cleaned_reviews(spark, folder), stop_words(spark, folder), keep=keep)


def prepared_corpus(spark: SparkSession, folder: str, keep: bool = True) -> TfidfCorpus:
    """Sentence TF-IDF over prepared_reviews (job 3's input)."""
    return TfidfCorpus(prepared_reviews(spark, folder), stop_words(spark, folder), keep=keep)


def book_sample(spark: SparkSession, folder: str, target: int = TARGET) -> jobs.BookSample:
    return jobs.sample_books(book_reviews(spark, folder), target, MIN_ROWS, MAX_ROWS, SEED)


def jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_jsonl", JSONL_LINE_SCHEMA)


# ---------------------------------------------------------------- jobs


def sample_books(spark: SparkSession, folder: str) -> DataFrame:
    return book_sample(spark, folder).sample.select(*SAMPLE_COLUMNS)


def preprocess_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_reviews(spark, folder)


def tfidf_by_book(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_corpus(spark, folder).by_book()


def review_features_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.review_features(book_reviews(spark, folder), stop_words(spark, folder)).books


# ---------------------------------------------------------------- sources and sinks


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return stop_words(spark, folder)


# ---------------------------------------------------------------- review operators


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_reviews_op(distinct_reviews(spark, folder))


def drop_invalid_reviews_query(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_records(drop_invalid_reviews(book_reviews(spark, folder)))


def filter_by_length(spark: SparkSession, folder: str) -> DataFrame:
    rows = filter_by_length_op(book_reviews(spark, folder), "text", 50, 2000)
    return dedupe_records(rows.select("review_id", "asin", "text", "text_length"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_reviews(spark, folder).select("review_id", "asin", "text", "text_length")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    rows = book_reviews(spark, folder).select("review_id", clean_text_col("text").alias("clean_text"))
    return dedupe_records(rows)


def clean_page_html(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", clean_text_col("html").alias("clean_text"))


# ---------------------------------------------------------------- sentences and tokens


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return split_sentences_op(cleaned_reviews(spark, folder))


def tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize(split_sentences(spark, folder)).select("review_id", "sentence_pos", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = tokenize(split_sentences(spark, folder))
    return remove_stop_words_op(tokens, stop_words(spark, folder)).select("review_id", "sentence_pos", "tokens")


def drop_tokenless_sentences(spark: SparkSession, folder: str) -> DataFrame:
    corpus = review_corpus(spark, folder)
    return corpus.tokenized.select("review_id", "asin", "sentence_pos", "sentence", "tokens")


def sentence_features(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder, keep=False).features


# ---------------------------------------------------------------- TF-IDF stages


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder, keep=False).tf.select("review_id", "sentence_pos", "term", "tf")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder, keep=False).doc_freq


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).idf


def tfidf_scores(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).scores.select("review_id", "sentence_pos", "term", "tfidf")


def sentence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).vectors()


def attach_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).attached()


def nest_by_review(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).by_review()


def nest_by_book(spark: SparkSession, folder: str) -> DataFrame:
    return review_corpus(spark, folder).by_book()


def document_sentence_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    docs = spread_partitions(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    corpus = TfidfCorpus(docs, stop_words(spark, folder), "text", "doc_id", None, keep=True)
    return corpus.scores.select("doc_id", "sentence_pos", "term", "tfidf")


# ---------------------------------------------------------------- sampling steps


def _valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.valid_review_keys(book_reviews(spark, folder))


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_groups(group_sizes(_valid_keys(spark, folder)), "asin", "n_reviews", MIN_ROWS, MAX_ROWS)


def book_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return group_sizes(_valid_keys(spark, folder)).select("asin", F.col("n_reviews").cast("bigint"))


def filter_min_book_size(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid_keys(spark, folder)
    eligible = eligible_groups(group_sizes(valid), "asin", "n_reviews", MIN_ROWS, MAX_ROWS)
    return filter_min_group_size(valid, eligible).select("review_id", "asin", "helpful_up")


def cap_reviews_per_book(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid_keys(spark, folder)
    eligible = eligible_groups(group_sizes(valid), "asin", "n_reviews", MIN_ROWS, MAX_ROWS)
    # Capped first, so that a very large book sends only its best reviews of each partition to the join.
    capped = filter_min_group_size(cap_per_group(valid, max_rows=MAX_ROWS), eligible)
    return capped.select("review_id", "asin", "helpful_up", F.col("helpful_rank").cast("int"))


def eligible_books(spark: SparkSession, folder: str) -> DataFrame:
    return _eligible(spark, folder)


def shuffle_books(spark: SparkSession, folder: str) -> DataFrame:
    return shuffle_groups(_eligible(spark, folder).select("asin", "capped_reviews"), "asin", SEED)


def select_books_to_budget(spark: SparkSession, folder: str) -> DataFrame:
    return select_groups_to_budget(_eligible(spark, folder), "asin", "capped_reviews", TARGET, SEED)


def keep_selected_books(spark: SparkSession, folder: str) -> DataFrame:
    return book_sample(spark, folder).capped.select("review_id", "asin", "helpful_up")


def sampling_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return book_sample(spark, folder).funnel


# ---------------------------------------------------------------- reports


def text_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.text_length_stats(cleaned_reviews(spark, folder))


def reviews_per_book_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reviews_per_book_stats(cleaned_reviews(spark, folder))


def vectorized_reviews_per_book_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vectorized_reviews_per_book_stats(prepared_corpus(spark, folder, keep=False).tokenized_books())


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    corpus = prepared_corpus(spark, folder)
    reviews = read_table(spark, folder, "prepared_reviews", PREPARED_REVIEW_SCHEMA)
    return reports.corpus_counts(corpus, reviews)


def tokens_per_sentence_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tokens_per_sentence_stats(prepared_corpus(spark, folder, keep=False).tokenized)


def sentences_per_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentences_per_review_stats(prepared_corpus(spark, folder, keep=False).tokenized)


def preview_books(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_books(prepared_corpus(spark, folder, keep=False).tokenized_books(), 3)


def sample_bias_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sampled reviews differ from all valid ones."""

    def measures(rows: DataFrame) -> DataFrame:
        verified = F.when(F.col("verified_purchase"), 1).otherwise(0)
        narrow = normalize_reviews_op(rows).select(
            "review_id", "rating", code_point_length("text").alias("text_length"), F.col("helpful_up").alias("helpful_votes"), verified.alias("verified")
        )
        # Copies of a record are equal, so only these narrow rows are shuffled.
        return narrow.distinct()

    raw_columns = [f.name for f in BOOK_REVIEW_SCHEMA.fields]
    valid = drop_invalid_reviews(book_reviews(spark, folder))
    return reports.sample_bias(measures(valid), measures(book_sample(spark, folder).sample.select(*raw_columns)))


# ---------------------------------------------------------------- summaries


def top_terms_per_book(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_terms_per_group(review_corpus(spark, folder).scores, 10)


def key_sentences_per_book(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.key_sentences_per_group(review_corpus(spark, folder).attached(), 3)


def summarize_books(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's three sentences that are most central to what all its reviewers say."""
    corpus = prepared_corpus(spark, folder)
    vectors = sentence_vectors_op(corpus.scores, (*corpus.keys, "asin"))
    return central_sentences(sentence_centrality(vectors), corpus.features)


def evaluate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the reviewers' own headlines each book's key sentences cover, next to plain opening sentences."""
    words = stop_words(spark, folder)
    raw = spread_partitions(book_reviews(spark, folder), "review_id")
    reviews = jobs.preprocess_reviews(normalize_reviews_op(raw), keep=("review_id", "asin", "helpful_up"))
    # Three sentences per book, which would otherwise be looked for once per use.
    key = stored(key_sentences_per_book(spark, folder), "key-sentences")
    lead = summaries.opening_sentences_per_group(reviews).join(key.select("asin").distinct(), "asin", "left_semi")
    sentences = key.select("asin", F.lit("key").alias("method"), "review_id", "sentence_pos", "sentence").unionByName(
        lead.select("asin", F.lit("lead").alias("method"), "review_id", F.lit(0).alias("sentence_pos"), "sentence")
    )
    titles = drop_invalid_reviews(raw).select("review_id", "asin", "title").distinct()
    return summaries.headline_recall(
        remove_stop_words_op(tokenize(sentences), words, row_key=("method", "review_id", "sentence_pos")),
        remove_stop_words_op(tokenize(titles, "title"), words, row_key=("review_id",)),
    )


def top_terms_per_book_prepared(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_terms_per_group(prepared_corpus(spark, folder).scores, 10)


def praise_and_criticism_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Which words set each book's favorable reviews (4 stars or more) apart from its critical ones (1 to 2)."""
    return contrasting_terms(review_terms(rated_reviews(spark, folder), stop_words(spark, folder)), F.expr(FAVORABLE), F.expr(CRITICAL))


def rating_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each book's reception changed most, by its valid reviews rated 1 to 5."""
    valid = drop_invalid_reviews(book_reviews(spark, folder)).where(F.col("rating").between(1, 5))
    # Copies of a record are equal, so only these narrow rows are shuffled.
    return turning_points(valid.select("review_id", "asin", "rating", "review_time").distinct())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that reviewers use together far more often than chance explains."""
    return phrases.common_phrases(prepared_corpus(spark, folder).tokenized)


# ---------------------------------------------------------------- estimates


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_vocabulary_size(review_corpus(spark, folder, keep=False).features)


def approx_top_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_terms_by_df(review_corpus(spark, folder, keep=False).doc_freq, 20)


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    valid = drop_invalid_reviews(book_reviews(spark, folder))
    # Copies are removed from ids and lengths, so no text is shuffled.
    lengths = valid.select("review_id", code_point_length("text").alias("length")).distinct()
    return approx.approx_text_length_quantiles(lengths)


def approx_hot_books(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid_keys(spark, folder)
    total = valid.agg(F.count(F.lit(1))).scalar()
    return approx.hot_groups(group_sizes(valid), total, 0.01)



# ---------------------------------------------------------------- data quality


def invalid_review_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invalid reviews per reason: 'missing asin', 'missing text' or 'blank text'."""
    rows = book_reviews(spark, folder).select("review_id", invalid_reason().alias("reason"))
    distinct = rows.where(F.col("reason").isNotNull()).dropDuplicates(["review_id"])
    return distinct.groupBy("reason").agg(F.count(F.lit(1)).alias("n_reviews"))
