"""Entry points that read input folders, run a job, report its figures and write the result.

Every writer uses save mode ``overwrite``, and every job is deterministic,
so rerunning a job after a stop gives the same output. Reports are one-row
DataFrames; their values are logged and returned as dictionaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from folio.operators import reports
from folio.operators.partitioning import spread_partitions
from folio.operators.reviews import with_review_ids
from folio.plans import jobs
from folio.plans.queries import SAMPLE_COLUMNS
from folio.sources.jsonl import ingest_counts, parse_json_lines, read_json_lines_files
from folio.sources.sinks import write_jsonl, write_parquet
from folio.sources.stopwords import english_stop_words, load_stop_words
from folio.sources.tables import BOOK_REVIEW_SCHEMA, read_reviews

log = logging.getLogger(__name__)

SAMPLED_SCHEMA = (
    BOOK_REVIEW_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ")
    + ",reviewText string,summary string,overall double,helpful_up int,helpful_total int"
)
CLEANED_SCHEMA = "review_id bigint, asin string, text string, text_length int"


def _report(name: str, df: DataFrame) -> dict:
    row = df.first()
    values = row.asDict() if row is not None else {}
    log.info("%s: %s", name, values)
    return values


def _stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    return english_stop_words(spark) if path is None else load_stop_words(spark, path)


def _write(df: DataFrame, path: str, fmt: str, single_file: bool) -> None:
    if fmt == "json":
        write_jsonl(df, path, single_file=single_file)
    elif fmt == "parquet":
        write_parquet(df, path, single_file=single_file)
    else:
        raise ValueError(f"unsupported output format: {fmt}")


def run_sample_books(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target: int = 10000,
    input_format: str = "parquet",
    output_format: str = "json",
    single_file: bool = True,
) -> dict:
    """Job 1: sample whole books from raw reviews to ``target`` reviews and write them."""
    sample = jobs.sample_books(with_review_ids(read_reviews(spark, input_path, input_format)), target)
    funnel = _report("sampling funnel", sample.funnel)
    _write(sample.sample.select(*SAMPLE_COLUMNS), output_path, output_format, single_file)
    return funnel


def run_sample_books_from_jsonl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    target: int = 10000,
) -> dict:
    """Job 1 over a folder of raw JSON Lines files; malformed lines go to ``quarantine_path``."""
    lines = read_json_lines_files(spark, input_path)
    parsed = parse_json_lines(lines)
    counts = _report("ingest", ingest_counts(lines, parsed))
    write_parquet(parsed.quarantine, quarantine_path, single_file=False)
    sample = jobs.sample_books(parsed.records, target, id_cols=("file_name", "line_no"), dedupe=False)
    funnel = _report("sampling funnel", sample.funnel)
    write_jsonl(sample.sample, output_path)
    return {**counts, **funnel}


def run_preprocess_reviews(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "json",
    single_file: bool = False,
) -> dict:
    """Job 2: clean sampled reviews and keep texts of 50 to 2000 code points."""
    reader = spark.read.schema(SAMPLED_SCHEMA)
    sampled = reader.json(input_path) if input_format == "json" else reader.parquet(input_path)
    cleaned = jobs.preprocess_reviews(spread_partitions(with_review_ids(sampled), "review_id"), "reviewText")
    figures = {
        **_report("text length", reports.text_length_stats(cleaned)),
        **_report("reviews per book", reports.reviews_per_book_stats(cleaned)),
    }
    _write(cleaned, output_path, "json", single_file)
    return figures


def run_tfidf_by_book(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    input_format: str = "json",
    output_format: str = "json",
    single_file: bool = False,
) -> dict:
    """Job 3: sentence TF-IDF over cleaned reviews, nested by review and book.

    Input without a ``review_id`` gets one per row. Without a stop-word file,
    Spark's English list is used.
    """
    reader = spark.read.schema(CLEANED_SCHEMA)
    reviews = reader.json(input_path) if input_format == "json" else reader.parquet(input_path)
    reviews = spread_partitions(with_review_ids(reviews), "review_id")
    words = _stop_words(spark, stop_words_path)
    corpus = jobs.tfidf_by_book(reviews, words)
    books = corpus.by_book()
    figures = {
        **_report("corpus", reports.corpus_counts(corpus, reviews)),
        **_report("tokens per sentence", reports.tokens_per_sentence_stats(corpus.tokenized)),
        **_report("sentences per review", reports.sentences_per_review_stats(corpus.tokenized)),
        **_report("reviews per book", reports.vectorized_reviews_per_book_stats(corpus.tokenized_books())),
    }
    _write(books, output_path, output_format, single_file)
    corpus.discard()
    return figures


def run_review_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    target: int = 10000,
    stage_dir: str | None = None,
    input_format: str = "parquet",
) -> None:
    """All three jobs as one plan; with ``stage_dir``, each stage's output is written too."""
    raw = with_review_ids(read_reviews(spark, input_path, input_format))
    run = jobs.review_features(raw, _stop_words(spark, stop_words_path), target)
    if stage_dir is not None:
        write_jsonl(run.sampled.sample.select(*SAMPLE_COLUMNS), f"{stage_dir}/sample")
        write_jsonl(run.cleaned, f"{stage_dir}/cleaned")
    write_jsonl(run.books, output_path)
    run.corpus.discard()


def run_review_features_from_jsonl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stage_dir: str,
    stop_words_path: str | None = None,
    target: int = 10000,
) -> dict:
    """All three jobs from raw JSON Lines files without review ids, each reading what the one before it wrote.

    ``stage_dir`` gets the folders ``quarantine`` (malformed lines), ``sample``
    and ``cleaned``. Returns the figures of all jobs.
    """
    sample, cleaned = f"{stage_dir}/sample", f"{stage_dir}/cleaned"
    figures = run_sample_books_from_jsonl(spark, input_path, sample, f"{stage_dir}/quarantine", target)
    figures |= run_preprocess_reviews(spark, sample, cleaned)
    return figures | run_tfidf_by_book(spark, cleaned, output_path, stop_words_path)
