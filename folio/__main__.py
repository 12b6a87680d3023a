"""Command line: ``python -m folio <job> ...`` (submit with spark-submit on a cluster)."""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from folio.plans import run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="folio", description="Sentence-level review features on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("sample-books", help="sample whole books to a review budget")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("target", nargs="?", type=int, default=10000)
    p.add_argument("--input-format", default="parquet", choices=["parquet", "json"])

    p = sub.add_parser("sample-books-jsonl", help="sample books from raw JSON Lines files")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("quarantine")
    p.add_argument("target", nargs="?", type=int, default=10000)

    p = sub.add_parser("preprocess-reviews", help="clean sampled reviews")
    p.add_argument("input")
    p.add_argument("output")

    p = sub.add_parser("tfidf-by-book", help="sentence TF-IDF nested by book")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("stop_words", nargs="?", help="a file of one word per line; without it, Spark's English list")

    p = sub.add_parser("review-features-jsonl", help="all three jobs from raw JSON Lines files")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("stages", help="folder for the quarantine, the sample and the cleaned reviews")
    p.add_argument("stop_words", nargs="?")
    p.add_argument("--target", type=int, default=10000)

    p = sub.add_parser("review-features", help="all three jobs in one plan")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("stop_words")
    p.add_argument("target", nargs="?", type=int, default=10000)
    p.add_argument("--stage-dir")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"folio-{args.job}").getOrCreate()
    if args.job == "sample-books":
        out = run.run_sample_books(spark, args.input, args.output, args.target, args.input_format)
    elif args.job == "sample-books-jsonl":
        out = run.run_sample_books_from_jsonl(spark, args.input, args.output, args.quarantine, args.target)
    elif args.job == "preprocess-reviews":
        out = run.run_preprocess_reviews(spark, args.input, args.output)
    elif args.job == "tfidf-by-book":
        out = run.run_tfidf_by_book(spark, args.input, args.output, args.stop_words)
    elif args.job == "review-features-jsonl":
        out = run.run_review_features_from_jsonl(spark, args.input, args.output, args.stages, args.stop_words, args.target)
    else:
        out = run.run_review_features(spark, args.input, args.output, args.stop_words, args.target, args.stage_dir)
    print(json.dumps(out or {}, default=str))


if __name__ == "__main__":
    main()
