"""The three review-feature jobs and the end-to-end pipeline, as lazy plans.

* :func:`sample_books` — cluster-sample whole books to a review budget.
* :func:`preprocess_reviews` — clean texts and keep those of 50–2000 code points.
* :func:`tfidf_by_book` — sentence TF-IDF nested by review and by book.
* :func:`review_features` — all three as one plan.

Each returns DataFrames only. Nothing runs until the caller asks for rows or
writes them, but for the sentence table, which is written once when its corpus
is built (see :mod:`folio.plans.run` for entry points that read and write
folders).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.reports import sampling_funnel
from folio.operators.reviews import (
    clean_reviews,
    dedupe_records,
    drop_invalid_reviews,
    helpful_votes,
    normalize_reviews,
)
from folio.operators.sampling import (
    MAX_BROADCAST_ROWS,
    budget_group_bound,
    eligible_groups,
    group_sizes,
    keep_selected_groups,
    rank_within_groups,
    select_groups_to_budget,
)
from folio.operators.tfidf import TfidfCorpus


@dataclass
class BookSample:
    """The stages of book sampling; ``sample`` is the job's output."""

    valid: DataFrame
    sizes: DataFrame
    eligible: DataFrame
    selected: DataFrame
    capped: DataFrame
    sample: DataFrame
    funnel: DataFrame


def valid_review_keys(
    reviews: DataFrame,
    id_cols: tuple[str, ...] = ("review_id",),
    key: str = "asin",
    text: str = "text",
    votes: str = "helpful_vote",
    dedupe: bool = True,
) -> DataFrame:
    """One narrow row per valid review: ids, book key and helpful_up.

    Only these few columns are shuffled to remove re-delivered copies, not
    the review texts. Copies of a record are identical, so a ``distinct`` on
    the narrow columns keeps one per id; it is a hash aggregate with a
    map-side step, and, unlike a de-duplication by key alone, every branch
    that reads it (book sizes, the cap) shares one plan, so Spark reuses its
    shuffle.
    """
    narrow = drop_invalid_reviews(reviews, key, text).select(*id_cols, key, helpful_votes(votes).alias("helpful_up"))
    return narrow.distinct() if dedupe else narrow


def sample_books(
    reviews: DataFrame,
    target: int = 10000,
    min_rows: int = 10,
    max_rows: int = 200,
    seed: int = 42,
    key: str = "asin",
    id_cols: tuple[str, ...] = ("review_id",),
    text: str = "text",
    title: str = "title",
    rating: str = "rating",
    votes: str = "helpful_vote",
    dedupe: bool = True,
) -> BookSample:
    """Cluster sample of whole books until their capped review counts reach ``target``.

    Books with at least ``min_rows`` valid reviews are eligible; each keeps
    its ``max_rows`` most helpful reviews (ties by smaller id). Books are
    taken in a seeded hash order while the capped total before them is below
    ``target``. Output rows are the raw records of the kept reviews plus the
    normalized columns, one per id.

    Only the chosen books are ranked, and the full records are fetched at
    the end by a semi join on the kept ids, broadcast when the budget proves
    the kept set small.
    """
    valid = valid_review_keys(reviews, id_cols, key, text, votes, dedupe)
    sizes = group_sizes(valid, key)
    eligible = eligible_groups(sizes, key, "n_reviews", min_rows, max_rows)
    selected = select_groups_to_budget(eligible, key, "capped_reviews", target, seed)
    chosen = keep_selected_groups(valid, selected, key, budget_group_bound(target, min_rows, max_rows))
    order = [F.col("helpful_up").desc(), *[F.col(c).asc() for c in id_cols]]
    capped = rank_within_groups(chosen, key, order, max_rows)

    kept_ids = capped.select(*id_cols)
    if target + max_rows <= MAX_BROADCAST_ROWS:
        # The kept set holds fewer than target + max_rows reviews.
        kept_ids = F.broadcast(kept_ids)
    full = drop_invalid_reviews(reviews, key, text).join(kept_ids, list(id_cols), "left_semi")
    if dedupe:
        full = dedupe_records(full, id_cols[0]) if len(id_cols) == 1 else full.dropDuplicates(list(id_cols))
    sample = normalize_reviews(full, text, title, rating, votes)
    funnel = sampling_funnel(valid, eligible, selected)
    return BookSample(valid, sizes, eligible, selected, capped, sample, funnel)


def preprocess_reviews(
    reviews: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("review_id", "asin"),
    min_chars: int = 50,
    max_chars: int = 2000,
    validate: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """Clean review texts and keep non-empty ones of ``min_chars``..``max_chars`` code points.

    Cleaning and filtering are one narrow stage. Re-delivered copies are
    removed last, on the already reduced rows.
    """
    rows = drop_invalid_reviews(reviews, "asin", "text") if validate else reviews
    cleaned = clean_reviews(rows, text, keep, min_chars, max_chars)
    return dedupe_records(cleaned, keep[0]) if dedupe else cleaned


def tfidf_by_book(
    reviews: DataFrame,
    stop_words: DataFrame | list[str],
    text: str = "text",
    review_key: str = "review_id",
    book_key: str = "asin",
    keep: bool = True,
) -> TfidfCorpus:
    """Sentence TF-IDF over reviews with unique ``review_key``; see ``.by_book()``."""
    return TfidfCorpus(reviews, stop_words, text, review_key, book_key, keep=keep)


@dataclass
class ReviewFeatures:
    """The stages of the end-to-end run."""

    sampled: BookSample
    cleaned: DataFrame
    corpus: TfidfCorpus
    books: DataFrame


def review_features(
    reviews: DataFrame,
    stop_words: DataFrame | list[str],
    target: int = 10000,
    min_rows: int = 10,
    max_rows: int = 200,
    seed: int = 42,
    min_chars: int = 50,
    max_chars: int = 2000,
) -> ReviewFeatures:
    """Raw reviews to nested sentence vectors by book in one lazy plan."""
    sampled = sample_books(reviews, target, min_rows, max_rows, seed)
    cleaned = preprocess_reviews(sampled.sample, "reviewText", ("review_id", "asin"), min_chars, max_chars, False, False)
    corpus = tfidf_by_book(cleaned, stop_words)
    return ReviewFeatures(sampled, cleaned, corpus, corpus.by_book())
