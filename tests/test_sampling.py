"""Sampling rules on small tables built here, checked against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from folio.operators.sampling import (
    budget_group_bound,
    cap_per_group,
    eligible_groups,
    filter_min_group_size,
    group_sizes,
    select_groups_to_budget,
    shuffle_groups,
)
from folio.plans.jobs import sample_books
from folio.sources.tables import BOOK_REVIEW_SCHEMA


def _reviews(spark, rows):
    """rows: (review_id, asin, text, helpful_vote)."""
    full = [(rid, asin, None, "u", 5.0, "t", text, [], votes, True, None, None) for rid, asin, text, votes in rows]
    schema = BOOK_REVIEW_SCHEMA
    return spark.createDataFrame(full, schema).withColumn("review_time", F.current_timestamp()).withColumn(
        "received_at", F.current_timestamp()
    )


def test_min_size_and_blank_rules(spark):
    rows = [(i, "NINE", "text", 1) for i in range(9)]
    rows += [(100 + i, "TEN", "text", 1) for i in range(10)]
    rows += [(200, "TEN", "   ", 1), (201, None, "text", 1), (202, "TEN", None, 1)]
    rows += [(300 + i, "", "\t\n", 1) for i in range(10)]
    sample = sample_books(_reviews(spark, rows), target=10_000)
    eligible = {r["asin"]: r["valid_reviews"] for r in sample.eligible.collect()}
    assert eligible == {"TEN": 10, "": 10}


def test_cap_keeps_exactly_max_rows_on_ties(spark):
    rows = [(i, "BIG", "text", 3) for i in range(201)]
    df = _reviews(spark, rows).withColumn("helpful_up", F.lit(3))
    capped = cap_per_group(df, max_rows=200)
    ids = sorted(r["review_id"] for r in capped.collect())
    assert ids == list(range(200))


def test_budget_boundaries(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "asin string, capped_reviews bigint")
    order = {r["asin"]: r["position"] for r in shuffle_groups(sizes).collect()}
    ordered = sorted(order, key=order.get)
    caps = {"a": 10, "b": 20, "c": 30}
    for target in (0, 10, 11, 30, 31, 999, -5):
        taken = {r["asin"] for r in select_groups_to_budget(sizes, target=target).collect()}
        expected, total = set(), 0
        for book in ordered:
            if total < target:
                expected.add(book)
                total += caps[book]
        assert taken == expected, target


def test_order_ignores_partitioning(spark):
    rows = [(f"B{i:04d}", 10 + i % 7) for i in range(500)]
    sizes = spark.createDataFrame(rows, "asin string, capped_reviews bigint")
    one = {r["asin"]: r["position"] for r in shuffle_groups(sizes.repartition(1)).collect()}
    many = {r["asin"]: r["position"] for r in shuffle_groups(sizes.repartition(13)).collect()}
    assert one == many
    other_seed = {r["asin"]: r["position"] for r in shuffle_groups(sizes, seed=7).collect()}
    assert other_seed != one


def test_sample_takes_prefix_and_caps(spark):
    rng = random.Random(11)
    rows, rid = [], 0
    for b in range(60):
        for _ in range(rng.choice([3, 10, 15, 40, 250])):
            rows.append((rid, f"B{b}", "some text", rng.randint(0, 5)))
            rid += 1
    reviews = _reviews(spark, rows)
    sample = sample_books(reviews, target=700)
    taken = sample.selected.collect()
    total_before_last = max(r["reviews_before"] for r in taken)
    assert total_before_last < 700
    per_book = {r["asin"]: r["capped_reviews"] for r in taken}
    got = sample.sample.groupBy("asin").count().collect()
    assert {r["asin"]: r["count"] for r in got} == per_book
    assert all(10 <= n <= 200 for n in per_book.values())
    assert sum(per_book.values()) >= 700
    sizes = {r["asin"]: r["n_reviews"] for r in group_sizes(sample.valid).collect()}
    assert all(sizes[a] >= 10 for a in per_book)


def test_budget_bound():
    assert budget_group_bound(10_000, 10, 200) == 1000
    assert budget_group_bound(0, 10, 200) == 0
    assert budget_group_bound(5, 0, 200) == 5


def test_eligible_counts(spark):
    sizes = spark.createDataFrame([("a", 9), ("b", 10), ("c", 500)], "asin string, n_reviews bigint")
    got = {r["asin"]: (r["valid_reviews"], r["capped_reviews"]) for r in eligible_groups(sizes).collect()}
    assert got == {"b": (10, 10), "c": (500, 200)}


def test_large_and_small_groups_are_kept_alike(spark):
    rows = [(i, "large", 0) for i in range(3000)]
    rows += [(10_000 + i, f"small{i % 150}", 0) for i in range(300)] + [(20_000, "single", 0), (20_001, None, 0)]
    df = spark.createDataFrame(rows, "review_id bigint, asin string, helpful_up int")
    eligible = eligible_groups(group_sizes(df.where("asin is not null")), min_rows=2)
    got = filter_min_group_size(df, eligible)
    assert sorted(r["review_id"] for r in got.collect()) == [r[0] for r in rows if r[1] not in ("single", None)]
