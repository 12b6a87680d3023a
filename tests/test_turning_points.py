"""Turning points against trying every split of every book."""

from __future__ import annotations

import math
from collections import defaultdict

from folio.plans import queries as q


def test_every_book_turns_at_its_best_split(spark, data_root):
    folder, books, wanted = f"{data_root}/sf0.01", defaultdict(list), {}
    for r in q.drop_invalid_reviews_query(spark, folder).select("asin", "rating", "review_time").collect():
        if r.rating is not None and 1 <= r.rating <= 5:
            books[r.asin].append((r.review_time, r.rating))
    for asin, rows in books.items():
        best = (0.0, None)
        for at in sorted({t for t, _ in rows}):
            before, after = [x for t, x in rows if t < at], [x for t, x in rows if t >= at]
            if len(before) >= 10 and len(after) >= 10:
                change = sum(after) / len(after) - sum(before) / len(before)
                gain = round(len(before) * len(after) / len(rows) * change**2, 6)
                if gain > best[0]:
                    best = (gain, at, len(before), len(after))
        if best[1]:
            wanted[asin] = best
    found = q.rating_turning_points(spark, folder).collect()
    assert {r.asin for r in found} == set(wanted) and wanted
    for r in found:
        gain, *rest = wanted[r.asin]
        assert [r.turned_at, r.n_before, r.n_after] == rest and math.isclose(r.gain, gain, abs_tol=1e-5)
