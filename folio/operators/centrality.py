"""How central each sentence is to what a book's reviewers say, and summaries made of the most central ones.

Within a book, a reader moves from sentence to sentence in proportion to how
similar they are, and now and then starts anew anywhere. Centrality is the
share of time spent on each sentence, the solution of

    c(i) = (1 - DAMPING) / n + DAMPING * sum over j of c(j) * w(i, j) / W(j)

with the cosine w of two sentences' vectors and the sum W(j) of w(j, k) over
all k. No pair of sentences is ever formed: for unit vectors x, the sum over j
is x(i) times one vector per book, the sum of c(j) / W(j) * x(j). The equations
are solved by Chebyshev iteration, which needs some twenty such products.

Books of ordinary size are solved in one task each. Books with more than
LARGE sentences are solved together, in blocks of sentences spread over the
cluster. Every step of the iteration is a multiple of (1 - DAMPING) / n plus
x(i) times one vector per book. So only that vector is kept and sent from step
to step: a number per term of a block, none per sentence.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import stored

DAMPING = 0.85
# Each step of the iteration leaves less than half of the error.
STEPS = 24
# Sentences of a book that one task takes.
LARGE = 50_000
# Sentences of a large book that make a block.
BLOCK = 20_000


def _step_sizes() -> list[tuple[float, float]]:
    """How much of the last move and of the remaining error makes up each next move."""
    middle, reach = 1 - DAMPING / 2, DAMPING / 2
    sizes, ratio = [(0.0, 1 / middle)], reach / middle
    for _ in range(STEPS):
        following = 1 / (2 * middle / reach - ratio)
        sizes.append((following * ratio, 2 * following / reach))
        ratio = following
    return sizes


def solve_book(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Centralities of ``count`` sentences whose unit vectors have these ``rows``, ``terms`` and ``weights``."""

    def product(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights * np.bincount(terms, weights * values[rows])[terms], count)

    similar, start = product(np.ones(count)), (1 - DAMPING) / count
    found, move = np.zeros(count), np.zeros(count)
    for kept, taken in _step_sizes():
        move = kept * move + taken * (start - found + DAMPING * product(found / similar))
        found = found + move
    return found


class _Block(NamedTuple):
    """Sentences of a large book: their unit vectors' ``rows``, ``terms`` and ``weights``, and their ``values``.

    A value is a sentence's centrality at some step, and ``similar`` its summed similarity to all sentences.
    """

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    similar: np.ndarray

    @classmethod
    def of(cls, block: pd.DataFrame, known: pd.DataFrame, share: float) -> _Block:
        """From a packed block, and the book's two vectors ``total`` and ``part`` in the order of the block's terms."""
        stored_block = block.iloc[0]
        sizes, terms = np.frombuffer(stored_block["sizes"], "<i4"), np.frombuffer(stored_block["codes"], "<i4")
        weights, rows = np.frombuffer(stored_block["weights"], "<f8"), np.repeat(np.arange(len(sizes)), sizes)
        similar, values = (np.bincount(rows, weights * known[v].to_numpy()[terms], len(sizes)) for v in ("total", "part"))
        return cls(rows, terms, weights, values + share * (1 - DAMPING) / stored_block["n"], similar)


def _pack(block: pd.DataFrame) -> pd.DataFrame:
    """A block's sentences, by ``place``, as one row."""
    block = block.sort_values("place")
    codes, terms = pd.factorize(np.concatenate(block["terms"].to_numpy()))
    packed = {
        "terms": terms.tolist(),
        "sizes": block["terms"].map(len).to_numpy().astype("<i4").tobytes(),
        "codes": codes.astype("<i4").tobytes(),
        "weights": np.concatenate(block["weights"].to_numpy()).astype("<f8").tobytes(),
    }
    return pd.DataFrame([{**block.iloc[0][["book", "block", "n"]], **packed}])


def _solve_large(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centralities of all sentences of large books: ``keys``, ``centrality`` and ``n``."""
    block = F.pmod(F.xxhash64(*keys), F.ceil(F.col("n") / BLOCK)).cast("int")
    place = F.row_number().over(Window.partitionBy("book", "block").orderBy(*keys)) - 1
    rows = stored(rows.withColumn("block", block).withColumn("place", place), "large-books")
    vectors = rows.select("book", "block", "n", "place", F.col("unit.term").alias("terms"), F.col("unit.x").alias("weights"))
    packed = "book string, block int, n long, terms array<string>, sizes binary, codes binary, weights binary"
    blocks = stored(vectors.groupBy("book", "block").applyInPandas(_pack, packed), "sentence-blocks")
    totals = rows.select("book", F.inline("unit")).groupBy("book", "term").agg(F.sum("x").alias("total"))
    zero = F.lit(0.0)
    state = totals.select("*", F.monotonically_increasing_id().alias("id"), zero.alias("part"), zero.alias("move"))
    state = stored(state, "book-terms")
    places = blocks.select("book", "block", F.posexplode("terms").alias("code", "term")).join(state.select("book", "term", "id"), ["book", "term"])
    places = stored(places.select("book", "block", "code", "id"), "block-terms")
    blocks = blocks.drop("terms")

    def over_blocks(state: DataFrame, share: float, result: Callable[[_Block, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        def solve(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            known = known.sort_values("code")
            return result(_Block.of(block, known, share), known)

        known = places.join(state.select("id", "total", "part"), "id").groupBy("book", "block")
        return blocks.groupBy("book", "block").cogroup(known).applyInPandas(solve, schema)

    def product(own: _Block, known: pd.DataFrame) -> pd.DataFrame:
        passed = own.weights * (own.values / own.similar)[own.rows]
        return pd.DataFrame({"id": known["id"].to_numpy(), "y": np.bincount(own.terms, passed, len(known))})

    def values(own: _Block, known: pd.DataFrame) -> pd.DataFrame:
        first = known.iloc[0]
        return pd.DataFrame({"book": first["book"], "block": first["block"], "place": np.arange(len(own.values)), "centrality": own.values})

    share = share_move = 0.0
    for kept, taken in _step_sizes():
        sums = over_blocks(state, share, product, "id long, y double").groupBy("id").agg(F.sum("y").alias("y"))
        move = kept * F.col("move") + taken * (DAMPING * F.col("y") - F.col("part"))
        # Written each time: a lost executor must not bring back all steps before.
        moved = state.join(sums, "id").select("id", "total", "part", move.alias("move"))
        state = stored(moved.withColumn("part", F.col("part") + F.col("move")), "book-terms")
        share_move = kept * share_move + taken * (1 - share)
        share += share_move
    solved = over_blocks(state, share, values, "book string, block int, place int, centrality double")
    return rows.select("book", "block", "place", *keys, "n").join(solved, ["book", "block", "place"]).select(*keys, "centrality", "n")


def _unit(vector: Column) -> Column:
    """A vector's entries above 0 as ``term`` and ``x``, scaled to length 1."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, e: total + e["tfidf"] * e["tfidf"]))
    return F.transform(vector, lambda e: F.struct(e["term"].alias("term"), (e["tfidf"] / length).alias("x")))


def sentence_centrality(
    vectors: DataFrame, keys: tuple[str, ...] = ("review_id", "sentence_pos"), group: str = "asin", large: int = LARGE
) -> DataFrame:
    """Add to each sentence vector its ``centrality`` and ``n``, the number of its book's sentences that have one.

    ``vectors`` has ``keys``, unique together, ``group`` and ``tfidf_vector``.
    Entries of 0 are taken out of the vectors, and sentences left without any
    have no row. A null group is a book like others.
    """
    own = F.filter("tfidf_vector", lambda e: e["tfidf"] > 0)
    # Books are compared as text that is never null.
    rows = vectors.select(*keys, F.col(group).alias("name"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("book"), own.alias("tfidf_vector"))
    rows = stored(rows.where(F.size("tfidf_vector") > 0), "sentence-vectors")
    many = rows.groupBy("book").agg(F.count("*").alias("n")).where(F.col("n") > large)
    many = stored(many, "large-books")
    key_types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def solve(book: pd.DataFrame) -> pd.DataFrame:
        sizes = book["terms"].map(len).to_numpy()
        terms = pd.factorize(np.concatenate(book["terms"].to_numpy()))[0]
        found = solve_book(np.repeat(np.arange(len(book)), sizes), terms, np.concatenate(book["weights"].to_numpy()), len(book))
        return book[list(keys)].assign(centrality=found, n=len(book))

    unit = _unit(F.col("tfidf_vector")).alias("unit")
    small = rows.join(many, "book", "left_anti").select("book", *keys, unit)
    small = small.select("book", *keys, F.col("unit.term").alias("terms"), F.col("unit.x").alias("weights"))
    found = small.groupBy("book").applyInPandas(solve, f"{key_types}, centrality double, n long")
    if not many.isEmpty():
        found = found.unionByName(_solve_large(rows.join(many, "book").select("book", *keys, "n", unit), list(keys)))
    return rows.join(found, list(keys)).select(*keys, F.col("name").alias(group), "tfidf_vector", "centrality", "n")


def central_sentences(
    central: DataFrame, sentences: DataFrame, k: int = 3, keys: tuple[str, ...] = ("review_id", "sentence_pos"), group: str = "asin"
) -> DataFrame:
    """Each book's ``k`` most central sentences: ``group``, ``sentence_rank``, ``sentence`` and ``centrality``.

    Sentences of a book with equal vectors say the same and are one
    candidate, shown by the text that comes first in byte order. Centralities
    count as equal if they agree, times ``n``, to 4 decimals; ties go by text.
    """
    texts = central.join(sentences.select(*keys, "sentence"), list(keys))
    candidates = texts.groupBy(group, "tfidf_vector").agg(
        F.min("sentence").alias("sentence"), F.max("centrality").alias("centrality"), F.first("n").alias("n")
    )
    best = Window.partitionBy(group).orderBy(F.round(F.col("n") * F.col("centrality"), 4).desc(), "sentence")
    ranked = candidates.withColumn("sentence_rank", F.row_number().over(best)).where(F.col("sentence_rank") <= k)
    return ranked.select(group, F.col("sentence_rank").cast("int").alias("sentence_rank"), "sentence", "centrality")
