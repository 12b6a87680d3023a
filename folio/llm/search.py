"""Exact top-k text search: BM25 over sharded inverted indexes with block-max WAND.

Documents are indexed where they are read: every few thousand of them form a
shard, which is one row with its own posting lists. Word statistics are summed
over all shards, so scores do not depend on the sharding and the shards' best
hits can be merged. Queries go to the shards in blocks of bounded size, so the
index is never moved. A shard's documents are searched in windows: the highest
scores that a query's words have in a window bound all scores there, and windows
whose bound is below the k-th best hit found so far are skipped unread.

Queries of many words, such as whole documents, have a word in every window and
no bound that rules one out. They are scored together: a matrix product adds up
the shard's common words for many queries at once, rarer words are added from
their postings, and every document that may be among the best within the
product's rounding is scored again in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import MISSING, stored
from folio.llm.wordhash import words
from folio.session import new_run_dir

K1, B = 1.2, 0.75
# Documents in a window; a word's postings in it are one block. PROBE windows are read first.
WINDOW, PROBE = 64, 8
# A shard ends at so many documents, or at the document that brings its texts to so many bytes.
SHARD, SHARD_BYTES = 1 << 13, 1 << 24
# Queries with more words are scored by matrix products, so many at once.
LONG, TOGETHER = 64, 256
# Common words are in one of so many documents at least; a shard's matrix holds so many words at most.
COMMON, COMMON_WORDS = 24, 2048
# Query words that are sent to every task at once.
QUERY_WORDS = 1_000_000


class Index(NamedTuple):
    """The shards of an index, and the totals over all of them.

    ``shards`` has one row per shard: ``ids`` and ``lengths`` of its documents
    in the order of their ids, its sorted ``words``, where each word's
    postings start (``starts``), and the postings: ``places`` among the ids and
    ``counts``. All are binary arrays.
    """

    shards: DataFrame
    documents: int
    mean_length: float


def _counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of every distinct word of every row, and each row's length in words."""
    found = words(column)
    rows, hashes = found.rows, found.hashes.view(np.int64)
    order = np.lexsort((rows, hashes))
    rows, hashes = rows[order], hashes[order]
    at = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)])
    return rows[at], hashes[at], np.diff(np.append(at, len(rows))), np.diff(found.bounds)


def _present(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(MISSING))


def _cuts(texts: pa.Array) -> list[int]:
    """Where the shards of a batch begin and end."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0]
    while cuts[-1] < len(texts):
        before = sizes[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(min(len(texts), cuts[-1] + SHARD, int(np.searchsorted(sizes, before + SHARD_BYTES)) + 1))
    return cuts


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Index:
    """Index every document under its integer ``key``.

    Null texts hold no word. Rows with equal or null keys are documents of
    their own, found under the same or a null id.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            cuts = _cuts(whole.column(1))
            for start, end in zip(cuts, cuts[1:]):
                batch = whole.slice(start, end - start)
                batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy())))
                rows, hashes, counts, lengths = _counted(batch.column(1))
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                arrays = {
                    "ids": batch.column(0).to_numpy().astype("<i8"),
                    "lengths": lengths.astype("<u4"),
                    "words": hashes[first].astype("<i8"),
                    "starts": np.append(first, len(hashes)).astype("<u4"),
                    "places": rows.astype("<u2"),
                    "counts": counts.astype("<u4"),
                }
                totals = {"documents": [batch.num_rows], "total": [int(lengths.sum())]}
                yield pa.RecordBatch.from_pydict(totals | {name: [a.tobytes()] for name, a in arrays.items()})

    fields = "documents long, total long, ids binary, lengths binary, words binary, starts binary, places binary, counts binary"
    index = stored(docs.select(_present(key), text).mapInArrow(shards, fields), "index-shards")
    documents, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    return Index(index, documents, total / max(1, documents) or 1.0)


def document_frequencies(index: Index) -> DataFrame:
    """In how many documents each word occurs: ``word``, ``held``."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for known, starts in zip(*batch.columns):
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": np.frombuffer(known.as_buffer(), "<i8"),
                        "held": np.diff(np.frombuffer(starts.as_buffer(), "<u4").astype(np.int64)),
                    }
                )

    return index.shards.select("words", "starts").mapInArrow(held, "word long, held long").groupBy("word").agg(F.sum("held").alias("held"))


def text_queries(docs: DataFrame, index: Index, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Queries for documents like these: ``query``, ``word`` and ``idf`` of all different words of each text.

    Rows with the same ``key`` are one query together. Words that no indexed
    document has are left out, since they match nothing.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, _, _ = _counted(batch.column(1))
            yield pa.RecordBatch.from_pydict({"query": batch.column(0).take(pa.array(rows)), "word": hashes})

    terms = docs.select(_present(key), text).mapInArrow(split, "query long, word long").distinct()
    idf = F.log(1 + (index.documents - F.col("held") + 0.5) / (F.col("held") + 0.5))
    return terms.join(document_frequencies(index), "word").select("query", "word", idf.alias("idf"))


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``end``, joined, and how many each gives."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes), sizes


class _Shard:
    """A shard's postings with their scores, apart from the words' idf, and the highest score of every block."""

    def __init__(self, row: pa.RecordBatch, mean_length: float):
        kinds = {"ids": "<i8", "lengths": "<u4", "words": "<i8", "starts": "<u4", "places": "<u2", "counts": "<u4"}
        self.ids, lengths, self.words, starts, places, counts = (
            np.frombuffer(row.column(name)[0].as_buffer(), kind) for name, kind in kinds.items()
        )
        self.places, self.starts = places.astype(np.int64), starts.astype(np.int64)
        self.scores = (K1 + 1) * counts / (counts + K1 * (1 - B + B * lengths / mean_length)[self.places])
        window = self.places // WINDOW
        new = np.append(True, window[1:] != window[:-1])[: len(window)]
        new[starts[:-1]] = True
        begins = np.flatnonzero(new)
        self.tops = np.maximum.reduceat(self.scores, begins) if len(begins) else self.scores
        self.windows = window[begins]
        self.blocks = np.searchsorted(begins, starts)
        self.begins = np.append(begins, len(places))

    def best(self, words: np.ndarray, idf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and scores of the ``k`` best documents, best first; of equal scores, smaller ids win."""
        blocks, sizes = _ranges(self.blocks[words], self.blocks[words + 1])
        factor, window = np.repeat(idf, sizes), self.windows[blocks]
        bound = np.bincount(window, self.tops[blocks] * factor)
        probe = bound >= (np.partition(bound, -PROBE)[-PROBE] if len(bound) > PROBE else 0)
        docs, scores = self._read(blocks, factor, probe[window], k)
        # Equal bounds may still win by id; rounding is given some room.
        rest = ~probe & (bound * (1 + 1e-9) >= (scores[-1] if len(scores) == k else 0))
        if rest.any():
            more = self._read(blocks, factor, rest[window], k)
            docs, scores = _top(np.append(docs, more[0]), np.append(scores, more[1]), k)
        return docs, scores

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's row in the matrix of common words, or -1, and the matrix: their scores in every document."""
        held = np.diff(self.starts)
        chosen = np.argsort(-held, kind="stable")[:COMMON_WORDS]
        chosen = chosen[held[chosen] * COMMON >= len(self.ids)]
        row = np.full(len(self.words), -1)
        row[chosen] = np.arange(len(chosen))
        postings, sizes = _ranges(self.starts[chosen], self.starts[chosen + 1])
        matrix = np.zeros((len(chosen), len(self.ids)), np.float32)
        matrix[np.repeat(np.arange(len(chosen)), sizes), self.places[postings]] = self.scores[postings]
        return row, matrix

    @cached_property
    def texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The postings by document: where each one's begin, their words and their scores."""
        order = np.argsort(self.places.astype(np.uint16), kind="stable")
        begins = np.append(0, np.cumsum(np.bincount(self.places, minlength=len(self.ids))))
        return begins, np.repeat(np.arange(len(self.words)), np.diff(self.starts))[order], self.scores[order]

    def best_of_long(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The same as ``best`` for each of several queries, given as words and idf."""
        (row, matrix), (begins, held, scores) = self.common, self.texts
        factors = np.zeros((len(queries), len(matrix)), np.float32)
        for factor, (words, idf) in zip(factors, queries):
            known = row[words] >= 0
            factor[row[words[known]]] = idf[known]
        # Twice the most that sums of so many positive products can be off in single precision, and as much again.
        room = 1 - (len(matrix) + 8) * 2.0**-22
        weight, found = np.zeros(len(self.words)), []
        for rough, (words, idf) in zip(factors @ matrix, queries):
            rare = row[words] < 0
            postings, sizes = _ranges(self.starts[words[rare]], self.starts[words[rare] + 1])
            near = rough + np.bincount(self.places[postings], self.scores[postings] * np.repeat(idf[rare], sizes), len(self.ids))
            least = np.partition(near, -k)[-k] * room if len(near) > k else 0
            docs = np.flatnonzero((near >= least) & (near > 0))
            weight[words] = idf
            entries, sizes = _ranges(begins[docs], begins[docs + 1])
            exact = np.bincount(np.repeat(np.arange(len(docs)), sizes), scores[entries] * weight[held[entries]], len(docs))
            weight[words] = 0
            found.append(_top(docs, exact, k))
        return found

    def _read(self, blocks: np.ndarray, factor: np.ndarray, chosen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        blocks = blocks[chosen]
        postings, sizes = _ranges(self.begins[blocks], self.begins[blocks + 1])
        scores = np.bincount(self.places[postings], self.scores[postings] * np.repeat(factor[chosen], sizes))
        docs = np.flatnonzero(scores)
        return _top(docs, scores[docs], k)


def _top(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(docs) > k:
        near = scores >= np.partition(scores, -k)[-k]
        docs, scores = docs[near], scores[near]
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``query``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``queries`` has ``query``, ``word`` and ``idf``. They are answered in
    blocks of about QUERY_WORDS words, each of which meets every shard. A query
    without a known word has no row.
    """
    spark, mean_length = queries.sparkSession, index.mean_length
    wanted = stored(queries.select("query", "word", "idf"), "queries")
    blocks = -(-wanted.count() // QUERY_WORDS) or 1
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    path = new_run_dir(spark, "hits")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        rows = rows.sort_by([("query", "ascending"), ("word", "ascending")])
        sent = spark.sparkContext.broadcast(tuple(column.to_numpy() for column in rows.columns))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in range(batch.num_rows):
                    yield _search_shard(batch.slice(shard, 1), *sent.value, mean_length, k)

        hits = index.shards.drop("documents", "total").mapInArrow(run, "query long, doc_id long, score double")
        hits = hits.withColumn("rank", best).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")
        hits.write.mode("append").parquet(path)
        sent.destroy()
    hits = spark.read.schema("query long, rank int, doc_id long, score double").parquet(path)
    return hits.withColumns({c: F.when(F.col(c) != MISSING, F.col(c)) for c in ("query", "doc_id")})


def _search_shard(
    shard: pa.RecordBatch, query: np.ndarray, word: np.ndarray, idf: np.ndarray, mean_length: float, k: int
) -> pa.RecordBatch:
    """One shard's best documents for every query that has a word in it; ``query`` must ascend."""
    held = _Shard(shard, mean_length)
    at = np.searchsorted(held.words, word)
    found = np.flatnonzero(at < len(held.words))
    found = found[held.words[at[found]] == word[found]]
    edges = np.flatnonzero(np.append(True, np.diff(query[found]) != 0)[: len(found)])
    asks = [(at[found[a:b]], idf[found[a:b]]) for a, b in zip(edges, np.append(edges[1:], len(found)))]
    hits = [None if len(words) > LONG else held.best(words, factors, k) for words, factors in asks]
    long = [i for i, hit in enumerate(hits) if hit is None]
    for start in range(0, len(long), TOGETHER):
        some = long[start : start + TOGETHER]
        for i, hit in zip(some, held.best_of_long([asks[i] for i in some], k)):
            hits[i] = hit
    docs, scores = (np.concatenate(part) for part in zip((np.empty(0, np.int64), np.empty(0)), *hits))
    asked = np.repeat(query[found[edges]], [len(part) for part, _ in hits])
    return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(held.ids[docs]), pa.array(scores)], ["query", "doc_id", "score"])
