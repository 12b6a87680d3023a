"""Exact Jaccard join of word shingle sets, reported as classes of linked documents.

Two documents link when they share at least ``least`` percent of the shingles
that either has. Nothing is estimated:

1. Shingle hashes are dealt out to all tasks, which report those found in two
   documents or more. A document with fewer than ``least`` percent of such
   shingles cannot link to any other, and most documents end here.
2. Documents whose sets are equal are reduced to one.
3. Linked documents have a shingle in common among their first few in a fixed
   order, so groups of documents connected through such shingles are searched
   on their own. A group is cut into bands of similar set size; a tile holds
   one band or two whose sizes allow a link.
4. In a tile, the bits in which two documents' hashed bitmaps differ bound
   their overlap from above, and only pairs within the bound are compared in
   full. Documents already known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.storage import numbered, stored
from folio.llm.wordhash import mix, shingle_sets, words
from folio.llm.workers import releasing

# Documents in a band; a tile holds two bands.
BAND = 2000
BITMAP_WORDS = 16
# Documents whose shingles are made at once.
_TEXTS = 250
# Shingles of documents that are grouped before they are sent out together.
_GATHERED = 1 << 20


def _needed(sizes, least: int):
    """The fewest shingles that a set of this size must share with any set it links to."""
    return -(-sizes * least // 100)


def shared_shingles(rows: DataFrame, size: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``n_shingles``, and the sorted hashes that candidates share with other rows.

    ``rows`` has a unique ``id``, ``text`` and ``key``. The first table has
    ``id``, ``key`` and ``n_shingles``; the second ``id``, ``n_shingles`` and
    ``shared``, for rows in which enough shingles occur elsewhere.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def _messages(values: np.ndarray, owners: np.ndarray, by_owner: bool = False) -> pa.RecordBatch:
        """One row per receiving task, with all that it gets from here: hashes and the documents that hold them."""
        part = (mix(owners.view(np.uint64)) if by_owner else values) % np.uint64(parts)
        order = np.argsort(part.astype(np.int32), kind="stable")
        values, owners = values[order], owners[order]
        edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_pydict(
            {
                "part": pa.array(filled, pa.int32()),
                "hashes": pa.array([values[edges[p] : edges[p + 1]].tobytes() for p in filled], pa.binary()),
                "owners": pa.array([_runs(owners[edges[p] : edges[p + 1]]) for p in filled], pa.binary()),
            }
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, counts, held = [], [], [], 0

        def send():
            return _messages(np.concatenate(hashes), np.repeat(np.concatenate(ids), np.concatenate(counts)))

        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                piece = batch.slice(start, _TEXTS)
                sets = shingle_sets(words(piece.column(1)), size)
                ids.append(piece.column(0).to_numpy())
                hashes.append(sets.hashes)
                counts.append(np.diff(sets.bounds))
                held += len(sets.hashes)
                if held >= _GATHERED:
                    yield send()
                    ids, hashes, counts, held = [], [], [], 0
        if held:
            yield send()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners = _received(batches)
        for own in _quarters(hashes):
            values = hashes[own]
            order = np.argsort(values)
            values = values[order]
            same = values[1:] == values[:-1]
            found = np.flatnonzero(np.append(False, same) | np.append(same, False))
            if len(found):
                yield _messages(values[found], owners[own[order[found]]], by_owner=True)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners = _received(batches)
        for own in _quarters(mix(owners.view(np.uint64))):
            values, owner = hashes[own], owners[own]
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[: len(owner)]
            for k in range(0, len(first), 1000):
                ends = np.append(first[k + 1 : k + 1001], len(values))[: len(first[k : k + 1000])]
                shared = [values[a:b].tobytes() for a, b in zip(first[k : k + 1000], ends)]
                yield pa.RecordBatch.from_pydict({"id": owner[first[k : k + 1000]], "shared": pa.array(shared, pa.binary())})

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                piece = batch.slice(start, _TEXTS)
                count = np.diff(shingle_sets(words(piece.column(1)), size).bounds)
                columns = [piece.column(0), piece.column(2), pa.array(count, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "n_shingles"])

    counts = rows.select("id", "text", "key").mapInArrow(releasing(sizes), "id long, key long, n_shingles long")
    counted = stored(counts, "shingle-counts")
    message = "part int, hashes binary, owners binary"
    dealt = rows.select("id", "text").mapInArrow(releasing(deal), message).repartitionById(parts, "part")
    again = dealt.mapInArrow(releasing(repeated), message).repartitionById(parts, "part")
    found = again.mapInArrow(releasing(gathered), "id long, shared binary")
    likely = found.join(counted, "id").where(F.length("shared") * 100 >= F.col("n_shingles") * least * 8)
    return counted, likely.select("id", "n_shingles", "shared")


def _runs(values: np.ndarray) -> bytes:
    """Values and run lengths of an array with many equal neighbours."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(np.append(first, len(values)))
    return np.array([len(first)], "<i8").tobytes() + values[first].astype("<i8").tobytes() + lengths.astype("<u4").tobytes()


def _unruns(data: bytes) -> np.ndarray:
    count = int(np.frombuffer(data, "<i8", 1)[0])
    return np.repeat(np.frombuffer(data, "<i8", count, 8), np.frombuffer(data, "<u4", count, 8 + 8 * count))


def _received(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All hashes that a task was sent, and the document of each."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in batches:
        for h, o in zip(batch.column(1), batch.column(2)):
            hashes.append(np.frombuffer(h.as_buffer(), np.uint64))
            owners.append(_unruns(o.as_py()))
    values = np.concatenate(hashes)
    hashes.clear()
    return values, np.concatenate(owners)


def _quarters(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the keys in four groups by their first bits: what is sorted at once is small next to the data."""
    first = (keys >> np.uint64(62)).astype(np.uint8)
    for quarter in range(4):
        yield np.flatnonzero(first == quarter)


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Each hash flips one bit, so two sets differ in at least as many elements as their bitmaps in bits."""
    flips = np.bincount((hashes >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def link_tile(
    ids: np.ndarray, sizes: np.ndarray, shared: list[np.ndarray], least: int
) -> list[tuple[int, int]]:
    """Links that connect the documents of a tile just as all their links do; documents must ascend by size."""
    count = len(ids)
    group, links = np.arange(count), []
    bitmaps = np.array([_bitmap(s) for s in shared], np.uint64).reshape(count, BITMAP_WORDS)
    lengths = np.array([len(s) for s in shared], np.int64)
    for x in range(1, count):
        others = np.arange(np.searchsorted(sizes, _needed(sizes[x], least)), x)
        others = others[group[others] != group[x]]
        if not len(others):
            continue
        differ = np.bitwise_count(bitmaps[others] ^ bitmaps[x]).sum(axis=1, dtype=np.int64)
        most = np.minimum((lengths[others] + lengths[x] - differ) // 2, np.minimum(lengths[others], lengths[x]))
        near = most * (100 + least) >= least * (sizes[others] + sizes[x])
        others, most = others[near], most[near]
        for y in others[np.argsort(-most, kind="stable")].tolist():
            if group[y] == group[x]:
                continue
            common = len(np.intersect1d(shared[x], shared[y], True))
            if common * (100 + least) >= least * (sizes[x] + sizes[y]):
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[x]] = group[y]
    return links


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, least: int = 80
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    A text with fewer than ``size`` words is one shingle; null texts and texts
    without words have none and link to nothing, so their class is their own
    id. Links count through any number of other documents. ``key`` is an
    integer; every row is compared on its own, also if its id is null or
    repeated. The class of rows that only have null ids is null. Other columns
    are ignored.
    """
    rows = numbered(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "id")
    return linked_rows(rows, size, least).select(F.col("key").alias(key), "n_shingles", "component_id")


def linked_rows(rows: DataFrame, size: int = 5, least: int = 80) -> DataFrame:
    """Near-duplicates by row: ``id``, ``key``, ``n_shingles``, ``component_id`` and ``first``.

    ``rows`` has ``key``, ``text`` and an ``id`` as ``numbered`` gives it.
    ``first`` is the ``id`` of the one row that stands for the class: that with
    the smallest key.
    """
    counted, likely = shared_shingles(rows, size, least)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(1).to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in batch.column(2).to_pylist()]
            # Among its first shingles, as many as it can lack and one more, a set meets every set it links to.
            ahead = [s[: len(s) - _needed(int(n), least) + 1].view(np.int64) for s, n in zip(sets, counts)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0),
                    "n_shingles": batch.column(1),
                    "shared": batch.column(2),
                    "ahead": pa.array([a.tolist() for a in ahead], pa.list_(pa.int64())),
                }
            )

    columns = "id long, n_shingles long, shared binary, ahead array<long>"
    sets = stored(likely.mapInArrow(releasing(first_shingles), columns), "shared-shingles")
    # Two rows have equal sets when all their shingles are shared and the same.
    alike = F.when(F.length("shared") == 8 * F.col("n_shingles"), F.sha2("shared", 256)).otherwise(F.col("id").cast("string"))
    equal = stored(sets.select("id", alike.alias("alike")), "equal-sets")
    firsts = equal.groupBy("alike").agg(F.min("id").alias("first"))
    copies = equal.join(firsts, "alike").select(F.col("id").alias("a"), F.col("first").alias("b"))
    single = stored(sets.join(firsts.select(F.col("first").alias("id")), "id", "left_semi"), "distinct-sets")

    meeting = single.select("id", F.explode("ahead").alias("shingle"))
    lead = meeting.groupBy("shingle").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(meeting.join(lead, "shingle").select(F.col("id").alias("a"), "b"))

    # Bands of each group by size, then every pair of bands close enough in size.
    located = single.drop("ahead").join(groups.select(F.col("node").alias("id"), F.col("component").alias("family")), "id")
    banded = stored(_band(located), "size-bands")
    bands = banded.groupBy("family", "band").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    later = bands.select("family", F.col("band").alias("upper"), F.col("low").alias("upper_low"))
    tiles = bands.join(later, "family").where(
        (F.col("upper") >= F.col("band")) & (F.col("high") * 100 >= F.col("upper_low") * least)
    )
    lower = tiles.select("family", F.col("band").alias("lower"), "upper")
    members = (
        lower.select("family", "lower", "upper", F.col("lower").alias("band"))
        .union(lower.where("lower < upper").select("family", "lower", "upper", F.col("upper").alias("band")))
        .join(banded, ["family", "band"])
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_shingles", "id"])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shared"]]
        links = link_tile(rows["id"].to_numpy(), rows["n_shingles"].to_numpy(), sets, least)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = members.groupBy("family", "lower", "upper").applyInPandas(search, "a long, b long")
    classes = connected_components(links.union(copies)).withColumnRenamed("node", "id")
    # A missing key comes last.
    order = F.struct(F.col("key").isNull().alias("missing"), "key", "id")
    leads = classes.join(counted.select("id", "key"), "id").groupBy("component").agg(F.min(order).alias("lead"))
    named = classes.join(leads, "component").select("id", F.col("lead.key").alias("component_id"), F.col("lead.id").alias("first"))
    own = {"component_id": F.coalesce("component_id", "key"), "first": F.coalesce("first", "id")}
    return counted.join(named, "id", "left").withColumns(own).select("id", "key", "n_shingles", "component_id", "first")


def _band(located: DataFrame) -> DataFrame:
    """Number each group's size bands so that none has many more than BAND rows, without sorting a group in one task.

    Rows are counted by size; a band is a run of whole sizes, and sizes with
    more rows than a band are split further by id.
    """
    counts = located.groupBy("family", "n_shingles").agg(F.count("*").alias("n"))
    before = Window.partitionBy("family").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("family", "n_shingles", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(F.col("n") / BAND)))
    return located.join(firsts, ["family", "n_shingles"]).select(
        "family", "id", "n_shingles", "shared", (F.floor(F.col("first") / BAND) + inside).alias("band")
    )
