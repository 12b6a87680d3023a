"""Find benchmark items copied into documents, by SimHash fingerprints of item-sized windows.

A document is read through windows as long as an item. A window and an item
become a candidate when their 64-bit SimHash fingerprints differ in at most
``radius`` bits. To find all such pairs without comparing every window with
every item, fingerprints are cut into ``radius + 1`` blocks: two fingerprints
within the radius agree on at least one whole block. Candidates are kept if
the weighted similarity of their word shingles is high enough, computed
exactly. Windows that share no shingle with any item have similarity 0 and
are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folio.llm.wordhash import mix, words
from folio.llm.workers import releasing

SHINGLE = 5
# The items are held by every task; beyond this many bytes of text they are taken in several passes.
ITEM_BYTES = 64 << 20


class Items(NamedTuple):
    """Benchmark items prepared for matching; ``blocks`` maps (block number, its bits) to item places."""

    ids: list[int]
    words: list[np.ndarray]
    shingles: list[np.ndarray]
    prints: np.ndarray
    known: np.ndarray
    owners: np.ndarray
    blocks: dict[tuple[int, int], np.ndarray]
    cuts: np.ndarray


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """The hash of the shingle at every word; a text of fewer words is one shingle."""
    size = min(SHINGLE, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : len(out) + k])
    return out


def _fingerprint(hashes: np.ndarray) -> int:
    """SimHash of words: every bit takes the side that most of the words' hashes have."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view("<u8")[0])


def _prepare(ids: list[int], texts: pa.Array, radius: int) -> Items:
    found = words(texts)
    rows = [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    filled = [k for k, row in enumerate(rows) if len(row)]
    ids, rows = [ids[k] for k in filled], [rows[k] for k in filled]
    shingles = [_shingles(row) for row in rows]
    prints = np.array([_fingerprint(row) for row in rows], np.uint64)
    flat = np.concatenate([np.empty(0, np.uint64), *shingles])
    owners = np.repeat(np.arange(len(rows)), [len(s) for s in shingles])
    order = np.argsort(flat, kind="stable")
    cuts = np.linspace(0, 64, radius + 2).astype(int)
    blocks: dict[tuple[int, int], list[int]] = {}
    for place, value in enumerate(prints.tolist()):
        for k, part in enumerate(_parts(value, cuts)):
            blocks.setdefault((k, part), []).append(place)
    return Items(ids, rows, shingles, prints, flat[order], owners[order], {k: np.array(v) for k, v in blocks.items()}, cuts)


def _parts(value: int, cuts: np.ndarray) -> list[int]:
    return [(value >> int(a)) & ((1 << int(b - a)) - 1) for a, b in zip(cuts[:-1], cuts[1:])]


def _similarity(window: np.ndarray, item: np.ndarray) -> float:
    """Shared weight over total weight, a shingle weighing as often as it occurs."""
    a, n = np.unique(window, return_counts=True)
    b, m = np.unique(item, return_counts=True)
    _, i, j = np.intersect1d(a, b, True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (n.sum() + m.sum() - shared))


def _matches(hashes: np.ndarray, items: Items, radius: int, least: float) -> dict[int, tuple[float, int, int]]:
    """By item place: its best similarity in this text and the window's first word and word count."""
    best: dict[int, tuple[float, int, int]] = {}
    spots = _shingles(hashes)
    at = np.searchsorted(items.known, spots)
    hits = np.flatnonzero(items.known[np.minimum(at, len(items.known) - 1)] == spots)
    if not len(hits):
        return best
    # Each item size once: windows that hold a known shingle, at every offset that can still reach the similarity.
    ends = np.searchsorted(items.known, spots[hits], side="right")
    sizes = np.unique([len(items.words[o]) for a, b in zip(at[hits], ends) for o in items.owners[a:b]])
    seen = np.zeros(len(spots) + 1, np.int64)
    seen[1:] = np.cumsum(np.isin(np.arange(len(spots)), hits))
    for size in sizes.tolist():
        size = min(size, len(hashes))
        room = max(1, size - SHINGLE + 1)
        starts = np.arange(max(1, len(hashes) - size + 1))
        held = seen[np.minimum(starts + room, len(spots))] - seen[starts]
        # A window whose known shingles weigh less than the least similarity cannot reach it.
        for start in starts[held >= max(1, least * room)].tolist():
            value = _fingerprint(hashes[start : start + size])
            near = {p for k, part in enumerate(_parts(value, items.cuts)) for p in items.blocks.get((k, part), ())}
            for place in near:
                if (int(items.prints[place]) ^ value).bit_count() <= radius:
                    got = _similarity(spots[start : start + room], items.shingles[place])
                    if got >= least and got > best.get(place, (0,))[0]:
                        best[place] = (got, start, size)
    return best


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    radius: int = 15,
    least: float = 0.8,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of each item found in each document.

    An item that occurs several times in a document is reported once, at its
    most similar window. Words are compared without case, and a text of
    fewer than five words is a single shingle. Null and empty texts and items
    match nothing. Items are read in passes of a bounded size, each broadcast
    to all tasks; a usual benchmark is one pass.
    """
    column, kind = f"`{key}`", docs.schema[key].dataType.simpleString()
    schema = f"{column} {kind}, item_id long, similarity double, first_word int, n_words int"
    rows = docs.select(key, text)

    def search(prepared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = prepared.value
            for batch in batches:
                found = words(batch.column(1))
                out = [
                    (row, items.ids[place], *match)
                    for row, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:]))
                    if b > a and items.ids
                    for place, match in _matches(found.hashes[a:b], items, radius, least).items()
                ]
                at, ids, got, first, count = zip(*out) if out else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at, pa.int64())),
                        pa.array(ids, pa.int64()),
                        pa.array(got, pa.float64()),
                        pa.array(first, pa.int32()),
                        pa.array(count, pa.int32()),
                    ],
                    [key, "item_id", "similarity", "first_word", "n_words"],
                )

        return find

    result = None
    for ids, texts in _passes(benchmark.select(item_key, item_text)):
        prepared = docs.sparkSession.sparkContext.broadcast(_prepare(ids, pa.array(texts, pa.string()), radius))
        part = rows.mapInArrow(releasing(search(prepared)), schema)
        result = part if result is None else result.unionByName(part)
    return result


def _passes(items: DataFrame) -> Iterator[tuple[list[int], list[str | None]]]:
    """The items in groups of at most ITEM_BYTES of text; one empty group if there are none."""
    ids, texts, size, any_ = [], [], 0, False
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= ITEM_BYTES:
            yield ids, texts
            ids, texts, size, any_ = [], [], 0, True
    if ids or not any_:
        yield ids, texts
