"""Token-id files: Simple-8b words with per-block offsets, written and read by Spark.

A file is a row of sections, each followed by eight marker bytes. A section
holds whole documents and starts with 64-bit little-endian numbers::

    magic, documents, ids, blocks, words                    (5 numbers)
    document ids (signed)                                   (one per document)
    ids in each document                                    (one per document)
    first word of each block                                (one per block)
    packed words                                            (one per word)

Ids are cut into blocks of 1024. Each packed word holds a selector in its
top four bits and as many ids as fit below, all with the same width. Since
every block starts at a known word, blocks are packed and unpacked side by
side with numpy. Selector 0 is the escape: the next word is one id as it is,
for ids of more than 60 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.storage import MISSING

BLOCK = 1024
MAGIC = int.from_bytes(b"TOKENS8B", "little")
MARKER = "\n#8B-END\n"[:8]
# By selector: how many ids a word holds and the width of each in bits.
HELD = np.array([1, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_BIT_LENGTH = np.frexp(np.arange(1 << 17, dtype=float))[1].astype(np.uint8)
# Ids in a section before the next document starts another one.
SECTION_IDS = 1 << 20


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids into words; also the first word of every block."""
    ids = ids.astype(np.uint64, copy=False)
    blocks = -(-len(ids) // BLOCK)
    # Room behind each block lets its last word look past the end, where everything fits.
    wide = np.zeros((blocks, BLOCK + 240), np.uint64)
    full = len(ids) // BLOCK
    wide[:full, :BLOCK] = ids[: full * BLOCK].reshape(full, BLOCK)
    if full < blocks:
        wide[full, : len(ids) - full * BLOCK] = ids[full * BLOCK :]
    bits = _BIT_LENGTH[wide] if ids.max(initial=0) < len(_BIT_LENGTH) else np.frexp(wide.astype(float))[1].astype(np.uint8)
    # Widen a window over the ids step by step; a word holds the most ids whose widest one still fits.
    choice, widest, seen = np.zeros((blocks, BLOCK), np.uint8), bits[:, :BLOCK].copy(), 1
    for selector in range(15, 0, -1):
        while seen < HELD[selector]:
            np.maximum(widest, bits[:, seen : seen + BLOCK], out=widest)
            seen += 1
        fits = widest <= WIDTH[selector]
        if not fits.any():
            break
        choice[fits] = selector
    at, active, heads = np.zeros(blocks, np.int64), np.arange(blocks), np.zeros((blocks, BLOCK), bool)
    lengths = np.full(blocks, BLOCK)
    if full < blocks:
        lengths[-1] = len(ids) - full * BLOCK
    while len(active):
        here = at[active]
        heads[active, here] = True
        at[active] = here + HELD[choice[active, here]]
        active = active[at[active] < lengths[active]]
    place = np.flatnonzero(heads)
    row = place // BLOCK
    selector, flat = choice.ravel()[place], wide.ravel()
    # Where each word's first id is among the rows with room behind them.
    place += row * (wide.shape[1] - BLOCK)
    words = selector.astype(np.uint64) << np.uint64(60)
    for kind in range(2, 16):
        own = np.flatnonzero(selector == kind)
        if len(own):
            start, packed = place[own], words[own]
            for k in range(HELD[kind]):
                packed |= flat[start + k] << np.uint64(k * WIDTH[kind])
            words[own] = packed
    escaped = np.flatnonzero(selector == 0)
    first = np.searchsorted(row, np.arange(blocks))
    if not len(escaped):
        return words, first
    first += np.searchsorted(escaped, first)
    return np.insert(words, escaped + 1, flat[place[escaped]]), first


def unpack(words: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of packed words."""
    plain = np.ones(len(words), bool)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A word is raw when the one before it is an escape that is not raw itself.
    for at in np.flatnonzero(selector == 0):
        if plain[at]:
            plain[at + 1] = False
    heads = np.flatnonzero(plain)
    kinds = selector[heads]
    held = HELD[kinds]
    ends = np.cumsum(held)
    # A block's last word may hold more places than the block has ids left.
    block = np.searchsorted(first, heads, side="right") - 1
    before = np.append(0, ends)[np.searchsorted(heads, first)]
    places = block * BLOCK + (ends - held) - before[block]
    out = np.zeros(len(first) * BLOCK + 240, np.uint64)
    # Ascending blocks may run over into the next one; only zeros do, and the next block overwrites them.
    for kind in range(2, 16):
        own = np.flatnonzero(kinds == kind)
        value, mask = words[heads[own]], np.uint64((1 << int(WIDTH[kind])) - 1)
        limit = (block[own] + 1) * BLOCK
        for k in range(HELD[kind]):
            inside = places[own] + k < limit
            out[places[own][inside] + k] = (value[inside] >> np.uint64(k * WIDTH[kind])) & mask
    own = np.flatnonzero(kinds == 0)
    out[places[own]] = words[heads[own] + 1]
    return out[:count]


def _section(docs: list[int], ids: list[bytes]) -> bytes:
    flat = np.frombuffer(b"".join(ids), "<u4")
    words, first = pack(flat)
    head = np.array([MAGIC, len(docs), len(flat), len(first), len(words)], "<u8")
    sizes = np.array([len(i) // 4 for i in ids], "<i8")
    return b"".join(
        [head.tobytes(), np.array(docs, "<i8").tobytes(), sizes.tobytes(), first.astype("<i8").tobytes(), words.astype("<u8").tobytes()]
    )


def write_token_files(
    docs: DataFrame, path: str, to_ids: Callable[[], Callable[[str | None], bytes]], key: str = "doc_id", text: str = "text"
) -> None:
    """Write every document's token ids as files under ``path``.

    Each task calls ``to_ids`` once for its function from a text to its ids
    (little-endian, 32 bits). Documents are written in the row order of
    ``docs``; sort it first for a global order. ``key`` is an integer and may
    be null or repeated. An empty input writes no section.
    """

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = to_ids()
        docs, parts, size = [], [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                parts.append(encode(value.as_py()))
                size += len(parts[-1]) // 4
                if size >= SECTION_IDS:
                    yield pa.RecordBatch.from_pydict({"value": [_section(docs, parts)]})
                    docs, parts, size = [], [], 0
        if docs:
            yield pa.RecordBatch.from_pydict({"value": [_section(docs, parts)]})

    # The text writer puts the bytes of a string into the file as they are, with Spark's commit protocol.
    packed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(MISSING)), text).mapInArrow(sections, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", MARKER).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token-id files back: ``doc_id``, ``start`` (ids of all documents before it) and binary ``ids``.

    Files count in name order, which is the order they were written in.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, start = content.as_buffer(), 0, 0
                while at < data.size:
                    magic, docs, count, blocks, words = (int(x) for x in np.frombuffer(data, "<u8", 5, at))
                    if magic != MAGIC:
                        raise ValueError(f"{name} is not a token-id file at byte {at}")
                    at += 40
                    numbers = np.frombuffer(data, "<i8", 2 * docs + blocks, at)
                    at += 8 * len(numbers)
                    flat = unpack(np.frombuffer(data, "<u8", words, at), numbers[2 * docs :], count).astype("<u4")
                    at += 8 * words + len(MARKER)
                    ends = np.cumsum(numbers[docs : 2 * docs])
                    begins = ends - numbers[docs : 2 * docs]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": pa.array([name] * docs, pa.string()),
                            "doc_id": numbers[:docs],
                            "start": start + begins,
                            "ids": pa.array([flat[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                        }
                    )
                    start += count

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, total = content.as_buffer(), 0, 0
                while at < data.size:
                    _, docs, count, blocks, words = (int(x) for x in np.frombuffer(data, "<u8", 5, at))
                    at += 8 * (5 + 2 * docs + blocks + words) + len(MARKER)
                    total += count
                yield pa.RecordBatch.from_pydict({"file": [name], "total": [total]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per file.
    offsets = files.mapInArrow(totals, "file string, total long").select(
        "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    found = files.mapInArrow(documents, "file string, doc_id long, start long, ids binary")
    doc_id = F.when(F.col("doc_id") != MISSING, F.col("doc_id")).alias("doc_id")
    return found.join(F.broadcast(offsets), "file").select(doc_id, (F.col("start") + F.col("before")).alias("start"), "ids")
