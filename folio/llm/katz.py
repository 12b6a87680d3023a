"""A Katz back-off model of word pairs, and the log probability it gives to texts.

A text is its words followed by an end token. Counts up to five are reduced
by Good-Turing discounts; what that frees goes to pairs that were not seen,
in proportion to the single words' probabilities. The weight that brings a
history's unseen pairs to exactly the freed mass is computed from all pairs
seen after it, so the probabilities after every history add up to one. One
further event per history stays reserved for unseen words, so no weight is 0.

Texts are held in chunks of about two million tokens, as codes into the
chunk's own word list. A chunk asks about each of its different words and
pairs once: hashes are dealt evenly to tasks that add up the counts of all
chunks and answer in the order asked. So a word or pair is never a hot key,
however common it is, and what moves is a few bytes per different pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored
from folio.llm.wordhash import mix, words

# Counts above this are reliable and keep their value.
RELIABLE = 5
# Tokens in a chunk, and about how many are counted by one task.
CHUNK_TOKENS = 1 << 21
TASK_TOKENS = 1 << 23

# Places of two marks in every chunk's word list, and their made-up hashes.
BEGIN, END = 0, 1
_MARKS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
# What a chunk asks about: counts of words, counts of pairs, weights of histories.
WORD, PAIR, HISTORY = 0, 1, 2


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors by count, from 0 (unused) to RELIABLE; entry r is how many have count r.

    Where too few counts are known for the estimate to lie between 0 and 1,
    half an occurrence is taken off instead.
    """
    n = count_of_counts
    last = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    out = np.zeros(RELIABLE + 1)
    for r in range(1, RELIABLE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


class Totals(NamedTuple):
    """What the probabilities need to know of all counts together."""

    tokens: int
    types: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    # Probability of any word that was never seen.
    unknown: float

    def word_probability(self, seen: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, discounted(seen, self.word_factors) / (self.tokens + 1), self.unknown)


def discounted(seen: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after their discount."""
    return seen * np.where(seen <= RELIABLE, factors[np.minimum(seen, RELIABLE)], 1.0)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second bytes, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def chunk_texts(docs: DataFrame, learn: Column, key: str, text: str) -> DataFrame:
    """Texts as codes into their chunk's word list, most frequent word first, about two million tokens to a row."""
    kind = docs.schema[key].dataType.simpleString()

    def chunk(number: int, keys: list, learned: list, counts: list, hashes: list) -> pa.RecordBatch:
        found, code, often = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32) + len(_MARKS)
        keys = pa.concat_arrays(keys)
        row = {
            "chunk": pa.array([number], pa.int64()),
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            "learned": pa.array([_pack(np.concatenate(learned))]),
            "lengths": pa.array([_pack(np.concatenate(counts))]),
            "words": pa.array([np.append(_MARKS, found[order]).tobytes()]),
            "codes": pa.array([_pack(place[code])]),
            "tokens": pa.array([len(code) + len(keys)], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(row)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, tokens = ([], [], [], []), 0
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = words(batch.column(2))
                learned = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
                for part, value in zip(held, (batch.column(0), learned, np.diff(found.bounds), found.hashes)):
                    part.append(value)
                tokens += len(found.hashes) + batch.num_rows
                if tokens >= CHUNK_TOKENS:
                    yield chunk(number, *held)
                    number, held, tokens = number + 1, ([], [], [], []), 0
        if tokens:
            yield chunk(number, *held)

    schema = f"chunk long, keys array<{kind}>, learned binary, lengths binary, words binary, codes binary, tokens long"
    return docs.select(F.col(key), learn, F.col(text)).mapInArrow(gather, schema)


class Chunk:
    """The tokens of a stored chunk, its different pairs, and the order in which it asks about them."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.words = np.frombuffer(row["words"], np.uint64)
        lengths, codes = _unpack(row["lengths"], np.int64), _unpack(row["codes"], np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        self.word = np.insert(codes, ends, END)
        before = np.roll(self.word, 1)
        before[ends - lengths + np.arange(len(lengths))] = BEGIN
        self.row = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.learned = _unpack(row["learned"], np.bool_)[self.row]
        pairs, self.pair = np.unique(before << 32 | self.word, return_inverse=True)
        self.history, self.next = pairs >> 32, pairs & 0xFFFFFFFF
        self.pair_hashes = mix(self.words[self.history] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.next])

    def hashes(self, kind: int) -> np.ndarray:
        return self.pair_hashes if kind == PAIR else self.words

    def questions(self, kind: int, parts: int, **values: np.ndarray) -> pa.RecordBatch:
        """One row for each task that answers, with the hashes it is responsible for and their values."""
        hashes = self.hashes(kind)
        order = np.argsort(hashes)
        hashes = hashes[order]
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        spans = list(zip(first, np.append(first[1:], len(part))))
        row = {
            "part": pa.array(part[first], pa.int32()),
            "chunk": pa.array([self.number] * len(first), pa.int64()),
            "kind": pa.array([kind] * len(first), pa.int32()),
            "hashes": pa.array([_pack_sorted(hashes[a:b]) for a, b in spans], pa.binary()),
        }
        for name, value in values.items():
            value = value[order]
            row[name] = pa.array([_pack(value[a:b]) for a, b in spans], pa.binary())
        return pa.RecordBatch.from_pydict(row)

    def answers(self, rows: list[dict], kind: int, name: str, dtype: type) -> np.ndarray:
        """What the tasks answered, in the order of the chunk's own words or pairs."""
        parts = sorted((r["part"], r[name]) for r in rows if r["kind"] == kind)
        order = np.argsort(self.hashes(kind))
        out = np.empty(len(order), dtype)
        out[order] = np.concatenate([_unpack(data, dtype) for _, data in parts])
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries, one at a time; ``keys`` stays an Arrow array."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {
                name: column[k].values if name == "keys" else column[k].as_py()
                for name, column in zip(batch.schema.names, batch.columns)
            }


def count_words_and_pairs(chunks: DataFrame, parts: int) -> DataFrame:
    """The counts of every chunk's words and pairs in all learned texts, and how often each count occurs.

    Rows with a ``chunk`` answer it: ``seen`` holds counts, ``first`` marks the
    one chunk that stands for a word or pair in sums over different ones. Rows
    without carry ``totals``: how many words or pairs have count 0 (unused) to
    RELIABLE + 1, then the sum of all counts and the number above 0.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            for kind, codes, size in ((WORD, chunk.word, len(chunk.words)), (PAIR, chunk.pair, len(chunk.history))):
                yield chunk.questions(kind, parts, n=np.bincount(codes[chunk.learned], minlength=size))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {WORD: [], PAIR: []}
        for row in _rows(batches):
            asked[row["kind"]].append((row["part"], row["chunk"], _unpack_sorted(row["hashes"]), _unpack(row["n"], np.int64)))
        for kind, rows in asked.items():
            if not rows:
                continue
            found, at, which = np.unique(np.concatenate([r[2] for r in rows]), return_index=True, return_inverse=True)
            seen = np.bincount(which, np.concatenate([r[3] for r in rows])).astype(np.int64)
            first = np.zeros(len(which), bool)
            first[at] = True
            often = np.bincount(seen[seen <= RELIABLE + 1], minlength=RELIABLE + 2)
            edges = np.cumsum([0] + [len(r[2]) for r in rows])
            spans = list(zip(edges[:-1], edges[1:]))
            answer = {
                "part": pa.array([r[0] for r in rows] + [None], pa.int32()),
                "chunk": pa.array([r[1] for r in rows] + [None], pa.int64()),
                "kind": pa.array([kind] * (len(rows) + 1), pa.int32()),
                "seen": pa.array([_pack(seen[which[a:b]]) for a, b in spans] + [None], pa.binary()),
                "first": pa.array([_pack(first[a:b]) for a, b in spans] + [None], pa.binary()),
                "totals": pa.array([None] * len(rows) + [[*often, seen.sum(), (seen > 0).sum()]], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(answer)

    asked = chunks.mapInArrow(ask, "part int, chunk long, kind int, hashes binary, n binary")
    answer = "part int, chunk long, kind int, seen binary, first binary, totals array<long>"
    return asked.repartitionById(parts, "part").mapInArrow(add, answer)


def read_totals(counts: DataFrame) -> Totals:
    """Add up the totals that every counting task left."""
    rows = counts.where("chunk is null").select("kind", F.posexplode("totals")).groupBy("kind", "pos").agg(F.sum("col"))
    found = np.zeros((2, RELIABLE + 4), np.int64)
    for kind, place, total in rows.collect():
        found[kind, place] = total
    tokens, types = (int(n) for n in found[WORD, -2:])
    factors = discounts(found[WORD])
    few = np.arange(RELIABLE + 1)
    freed = float((found[WORD, : RELIABLE + 1] * few * (1 - factors)).sum())
    # Words never seen share what the discounts freed, and one event more.
    return Totals(tokens, types, factors, discounts(found[PAIR]), (freed + 1) / (tokens + 1))


def weigh_histories(counted: DataFrame, totals: Totals, parts: int) -> DataFrame:
    """The log10 back-off weight of every history, for each chunk that has it.

    A pair held by several chunks enters the sums of its history once.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            seen = chunk.answers(row["answers"], WORD, "seen", np.int64)
            pair_seen = chunk.answers(row["answers"], PAIR, "seen", np.int64)
            mine = chunk.answers(row["answers"], PAIR, "first", np.bool_) & (pair_seen > 0)
            history = chunk.history[mine]
            used = np.bincount(history, discounted(pair_seen[mine], totals.pair_factors), len(seen))
            covered = np.bincount(history, totals.word_probability(seen)[chunk.next[mine]], len(seen))
            yield chunk.questions(HISTORY, parts, events=events(seen), used=used, covered=covered)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (r["part"], r["chunk"], _unpack_sorted(r["hashes"]), _unpack(r["events"], np.int64))
            + (_unpack(r["used"], np.float64), _unpack(r["covered"], np.float64))
            for r in _rows(batches)
        ]
        if not rows:
            return
        _, at, which = np.unique(np.concatenate([r[2] for r in rows]), return_index=True, return_inverse=True)
        total, used, covered = (np.concatenate([r[k] for r in rows]) for k in (3, 4, 5))
        free = 1 - np.bincount(which, used) / total[at]
        weight = np.log10(free / np.maximum(1 - np.bincount(which, covered), totals.unknown))[which]
        edges = np.cumsum([0] + [len(r[2]) for r in rows])
        answer = {
            "part": pa.array([r[0] for r in rows], pa.int32()),
            "chunk": pa.array([r[1] for r in rows], pa.int64()),
            "kind": pa.array([HISTORY] * len(rows), pa.int32()),
            "weight": pa.array([_pack(weight[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
        }
        yield pa.RecordBatch.from_pydict(answer)

    question = "part int, chunk long, kind int, hashes binary, events binary, used binary, covered binary"
    asked = counted.mapInArrow(ask, question).repartitionById(parts, "part")
    return asked.mapInArrow(weigh, "part int, chunk long, kind int, weight binary")


def events(seen: np.ndarray) -> np.ndarray:
    """What can follow each word of a chunk's list: every time it was seen, and one event more."""
    out = seen + 1
    # A text begins as often as one ends.
    out[BEGIN] = seen[END] + 1
    return out


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Give each chunk the answers to all that it asked."""
    fields = [c for c in answers.columns if c != "chunk"]
    gathered = answers.where("chunk is not null").groupBy("chunk").agg(F.collect_list(F.struct(*fields)).alias("answers"))
    return chunks.join(gathered, "chunk")


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` holds and score every row.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, one row for each of ``docs``. ``score`` is the
    model's log10 probability of the text and ``base_score`` that of single
    words with one added to every count. A pair that was seen takes its own
    probability; another backs off to the single word's, times its history's
    weight. A null text is an end token alone, a null in ``learn`` is false,
    and with nothing learned no word is known.
    """
    kind = docs.schema[key].dataType.simpleString()
    chunks = stored(chunk_texts(docs, learn, key, text), "text-chunks")
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, tokens // TASK_TOKENS)
    counts = stored(count_words_and_pairs(chunks, parts), "pair-counts")
    totals = read_totals(counts)
    counts = counts.drop("totals")
    weights = stored(weigh_histories(with_answers(chunks, counts), totals, parts), "history-weights")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk, answers = Chunk(row), row["answers"]
            seen = chunk.answers(answers, WORD, "seen", np.int64)
            pair_seen = chunk.answers(answers, PAIR, "seen", np.int64)
            weight = chunk.answers(answers, HISTORY, "weight", np.float64)
            backed = weight[chunk.history] + np.log10(totals.word_probability(seen))[chunk.next]
            own = discounted(np.maximum(pair_seen, 1), totals.pair_factors) / events(seen)[chunk.history]
            logp = np.where(pair_seen > 0, np.log10(own), backed)
            base = np.log10((seen + 1) / (totals.tokens + totals.types + 1))
            count = len(row["keys"])
            yield pa.RecordBatch.from_arrays(
                [
                    row["keys"],
                    pa.array(np.bincount(chunk.row, minlength=count), pa.int64()),
                    pa.array(np.bincount(chunk.row, seen[chunk.word] > 0, count).astype(np.int64)),
                    pa.array(np.full(count, totals.tokens), pa.int64()),
                    pa.array(np.bincount(chunk.row, base[chunk.word], count)),
                    pa.array(np.bincount(chunk.row, logp[chunk.pair], count)),
                ],
                [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    answers = counts.drop("first").unionByName(weights, allowMissingColumns=True)
    schema = f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_answers(chunks, answers).mapInArrow(score, schema)
