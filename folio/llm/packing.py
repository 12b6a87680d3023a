"""Best-fit packing of token sequences, from a configuration linear program over their lengths.

How pieces share sequences depends only on how many pieces of each length
there are. That histogram has at most ``capacity`` entries, so the driver
plans on it whatever the size of the corpus: a list of patterns (lengths
that share one sequence) and how often each is used. Spark then numbers the
pieces of each length and looks up every piece's place by its number.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import stored


class Slots(NamedTuple):
    """Runs of places: pieces ``first``, ``first + 1``, … of ``length`` go to sequences ``sequence``, … at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def cut_pieces(tokens: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """Cut binary 32-bit ids into pieces of ``capacity``; only longer rows are cut.

    Replaces ``ids`` by the piece's own and adds ``piece`` (from 0), ``start``
    (the row's ids before it) and ``length``. A row without ids gives no piece.
    """
    count = (F.length(ids) / 4).cast("long")
    numbers = F.expr(f"sequence(0, cast((length(`{ids}`) / 4 - 1) / {capacity} as int))")
    rows = tokens.where(F.length(ids) > 0).withColumn("piece", F.explode(numbers))
    start = F.col("piece").cast("long") * capacity
    return rows.select(
        *(c for c in tokens.columns if c not in (ids, "piece", "start", "length")),
        "piece",
        start.alias("start"),
        F.least(count - start, F.lit(capacity).cast("long")).alias("length"),
        F.substring(ids, F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity)).alias(ids),
    )


def _best_pieces(value: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: for each room up to ``capacity``, the first of the pieces that fill it with most total value."""
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        total = value[: upto[room]] + best[room - sizes[: upto[room]]]
        taken[room] = k = total.argmax()
        best[room] = total[k]
    return taken


def _best_pattern(value: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of ``sizes`` within ``capacity`` of most total value."""
    taken = _best_pieces(value, sizes, capacity)
    pattern, room = [], capacity
    while room >= sizes[0]:
        pattern.append(taken[room])
        room -= sizes[taken[room]]
    return np.array(pattern)


def fractional_patterns(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int, rate: float = 0.2
) -> dict[tuple[int, ...], float]:
    """Solve the configuration linear program by multiplicative weights: how often to use each pattern, as a fraction.

    A pattern is a tuple of places in ``sizes``, which ascend. The program asks
    for the fewest patterns that cover the counts. Its dual price of a length
    starts at the share of a sequence it fills. Each round prices one pattern
    by dynamic programming and uses it for half of what is left of its scarcest
    length; the prices of its lengths then fall by a constant factor for the
    share of their count just covered. No count is ever exceeded.
    """
    left = counts.astype(float)
    # Long pieces are harder to place: their higher price places them first.
    price = sizes / capacity * (1 + 0.5 * sizes / capacity)
    amounts: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        open_ = np.flatnonzero(left >= 1)
        if len(open_) < 2:
            break
        pattern = np.sort(open_[_best_pattern(price[open_], sizes[open_], capacity)])[::-1]
        kinds, uses = np.unique(pattern, return_counts=True)
        amount = (left[kinds] / uses).min() / 2
        left[kinds] -= uses * amount
        price[kinds] *= (1 - rate) ** (uses * amount / counts[kinds])
        key = tuple(pattern.tolist())
        amounts[key] = amounts.get(key, 0.0) + amount
    return amounts


def plan_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int | None = None
) -> list[tuple[list[int], int]]:
    """Choose patterns of lengths and how often to use each, covering every count exactly.

    The fractional solution of the linear program is rounded down once, and
    what that leaves over, which is most pieces where lengths are many and
    counts small, goes by the program's prices in whole patterns without a gap.
    The few pieces that then fill no sequence go by best fit, longest first.
    By default there are more rounds the smaller ``capacity`` is, since each
    costs less.
    """
    order = np.argsort(lengths)
    sizes, left = np.asarray(lengths, np.int64)[order], np.asarray(counts, np.int64)[order]
    plan = []
    for pattern, amount in fractional_patterns(sizes, left, capacity, rounds or max(100, 400_000 // capacity)).items():
        if amount >= 1:
            left = left - int(amount) * np.bincount(pattern, minlength=len(sizes))
            plan.append((sizes[list(pattern)].tolist(), int(amount)))
    full, left = full_patterns(sizes, left, capacity)
    return plan + full + _best_fit(sizes, left, capacity)


def full_patterns(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, rate: float = 0.2
) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Use patterns of the best price that fill ``capacity`` to the last place, until there are none; also return what is left.

    Each round prices all lengths by one knapsack table. Then every length,
    longest first, gets the best pattern around it, used for half of what its
    scarcest length has left, or once. Where the table asks for a length that
    is used up, the longest that fits takes its place. The price of a length
    falls with the share of its count that the round covered. ``sizes`` ascend.
    """
    left, plan, found = counts.copy(), [], True
    price = sizes / capacity * (1 + 0.5 * sizes / capacity)
    while found and left.any():
        open_ = np.flatnonzero(left)
        lengths, spare = sizes[open_].tolist(), left[open_].tolist()
        taken = _best_pieces(price[open_], sizes[open_], capacity).tolist()
        found = False
        for lead in reversed(range(len(open_))):
            uses, pattern, room, piece = {}, [], capacity, lead if spare[lead] else -1
            while piece >= 0:
                uses[piece] = uses.get(piece, 0) + 1
                pattern.append(lengths[piece])
                room -= lengths[piece]
                piece = taken[room] if room >= lengths[0] else -1
                if piece >= 0 and uses.get(piece, 0) == spare[piece]:
                    piece = bisect_right(lengths, room) - 1
                    while piece >= 0 and uses.get(piece, 0) == spare[piece]:
                        piece -= 1
            if room:
                continue
            times = max(1, min(spare[k] // n for k, n in uses.items()) // 2)
            for k, n in uses.items():
                spare[k] -= n * times
            plan.append((pattern, times))
            found = True
        price[open_] *= (1 - rate) ** ((left[open_] - spare) / counts[open_])
        left[open_] = spare
    return plan, left


def _best_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best fit, longest first, for whole runs of equal lengths at once."""
    left, plan = left.copy(), []
    last = len(sizes) - 1
    while True:
        while last >= 0 and left[last] == 0:
            last -= 1
        if last < 0:
            return plan
        room, pattern, times = capacity, [], int(left[last])
        spare = left.copy()
        at = last
        while room >= sizes[0]:
            at = min(at, int(np.searchsorted(sizes, room, side="right")) - 1)
            while at >= 0 and spare[at] == 0:
                at -= 1
            if at < 0:
                break
            spare[at] -= 1
            room -= sizes[at]
            pattern.append(at)
        kinds, uses = np.unique(pattern, return_counts=True)
        times = int((left[kinds] // uses).min())
        left[kinds] -= uses * times
        plan.append((sizes[pattern].tolist(), times))


def lay_out(plan: list[tuple[list[int], int]]) -> Slots:
    """Turn patterns into runs of places, numbering each length's pieces from 0."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for size in pattern:
            first = used.get(size, 0)
            runs.append((size, first, sequence, offset))
            used[size] = first + times
            offset += size
        sequence += times
    runs.sort()
    return Slots(*np.array(runs, np.int64).reshape(-1, 4).T)


def pack_pieces(pieces: DataFrame, capacity: int, key: list[str], length: str = "length") -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``length`` must be an integer from 1 to ``capacity`` in every row; ``key``
    orders pieces of equal length, and repeated keys are separate pieces. All
    columns of ``pieces`` pass through except ones named like the two added.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    kept = stored(pieces.drop("sequence_id", "offset").withColumn("_bucket", bucket), "pieces")
    sizes = stored(kept.groupBy(length, "_bucket").agg(F.count("*").alias("_n")), "piece-counts")
    histogram = sizes.groupBy(length).agg(F.sum("_n").alias("n")).collect()
    lengths, counts = np.array([tuple(row) for row in histogram], np.int64).reshape(-1, 2).T
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    slots = pieces.sparkSession.sparkContext.broadcast(lay_out(plan_patterns(lengths, counts, capacity)))

    # A piece's number among those of its length: its bucket's first number plus its rank in the bucket,
    # so pieces that all have one length are still numbered by many tasks.
    before = Window.partitionBy(length).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(length, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    rank = F.row_number().over(Window.partitionBy(length, "_bucket").orderBy(*key))
    numbered = (
        kept.withColumn("_rank", rank)
        .join(firsts, [length, "_bucket"])
        .withColumn("_number", F.col("_first") + F.col("_rank") - 1)
        .select(*(c for c in kept.columns if c != "_bucket"), "_number")
    )
    fields = [f for f in numbered.schema.fields if f.name != "_number"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "sequence_id long, offset long"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = slots.value
        marks = (runs.length << 44) + runs.first
        for batch in batches:
            number = batch.column("_number").to_numpy()
            size = batch.column(length).to_numpy().astype(np.int64)
            run = np.searchsorted(marks, (size << 44) + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(f.name) for f in fields),
                    pa.array(runs.sequence[run] + number - runs.first[run]),
                    pa.array(runs.offset[run]),
                ],
                [*(f.name for f in fields), "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, schema)
