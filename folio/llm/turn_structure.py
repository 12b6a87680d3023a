"""Repair the structure of conversations by the cheapest edits, with tables for whole blocks of turns.

A sound conversation has at most one system turn, at the start, and then
pairs of a user and an assistant turn. Turns that are blank or repeat an
earlier one must go; turns cut off in mid-sentence cost extra if they stay.

What the rest of a conversation costs from each state of this small automaton
is a vector of four numbers. Less their minimum, only a few different vectors
exist. So the step across any block of four turns, from the vector behind it
to the one before it, is looked up in a table made once, as in the method of
the Four Russians. Turns are passed from last to first by such steps. Then
blocks are opened again in the other direction, where the exact costs of
going on are known and the least of equally cheap edits can be taken at once.

Long conversations are cut into parts. A part gives what it does to every
possible vector and state, which is a short list; those lists, never the
turns, are brought together to find where each part starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.merkle import row_digest
from folio.llm.ranking import ranked
from folio.llm.storage import stored

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# What ending in each state costs: the empty turns that are still missing.
END = (0, 2 * INSERT, INSERT, 0)
# A turn is one digit: twice its role's number, one more if cut off, or one of the last two.
KINDS = ("user", "assistant", "system", "other")
MUST_GO, NO_TURN = 8, 9
# Turns in a block, and turns in a part of a long conversation (a multiple of it).
BLOCK, PART = 4, 4096
_SPACE = " \t\n\x0b\x0c\r"


def _ways(turn: int, state: int) -> list[tuple[str, int, int]]:
    """How a turn can be handled in a state: letter, cost and next state, letters ascending."""
    ways = [("D", DELETE, state)]
    if turn != MUST_GO:
        role, extra = KINDS[turn // 2], TRUNCATED * (turn % 2)
        if role == ROLES[FOLLOWING[state]]:
            ways.append(("K", extra, FOLLOWING[state]))
        elif role == "system" and state == START:
            ways.append(("K", extra, SYSTEM))
        ways.append(("R", REROLE + extra, FOLLOWING[state]))
    return ways


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of going on from each state before a turn, from that after it."""
    if turn == NO_TURN:
        return after
    costs = [min(cost + after[to] for _, cost, to in _ways(turn, state)) for state in range(4)]
    # Twice, since an inserted turn may need another one.
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[FOLLOWING[s]]) for s in range(4)]
    return tuple(costs)


@lru_cache(maxsize=1)
def block_table() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]]]:
    """All vectors less their minimum, and for each and every block the vector before it and the cost added."""
    vectors, steps = [END], []
    for vector in vectors:
        row = []
        for turn in range(10):
            costs = _before(turn, vector)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            row.append((vectors.index(costs), least))
        steps.append(row)
    step, added = np.array(steps).transpose(2, 0, 1)
    to, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):
        cost = (cost[:, None, :] + added[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = step[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to.tolist(), cost.tolist()


@lru_cache(maxsize=1 << 18)
def open_block(block: int, behind: int, state: int) -> tuple[tuple[str, ...], int]:
    """Each turn's edits in a block, given the vector behind it and the state before it, and the state after it.

    An edit is its letter and the role it leads to: ``Iu`` inserts a user
    turn, ``Ka`` keeps an assistant turn.
    """
    turns = [int(t) for t in f"{block:0{BLOCK}}"]
    costs = [block_table()[0][behind]]
    for turn in reversed(turns):
        costs.append(_before(turn, costs[-1]))
    edits = []
    for turn in turns:
        here, after, own = costs.pop(), costs[-1], ""
        while turn != NO_TURN:
            ways = [("I", INSERT + here[FOLLOWING[state]], FOLLOWING[state], False)]
            ways += [(letter, cost + after[to], to, True) for letter, cost, to in _ways(turn, state)]
            letter, _, state, done = min(w for w in ways if w[1] == here[state])
            own += letter + ("" if letter == "D" else "?sua"[state])
            if done:
                break
        edits.append(own)
    return tuple(edits), state


def _blocks(turns: str) -> list[int]:
    turns += str(NO_TURN) * (-len(turns) % BLOCK)
    return [int(turns[i : i + BLOCK]) for i in range(0, len(turns), BLOCK)]


def _behind(blocks: list[int], last: int) -> tuple[list[int], int, int]:
    """The vector behind each block, then that before the first one and the cost added on the way."""
    _, to, added = block_table()
    out, cost = [], 0
    for block in reversed(blocks):
        out.append(last)
        cost += added[last][block]
        last = to[last][block]
    return out[::-1], last, cost


def part_effects(turns: str) -> list[int]:
    """For every vector behind a part: the vector before it, and the state after it for each state before it."""
    blocks, out = _blocks(turns), []
    for last in range(len(block_table()[0])):
        behind, first, _ = _behind(blocks, last)
        out.append(first)
        for state in range(4):
            for block, vector in zip(blocks, behind):
                state = open_block(block, vector, state)[1]
            out.append(state)
    return out


def part_ends(effects: list[list[int]]) -> list[tuple[int, int]]:
    """For each part of a conversation the vector behind it and the state before it."""
    behind, vector = [], 0
    for effect in reversed(effects):
        behind.append(vector)
        vector = effect[5 * vector]
    out, state = [], START
    for effect, vector in zip(effects, reversed(behind)):
        out.append((vector, state))
        state = effect[5 * vector + 1 + state]
    return out


def repair_part(turns: str, last: int, state: int, ending: bool) -> tuple[list[str], int]:
    """Each turn's edits in a part and their cost; an ending part gets the turns still missing."""
    blocks = _blocks(turns)
    edits: list[str] = []
    for block, vector in zip(blocks, _behind(blocks, last)[0]):
        own, state = open_block(block, vector, state)
        edits += own
    edits = edits[: len(turns)]
    if ending:
        edits[-1] += {SYSTEM: "IuIa", USER: "Ia"}.get(state, "")
    cost = sum(
        {"D": DELETE, "I": INSERT, "R": REROLE}.get(letter, 0) + TRUNCATED * (letter in "KR" and int(turn) % 2)
        for turn, own in zip(turns, edits)
        for letter in own
        if letter.isupper()
    )
    return edits, cost


def _map(rows: DataFrame, own, columns: list[str], schema: str) -> DataFrame:
    """Apply ``own`` to the values of ``columns`` row by row, in Arrow batches; ``conv`` and ``part`` stay."""
    arrow = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own(*values) for values in zip(*(batch.column(c).to_pylist() for c in columns))]
            fields = {name: [f[name] for f in found] for name in names}
            yield pa.RecordBatch.from_pydict({"conv": batch.column("conv"), "part": batch.column("part"), **fields}, arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    full = _parse_datatype_string(f"conv string, part long, {schema}")
    arrow, names = to_arrow_schema(full), [f.name for f in full.fields[2:]]
    return rows.mapInArrow(run, full)


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def placed_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their conversation's key as text, their place in it and its size, written once."""
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("conv"),
        F.col(key).alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    return ranked(rows, "conv", ["turn", "role", "text"])


def with_faults(placed: DataFrame) -> DataFrame:
    """Narrow rows with each turn's ``fault``: blank, duplicate, truncated or null, the first that applies."""
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    narrow = placed.select(
        "conv", "position", "size", "id", "turn", _initial(F.col("role")).alias("initial"), fault.alias("fault"), row_digest(["role", "text"]).alias("content")
    )
    # The first turn of each content, found by combining on the way, so repeats don't meet in one task.
    first = narrow.groupBy("conv", "content").agg(F.min("position").alias("position")).select("conv", "position", F.lit(True).alias("new"))
    again = F.when((F.col("fault") == "blank") | F.col("new"), F.col("fault")).otherwise("duplicate")
    return narrow.join(first, ["conv", "position"], "left").select("conv", "position", "size", "id", "turn", "initial", again.alias("fault"))


def repair_structure(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the repaired turns and a report with a row per conversation.

    Repaired turns are ``conv``, ``position``, ``step``, ``edit`` (K, R or I),
    ``role`` and ``text``, in the order of ``position`` and ``step``. The
    report has ``key``, ``gaps`` (turn numbers missing between the first and
    last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and
    of ``illegal`` neighbors, the repair's ``cost`` and ``audit``, its edits'
    letters: the cheapest, and of equally cheap ones the first in ASCII order.

    Turns are ordered by number, null first, and those with equal numbers by
    role and text. Roles count by their first letter; a turn with an empty,
    null or unknown role can't be kept as it is. Null texts are blank. Turns
    with a null key are one conversation. No turns give no rows.
    """
    placed = placed_turns(turns, key, turn, role, text)
    faults = stored(with_faults(placed), "turn-faults")

    number = F.when(F.col("initial") == "u", 0).when(F.col("initial") == "a", 2).when(F.col("initial") == "s", 4).otherwise(6)
    digit = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(number + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    entry = F.struct("position", digit.cast("string").alias("digit"), F.when(F.col("initial").isin("u", "a", "s"), F.col("initial")).otherwise("?").alias("initial"))
    parts = faults.groupBy("conv", F.floor(F.col("position") / PART).alias("part")).agg(
        F.array_sort(F.collect_list(entry)).alias("own"), F.first("size").alias("size")
    )
    parts = parts.select("conv", "part", "size", F.array_join("own.digit", "").alias("turns"), F.array_join("own.initial", "").alias("initials"))

    # Only conversations of several parts need to settle where their parts begin and end.
    effects = _map(parts.where(F.col("size") > PART), lambda t: {"effect": part_effects(t)}, ["turns"], "effect array<int>")
    effects = effects.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "effect"))).alias("all"))
    effects = effects.select("conv", F.lit(0).cast("long").alias("part"), F.col("all.effect").alias("effects"))
    ends = _map(effects, lambda e: {"ends": [{"last": v, "state": s} for v, s in part_ends(e)]}, ["effects"], "ends array<struct<last:int,state:int>>")
    ends = ends.select("conv", F.posexplode("ends").alias("part", "end")).select("conv", F.col("part").cast("long").alias("part"), "end.*")
    known = parts.join(ends, ["conv", "part"], "left").select(
        "conv", "part", "turns", "initials",
        F.coalesce("last", F.lit(0)).alias("last"), F.coalesce("state", F.lit(START)).alias("state"),
        ((F.col("part") + 1) * PART >= F.col("size")).alias("ending"),
    )

    def repair(turns: str, initials: str, last: int, state: int, ending: bool) -> dict:
        edits, cost = repair_part(turns, last, state, ending)
        illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        audit = "".join(c for own in edits for c in own if c.isupper())
        return {"edits": edits, "cost": cost, "illegal": illegal, "audit": audit, "first": initials[0], "final": initials[-1]}

    schema = "edits array<string>, cost long, illegal long, audit string, first string, final string"
    repaired = stored(_map(known, repair, ["turns", "initials", "last", "state", "ending"], schema), "repairs")

    report = faults.groupBy("conv").agg(
        F.first("id").alias(key),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    edges = F.array_sort(F.collect_list(F.struct("part", "audit", "first", "final"))).alias("parts")
    totals = repaired.groupBy("conv").agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("within"), edges)
    between = F.zip_with(F.col("parts.final"), F.slice("parts.first", 2, F.size("parts")), lambda last, first: F.concat(last, first))
    across = F.size(F.filter(between, lambda pair: ~pair.isin("su", "ua", "au")))
    totals = totals.select("conv", (F.col("within") + across).alias("illegal"), "cost", F.array_join("parts.audit", "").alias("audit"))
    return _apply(placed, repaired), report.join(totals, "conv")


def _apply(placed: DataFrame, repaired: DataFrame) -> DataFrame:
    edits = repaired.select("conv", "part", F.posexplode("edits").alias("place", "own"))
    steps = F.filter(F.regexp_extract_all("own", F.lit("[IKR][a-z]"), 0), lambda s: s != "")
    edits = edits.select("conv", (F.col("part") * PART + F.col("place")).alias("position"), F.posexplode(steps).alias("step", "own"))
    rows = placed.select("conv", "position", "role", "text").join(edits, ["conv", "position"])
    letter = F.substring("own", 1, 1)
    new_role = F.when(F.substring("own", 2, 1) == "u", ROLES[USER]).otherwise(ROLES[ASSISTANT])
    return rows.select(
        "conv", "position", "step", letter.alias("edit"),
        F.when(letter == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(letter == "I", "").otherwise(F.col("text")).alias("text"),
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv`` and ``repaired_sha256``, the digest of its turns as ``role:text`` lines.

    A digest needs its text in order, so one task reads a conversation from
    start to end; it keeps only the digest's state, however long that is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["conv", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv": [current], "repaired_sha256": [state.hexdigest()]})

    lines = repaired.select("conv", "position", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "position", "step")
    return ordered.mapInArrow(run, "conv string, repaired_sha256 string")
