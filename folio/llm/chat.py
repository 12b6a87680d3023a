"""Repair the roles of chat turns at least cost and render them for training.

A legal conversation has at most one system turn, at the start, and then user
and assistant turns in strict alternation, from user to assistant. Real logs
break this. Each turn can be kept, given another role, or merged into the
turn before it, and an empty turn can be inserted before or after it; every
change has a cost. Dynamic programming over the automaton of legal turns
finds the cheapest repair of the whole conversation.

The cost of getting from one state of the automaton to another through a run
of turns is a small matrix, and runs combine by adding along the cheapest
state between them. So long conversations are cut into blocks: each block
gives its matrix, the matrices of a conversation are joined, and each block
is then repaired between the states that the whole repair passes through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.ranking import ranked
from folio.llm.storage import stored

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# Merging loses nothing but a border, relabelling changes who speaks, an empty turn adds what nobody said.
MERGE, RELABEL, INSERT = 1.0, 3.0, 2.0
# Turns in a block.
TURNS = 1000


def _steps(role: int | None) -> list[tuple[int, int, float, str, tuple[int, ...]]]:
    """Ways past one turn: state before, state after, cost, action, and roles of empty turns inserted before it."""
    out = []
    for before in range(4):
        if before != START:
            out.append((before, before, MERGE + (0 if role == before else RELABEL), "merge", ()))
        for first in NEXT[before]:
            out.append((before, first, 0 if role == first else RELABEL, "keep" if role == first else "relabel", ()))
            for second in NEXT[first]:
                if role == second:
                    out.append((before, second, INSERT, "keep", (first,)))
    return out


_STEPS = {role: _steps(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def block_costs(roles: list[int | None]) -> np.ndarray:
    """The least cost of getting from each state to each other through these turns."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        after = np.full((4, 4), np.inf)
        for before, state, cost, _, _ in _STEPS[role]:
            after[:, state] = np.minimum(after[:, state], costs[:, before] + cost)
        costs = after
    return costs


def repair_block(roles: list[int | None], first: int, last: int) -> list[tuple[int, str, tuple[int, ...]]]:
    """For each turn its role, action and inserted roles, on the cheapest way from state ``first`` to ``last``."""
    costs, ways = np.full(4, np.inf), []
    costs[first] = 0
    for role in roles:
        after, way = np.full(4, np.inf), [None] * 4
        for step in _STEPS[role]:
            if costs[step[0]] + step[2] < after[step[1]]:
                after[step[1]], way[step[1]] = costs[step[0]] + step[2], step
        costs = after
        ways.append(way)
    out, state = [], last
    for way in reversed(ways):
        before, _, _, action, inserted = way[state]
        out.append((state, action, inserted))
        state = before
    return out[::-1]


def cheapest_states(blocks: list[np.ndarray]) -> list[int]:
    """The states between blocks, from START to an end, on the cheapest way through all of them.

    A conversation should end with the assistant; ending elsewhere costs the empty turns that are missing.
    """
    ends = np.array([0.0, 2 * INSERT, INSERT, 0.0])
    costs, ways = np.where(np.arange(4) == START, 0.0, np.inf), []
    for block in blocks:
        total = costs[:, None] + block
        ways.append(total.argmin(axis=0))
        costs = total.min(axis=0)
    states = [int((costs + ends).argmin())]
    for way in reversed(ways):
        states.append(int(way[states[-1]]))
    return states[::-1]


def _mark(state: int) -> str:
    return f"<|{NAMES[state]}|>\n"


@lru_cache(maxsize=10_000)
def _steps_of(roles: str, first: int | None, last: int | None, closing: bool) -> list[dict]:
    """What the repair makes of each turn of a part: its action and role, and all that is rendered around its text.

    Few sequences of roles are common, so most parts were repaired before.
    """
    own = [int(r) or None for r in roles]
    if first is None:
        first, last = cheapest_states([block_costs(own)])
    steps = [
        {
            "action": action,
            "repaired_role": NAMES[state],
            "before": "".join(_mark(i) + "\n" for i in inserted) + ("" if action == "merge" else _mark(state)),
            "after": "\n",
        }
        for state, action, inserted in repair_block(own, first, last)
    ]
    if closing:
        missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(last, ())
        steps[-1]["after"] += "".join(_mark(i) + "\n" for i in missing)
    return steps


def _part_ends(parts: DataFrame) -> DataFrame:
    """For conversations of several parts, the states before and after each part on the cheapest way through all."""

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_costs([int(r) or None for r in own]).ravel().tolist() for own in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("part"), pa.array(found, pa.list_(pa.float64()))], ["conv", "part", "costs"]
            )

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_states([np.reshape(own, (4, 4)) for own in parts]) for parts in batch.column("costs").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(found, pa.list_(pa.int32()))], ["conv", "states"])

    matrices = parts.select("conv", "part", "roles").mapInArrow(costs, "conv string, part long, costs array<double>")
    joined = matrices.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("all"))
    states = joined.select("conv", F.col("all.costs").alias("costs")).mapInArrow(ways, "conv string, states array<int>")
    return states.select("conv", "states", F.posexplode(F.slice("states", 2, F.size("states"))).alias("part", "last")).select(
        "conv", F.col("part").cast("long").alias("part"), F.get("states", "part").alias("first"), "last"
    )


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    r"""Return ``conv_id``, ``turn``, ``position``, ``action``, ``repaired_role`` and ``rendered``, a row per turn.

    Joined in the order of ``position``, which counts a conversation's turns
    from 0, the ``rendered`` parts of a conversation
    are its training text: each turn as ``<|role|>``, a line end, the text and
    a line end; a merged turn continues the one before on a new line. ``<|`` in
    a text becomes ``<\|``, so that only turns open turns. Empty
    turns inserted before a turn, or at the conversation's end, are part of
    that turn's ``rendered``. Roles are compared without case and outer
    spaces; an unknown or null role can take any place at the cost of a
    relabelling. Null texts are empty. Turns with equal or null numbers are
    ordered by role and text; turns with a null conversation are one
    conversation.

    Only roles reach Python, as one short text per part of a conversation, so
    neither long conversations nor long texts load a single task.
    """
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("conv"),
        F.col(key).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.lower(F.trim(role)).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    placed = ranked(rows, "conv", ["turn", "role", "text"])
    digit = F.coalesce(*(F.when(F.col("role") == name, F.lit(str(state))) for name, state in ROLES.items()), F.lit("0"))
    entries = F.array_sort(F.collect_list(F.struct("position", digit.alias("digit")))).alias("own")
    parts = placed.groupBy("conv", F.floor(F.col("position") / TURNS).alias("part")).agg(entries, F.first("size").alias("size"))
    parts = stored(parts.select("conv", "part", "size", F.array_join("own.digit", "").alias("roles")), "roles")
    known = parts.join(_part_ends(parts.where(F.col("size") > TURNS)), ["conv", "part"], "left").select(
        "conv", (F.col("part") * TURNS).alias("start"), "roles", "first", "last", ((F.col("part") + 1) * TURNS >= F.col("size")).alias("closing")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in ("action", "repaired_role", "before", "after")]))
        for batch in batches:
            asked = zip(*(batch.column(name).to_pylist() for name in ("roles", "first", "last", "closing")))
            steps = pa.array([_steps_of(*own) for own in asked], kind)
            yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("start"), steps], ["conv", "start", "steps"])

    step = "struct<action:string,repaired_role:string,before:string,after:string>"
    repaired = known.mapInArrow(repair, f"conv string, start long, steps array<{step}>")
    repaired = repaired.select("conv", "start", F.posexplode("steps").alias("place", "step"))
    repaired = repaired.select("conv", (F.col("start") + F.col("place")).alias("position"), "step.*")
    safe = F.replace("text", F.lit("<|"), F.lit("<\\|"))
    return placed.join(repaired, ["conv", "position"]).select(
        "conv_id", "turn", "position", "action", "repaired_role", F.concat("before", safe, "after").alias("rendered")
    )
