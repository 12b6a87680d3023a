"""Conversation repair against a plain search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from folio.llm import turn_structure as ts


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """Cost, letters and roles of the cheapest repair of (initial, fault) turns, by search without tables."""

    @lru_cache(maxsize=None)
    def rest(i: int, state: str, inserted: int) -> tuple[int, str, str]:
        due = "a" if state == "u" else "u"
        found = [(0, "", "")] if i == len(turns) and state in ("", "a") else []
        if inserted < 2:
            cost, letters, roles = rest(i, due, inserted + 1)
            found.append((cost + 3, "I" + letters, due + roles))
        if i < len(turns):
            initial, fault = turns[i]
            cost, letters, roles = rest(i + 1, state, 0)
            found.append((cost + 4, "D" + letters, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                cost, letters, roles = rest(i + 1, due, 0)
                found.append((cost + 3 + extra, "R" + letters, due + roles))
                if initial == due or (initial == "s" and state == ""):
                    cost, letters, roles = rest(i + 1, initial, 0)
                    found.append((cost + extra, "K" + letters, initial + roles))
        return min(found, default=(10**9, "", ""))

    return rest(0, "", 0)


def digits(turns: list[tuple[str, str | None]]) -> str:
    return "".join("8" if f in ("blank", "duplicate") else str(2 * "uas?".index(r) + (f == "truncated")) for r, f in turns)


def some_turns(rng: np.random.Generator, n: int) -> list[tuple[str, str | None]]:
    roles = rng.choice(list("uas?"), n, p=[0.4, 0.35, 0.15, 0.1])
    return list(zip(roles.tolist(), rng.choice([None, "blank", "truncated"], n, p=[0.7, 0.1, 0.2]).tolist()))


@pytest.mark.parametrize("seed", range(300))
def test_repairs_are_cheapest_and_ties_are_settled(seed):
    rng = np.random.default_rng(seed)
    turns = some_turns(rng, int(rng.integers(1, 40)))
    edits, cost = ts.repair_part(digits(turns), 0, ts.START, True)
    letters, roles = ("".join(c for own in edits for c in own if keep(c)) for keep in (str.isupper, str.islower))
    assert (cost, letters, roles) == cheapest(turns) and re.fullmatch("(s?(ua)+)?", roles)


def test_parts_join_to_the_repair_of_the_whole():
    for seed in range(40):
        turns = digits(some_turns(np.random.default_rng(seed), 61))
        parts = [turns[i : i + 8] for i in range(0, len(turns), 8)]
        ends = ts.part_ends([ts.part_effects(p) for p in parts])
        found = [ts.repair_part(p, *end, p is parts[-1]) for p, end in zip(parts, ends)]
        whole, cost = ts.repair_part(turns, 0, ts.START, True)
        assert sum((edits for edits, _ in found), []) == whole and sum(c for _, c in found) == cost


def expected(rows: list[tuple]) -> tuple:
    """The report and digest of one conversation, turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode(), (r[2] or "").encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        role, shown = role or "", (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[0] if role[:1] in ("u", "a", "s") and role else "?", fault))
    cost, audit, roles = cheapest(turns)
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines, place, out = [(r or "", t or "") for _, r, t in rows], 0, []
    kept = iter(roles)
    for letter in audit:
        role = {"u": "user", "a": "assistant"}.get(next(kept), "") if letter in "RI" else None if letter == "D" else next(kept)
        if letter == "I":
            out.append(f"{role}:")
            continue
        if letter != "D":
            out.append(f"{role if letter == 'R' else lines[place][0]}:{lines[place][1]}")
        place += 1
    faults = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("part", [8, 4096])
def test_whole_conversations(spark, monkeypatch, part):
    monkeypatch.setattr(ts, "PART", part)
    rng = np.random.default_rng(part)
    texts = ["Yes.", "no", " \t\n", "", None, "É!\n", "\U0001f600", "a?", "Why? "] + [f"Line {i}." for i in range(30)]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = []
    for conv in [*range(40), None]:
        for turn in range(200 if conv == 3 else int(rng.integers(1, 12))):
            number = None if rng.random() < 0.1 else int(turn + (rng.random() < 0.1) * 3)
            rows.append((conv, number, roles[rng.integers(8)], texts[rng.integers(len(texts))]))
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    repaired, report = ts.repair_structure(df)
    found = report.join(ts.conversation_digests(repaired), "conv", "left").collect()
    assert len(found) == 41
    empty = hashlib.sha256(b"").hexdigest()
    for r in found:
        got = (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256 or empty)
        assert got == expected([row[1:] for row in rows if row[0] == r.conv_id])


def test_no_turns_give_no_rows(spark):
    repaired, report = ts.repair_structure(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.count() == report.count() == 0
