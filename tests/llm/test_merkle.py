"""Merkle manifests against trees built in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from folio.llm.merkle import audit_copy

FIELDS = ["id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = place - place % 3
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        place //= 3
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3]), leaf(*row[:2], row[3]), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    out = []
    for i, g in enumerate(names):
        for k, (_, _, own, received, key) in enumerate(sorted(groups[g], key=lambda r: r[:3])):
            beside = path(trees[g], k) + path(top, i)
            folded = received
            for left, right in beside:
                folded = digest(left + folded + right)
            proof = digest("".join(a + b for a, b in beside))
            out.append((key, own, trees[g][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [0, 1, 3, 4, 81, 82, 400])
def test_every_row_is_proved_and_every_change_found(spark, size):
    # One group holds most rows; ids, groups and texts may be missing, and a row comes twice.
    rows = [(i, "large", f"text {i}\n", f"text {i}" if i % 5 == 0 else f"text {i}\n") for i in range(size)]
    if size > 3:
        rows += [(7, None, "é\U0001f600", "é\U0001f600"), (None, "É", None, None), (9, "z", "", "x"), (9, "", "t", "t"), rows[1]]
    df = spark.createDataFrame(rows, "id long, source string, text string, arrived string").withColumnsRenamed({"arrived": "node"})
    found = audit_copy(df, FIELDS, {"text": "node"}, group="source", order="id")
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)
