"""A dataset's Merkle manifest: one digest that commits to every row, and proofs for single rows.

Rows are leaves. Each group, such as a source, has its own tree over its rows
in order, and the roots of the groups are the leaves of one more tree. A
parent is the digest of up to three consecutive nodes.

The manifest keeps only every fourth level. To prove rows, each aligned
subtree of 81 stored nodes has its inner nodes computed again from them,
hands every node its siblings, and is dropped. So what is kept is little more
than one digest per row, no step collects more than 81 nodes, and a group that
holds most rows is as evenly spread as any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import with_computed
from folio.llm.ranking import ranked
from folio.llm.storage import stored

# Nodes under one parent, and levels from one stored level to the next.
ARITY, STEP = 3, 4
SPAN = ARITY**STEP


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: list[str]) -> Column:
    """A row's leaf: its fields as ``length:value`` with the length in UTF-8 bytes, null fields as ``-``."""
    texts = [F.col(f).cast("string") for f in fields]
    return digest(
        *(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)
    )


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * ARITY + 1, ARITY), ""), 256))


def _subtrees(nodes: DataFrame, base: int) -> DataFrame:
    """Subtrees over stored level ``base``: ``tree``, ``subtree``, ``depth``, ``height``, ``nodes`` and all ``levels``."""
    members = F.array_sort(F.collect_list(F.struct("position", "node", *(c for c in nodes.columns if c == "row"))))
    grouped = nodes.groupBy("tree", F.floor(F.col("position") / SPAN).alias("subtree")).agg(
        members.alias("nodes"), F.first("depth").alias("depth")
    )
    grouped = grouped.withColumn("height", F.least(F.col("depth") - base, F.lit(STEP)))
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEP)),
        F.array(F.transform("nodes", lambda n: n["node"])),
        lambda levels, t: F.when(
            t <= F.col("height"), F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
        ).otherwise(levels),
    )
    return with_computed(grouped, "levels", levels)


def _siblings(place: Column) -> Column:
    """What stands left and right of the node at ``place``, and of each node above it, inside its subtree."""

    def beside(level: Column, t: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(ARITY), t)).cast("int")
        before = own % ARITY
        return F.struct(
            F.array_join(F.slice(level, own - before + 1, before), "").alias("left"),
            F.array_join(F.slice(level, own + 2, ARITY - 1 - before), "").alias("right"),
        )

    return F.transform(F.slice("levels", 1, F.col("height")), beside)


@dataclass
class Trees:
    """Stored levels of one tree per group, lowest first, and a row per tree: ``tree``, ``depth``, ``node``."""

    levels: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame) -> Trees:
    """Trees over leaves ``tree``, ``position`` (from 0 without gaps), ``size`` (of the tree), ``node`` and ``row`` (carried along)."""
    depth = sum(((F.col("size") > ARITY**t).cast("int") for t in range(40)), F.lit(0))
    level = leaves.withColumn("depth", depth)
    levels, roots, base = [level], [], 0
    deepest = level.agg(F.max("depth")).first()[0] or 0
    while True:
        top = F.element_at(F.element_at("levels", -1), 1)
        tops = stored(_subtrees(level, base).select("tree", F.col("subtree").alias("position"), top.alias("node"), "depth"), "nodes")
        base += STEP
        roots.append(tops.where(F.col("depth") <= base).select("tree", "depth", "node"))
        if base >= deepest:
            return Trees(levels, reduce(DataFrame.union, roots))
        level = tops.where(F.col("depth") > base)
        levels.append(level)


def prove(trees: Trees, above: DataFrame) -> DataFrame:
    """Every leaf's ``row`` and ``node`` with its ``path``, and the columns of ``above`` for its tree.

    ``path`` lists what stands left and right of the leaf and of each node
    above it. ``above`` has ``tree``, ``depth``, the ``path`` that continues
    from the tree's root upwards, and ``top``, which is carried along.
    """
    upper = None
    for k, level in reversed(list(enumerate(trees.levels))):
        base = k * STEP
        ending = above.where((F.col("depth") <= base + STEP) & (F.col("depth") > (base if k else -1)))
        ending = ending.select("tree", F.lit(0).cast("long").alias("subtree"), F.col("path").alias("rest"), "top")
        upper = ending if upper is None else ending.unionByName(upper)
        found = _subtrees(level, base).join(upper, ["tree", "subtree"])
        members = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), _siblings(i).alias("own")))
        found = found.select("tree", "rest", "top", F.explode(members).alias("m"))
        upper = found.select("tree", F.col("m.node.position").alias("subtree"), F.concat("m.own", "rest").alias("rest"), "top", "m.node")
        if k:
            upper = upper.drop("node")
    return upper.select("node.row", "node.node", F.col("rest").alias("path"), "top")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda b: F.concat(b["left"], b["right"])), ""), 256)


def audit_copy(rows: DataFrame, fields: list[str], received: dict[str, str], group: str, order: str) -> DataFrame:
    """Check a received copy of every row against the manifest of the original rows.

    ``fields`` make up a row's leaf. ``received`` names, for fields that may
    have changed on the way, the column that holds what arrived. Returns
    ``order`` and the digests ``leaf``, ``subroot`` (of the row's group),
    ``root``, ``proof_sha256`` and ``folded_root`` (from the received row and
    the original's proof), and whether the copy is ``verified``.

    A group's rows are in ascending ``order``, null first; rows that are equal
    in it are ordered by their leaf. Groups are in bytewise order, the null
    group first. Any column may be null, and other columns don't matter. An
    empty table gives no rows.
    """
    arrived = rows.select(
        *(F.col(f).alias(f"field{i}") for i, f in enumerate(fields)),
        *(F.col(received.get(f, f)).alias(f"received{i}") for i, f in enumerate(fields)),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"),
    )
    leaves = arrived.select(
        "tree",
        "key",
        row_digest([f"field{i}" for i in range(len(fields))]).alias("node"),
        row_digest([f"received{i}" for i in range(len(fields))]).alias("row"),
    )
    # Written before it is dealt out by ranges, which reads its input twice.
    placed = ranked(stored(leaves, "leaves"), "tree", ["key", "node"])
    trees = grow(placed.select("tree", "position", "size", "node", F.struct("key", "row").alias("row")))

    groups = trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "node")
    whole = grow(ranked(groups, "tree", ["row"]))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    ends = whole.roots.select("tree", "depth", nothing.alias("path"), F.struct(F.lit("").alias("subroot"), F.col("node").alias("root")).alias("top"))
    subroots = prove(whole, ends).select(
        F.col("row").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("top.root").alias("root")).alias("top")
    )
    proofs = prove(trees, subroots.join(trees.roots.select("tree", "depth"), "tree"))
    folded = with_computed(proofs, "folded_root", fold(F.col("row.row"), F.col("path")))
    return folded.select(
        F.col("row.key").alias(order),
        F.col("node").alias("leaf"),
        "top.subroot",
        "top.root",
        path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("top.root")).alias("verified"),
    )
