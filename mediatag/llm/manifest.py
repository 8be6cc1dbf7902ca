"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of
a last tree. Two neighbours together make the digest above them; a last one without
a neighbour is hashed alone. Of all these levels only every tenth is stored, a
thousandth of the digests. A proof needs the siblings on all levels: each aligned
subtree of up to 1024 stored digests is gathered in one task, which recomputes the
levels between, reads off the siblings and forgets them again.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORED_EVERY = 10
# A path is a text with the siblings on the way up: on each level the side that the
# sibling stands on and its digest, or a dash for a node without one.
ALONE = "-"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns of a row, each as ``-`` if NULL, else its UTF-8 length, ``:`` and value."""
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
             for value in (F.col(name).cast("string") for name in columns)]
    return F.sha2(F.concat(*parts), 256)


def levels_up(nodes: list[str], count: int) -> list[list[str]]:
    """The nodes and the ``count`` levels above them."""
    levels = [nodes]
    for _ in range(count):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def steps_of(levels: list[list[str]], at: int) -> str:
    """The path from node ``at`` of the lowest level to the highest."""
    steps = []
    for level in levels[:-1]:
        other = at ^ 1
        steps.append(f"{'<' if other < at else '>'}{level[other]}" if other < len(level) else ALONE)
        at >>= 1
    return "".join(steps)


def siblings(path: str) -> str:
    """The digests along a path, without sides."""
    return path.replace("<", "").replace(">", "").replace(ALONE, "")


def fold(node: str, path: str) -> str:
    """The root that a node leads to along its path."""
    at = 0
    while at < len(path):
        side, other = path[at], path[at + 1:at + 65]
        if side == ALONE:
            node, at = digest(node), at + 1
        else:
            node, at = digest(other + node if side == "<" else node + other), at + 65
    return node


def _height(count: int) -> int:
    """Levels above ``count`` nodes until one is left."""
    return (count - 1).bit_length()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``at``, their place in their ``tree`` by ``order``, and its ``count``.

    The rows are sorted over all tasks; only the number of rows of each tree in
    each task is gathered to tell where a task's first row stands.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.monotonically_increasing_id().alias("line")).checkpoint()
    task = F.shiftright("line", 33).alias("task")
    runs = ordered.groupBy("tree", task).agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("count"))
    return ordered.withColumn("task", task).join(runs, ["tree", "task"]).withColumn(
        "at", F.col("line") + F.col("shift")).drop("task", "shift", "line")


def _rebuilt(rows: pa.Table, every: int) -> list[list[str]]:
    """The levels from the nodes of one subtree up to the next stored one."""
    return levels_up(rows["node"].to_pylist(), min(every, _height(rows["count"][0].as_py())))


def _stored_levels(leaves: DataFrame, every: int) -> list[DataFrame]:
    """The leaves of all trees and every so many levels above, up to one node a tree."""

    def top(group: pa.Table) -> pa.Table:
        rows = group.sort_by("at")
        count = -(-rows["count"][0].as_py() >> every)
        return pa.table({"tree": rows["tree"][:1], "at": [rows["at"][0].as_py() >> every],
                         "count": [count], "node": _rebuilt(rows, every)[-1]})

    levels = [leaves]
    while not levels[-1].where("count > 1").isEmpty():
        nodes = levels[-1].select("tree", "at", "count", "node")
        levels.append(nodes.groupBy("tree", F.shiftright("at", every)).applyInArrow(
            top, "tree string, at long, count long, node string").checkpoint())
    return levels


def _descend(nodes: DataFrame, above: DataFrame, every: int,
             emit: Callable[[pa.Table, list[str], str], dict], schema: str) -> DataFrame:
    """What ``emit`` makes of the nodes of each subtree, their paths and the root of their tree.

    ``above`` holds the path of each subtree's top: ``tree, at, subroot, path``.
    """

    def run(below: pa.Table, top: pa.Table) -> pa.Table:
        rows, path = below.sort_by("at"), top["path"][0].as_py()
        levels = _rebuilt(rows, every)
        paths = [steps_of(levels, i) + path for i in range(rows.num_rows)]
        return pa.table(emit(rows, paths, top["subroot"][0].as_py()))

    return nodes.groupBy("tree", F.shiftright("at", every)).cogroup(above.groupBy("tree", "at")).applyInArrow(run, schema)


def _paths(levels: list[DataFrame], tops: DataFrame, every: int) -> DataFrame:
    """The paths of the nodes of ``levels``' last table, from those of the trees' tops."""

    def emit(rows: pa.Table, paths: list[str], subroot: str) -> dict:
        return {"tree": rows["tree"], "at": rows["at"], "subroot": [subroot] * len(paths), "path": paths}

    for nodes in levels:
        tops = _descend(nodes.select("tree", "at", "count", "node"), tops, every, emit,
                        "tree string, at long, subroot string, path string")
    return tops


def build_manifest(rows: DataFrame, stored_every: int = STORED_EVERY) -> DataFrame:
    """Digests and proof of every row of ``doc_id, part, leaf, claimed``.

    ``leaf`` is a row's digest when the manifest is made, ``claimed`` the one that it
    has when it is checked. Each ``part`` has a tree, with leaves in order of
    ``doc_id`` (NULL first, ties by digest); parts stand in order of their UTF-8
    bytes (NULL first). Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``: the roots of the part and of the table, a digest over
    all siblings from the leaf to the root, the root that ``claimed`` leads to, and
    whether that is the table's. Repeated rows are leaves of their own; an empty
    table gives no rows. Other columns are ignored.
    """
    # Names keep their order, with NULL in front.
    tree = F.when(F.col("part").isNull(), "").otherwise(F.concat(F.lit("/"), F.col("part")))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").cast("long"), F.col("leaf").alias("node"), "claimed",
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    levels = _stored_levels(_numbered(leaves, ["doc_id", "node", "row"]).checkpoint(), stored_every)

    parts = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _stored_levels(_numbered(parts, ["name"]).checkpoint(), stored_every)
    top = upper[-1].select("tree", "at", F.col("node").alias("subroot"), F.lit("").alias("path"))
    found = top.first()
    root = found.subroot if found else ""
    named = _paths(upper[-2::-1] or upper, top, stored_every).drop("subroot").join(upper[0].select("at", "name", "node"), "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "path")

    def proofs(rows: pa.Table, paths: list[str], subroot: str) -> dict:
        folded = list(map(fold, rows["claimed"].to_pylist(), paths))
        return {"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": [subroot] * len(paths),
                "root": [root] * len(paths), "proof_sha256": [digest(siblings(path)) for path in paths],
                "folded_root": folded, "verified": [at == root for at in folded]}

    return _descend(levels[0], _paths(levels[-2:0:-1], named, stored_every).checkpoint(), stored_every, proofs, (
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string, verified boolean"))
