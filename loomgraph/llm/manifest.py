"""Merkle trees over the rows of a dataset, with a proof for every row.

Each group of rows has a tree of its own, and the groups' roots form one more tree.
Trees grow by time-forward processing: a node's label says when all leaves below it
have been seen, and a priority queue ordered by label hands every digest to the parent
that waits for it.  A sweep in reverse order then hands each child the rest of its proof.
Within a task the queue is a heap over one block of leaves; between tasks it is
a shuffle that brings the blocks' own digests together, block of blocks by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.session import broadcast_if_small, stored

#: Children of a node, and levels of a tree that one block covers.
FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS

_PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 in hex over the columns: `-` for a null, else the value's length in
    bytes, a colon and the value."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(size: int) -> int:
    """Levels above the leaves of a tree with `size` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def grow(leaves: Sequence[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest on top of consecutive leaves after `levels` levels, and the children of every node.

    Nodes are (when, level): `when` counts the leaves that must have been seen.
    """
    children: dict[tuple[int, int], list[str]] = {}
    if not levels:
        return leaves[0], children
    queue = [(_parent(i + 1, 0), i + 1, digest) for i, digest in enumerate(leaves)]
    heapify(queue)
    while True:
        node, run = queue[0][0], []
        while queue and queue[0][0] == node:
            run.append(heappop(queue)[2])
        children[node] = run
        digest = hashlib.sha256("".join(run).encode()).hexdigest()
        if node[1] == levels:
            return digest, children
        heappush(queue, (_parent(*node), node[0], digest))


def _parent(when: int, level: int) -> tuple[int, int]:
    width = FAN_OUT ** (level + 1)
    return -(-when // width) * width, level + 1


def hand_down(children: dict[tuple[int, int], list[str]], levels: int, count: int, rest: list) -> list[list]:
    """For each leaf the digests to its left and right on every level, then `rest`."""
    paths: list[list] = [rest] * count
    if not levels:
        return paths
    queue = [(-FAN_OUT**levels, -levels, rest)]
    while queue:
        when, level, path = heappop(queue)
        run, width = children[-when, -level], FAN_OUT ** (-level - 1)
        first = -when - FAN_OUT**-level + width
        for i in range(len(run)):
            child = [("".join(run[:i]), "".join(run[i + 1 :])), *path]
            if level == -1:
                paths[first + i * width - 1] = child
            else:
                heappush(queue, (-(first + i * width), level + 1, child))
    return paths


def _raise_blocks(nodes: DataFrame) -> DataFrame:
    """One node for each block of (tree, size, place, digest), as high as the block or its tree."""
    def run(table: pa.Table) -> pa.Table:
        tree, size, place = (table[c][0].as_py() for c in ("tree", "size", "place"))
        top, _ = grow(table.sort_by("place")["digest"].to_pylist(), min(BLOCK_LEVELS, _levels(size)))
        return pa.table({"tree": [tree], "size": [-(-size // BLOCK)], "place": [place // BLOCK], "digest": [top]})

    return (nodes.select("tree", "size", "place", "digest", F.expr(f"place div {BLOCK}").alias("block"))
            .groupBy("tree", "block").applyInArrow(run, "tree string, size bigint, place bigint, digest string"))


def _prove_blocks(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with their `path`; `above` has the paths of the blocks' tops."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves, levels = table["digest"].to_pylist(), min(BLOCK_LEVELS, _levels(table["size"][0].as_py()))
        rest = [(step["left"], step["right"]) for step in table["rest"][0].as_py()]
        paths = hand_down(grow(leaves, levels)[1], levels, len(leaves), rest)
        return table.drop_columns(["block", "rest"]).append_column("path", _path_lists(paths))

    held = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"))
    return (held.join(above, ["tree", "block"]).select(*nodes.columns, "block", "rest").groupBy("tree", "block")
            .applyInArrow(run, nodes.withColumn("path", F.lit(None).cast(_PATH)).schema))


def _path_lists(paths: list[list]) -> pa.Array:
    ends = [0]
    for path in paths:
        ends.append(ends[-1] + len(path))
    sides = [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))


def _place(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """`leaves` with their `place` in their tree, from 0, and the tree's `size`.

    Rows are dealt by ranges of the order and numbered behind the ranges before theirs, so no
    task sees a whole tree.  Rows equal in `order` and `digest` are alike; any of them may come first.
    """
    ranges = stored(leaves.repartitionByRange("tree", *order, "digest", F.rand(0)).withColumn("range", F.spark_partition_id()), "leaves")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranges.groupBy("tree", "range").agg(F.count("*").alias("rows"))
              .select("tree", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("skipped"),
                      F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order, "digest"))
    return ranges.join(counts, ["tree", "range"]).withColumn("place", F.col("skipped") + number - 1).drop("range", "skipped")


def _grow_trees(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The trees' tops (tree, digest), and the leaves (with tree and digest) with the `path` to them."""
    floors = [stored(_place(leaves, order), "placed")]
    while (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        floors.append(stored(_raise_blocks(floors[-1]), "blocks"))
    tops = floors[-1].select("tree", "digest")
    proven = floors[-1].withColumn("path", F.array().cast(_PATH))
    for floor in reversed(floors[:-1]):
        proven = _prove_blocks(floor, proven)
    return tops, proven


def prove_rows(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """`rows` with `subroot`, the digest of their group's tree, `root`, that of all groups, and
    `path`, their proof: on each level from the row to the root, the digests to the left
    and right of the one that the proof has reached.

    `digest` names the column that holds the rows' own digests, such as `row_digest` gives.  Each
    group's rows are leaves in ascending `order` (nulls first), and groups follow each other by their
    value as text (null first).  Every eight consecutive nodes of a level share a parent; a
    group with one row is its own subroot.  Repeated rows are leaves of their own.  No rows give none.
    """
    names = {c: f"_{i}" for i, c in enumerate(rows.columns)}
    # `-` for null sorts before `=` for a value.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), *[F.col(c).alias(n) for c, n in names.items()])
    tops, proven = _grow_trees(leaves, [names[c] for c in order])
    root, joined = _grow_trees(tops.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name")), ["name"])
    upper = stored(joined.join(root.select("tree", F.col("digest").alias("root")), "tree")
                   .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper")), "groups")
    return (proven.join(broadcast_if_small(upper, 10_000), "tree")
            .select(*[F.col(n).alias(c) for c, n in names.items()], "subroot", "root", F.concat("path", "upper").alias("path")))


def fold(digest: str | Column, path: str | Column) -> Column:
    """The root that a row's digest leads to by its proof; it equals the dataset's root unless the row changed."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda reached, step: F.sha2(F.concat(step["left"], reached, step["right"]), 256))


def path_text(path: str | Column) -> Column:
    """All digests of a proof in order, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
