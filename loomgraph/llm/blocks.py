"""Compare all members of each group with each other, in blocks.

A group of any size is dealt into blocks, and each pair of blocks is one unit of work
with a bounded number of members.  Pairs are never written out: a unit returns one
row per member, with the number of its links and the smallest node it is
connected to within the unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Says for two columns of payloads which pairs are linked, as a Boolean matrix.
Link = Callable[[pa.ListArray, pa.ListArray], np.ndarray]

BLOCK = 256


def link_members(members: DataFrame, link: Link, block: int = BLOCK) -> DataFrame:
    """(node, links, root) for every unit in which a node has links.

    `members` has group, node (bigint), weight (how many rows the node stands for) and
    payload (an array of numbers).  A node that comes again in a group counts once.  A node's links over all units add up to
    the weight of the nodes linked to it; (node, root) rows connect linked nodes.
    """
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("parts")).where("parts > 0")
    pair = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    units = (members.join(parts, "group")
             .withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn("other", pair)
             .groupBy("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list(F.struct("node", "weight", "own", "payload")).alias("members"))
             .where(F.size("members") > 1).select("low", "high", "members"))
    return _link_units(units, link)


def link_across(places: DataFrame, payloads: DataFrame, link: Link, block: int = BLOCK) -> DataFrame:
    """(node, links, root) like `link_members`, for nodes that are partly connected already.

    `places` has group, node and component, `payloads` has node and payload.  All members of
    a group are compared, except that a component which fills a block by itself gets blocks of
    its own, and these are only compared with those of others.
    """
    sizes = places.groupBy("group", "component").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("owner", F.when(F.col("size") >= block, F.col("component")).otherwise(-1))
    parts = sizes.groupBy("group", "owner").agg(F.ceil(F.sum("size") / block).cast("int").alias("parts"))
    placed = (places.join(sizes.where("owner >= 0").drop("size"), ["group", "component"], "left")
              .withColumn("owner", F.coalesce("owner", F.lit(-1))).join(parts, ["group", "owner"])
              .select("group", "node", F.struct("owner", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")).alias("own")))
    others = parts.select("group", "owner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (placed.join(others.select("group", F.struct("owner", "part").alias("other")), "group")
             .where("own.owner = -1 or own.owner != other.owner"))
    units = (pairs.join(payloads, "node")
             .groupBy("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list(F.struct("node", F.lit(1).alias("weight"), F.expr("int(own > other)").alias("own"), "payload")).alias("members"))
             .where(F.size("members") > 1).select(F.lit(0).alias("low"), F.expr("int(low != high)").alias("high"), "members"))
    return _link_units(units, link)


def _link_units(units: DataFrame, link: Link) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_link_unit(low, high, rows, link) for low, high, rows in _units(batch)]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "links", "root"])

    return units.mapInArrow(run, "node bigint, links bigint, root bigint")


def _units(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.StructArray]]:
    lists = batch["members"]
    for i, (low, high) in enumerate(zip(batch["low"].to_pylist(), batch["high"].to_pylist())):
        yield low, high, lists[i].values


def _link_unit(low: int, high: int, rows: pa.StructArray, link: Link) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    node, first = np.unique(rows.field("node").to_numpy(), return_index=True)
    weight, own = (rows.field(c).to_numpy()[first].astype(np.int64) for c in ("weight", "own"))
    payload = rows.field("payload").take(pa.array(first))
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    linked = link(payload.take(pa.array(left)), payload.take(pa.array(right)))
    if low == high:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(node), dtype=np.int64)
    links[left] = linked @ weight[right]
    if low != high:
        links[right] = weight[left] @ linked
    root = node.copy()
    far = np.iinfo(np.int64).max
    while len(left) and len(right):
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right], far).min(axis=1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], far).min(axis=0))
        if (root == before).all():
            break
    some = links > 0
    return node[some], links[some], root[some]


def matrix(payload: pa.ListArray) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return payload.flatten().to_numpy().reshape(len(payload), -1) if len(payload) else np.empty((0, 0))


def similar_vectors(least: float) -> Link:
    """Links unit vectors with at least that cosine."""
    def link(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        if not len(left) or not len(right):
            return np.zeros((len(left), len(right)), dtype=bool)
        return matrix(left) @ matrix(right).T >= least
    return link


def similar_sketches(least: float) -> Link:
    """Links MinHash sketches that agree in at least that share of places."""
    def link(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        same = np.zeros((len(left), len(right)), dtype=np.int16)
        for x, y in zip(matrix(left).T, matrix(right).T):
            same += x[:, None] == y
        return same >= least * matrix(left).shape[1]
    return link


def similar_sets(least: float) -> Link:
    """Links sets (arrays of distinct 64-bit hashes) with at least that Jaccard similarity."""
    def link(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        sizes = [part.value_lengths().to_numpy().astype(np.float64) for part in (left, right)]
        held = [part.flatten().to_numpy() for part in (left, right)]
        values, column = np.unique(np.concatenate(held), return_inverse=True)
        row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes).astype(np.int64))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(left), len(right)))
        for low in range(0, len(values), 4096):
            a, b = np.searchsorted(column, (low, low + 4096))
            has = np.zeros((len(left) + len(right), min(4096, len(values) - low)), dtype=np.float32)
            has[row[a:b], column[a:b] - low] = 1
            common += has[: len(left)] @ has[len(left) :].T
        return common >= least * (sizes[0][:, None] + sizes[1] - common) - 1e-9
    return link
