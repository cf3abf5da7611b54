"""Near-duplicate vectors by NN-descent.

Neighbour lists start from cells of random hyperplanes and improve by comparing the
neighbours of neighbours.  That connects most of each large group, but a list full of
near copies lacks other links, and lone pairs have no neighbours that lead to each other.
So all vectors of different components are then compared in cells of further hyperplanes,
in as many trees as a pair at the threshold needs to meet.  An audit compares a sample with
all vectors and asks for more trees until each vector, however few links it has, is
connected to enough of them on average.  Last,
the members of each component are compared in blocks to count their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.llm.blocks import link_across, link_members, matrix, similar_vectors
from loomgraph.operators.components import connected_components
from loomgraph.session import stored

COSINE = 0.93
NEIGHBOURS = 8
TREES = 4
#: Vectors compared at once, and wanted in a cell.
UNIT = 256
#: Size of a cell in which components are compared, in units.
CELL = 4
#: Probability that two vectors at the threshold are compared.
FOUND = 0.999
#: Trees whose cells are stored and shuffled together.
TREES_AT_ONCE = 8
#: Vectors audited at first and at most; of those with at most FEW links, ENOUGH are wanted.
AUDITED, LARGEST_SAMPLE = 1000, 4000
FEW, ENOUGH = 8, 100
RECALL = 0.99
ROUNDS = 8


def _unit_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(node, id, group, payload) of the vectors that can have links."""
    size = F.transform(F.col(vector_col), lambda x: F.abs(x.cast("double")))
    usable = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"),
                             F.array_max(size).alias("largest"))
              .where(F.col("label").isNotNull() & (F.col("largest") > 0) &
                     F.forall("v", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))))
    scaled = usable.withColumn("v", F.expr("transform(v, x -> cast(x as double) / largest)"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (scaled.withColumn("length", length)
            .select(F.monotonically_increasing_id().alias("node"), "id", F.xxhash64("label", F.size("v")).alias("group"),
                    F.expr("transform(v, x -> x / length)").alias("payload")))


def _cells(vectors: DataFrame, bits: int, trees: int, seed: int) -> DataFrame:
    """(unit, node, payload): vectors on the same sides of `bits` hyperplanes, for each tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["payload"].value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                sides = matrix(part["payload"]) @ np.random.default_rng([seed, size]).standard_normal((size, trees * bits)) > 0
                codes = sides.reshape(len(part), trees, bits) @ (1 << np.arange(bits))
                yield part.append_column("codes", pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64())))

    return vectors.select("node", "group", "payload").mapInArrow(
        run, "node bigint, group bigint, payload array<double>, codes array<bigint>").select(
        "node", "payload", "group", F.posexplode("codes").alias("tree", "code")).select(
        F.xxhash64("group", "tree", "code").alias("unit"), "node", "payload")


def _compare(units: DataFrame, most: int) -> DataFrame:
    """(node, other, cosine): the best `most` others of each vector within its unit that
    pass its bar.  Large units are dealt into parts at random."""
    parts = units.groupBy("unit").agg(F.ceil(F.count("*") / UNIT).alias("parts")).where("parts > 0")
    lists = (units.join(parts, "unit").groupBy("unit", F.pmod(F.xxhash64("node", "unit"), "parts").alias("part"))
             .agg(F.collect_list(F.struct("node", "bar", "payload")).alias("members"))
             .where(F.size("members") > 1).select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for unit in batch["members"]:
                rows = unit.values
                node, bar = rows.field("node").to_numpy(), rows.field("bar").to_numpy()
                values = matrix(rows.field("payload"))
                cosine = values @ values.T
                cosine[node[:, None] == node] = -3
                best = np.argsort(-cosine, axis=1)[:, :most]
                value = np.take_along_axis(cosine, best, axis=1)
                row, place = np.nonzero(value > np.maximum(bar, -2)[:, None])
                out.append((node[row], node[best[row, place]], value[row, place]))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "other", "cosine"])

    return lists.mapInArrow(run, "node bigint, other bigint, cosine double")


def _best(lists: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (lists.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place"))


def _refine(lists: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """Compare the vectors that are neighbours of the same vector, in either direction."""
    bars = lists.groupBy("node").agg(F.when(F.count("*") >= most, F.min("cosine")).otherwise(-2.0).alias("bar"))
    around = (lists.select(F.col("node").alias("unit"), F.col("other").alias("node"))
              .unionByName(lists.select(F.col("other").alias("unit"), "node")).distinct())
    units = (around.join(vectors.select("node", "payload"), "node").join(bars, "node", "left")
             .select("unit", "node", "payload", F.coalesce("bar", F.lit(-2.0)).alias("bar")))
    return stored(_best(lists.unionByName(_compare(units, most)), most), "neighbours")


def _audit(vectors: DataFrame, linked: DataFrame, least: float) -> tuple[float, float]:
    """Share of a vector's true links that are in its component, by brute force on a sample:
    the mean over the vectors with links, and over those with at most FEW links.

    The sample grows until it has enough vectors with few links, or LARGEST_SAMPLE vectors.
    """
    known = stored(vectors.join(linked, "node", "left")
                   .select("group", "node", F.coalesce("component", "node").alias("component"), "payload"), "audit")
    size = AUDITED
    while True:
        sample = known.orderBy(F.xxhash64("node"), "node").limit(size).toArrow().combine_chunks()
        links, found = _count_links(known, sample, least)
        few = (links > 0) & (links <= FEW)
        if few.sum() >= ENOUGH or len(sample) < size or size >= LARGEST_SAMPLE:
            share = found / np.maximum(links, 1)
            return tuple(float(share[some].mean()) if some.any() else 1.0 for some in (links > 0, few))
        size = min(4 * size, LARGEST_SAMPLE)


def _count_links(known: DataFrame, sample: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each sampled vector, its links among all vectors and those within its component."""
    group, node, component = (sample[c].to_numpy() for c in ("group", "node", "component"))
    places = {g: np.flatnonzero(group == g) for g in np.unique(group).tolist()}
    values = {g: np.array(sample["payload"].take(pa.array(at)).to_pylist()) for g, at in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found = np.zeros((2, len(node)), dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), 1024):
                rows = batch.slice(first, 1024)
                for g in np.unique(rows["group"].to_numpy()).tolist():
                    if g in places:
                        part, at = rows.filter(pa.array(rows["group"].to_numpy() == g)), places[g]
                        hit = (matrix(part["payload"]) @ values[g].T >= least) & (part["node"].to_numpy()[:, None] != node[at])
                        links[at] += hit.sum(axis=0)
                        found[at] += (hit & (part["component"].to_numpy()[:, None] == component[at])).sum(axis=0)
        some = np.flatnonzero(links)
        yield pa.record_batch([pa.array(c) for c in (some, links[some], found[some])], ["place", "links", "found"])

    counts = known.mapInArrow(run, "place bigint, links bigint, found bigint").groupBy("place").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found")).toArrow()
    total = np.zeros((2, len(node)), dtype=np.int64)
    total[:, counts["place"].to_numpy()] = counts["links"].to_numpy(), counts["found"].to_numpy()
    return total[0], total[1]


def _trees(bits: int, least: float) -> int:
    """How many trees bring two vectors of cosine `least` into one cell with probability FOUND."""
    together = (1 - np.arccos(least) / np.pi) ** bits
    return 1 if together == 1 else int(np.ceil(np.log(1 - FOUND) / np.log(1 - together)))


def _join_components(vectors: DataFrame, linked: DataFrame, least: float, bits: int, trees: int, seed: int) -> DataFrame:
    """`linked` (node, component) after comparing all vectors of different components in each cell."""
    cells = _cells(vectors, bits, trees, seed).select(F.col("unit").alias("group"), "node")
    places = stored(cells.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")), "cells")
    links = link_across(places, vectors.select("node", "payload"), similar_vectors(least), CELL * UNIT)
    known = linked.select("node", F.col("component").alias("root"))
    return stored(connected_components(known.unionByName(links.select("node", "root")), "node", "root"), "linked")


def link_vectors(vectors: DataFrame, least: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """One row per input row: id, `n_links`, `component_id` and `kept`.

    Vectors of one label and length are linked if their cosine, in double precision, is
    at least `least`.  Null, zero and non-finite vectors, vectors with a null component
    and those without a label have no links.  `component_id` is the smallest id that
    links lead to, `kept` marks the vector with that id.
    """
    nodes = stored(_unit_vectors(vectors, id_col, vector_col, label_col), "vectors")
    largest = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    cells = _cells(nodes, max(1, int(np.ceil(np.log2(largest / UNIT * 2)))), TREES, 0).withColumn("bar", F.lit(-2.0))
    lists = _refine(stored(_best(_compare(cells, NEIGHBOURS), NEIGHBOURS), "neighbours"), nodes, NEIGHBOURS)
    linked = stored(connected_components(lists.where(F.col("cosine") >= least), "node", "other"), "linked")
    bits = max(0, int(np.ceil(np.log2(largest / UNIT / CELL))))
    wanted = _trees(bits, least)
    for number in range(ROUNDS):
        for first in range(0, wanted, TREES_AT_ONCE):
            linked = _join_components(nodes, linked, least, bits, min(TREES_AT_ONCE, wanted - first), 1 + number * wanted + first)
        overall, few = _audit(nodes, linked, least)
        if min(overall, few) >= RECALL:
            break
    else:
        raise RuntimeError(f"after {ROUNDS} rounds, audited vectors are connected to {overall:.1%} of their links, "
                           f"those with at most {FEW} links to {few:.1%}; wanted {RECALL:.0%}")
    members = nodes.join(linked, "node").select(F.col("component").alias("group"), "node", F.lit(1).alias("weight"), "payload")
    number = link_members(members, similar_vectors(least)).groupBy("node").agg(F.sum("links").alias("n_links"))
    found = stored(nodes.select("node", "id").join(linked, "node").join(number, "node", "left"), "links")
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    named = found.join(smallest, "component").select("id", "n_links", "component_id").dropDuplicates(["id"])
    own = F.col(id_col)
    return (vectors.select(id_col).join(named, own.eqNullSafe(F.col("id")), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", own).alias("component_id"),
                    F.coalesce(own == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
