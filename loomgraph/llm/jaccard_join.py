"""Near-duplicate texts by a chosen-path similarity join.

Texts are sets of five-word shingles, sketched by minima of random hash functions.
Each run sends the sets down a tree: a node picks one of the functions (at times two)
and splits its sets by the shingle that each one has there, so similar sets tend to take
the same path.  Small nodes are compared by brute force; nodes that no split makes small
are compared in blocks, so nothing is dropped.  Repeated runs reach the target
recall.  What the sketches connect is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import words as W
from loomgraph.llm.blocks import link_members, similar_sets, similar_sketches
from loomgraph.operators.components import connected_components
from loomgraph.session import broadcast_if_small, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FUNCTIONS = 64
#: Share of the pairs at the threshold that are to be found, also where all splits are made.
RECALL = 0.99
#: Nodes up to this size are compared, larger ones are split so many times at most.
SMALL = 256
SPLITS = 4
#: Estimated similarity that sends a pair to the exact comparison: three standard
#: errors of 64 functions below the threshold.
ESTIMATE = 0.65



def _runs(recall: float) -> int:
    """Runs after which that share of the pairs of similarity SIMILARITY was compared and
    passed the estimate, if every run makes all splits."""
    agree = np.arange(int(np.ceil(ESTIMATE * FUNCTIONS)), FUNCTIONS + 1)
    chance = np.array([comb(FUNCTIONS, k) * SIMILARITY**k * (1 - SIMILARITY) ** (FUNCTIONS - k) for k in agree.tolist()])
    together = np.ones(len(agree))
    for _ in range(SPLITS + 1):
        one = together * agree / FUNCTIONS
        together = 0.75 * one + 0.25 * (1 - (1 - one) ** 2)
    if recall >= chance.sum():
        raise ValueError(f"sketches of {FUNCTIONS} functions cannot find {recall:.2%} of the pairs")
    return next(runs for runs in count(1) if chance @ (1 - (1 - together) ** runs) >= recall)


RUNS = _runs(RECALL)

_TURNS = np.random.default_rng(5).integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash), in text order, of each text's runs of words; a shorter text is one run."""
    words = W.split_plain(column)
    text, hashes = words.runs(length)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        whole = np.array([W.mix(words.hashes[words.first[t] : words.first[t + 1]] + np.arange(1, words.counts[t] + 1, dtype=np.uint64)).sum()
                          for t in short], dtype=np.uint64)
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    return text, hashes


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    return text[new], hashes[new]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit digest of each text's set of shingles, and its sketch; null without words."""
    for batch in W.slices(batches):
        text, hashes = _distinct(*shingles(batch["text"]))
        have, first = np.unique(text, return_index=True)
        digest = np.zeros((2, len(batch)), dtype=np.uint64)
        least = np.zeros((len(batch), FUNCTIONS), dtype=np.uint32)
        if len(have):
            digest[:, have] = [np.add.reduceat(W.mix(hashes + np.uint64(k)), first) for k in (1, 2)]
            for i, turn in enumerate(_TURNS):
                least[have, i] = np.minimum.reduceat(hashes * turn, first) >> np.uint64(32)
        empty = np.ones(len(batch), dtype=bool)
        empty[have] = False
        sketch = pa.ListArray.from_arrays(pa.array(np.arange(0, FUNCTIONS * (len(batch) + 1), FUNCTIONS, dtype=np.int32)),
                                          pa.array(least.view(np.int32).ravel()), mask=pa.array(empty))
        yield pa.record_batch([batch["id"], batch["key"], batch["salted"], *(pa.array(d.view(np.int64)) for d in digest), sketch],
                              ["id", "key", "salted", "set_a", "set_b", "sketch"])


def _candidate_links(sets: DataFrame) -> DataFrame:
    """(node, root) edges between sets with similar sketches, for `sets` (node, sketch)."""
    def step(path: str) -> str:
        # Two places in every fourth node: 1.25 = 1 / 0.8 paths, so that similar pairs do not die out.
        one, two = (f"cast(pmod(xxhash64({path}, {salt}), {FUNCTIONS}) as int)" for salt in (0, 1))
        places = f"if(pmod(xxhash64({path}, 2), 4) = 0, array_distinct(array({one}, {two})), array({one}))"
        return f"explode(transform({places}, p -> xxhash64({path}, p, sketch[p]))) as path"

    paths = sets.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(RUNS)))).selectExpr("node", step("run"))
    buckets = []
    for split in range(SPLITS + 1):
        paths = stored(paths, "paths")
        sized = paths.join(paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path")
        large = sized.where(F.col("size") > SMALL).select("path", "node")
        if split == SPLITS or not large.limit(1).count():
            buckets.append(sized.select("path", "node"))
            break
        buckets.append(sized.where(F.col("size") <= SMALL).select("path", "node"))
        paths = large.join(sets, "node").selectExpr("node", step("path"))
    small = reduce(DataFrame.unionByName, buckets)
    return link_members(small.join(sets, "node").select(
        F.col("path").alias("group"), "node", F.lit(1).alias("weight"), F.col("sketch").alias("payload")), similar_sketches(ESTIMATE))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        text, hashes = _distinct(*shingles(batch["text"]))
        sets = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)),
                                        pa.array(hashes.view(np.int64)))
        yield pa.record_batch([batch["group"], batch["node"], batch["weight"], sets], ["group", "node", "weight", "payload"])


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, `class_id` and `n_links`.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity
    of 0.8 or more; words are in lower case without ASCII punctuation, and a text of one
    to four words is one shingle.  `n_links` counts the other rows linked to a row, exact
    copies too.  `class_id` is the smallest id that links lead to.  Null texts and
    texts without words are linked with nothing.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.withColumns({"key": F.xxhash64("text"), "salted": F.xxhash64(F.lit(1), "text")})
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(source.mapInArrow(_sketch, f"id {kind}, key bigint, salted bigint, set_a bigint, set_b bigint, sketch array<int>")
                  .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # Texts with the same shingles are one node, which stands for all of them.
    nodes = stored(rows.where("sketch is not null").groupBy("set_a", "set_b")
                   .agg(F.min("row").alias("node"), F.count("*").alias("weight")), "sets")
    sets = nodes.join(rows.withColumnRenamed("row", "node").drop("set_a", "set_b"), "node")
    candidates = connected_components(_candidate_links(sets.select("node", "sketch")), "node", "root")
    members = stored(sets.select("node", "weight", "id", "key", "salted")
                     .join(candidates.withColumnRenamed("component", "group"), "node"), "members")
    texts = source.withColumnRenamed("id", "own").join(broadcast_if_small(members), ["key", "salted"]).where(F.col("own").eqNullSafe(F.col("id")))
    links = stored(link_members(texts.select("group", "node", "weight", "text").mapInArrow(
        _list_shingles, "group bigint, node bigint, weight bigint, payload array<bigint>"), similar_sets(SIMILARITY)), "links")
    classes = connected_components(links, "node", "root")
    number = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = stored(rows.select("id", "row", "set_a", "set_b").join(nodes, ["set_a", "set_b"], "left")
                   .join(number, "node", "left").join(classes, "node", "left")
                   .select("id", F.coalesce("component", "node", "row").alias("class"),
                           (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links")), "classes")
    smallest = found.groupBy("class").agg(F.min("id").alias("class_id"))
    return found.join(smallest, "class").select(F.col("id").alias(id_col), "class_id", "n_links")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
