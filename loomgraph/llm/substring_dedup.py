"""Removal of long passages that occur more than once in a corpus.

The texts form a De Bruijn graph: every run of `window` words is an edge between
its first and its last `window - 1` words, and an edge that occurs twice marks
repeated words.  Edges are never shuffled one by one for the whole corpus:

1. Every edge is filed under its anchor, the run of a few words inside it with the
   smallest hash.  Neighbouring edges mostly share the anchor, so each text
   compacts to a short list of anchors.  An edge can only repeat where its anchor
   does, so a join on anchors drops the unrepeated stretches of all texts.
2. Texts are visited again at the source coordinates that are left, equal texts
   only once.  Their edges are counted by anchor and edge hash together (128 bits),
   after equal edges of one task are merged.
3. Repeated edges of one text join up to spans, and the words under them go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import words as W
from loomgraph.session import stored

WINDOW = 35
ANCHOR = 8


def _anchors(words: W.Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window that lies in one text: (text, first word, position of its
    anchor); and the hashes of all anchor-sized runs.  Of equal hashes the first counts."""
    runs = W.hash_runs(words.hashes, anchor)
    span = window - anchor + 1
    if len(runs) < span:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, runs
    value, place, width = runs, np.arange(len(runs)), 1
    while width < span:
        step = min(width, span - width)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.minimum(value[step:], value[:-step])
        width += step
    text = np.repeat(np.arange(len(words.counts)), words.counts)[: len(place)]
    first = np.flatnonzero(np.arange(len(place)) + window <= words.first[1:][text])
    return text[first], first, place[first], runs


def _list_anchors(window: int, anchor: int):
    """(anchor, text key, whether it occurs twice in the text), once for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            batch = batch.take(pa.array(np.unique(batch["key"].to_numpy(), return_index=True)[1]))
            text, _, place, runs = _anchors(W.split(batch["text"]), window, anchor)
            new = np.append(True, place[1:] != place[:-1])[: len(place)]
            text, hashes = text[new], runs[place[new]]
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            again = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
            first = np.append(True, ~again)[: len(text)]
            twice = np.append(again, False)[: len(text)]
            yield pa.record_batch(
                [pa.array(hashes[first].view(np.int64)), pa.array(twice[first])]
                + [batch[c].take(pa.array(text[first])) for c in ("key", "salted")],
                ["anchor", "twice", "key", "salted"])
    return run


def _list_edges(window: int, anchor: int):
    """The edges of the listed stretches, each with its text and first word.

    Of equal edges in one slice, one stands for all and carries their number.  The others
    are known to be repeated: their paths come as one row each, with 0 as the number and
    the path's length in edges as `length`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words = W.split(batch["text"])
            text, first, at = _listed_windows(batch["anchors"], *_anchors(words, window, anchor))
            edge = W.hash_runs(words.hashes, window)[first].view(np.int64)
            sources = _merge_equal(at, edge, np.minimum(batch["copies"].to_numpy(), 2)[text])
            joined = (sources[1:] == 0) & (sources[:-1] == 0) & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + 1)
            begins = np.flatnonzero(np.append(True, ~joined)[: len(text)])
            length = np.diff(np.append(begins, len(text))).astype(np.int32)
            text, start = text[begins], (first - words.first[text]).astype(np.int32)[begins]
            yield pa.record_batch([*(batch[c].take(pa.array(text)) for c in ("key", "salted")), pa.array(at[begins]),
                                   pa.array(edge[begins]), pa.array(start), pa.array(length), pa.array(sources[begins])],
                                  ["key", "salted", "anchor", "edge", "start", "length", "sources"])
    return run


def _listed_windows(listed: pa.Array, text: np.ndarray, first: np.ndarray, place: np.ndarray,
                    runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, anchor) of the windows whose anchor is in their text's list."""
    begins = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[: len(place)])
    anchors = runs[place[begins]]
    owner = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    listed_here = np.isin(W.mix(anchors + text[begins].astype(np.uint64)), W.mix(values + owner.astype(np.uint64)))
    keep = np.repeat(listed_here, np.diff(np.append(begins, len(place))))
    return text[keep], first[keep], runs[place[keep]].view(np.int64)


def _merge_equal(at: np.ndarray, edge: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each edge the weight of all its equals, two at most, or 0 if another one carries it."""
    order = np.lexsort((edge, at))
    a, e = at[order], edge[order]
    new = np.append(True, (a[1:] != a[:-1]) | (e[1:] != e[:-1]))[: len(order)]
    group = np.cumsum(new) - 1
    total = np.minimum(np.bincount(group, weights=weight[order]), 2)
    sources = np.zeros(len(order), dtype=np.int32)
    sources[order[new]] = total
    return sources


def _remove(window: int, digest: bool):
    """Drop the words under the repeated windows of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            total, removed, kept = [], [], []
            for text, copied, paths in zip(batch["text"], batch["copied"].to_pylist(), batch["paths"]):
                parts = text.as_py().encode().split()
                total.append(len(parts))
                if copied and len(parts) >= window:
                    parts = []
                elif paths.is_valid:
                    change = np.zeros(len(parts) + 1, dtype=np.int32)
                    start, length = (paths.values.field(c).to_numpy() for c in ("start", "length"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length + window - 1, -1)
                    parts = [w for w, covered in zip(parts, np.cumsum(change).tolist()) if not covered]
                removed.append(total[-1] - len(parts))
                left = b" ".join(parts)
                kept.append(hashlib.sha256(left).hexdigest() if digest else left.decode())
            yield pa.record_batch([batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, anchor: int = ANCHOR, digest: bool = False) -> DataFrame:
    """Remove every word covered by `window` consecutive words of one document
    that also start anywhere else, in the same document or another.

    Words are runs of bytes other than ASCII white space.  Windows are judged on
    the texts as given.  Returns one row per input row, repeated rows included:
    the id, `n_words`, `n_removed` and `kept`, the other words joined by one
    space (or, with `digest`, the SHA-256 of that text in hex).  A null text has
    no words; texts shorter than `window` words are kept whole.  Other columns of
    `docs` are not used.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Two independent 64-bit hashes tell texts apart.
    source = source.withColumns({"key": F.xxhash64("text"), "salted": F.xxhash64(F.lit(1), "text")})
    places = stored(source.select("text", "key", "salted").mapInArrow(
        _list_anchors(window, anchor), "anchor bigint, twice boolean, key bigint, salted bigint"), "anchors")
    repeated = (places.groupBy("anchor")
                .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("twice").alias("twice"))
                .where("low != high or twice").select("anchor"))
    listed = (places.join(repeated, "anchor", "left_semi")
              .groupBy("key", "salted").agg(F.collect_set("anchor").alias("anchors")))
    texts = stored(source.groupBy("key", "salted").agg(F.count("*").alias("copies"), F.min("id").alias("speaker"))
                   .join(listed, ["key", "salted"], "left").where("copies > 1 or anchors is not null"), "texts")
    edges = stored(
        source.join(texts.where("anchors is not null"), ["key", "salted"]).where(F.col("id").eqNullSafe(F.col("speaker")))
        .select("text", "key", "salted", "copies", "anchors")
        .mapInArrow(_list_edges(window, anchor),
                    "key bigint, salted bigint, anchor bigint, edge bigint, start int, length int, sources int"), "edges")
    again = edges.where("sources > 0").groupBy("anchor", "edge").agg(F.sum("sources").alias("n")).where("n > 1")
    found = (edges.where("sources > 0").join(again, ["anchor", "edge"], "left_semi").select("key", "salted", "start", "length")
             .unionByName(edges.where("sources = 0").select("key", "salted", "start", "length"))
             .groupBy("key", "salted").agg(F.collect_list(F.struct("start", "length")).alias("paths")))
    outcome = (texts.select("key", "salted", F.expr("copies > 1").alias("copied")).join(found, ["key", "salted"], "left")
               .where("copied or paths is not null"))
    return (source.join(outcome, ["key", "salted"], "left").select("id", "text", "copied", "paths")
            .mapInArrow(_remove(window, digest), f"id {docs.schema[id_col].dataType.simpleString()}, n_words bigint, "
                                                 "n_removed bigint, kept string")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after removing repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
