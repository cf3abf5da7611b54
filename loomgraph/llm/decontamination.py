"""Find benchmark items that documents contain, with small edits allowed.

A CGK random walk embeds a sequence of words so that few edits leave few positions
different.  Sampling some positions of several walks gives hash keys that an item
and an edited copy share with high probability; exact edit distance then decides.
Only item-sized windows that hold an unedited run of an item are embedded: with at
most d edits in n words some run of (n - d) / (d + 1) words always survives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import words as W

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000
WALKS, BANDS, SAMPLED = 4, 8, 2

_RNG = np.random.default_rng(7)
#: Where each band samples a walk, as shares of its length.
_SAMPLES = _RNG.random((WALKS, BANDS, SAMPLED))
_FILTER_BITS = 20
#: Cells of edit distance tables that are filled at once, about.
_CELLS = 1 << 18


def walk_keys(sequences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash keys (one row per sequence) of zero-padded rows of word hashes."""
    steps = 2 * sequences.shape[1]
    padded = np.column_stack([sequences, np.zeros(len(sequences), dtype=np.uint64)])
    rows, keys = np.arange(len(sequences)), []
    turns = np.random.default_rng(11).integers(0, 2**63, (WALKS, steps), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for walk in range(WALKS):
        at = np.zeros(len(sequences), dtype=np.int64)
        seen = np.empty((steps, len(sequences)), dtype=np.uint64)
        for step in range(steps):
            seen[step] = word = padded[rows, at]
            at = np.minimum(at + ((word * turns[walk, step]) >> np.uint64(63)).astype(np.int64), sequences.shape[1])
        for band in range(BANDS):
            key = np.full(len(sequences), walk * BANDS + band + 1, dtype=np.uint64) + (sizes.astype(np.uint64) << np.uint64(20))
            for share in _SAMPLES[walk, band]:
                key = W.mix(key + seen[(share * 2 * sizes).astype(np.int64), rows])
            keys.append(key)
    return np.column_stack(keys)


def edit_distances(items: list[np.ndarray], regions: list[np.ndarray]) -> np.ndarray:
    """For each pair, the fewest word edits that turn the item into some stretch of the region."""
    sizes, widths = (np.array([len(x) for x in side], dtype=np.int64) for side in (items, regions))
    out, order, first = np.zeros(len(items), dtype=np.int64), np.argsort(sizes, kind="stable"), 0
    while first < len(order):
        pairs = order[first : first + max(1, _CELLS // (int(widths.max()) + 1))]
        first += len(pairs)
        out[pairs] = _distances(_padded([items[p] for p in pairs]), sizes[pairs], _padded([regions[p] for p in pairs]), widths[pairs])
    return out


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(len(r) for r in rows)), dtype=np.uint64)
    for padded, row in zip(out, rows):
        padded[: len(row)] = row
    return out


def _distances(items: np.ndarray, sizes: np.ndarray, regions: np.ndarray, widths: np.ndarray) -> np.ndarray:
    places = np.arange(regions.shape[1] + 1)
    rows = np.zeros((len(items), len(places)), dtype=np.int64)
    for number in range(items.shape[1]):
        new = np.full_like(rows, number + 1)
        np.minimum(rows[:, 1:] + 1, rows[:, :-1] + (regions != items[:, number, None]), out=new[:, 1:])
        new = np.minimum.accumulate(new - places, axis=1) + places
        rows = np.where((number < sizes)[:, None], new, rows)
    return np.where(places <= widths[:, None], rows, items.shape[1]).min(axis=1)


@dataclass(frozen=True)
class Items:
    """Benchmark items, with their surviving runs and hash keys."""

    ids: list
    words: list[np.ndarray]
    edits: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # by length: hash, item, offset, filter
    keys: np.ndarray
    key_items: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str | None], edits: float) -> Items | None:
        split = W.split_plain(pa.array(texts, pa.string()))
        parts = [split.hashes[a:b] for a, b in zip(split.first[:-1], split.first[1:])]
        kept = [i for i, p in enumerate(parts) if len(p)]
        if not kept:
            return None
        parts = [parts[i] for i in kept]
        sizes = np.array([len(p) for p in parts])
        allowed = (edits * sizes).astype(np.int64)
        lengths = -(-(sizes - allowed) // (allowed + 1))
        runs = {}
        for length in np.unique(lengths).tolist():
            found = [(W.hash_runs(parts[i], length), i) for i in np.flatnonzero(lengths == length)]
            hashes = np.concatenate([h for h, _ in found])
            order = np.argsort(hashes, kind="stable")
            quick = np.zeros(1 << _FILTER_BITS, dtype=bool)
            quick[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
            runs[length] = (hashes[order], np.concatenate([np.full(len(h), i) for h, i in found])[order],
                            np.concatenate([np.arange(len(h)) for h, _ in found])[order], quick)
        keys = walk_keys(_padded(parts), sizes)
        order = np.argsort(keys.ravel(), kind="stable")
        return cls([ids[i] for i in kept], parts, allowed, runs, keys.ravel()[order], order // keys.shape[1])

    def windows(self, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, size) of the item-sized windows around surviving runs."""
        found = []
        for length, (hashes, item, offset, quick) in self.runs.items():
            text, run = words.runs(length)
            near = np.flatnonzero(quick[run & np.uint64((1 << _FILTER_BITS) - 1)])
            low, high = (np.searchsorted(hashes, run[near], side=s) for s in ("left", "right"))
            near, low, count = near[high > low], low[high > low], (high - low)[high > low]
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            near = np.repeat(near, count)
            # Runs of one text are numbered on from its first word.
            begin = near - np.searchsorted(text, text[near]) - offset[entry]
            size = np.array([len(self.words[i]) for i in item[entry]], dtype=np.int64)
            found.append(np.column_stack([text[near], begin, size]))
        out = np.unique(np.concatenate(found), axis=0)
        return out[:, 0], out[:, 1], out[:, 2]

    def search(self, column: pa.Array) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, first word) of every item found in a text, at its best place."""
        words = W.split_plain(column)
        text, begin, size = self.windows(words)
        if not len(text):
            return []
        low, high = words.first[text], words.first[text + 1]
        at = (low + begin)[:, None] + np.arange(max(len(w) for w in self.words))
        inside = (at >= low[:, None]) & (at < np.minimum(high, low + begin + size)[:, None])
        keys = walk_keys(np.where(inside, words.hashes[np.where(inside, at, 0)], np.uint64(0)), size)
        flat = keys.ravel()
        first, last = (np.searchsorted(self.keys, flat, side=s) for s in ("left", "right"))
        hit = np.flatnonzero(last > first)
        pairs = sorted({(int(h // keys.shape[1]), int(i)) for h in hit for i in self.key_items[first[h] : last[h]]})
        regions = []
        for window, item in pairs:
            start, slack = int(begin[window]), int(self.edits[item])
            regions.append(words.hashes[max(low[window], low[window] + start - slack) : min(high[window], low[window] + start + size[window] + slack)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (window, item), edits in zip(pairs, edit_distances([self.words[i] for _, i in pairs], regions).tolist()):
            if edits <= self.edits[item]:
                place, found = (int(text[window]), item), (edits, max(int(begin[window]), 0))
                best[place] = min(best.get(place, found), found)
        return sorted((t, i, e, s) for (t, i), (e, s) in best.items())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", edits: float = EDITS) -> DataFrame:
    """`docs` with a column `leaks`: array of (item_id, edits, start), one for each item
    that the text contains with at most `edits` of its words changed, added or dropped.

    Words are compared in lower case and without ASCII punctuation.  Items too short for
    an edit are found where they stand unchanged; null texts and items without words match nothing.  All rows and other
    columns are kept; an input column named `leaks` is replaced.  Benchmarks of more than
    `ITEMS_PER_PASS` items take several passes.
    """
    leak = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, edits: int, start: int>>"
    docs = docs.withColumn("leaks", F.expr(f"cast(array() as {leak})"))
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while part := list(islice(rows, ITEMS_PER_PASS)):
        if items := Items.build([r["item_id"] for r in part], [r["text"] for r in part], edits):
            docs = docs.mapInArrow(_look_for(items, text_col), docs.schema)
    return docs


def _look_for(items: Items, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text_col):
            place = batch.schema.names.index("leaks")
            if found := items.search(batch[text_col]):
                leaks = batch["leaks"].to_pylist()
                for text, item, edits, start in found:
                    leaks[text] = [*leaks[text], {"item_id": items.ids[item], "edits": edits, "start": start}]
                columns = batch.columns
                columns[place] = pa.array(leaks, columns[place].type)
                batch = pa.record_batch(columns, schema=batch.schema)
            yield batch
    return run


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document contains."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
