"""Trie of conversations that begin alike, to share the work on their common turns.

Turns get numbers from a dictionary, and distinct conversations are dealt into shards by
ranges of their turn numbers.  Each shard grows a ternary search tree, medians first so that it
stays balanced, and sums up members, leaves and savings from the deepest nodes
upwards.  Only the nodes above a shard's first and last conversation can go on in another
shard: these few are merged across shards at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.operators.numbering import number_within
from loomgraph.session import broadcast_if_small, stored

#: Turns of distinct conversations that one shard holds, about.
SHARD_TURNS = 200_000
#: Turns that one task numbers for the dictionary, about.
DICTIONARY_ROWS = 1_000_000

_NOBODY = hashlib.sha256(b"").hexdigest()
_SEQUENCES = "turns array<bigint>, chars array<bigint>, members bigint, smallest bigint, ends string"
_NODES = ("key string, parent_key string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, chars bigint")
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class _Tree:
    """Ternary search tree; node 0 is the root, and parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.low, self.equal, self.high = [0], [0], [0], [0]
        self.parent, self.depth, self.chars = [0], [0], [0]
        self.members, self.smallest, self.ends = [0], [2**63 - 1], [_NOBODY]

    def _child(self, parent: int, turn: int, chars: int) -> int:
        links, at = self.equal, parent
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.low if turn < self.turn[at] else self.high
        new = links[at] = len(self.turn)
        for column, value in ((self.turn, turn), (self.low, 0), (self.equal, 0), (self.high, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.chars, chars), (self.members, 0),
                              (self.smallest, 2**63 - 1), (self.ends, _NOBODY)):
            column.append(value)
        return new

    def insert(self, turns: list[int], chars: list[int], members: int, smallest: int, ends: str) -> None:
        path = [0]
        for turn, length in zip(turns, chars):
            path.append(self._child(path[-1], turn, length))
        for node in path:
            self.members[node] += members
            self.smallest[node] = min(self.smallest[node], smallest)
        self.ends[path[-1]] = ends

    def keys(self, turns: list[int]) -> dict[int, str]:
        """Name of each node on a path, the same in every shard."""
        node, key, out = 0, "", {0: ""}
        for turn in turns:
            node, key = self._child(node, turn, 0), hashlib.blake2b(f"{key}/{turn}".encode(), digest_size=16).hexdigest()
            out[node] = key
        return out


def _medians(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _sum_up(parents: list[int], members: list[int], chars: list[int], children: list[int], leaves: list[int],
            saved: list[int], closed: list[bool]) -> None:
    """Add up leaves and savings in place, children before parents.  Nodes that are not `closed`
    have more below them elsewhere: they only gather what their closed children hold."""
    for node in reversed(range(len(parents))):
        if not closed[node]:
            continue
        leaves[node] += children[node] == 0
        saved[node] += (members[node] - 1) * chars[node]
        if parents[node] != node:
            children[parents[node]] += 1
            leaves[parents[node]] += leaves[node]
            saved[parents[node]] += saved[node]


def _grow_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of one shard's sequences, which come in order."""
    rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("turns", "chars", "members", "smallest", "ends")))]
    if not rows:
        return
    tree = _Tree()
    for i in _medians(len(rows)):
        tree.insert(*rows[i])
    keys = tree.keys(rows[0][0]) | tree.keys(rows[-1][0])
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    _sum_up(tree.parent, tree.members, tree.chars, children, leaves, saved, [n not in keys for n in range(size)])
    above = [keys.get(p) if n else None for n, p in enumerate(tree.parent)]
    columns = [[keys.get(n) for n in range(size)], above, tree.smallest, tree.depth,
               [None if key is not None or not n else tree.smallest[tree.parent[n]] for n, key in enumerate(above)],
               tree.members, children, leaves, saved, tree.ends, tree.chars]
    names = [c.split()[0] for c in _NODES.split(", ")]
    yield pa.record_batch([pa.array(c, pa.string() if "key" in n or n == "ends_sha256" else pa.int64())
                           for c, n in zip(columns, names)], names)


def _join_shards(table: pa.Table) -> pa.Table:
    """Finish the nodes that several shards shared: two paths a shard at most."""
    table = table.sort_by("depth")
    rows = {c: table[c].to_pylist() for c in table.column_names}
    place = {key: i for i, key in enumerate(rows["key"])}
    parents = [i if key is None else place[key] for i, key in enumerate(rows["parent_key"])]
    _sum_up(parents, rows["n_convs"], rows["chars"], rows["n_children"], rows["n_leaves"], rows["saved_tokens"], [True] * len(parents))
    rows["parent_conv_id"] = [None if p == i else rows["conv_id"][p] for i, p in enumerate(parents)]
    return pa.table({c: pa.array(v, table.schema.field(c).type) for c, v in rows.items()})


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences.  Ids are digested as they pass, never held together."""
    last, members, smallest, digest = None, 0, 0, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        values = [[last[0]], [last[1]], [members], [smallest], [digest.hexdigest()]]
        types = [pa.list_(pa.int64())] * 2 + [pa.int64()] * 2 + [pa.string()]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], ["turns", "chars", "members", "smallest", "ends"])

    for batch in batches:
        done = []
        for turns, chars, conv in zip(*(batch[c].to_pylist() for c in ("turns", "chars", "conv_id"))):
            if last is None or turns != last[0]:
                if last is not None:
                    done.append(finished())
                last, members, smallest, digest = (turns, chars), 0, conv, hashlib.sha256()
            digest.update(f"{',' if members else ''}{conv}".encode())
            members += 1
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if last is not None:
        yield finished()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct sequences of turn numbers with their members."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Two independent 64-bit hashes tell turns apart, so texts are not shuffled.
    coded = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("code"), F.xxhash64(F.lit(1), text, role).alias("salted"),
        F.length(text).cast("bigint").alias("chars")), "turns")
    distinct = stored(coded.select("code", "salted").distinct(), "dictionary")
    numbered = number_within(distinct, [], ["code", "salted"], "number", max(1, distinct.count() // DICTIONARY_ROWS))
    held = coded.join(numbered, ["code", "salted"]).select("conv_id", F.struct("turn", "number", "chars").alias("said"))
    if conversations is not None:
        everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
        held = held.unionByName(everyone, allowMissingColumns=True)
    return (held.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.col("said.number").alias("turns"), F.col("said.chars").alias("chars"))
            .repartition("turns").sortWithinPartitions("turns", "conv_id").mapInArrow(_merge_equal, _SEQUENCES))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    `turns` has conv_id, turn, role and text; a conversation's turns follow each other by `turn`, null
    first, and turns of one number in an order that their content fixes.  Null roles and texts are
    empty.  `conversations` (conv_id) adds conversations that may have no turns.  Rows without
    a conv_id are ignored, repeated turns count, and other columns are not used.

    A row has conv_id, the smallest of the conversations that begin so; `depth`, the number of turns;
    `parent_conv_id`, the same for the beginning one turn shorter; `n_convs`; `n_children`; and over all
    longer beginnings and itself `n_leaves` and `saved_tokens`, the characters of last turns that need
    no second pass.  `ends_sha256` digests the ids of the conversations that end here, ascending.

    The turn numbers of one conversation must fit into a task's memory, its texts need not.
    """
    sequences = stored(_sequences(turns, conversations), "sequences")
    held = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    nodes = stored(sequences.repartitionByRange(held // SHARD_TURNS + 1, "turns").sortWithinPartitions("turns")
                   .mapInArrow(_grow_shard, _NODES), "shards")
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.min(F.when(F.col("ends_sha256") != _NOBODY, F.col("ends_sha256"))), F.lit(_NOBODY)).alias("ends_sha256"),
        F.max("chars").alias("chars"))
    joined = stored(shared.groupBy(F.lit("").alias("all")).applyInArrow(_join_shards, _NODES), "shared-nodes")
    above = broadcast_if_small(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    own = (nodes.where("key is null").join(above, "parent_key", "left")
           .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    return own.select(*_COLUMNS).unionByName(joined.select(*_COLUMNS))
