"""Graph storage: node and edge tables as Parquet under one root folder.

A graph is a folder.  Each node label and each edge set (source label, edge
type, target label) is a table whose data lives in immutable part folders.
A small commit log (``_log``, itself Parquet, appended one file per commit)
records which parts make up each table:

* ``replace`` - the table now consists of this one part (upserts and merges
  write the whole new table to a fresh part, because Spark cannot overwrite a
  Parquet table that the same plan reads);
* ``append`` - this part is added to the current ones (insert-only writes).

Tables that are merged by key (:meth:`GraphStore.merge_by_key`) are one part, partitioned by a
hash of the key.  A merge writes anew only the partitions that the batch has keys in,
with Spark's dynamic partition overwrite, and commits nothing to the log.

A job that dies before its commit leaves an unreferenced part that readers
never see, so a rerun needs no cleanup.  Old parts are kept until
:meth:`GraphStore.drop_superseded` is called.  One writer per graph is assumed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loomgraph.session import compact_writer, stored

#: Partition column of tables merged by key: a hash of the key.
KEY_GROUP = "key_group"

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("src_label", T.StringType(), True),
    T.StructField("dst_label", T.StringType(), True),
    T.StructField("op", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("batch", T.StringType(), True),
])


@dataclass(frozen=True)
class NodeRef:
    """A node label and its key columns."""

    label: str
    keys: tuple[str, ...]

    @property
    def element(self) -> tuple[str, str, str | None, str | None]:
        return ("node", self.label, None, None)


@dataclass(frozen=True)
class EdgeRef:
    """An edge set: one edge type between one source and one target label."""

    src: str
    type: str
    dst: str

    @property
    def element(self) -> tuple[str, str, str | None, str | None]:
        return ("edge", self.type, self.src, self.dst)


def _folder(kind: str, name: str, src: str | None, dst: str | None) -> str:
    if kind == "edge":
        return f"edges/{src}-{name}-{dst}"
    return f"{kind}s/{name}"


def _grouping(part: str) -> tuple[int, list[str]] | None:
    """Number of groups and key columns of a part that is partitioned by key, from its name."""
    _, _, *by = part.rsplit("/", 1)[1].split("-")
    return (int(by[0]), by[1:]) if by else None


def _with_group(rows: DataFrame, keys: Sequence[str], groups: int) -> DataFrame:
    # The hash that shuffles use, so rows shuffled by their key need no other shuffle to be written.
    return rows.withColumn(KEY_GROUP, F.pmod(F.hash(*keys), F.lit(groups)))


class GraphStore:
    """Node and edge tables of one graph, under ``root``.

    ``key_groups`` is the number of partitions of each new table merged by key.  Choose
    it for partitions of about a gigabyte; if it divides ``spark.sql.shuffle.partitions``, each
    task writes few files.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", key_groups: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.key_groups = key_groups
        self._log_rows: list[tuple] | None = None
        self._made: set[str] = set()
        self._lock = threading.RLock()

    # -- commit log -------------------------------------------------------
    def _log(self) -> list[tuple]:
        with self._lock:
            return self._read_log()

    def _read_log(self) -> list[tuple]:
        if self._log_rows is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise  # an unreadable log is no empty graph
                rows = []
            self._log_rows = sorted(tuple(r) for r in rows)
        return self._log_rows

    def _commit(self, element: tuple, op: str, path: str) -> None:
        self.commit_many([(element, op, path)])

    def commit_many(self, changes: list[tuple[tuple, str, str]], batch: str | None = None) -> None:
        """Commit several (element, op, path) changes as one log file, so they
        become visible together; ``batch`` tags the commit (see :meth:`has_batch`)."""
        with self._lock:
            log = self._log()
            seq = (log[-1][0] + 1) if log else 1
            rows = []
            for i, (element, op, path) in enumerate(changes):
                if op == "append" and not self._parts(element):
                    op = "replace"
                rows.append((seq + i, *element, op, path, batch))
            if not rows:
                rows = [(seq, "batch", batch or "", None, None, "mark", "", batch)]
            (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_log"))
            self._log_rows = log + rows

    def has_batch(self, batch: str) -> bool:
        """Whether a commit tagged ``batch`` is in the log (used to make
        micro-batch writes idempotent when a batch is replayed)."""
        return any(r[7] == batch for r in self._log())

    def write_part(self, element: tuple, df: DataFrame, max_records_per_file: int | None = None
                   ) -> str:
        """Write ``df`` to a fresh, not yet committed part of ``element``."""
        path = f"{self.root}/{_folder(*element)}/part-{uuid.uuid4().hex}"
        writer = compact_writer(df, self.fmt).mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.save(path)
        self._made.add(path)
        return path

    def drop_superseded(self, elements: list[tuple]) -> list[str]:
        """Delete the parts of ``elements`` that no longer belong to their tables.

        Only parts that this object wrote are deleted.  Those of earlier runs are returned,
        for whoever owns the folder to remove.
        """
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        left = []
        for element in elements:
            current = set(self._parts(element))
            old = {r[6] for r in self._log() if tuple(r[1:5]) == tuple(element) and r[5] != "mark"} - current
            for part in sorted(old):
                path = hadoop.Path(part)
                if part in self._made:
                    path.getFileSystem(conf).delete(path, True)
                    self._made.discard(part)
                elif path.getFileSystem(conf).exists(path):
                    left.append(part)
        return left

    def _parts(self, element: tuple) -> list[str]:
        parts: list[str] = []
        for _seq, kind, name, src, dst, op, path, _batch in self._log():
            if op == "mark":
                continue
            if (kind, name, src, dst) != tuple(element):
                continue
            parts = [path] if op == "replace" else parts + [path]
        return parts

    # -- reading ----------------------------------------------------------
    def elements(self) -> list[tuple[str, str, str | None, str | None]]:
        """Stored node labels and edge sets, in first-write order."""
        seen: dict[tuple, None] = {}
        for _seq, kind, name, src, dst, op, _path, _batch in self._log():
            if op != "mark":
                seen.setdefault((kind, name, src, dst), None)
        return list(seen)

    def read(self, element: tuple) -> DataFrame | None:
        """The current rows of a node label or edge set, or None if never written."""
        parts = self._parts(element)
        return self.load_parts(parts) if parts else None

    def load_parts(self, parts: Sequence[str]) -> DataFrame:
        """The rows of some parts of one table."""
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), self.part_frames(parts))

    def part_frames(self, parts: Sequence[str]) -> list[DataFrame]:
        """The rows of some parts of one table: a frame for each part that is partitioned by
        key, and one for all others."""
        frames = [self._load(p).drop(KEY_GROUP) for p in parts if _grouping(p)]
        flat = [p for p in parts if not _grouping(p)]
        if flat:
            merged = str(len(flat) > 1).lower()
            frames.append(self.spark.read.format(self.fmt).option("mergeSchema", merged).load(flat))
        return frames

    def _load(self, part: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(part)

    def read_part(self, element: tuple, index: int) -> DataFrame:
        """The rows of one part of a table (``index`` in commit order); an
        empty frame with the table's schema when that part was never committed."""
        parts = self._parts(element)
        if index < len(parts):
            return self.load_parts(parts[index:index + 1])
        return self.read(element).limit(0)

    def nodes(self, label: str) -> DataFrame | None:
        return self.read(("node", label, None, None))

    def edges(self, src: str, type_: str, dst: str) -> DataFrame | None:
        return self.read(("edge", type_, src, dst))

    # -- writing ----------------------------------------------------------
    def _write(self, element: tuple, df: DataFrame, op: str,
               max_records_per_file: int | None = None) -> str:
        path = self.write_part(element, df, max_records_per_file)
        self._commit(element, op, path)
        return path

    def replace(self, element: tuple, df: DataFrame, **kw) -> None:
        """Make ``df`` the whole table (written to a fresh part, then committed)."""
        self._write(element, df, "replace", **kw)

    def append(self, element: tuple, df: DataFrame, skip_empty: bool = False, **kw) -> None:
        """Add ``df``'s rows to the table (a new part; stored parts untouched).

        With ``skip_empty`` a part that turns out to hold no rows is written
        but not committed, so readers never see it.
        """
        op = "append" if self._parts(element) else "replace"
        path = self.write_part(element, df, kw.get("max_records_per_file"))
        if skip_empty and self.spark.read.format(self.fmt).load(path).isEmpty():
            return
        self._commit(element, op, path)

    # -- merging by key ---------------------------------------------------
    def merge_by_key(self, element: tuple, keys: Sequence[str], batch: DataFrame,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[tuple]:
        """Merge ``batch`` into a table and leave the partitions that it has no key in untouched.

        ``merge(old, batch)`` returns the rows that replace ``old``, which holds the stored rows of
        the batch's partitions and is None for a new table.  It must return a row for each
        key of ``old``.  The key columns keep their types.

        A new table, or one not yet partitioned by these keys, is written to a fresh part whose change
        is returned for :meth:`commit_many`.  Otherwise the merge is visible on return and
        the list is empty.  Spark moves the new partitions into place after all are written, so
        a job that fails before leaves the table as it was.
        """
        parts = self._parts(element)
        if len(parts) != 1 or (_grouping(parts[0]) or (0, []))[1] != list(keys):
            return [self._write_grouped(element, keys, merge(self.read(element), batch))]
        table, groups = self._load(parts[0]), _grouping(parts[0])[0]
        if set(batch.columns) - set(table.columns):  # all files of a table have the same columns
            return [self._write_grouped(element, keys, merge(table.drop(KEY_GROUP), batch))]
        held = stored(_with_group(batch, keys, groups), "batch")
        touched = [row[0] for row in held.select(KEY_GROUP).distinct().collect()]
        if not touched:
            return []
        old = table.where(F.col(KEY_GROUP).isin(touched)).drop(KEY_GROUP)
        merged = merge(old, held.drop(KEY_GROUP))
        (compact_writer(_with_group(merged, keys, groups), self.fmt).partitionBy(KEY_GROUP)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").save(parts[0]))
        return []

    def insert_by_key(self, element: tuple, keys: Sequence[str], rows: DataFrame) -> list[tuple]:
        """Add rows whose keys are not in the table; columns that they lack become null.

        Returns the change to commit, as :meth:`merge_by_key` does."""
        parts = self._parts(element)
        if not parts:
            return [self._write_grouped(element, keys, rows)]
        if len(parts) > 1 or not _grouping(parts[0]):
            return [(element, "append", self.write_part(element, rows))]
        table = self._load(parts[0]).drop(KEY_GROUP)
        filled = table.limit(0).unionByName(rows, allowMissingColumns=True)
        (compact_writer(_with_group(filled, keys, _grouping(parts[0])[0]), self.fmt).partitionBy(KEY_GROUP)
         .mode("append").save(parts[0]))
        return []

    def _write_grouped(self, element: tuple, keys: Sequence[str], rows: DataFrame) -> tuple:
        """Write ``rows`` to a fresh part, partitioned by key; returns the change to commit.

        The part's name says by how many groups of which columns."""
        path = f"{self.root}/{_folder(*element)}/part-{uuid.uuid4().hex}-{self.key_groups}-{'-'.join(keys)}"
        written = Observation()
        counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
        compact_writer(_with_group(counted, keys, self.key_groups), self.fmt).partitionBy(KEY_GROUP).save(path)
        if not written.get["rows"]:  # an empty table still has columns
            self.spark.createDataFrame([], rows.schema).write.format(self.fmt).save(f"{path}/{KEY_GROUP}=0")
        self._made.add(path)
        return element, "replace", path

    # -- reporting --------------------------------------------------------
    def counts(self) -> DataFrame:
        """One row per stored element: kind, name, src_label, dst_label, rows."""
        frames = []
        for kind, name, src, dst in self.elements():
            df = self.read((kind, name, src, dst))
            frames.append(df.select(F.lit(1).alias("one")).groupBy().agg(
                F.count("one").alias("rows")).select(
                    F.lit(kind).alias("kind"), F.lit(name).alias("name"),
                    F.lit(src).cast("string").alias("src_label"),
                    F.lit(dst).cast("string").alias("dst_label"), "rows"))
        if not frames:
            return self.spark.createDataFrame(
                [], "kind string, name string, src_label string, dst_label string, rows bigint")
        return reduce(DataFrame.unionByName, frames)
