"""Declarative source-to-graph jobs.

A :class:`Job` pairs a :class:`Source` (a table, the SQL expressions to
project, an optional partitioning) with a target: a node label keyed by some
columns, or an edge type between two keyed endpoint labels.  Running a job is
a projection followed by an upsert into the graph store; edge jobs also add
key-only nodes for endpoints that have no node yet.

Sources are read through a ``reader`` callable (table name -> DataFrame), so
the same job list runs over Parquet folders, JDBC connections or in-memory
DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.merge import key_violations, missing_endpoint_nodes, upsert
from loomgraph.operators.projection import partition_source, project_expressions
from loomgraph.sources.tables import scan_external_table

log = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Partition:
    """Declared write distribution of a source: hash by an output column.

    It is applied only when ``number`` is given (a count of one sends the
    load through a single writer).  Without a count the column is only
    recorded: the upsert shuffles by the edge identity anyway, so an extra
    hash shuffle of the whole source by one endpoint would be wasted work.
    """

    by: str | None = None
    number: int | None = None


@dataclass(frozen=True)
class Source:
    """A table and the SQL expressions (with aliases) projected from it."""

    table: str
    columns: tuple[tuple[str, str], ...]
    partition: Partition | None = None
    print_schema: bool = True


@dataclass(frozen=True)
class NodeTarget:
    """Upsert the projected rows as nodes of ``label`` keyed by ``keys``."""

    label: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    check_keys: bool = True


@dataclass(frozen=True)
class Endpoint:
    """One end of an edge: a label and ``(node key, source column)`` pairs."""

    label: str
    keys: tuple[tuple[str, str], ...]

    def node_keys(self) -> tuple[str, ...]:
        return tuple(k for k, _ in self.keys)


@dataclass(frozen=True)
class EdgeTarget:
    """Upsert the projected rows as ``type`` edges from ``src`` to ``dst``.

    Edge columns are ``src_<key>``, ``dst_<key>`` and the properties.  By
    default every source column that is not an endpoint key is a property;
    ``properties=()`` stores none.  One edge per endpoint pair (plus
    ``edge_keys``); among rows of one edge the last in row order wins,
    ``order_by`` first.
    """

    type: str
    src: Endpoint
    dst: Endpoint
    properties: tuple[str, ...] | None = None
    edge_keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    create_missing_endpoints: bool = True


@dataclass(frozen=True)
class TableTarget:
    """Write the projected rows through a Spark data source outside the graph, such as ``jdbc``.

    ``options`` name the table and its connection, and may set the ``batchsize`` of a
    database write; ``mode`` is one of Spark's save modes.
    """

    format: str
    options: tuple[tuple[str, str], ...]
    mode: str = "append"


@dataclass(frozen=True)
class Job:
    name: str
    source: Source
    target: NodeTarget | EdgeTarget | TableTarget


@dataclass
class JobReport:
    """What a job did; ``superseded`` counts source rows that lost their key to another row."""

    name: str
    schema: list[tuple[str, str]] = field(default_factory=list)
    written: list[tuple] = field(default_factory=list)
    superseded: int = 0


def parquet_reader(spark: SparkSession, folder: str) -> Reader:
    """Read table ``NAME`` from ``folder/name.parquet``."""
    return lambda table: spark.read.parquet(f"{folder.rstrip('/')}/{table.lower()}.parquet")


def jdbc_reader(spark: SparkSession, defaults: dict[str, str],
                tables: dict[str, dict[str, str]] | None = None) -> Reader:
    """Read table ``NAME`` through JDBC with shared connection ``defaults``.

    ``tables`` adds options of single tables, such as ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``, which split a read over tasks.
    """
    own = tables or {}
    return lambda table: scan_external_table(
        spark, "jdbc", {"dbtable": table, **own.get(table, {})}, defaults)


def project_source(source: Source, reader: Reader) -> DataFrame:
    df = project_expressions(reader(source.table), source.columns)
    if source.partition is not None and source.partition.number is not None:
        df = partition_source(df, source.partition.number, source.partition.by)
    return df


def edge_frame(df: DataFrame, target: EdgeTarget) -> tuple[DataFrame, list[str]]:
    """Rename a projected source to edge columns; returns it and the edge identity."""
    used = {c for _, c in target.src.keys} | {c for _, c in target.dst.keys}
    props = (list(target.properties) if target.properties is not None
             else [c for c in df.columns if c not in used])
    src_cols = [F.col(c).alias(f"src_{k}") for k, c in target.src.keys]
    dst_cols = [F.col(c).alias(f"dst_{k}") for k, c in target.dst.keys]
    edges = df.select(*src_cols, *dst_cols, *[F.col(p) for p in props])
    identity = ([f"src_{k}" for k, _ in target.src.keys]
                + [f"dst_{k}" for k, _ in target.dst.keys] + list(target.edge_keys))
    return edges, identity


def check_node_keys(store: GraphStore, label: str, keys: Sequence[str]) -> None:
    """Enforce the uniqueness constraint of a label on the stored table."""
    nodes = store.nodes(label)
    if nodes is None:
        return
    bad = key_violations(nodes.select(*keys), keys).limit(5).collect()
    if bad:
        raise ValueError(f"node key constraint of {label} violated: {bad}")


def _new_report(job: Job, df: DataFrame) -> JobReport:
    report = JobReport(job.name)
    if job.source.print_schema:
        report.schema = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        log.info("job %s source schema: %s", job.name, report.schema)
    return report


def _write_outside(job: Job, df: DataFrame) -> JobReport:
    """Write a job's projected rows to the data source that its target names."""
    target = job.target
    df.write.format(target.format).options(**dict(target.options)).mode(target.mode).save()
    return _new_report(job, df)


def upsert_table(store: GraphStore, element: tuple, rows: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str] = ()) -> tuple[int, list[tuple]]:
    """Upsert ``rows`` into a stored table, writing anew only the partitions that hold their keys.

    Returns how many rows lost their key to another row of the batch, which is also logged as a
    warning, and the changes to commit.  The rows are counted while they are written.
    """
    read, kept = Observation(), Observation()
    changes = store.merge_by_key(
        element, keys, rows.observe(read, F.count(F.lit(1)).alias("rows")),
        lambda old, batch: upsert(old, batch, keys, order_by, counted=kept))
    total = read.get["rows"]
    superseded = total - kept.get["rows"] if total else 0
    if superseded:
        log.warning("%s: %d source rows were superseded by another row with the same key", element[1], superseded)
    return superseded, changes


def _write_table(store: GraphStore, job: Job, df: DataFrame) -> tuple[JobReport, list[tuple]]:
    """Upsert a job's projected rows into its table; returns the report and the changes to commit."""
    report = _new_report(job, df)
    target = job.target
    if isinstance(target, NodeTarget):
        rows, identity = df, list(target.keys)
        element = ("node", target.label, None, None)
        if target.check_keys:
            check_node_keys(store, target.label, target.keys)
    else:
        rows, identity = edge_frame(df, target)
        element = ("edge", target.type, target.src.label, target.dst.label)
    report.superseded, changes = upsert_table(store, element, rows, identity, target.order_by)
    report.written.append(element)
    return report, changes


def _write_endpoints(store: GraphStore, label: str, keys: list[str],
                     wanted: list[DataFrame]) -> list[tuple]:
    """Write key-only nodes for the ``wanted`` keys that have no node; returns the change to commit."""
    element = ("node", label, None, None)
    missing = missing_endpoint_nodes(store.read(element), reduce(DataFrame.unionByName, wanted), keys)
    return store.insert_by_key(element, keys, missing)


def run_jobs(store: GraphStore, jobs: Sequence[Job], reader: Reader, start: int = 0,
             stop: int | None = None, reuse_sources: bool = True,
             parallelism: int = 8) -> list[JobReport]:
    """Run ``jobs[start:stop]``: every job that writes outside the graph, every node
    job, every edge job, then the key-only nodes for missing endpoints.

    Node jobs write distinct labels and edge jobs distinct edge sets, so the
    jobs of one phase are submitted concurrently (``parallelism`` threads)
    and Spark interleaves their tasks; the tables of a phase are committed together.
    Missing endpoints are added once per label after the edge phase, from the
    keys in the edge tables just written.  A source shared
    by several jobs is projected once and persisted for the run.
    """
    selected = list(jobs)[start:stop]
    uses: dict[Source, int] = {}
    for job in selected:
        uses[job.source] = uses.get(job.source, 0) + 1
    frames: dict[Source, DataFrame] = {}
    cached: list[DataFrame] = []
    for src, n in uses.items():
        df = project_source(src, reader)
        if reuse_sources and n > 1:
            df = df.persist()
            cached.append(df)
        frames[src] = df
    node_jobs = [j for j in selected if isinstance(j.target, NodeTarget)]
    edge_jobs = [j for j in selected if isinstance(j.target, EdgeTarget)]
    table_jobs = [j for j in selected if isinstance(j.target, TableTarget)]
    reports: dict[str, JobReport] = {}
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            outside = pool.map(lambda j: _write_outside(j, frames[j.source]), table_jobs)
            reports |= {report.name: report for report in outside}
            for phase in (node_jobs, edge_jobs):
                done = list(pool.map(lambda j: _write_table(store, j, frames[j.source]), phase))
                changes = [change for _, made in done for change in made]
                if changes:
                    store.commit_many(changes)
                reports |= {report.name: report for report, _ in done}
            wanted: dict[str, tuple[list[str], list[DataFrame]]] = {}
            for job in edge_jobs:
                t = job.target
                if not t.create_missing_endpoints:
                    continue
                edges = store.edges(t.src.label, t.type, t.dst.label)
                for side, endpoint in (("src", t.src), ("dst", t.dst)):
                    keys = list(endpoint.node_keys())
                    keyed = edges.select(*[F.col(f"{side}_{k}").alias(k) for k in keys])
                    wanted.setdefault(endpoint.label, (keys, []))[1].append(keyed)
                    reports[job.name].written.append(("node", endpoint.label, None, None))
            added = list(pool.map(lambda item: _write_endpoints(store, item[0], *item[1]), wanted.items()))
            if any(added):
                store.commit_many([change for changes in added for change in changes])
    finally:
        for df in cached:
            df.unpersist()
    return [reports[j.name] for j in selected]


def run_job(store: GraphStore, job: Job, reader: Reader) -> JobReport:
    """Run one job: project, upsert into its table, add missing endpoints."""
    return run_jobs(store, [job], reader)[0]
