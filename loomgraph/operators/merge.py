"""Keyed merges of node and edge batches into stored graph tables.

These are the writes a graph database performs with MERGE / MATCH / CREATE,
expressed as joins:

* :func:`upsert` - insert or update rows by key (node upserts, edge upserts
  keyed by endpoints).  One full outer join; a presence flag on the batch side
  decides per row, so a null in the batch clears a value while a column the
  batch lacks keeps its stored value.
* :func:`missing_endpoint_nodes` - key-only nodes for edge endpoints that have
  no node yet (distinct keys, then an anti join).
* :func:`match_endpoints` - keep rows whose endpoints exist (semi joins);
  :func:`match_many` does so without a shuffle of the rows.
* :func:`merge_edges`, :func:`merge_keyed_edges` - insert-only merges: new
  identities are added, stored ones are never touched.
* :func:`key_violations` - the uniqueness constraint of a label as a report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loomgraph.functions.casts import require_not_null
from loomgraph.functions.packing import pack_columns, text_columns, unpack_columns
from loomgraph.operators.dedup import keep_first, keep_last
from loomgraph.session import broadcast_if_small, stored

_IN_BATCH = "__in_batch"


def _check_types(existing: DataFrame, batch: DataFrame) -> None:
    stored = {f.name: f.dataType for f in existing.schema.fields}
    for field in batch.schema.fields:
        if field.name in stored and stored[field.name] != field.dataType:
            raise TypeError(
                f"column {field.name}: batch type {field.dataType.simpleString()} "
                f"conflicts with stored type {stored[field.name].simpleString()}")


def upsert(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           order_by: Sequence[str] = (), transient: Sequence[str] = (),
           counted: Observation | None = None) -> DataFrame:
    """Insert or update ``batch`` rows into ``existing`` by ``keys``.

    * A null key in the batch fails the job.
    * Several batch rows with one key: the last in row order wins (``order_by``
      first, then the other columns, ascending, nulls first).
    * A batch key takes every batch column, nulls included; columns absent
      from the batch keep their stored values (null for a new key).
    * Stored keys missing from the batch are unchanged.  New batch columns are
      added as nullable columns.

    ``transient`` columns only order the batch and are not stored.  With no
    stored table the result is the deduplicated batch, with no join.  ``counted``
    observes the number of batch keys as ``rows``.
    """
    keys = list(keys)
    batch = keep_last(require_not_null(batch, keys, "key"), keys, order_by)
    if transient:
        batch = batch.drop(*transient)
    if counted is not None:
        batch = batch.observe(counted, F.count(F.lit(1)).alias("rows"))
    if existing is None:
        return batch
    _check_types(existing, batch)
    flagged = batch.withColumn(_IN_BATCH, F.lit(True))
    joined = existing.alias("old").join(flagged.alias("new"), on=keys, how="full_outer")
    batch_cols = set(batch.columns)
    out = [F.col(k) for k in keys]
    for c in existing.columns:
        if c in keys:
            continue
        if c in batch_cols:
            out.append(F.when(F.col(f"new.{_IN_BATCH}"), F.col(f"new.{c}"))
                       .otherwise(F.col(f"old.{c}")).alias(c))
        else:
            out.append(F.col(f"old.{c}").alias(c))
    stored_cols = set(existing.columns)
    out += [F.col(f"new.{c}").alias(c) for c in batch.columns
            if c not in stored_cols and c not in keys]
    return joined.select(*out)


def key_violations(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that break a label's uniqueness constraint, with their row counts.

    One row per key value that has a null in any key column or occurs in more
    than one row.  Keys compare exactly; nothing is written.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(any_null | (F.col("rows") > 1)))


def missing_endpoint_nodes(nodes: DataFrame | None, endpoint_keys: DataFrame,
                           keys: Sequence[str]) -> DataFrame:
    """Distinct endpoint keys that have no node yet, as key-only rows.

    ``endpoint_keys`` already carries the node key column names.  A null
    endpoint key fails the job.
    """
    keys = list(keys)
    wanted = require_not_null(endpoint_keys.select(*keys), keys, "endpoint key").distinct()
    if nodes is None:
        return wanted
    return wanted.join(nodes.select(*keys), on=keys, how="left_anti")


def add_missing_endpoints(nodes: DataFrame | None, endpoint_keys: DataFrame,
                          keys: Sequence[str]) -> DataFrame:
    """The node table with key-only nodes added for endpoints that lack one."""
    missing = missing_endpoint_nodes(nodes, endpoint_keys, keys)
    if nodes is None:
        return missing
    return nodes.unionByName(missing, allowMissingColumns=True)


def match_endpoints(rows: DataFrame, lookups: Sequence[tuple[DataFrame, Mapping[str, str]]]
                    ) -> DataFrame:
    """Keep rows whose endpoints all exist.

    ``lookups`` holds ``(nodes, {row column: node key column})`` pairs.  Each
    is a left semi join, so a repeated node key never multiplies a row, and a
    null row key simply fails to match.
    """
    out = rows
    for nodes, mapping in lookups:
        row_cols = list(mapping.keys())
        keyset = nodes.select(*[F.col(n).alias(r) for r, n in mapping.items()])
        out = out.join(keyset, on=row_cols, how="left_semi")
    return out.select(*rows.columns)


def match_many(rows: DataFrame, lookups: Sequence[tuple[DataFrame, Mapping[str, str]]],
               few: int = 500_000) -> DataFrame:
    """:func:`match_endpoints` for stored rows that are many and long.

    More than ``few`` nodes are not joined with the rows, as that would shuffle them all.
    Instead the distinct keys of the rows are joined, and then the rows whose key has no node are
    dropped.  Those keys are usually few enough to be sent to every task.
    """
    out = rows
    for nodes, mapping in lookups:
        keys = list(mapping)
        keyset = nodes.select(*[F.col(n).alias(r) for r, n in mapping.items()])
        if keyset.limit(few + 1).count() <= few:
            out = out.join(F.broadcast(keyset), on=keys, how="left_semi")
            continue
        out = out.dropna(subset=keys)
        texts = sorted(set(text_columns(out.select(*keys))) & set(text_columns(keyset)))
        wanted = pack_columns(out.select(*keys), texts).distinct()
        unknown = wanted.join(pack_columns(keyset, texts), on=keys, how="left_anti")
        unknown = broadcast_if_small(stored(unpack_columns(unknown, texts), "unknown-keys"), 2 * few)
        out = out.join(unknown, on=keys, how="left_anti")
    return out.select(*rows.columns)


def merge_edges(existing: DataFrame | None, edges: DataFrame,
                identity: Sequence[str]) -> DataFrame:
    """Edges of ``edges`` whose identity is not stored yet, once each.

    The result is what an insert-only merge appends: no stored edge is
    updated, and replaying the batch adds nothing.
    """
    identity = list(identity)
    new = edges.select(*identity).distinct()
    if existing is None:
        return new
    return new.join(existing.select(*identity), on=identity, how="left_anti")


def merge_keyed_edges(existing: DataFrame | None, edges: DataFrame, identity: Sequence[str],
                      order_by: Sequence[str] = (), transient: Sequence[str] = ()) -> DataFrame:
    """New edges by identity, with properties set only on creation.

    Within the batch, rows sharing an identity give one edge, from the row
    first in row order (``order_by`` first).  Identities already stored are
    skipped, so a stored edge keeps its properties.  A null in the identity
    fails the job.  ``transient`` columns only order the batch and are not
    stored.
    """
    identity = list(identity)
    first = keep_first(require_not_null(edges, identity, "edge key"), identity, order_by)
    if transient:
        first = first.drop(*transient)
    if existing is None:
        return first
    return first.join(existing.select(*identity), on=identity, how="left_anti")


def edges_by_type(parts: Sequence[tuple[str, str, DataFrame, str, str]]) -> DataFrame:
    """One edge type spanning several label pairs, with the labels on every row.

    ``parts`` holds ``(src_label, dst_label, edges, src_key_column,
    dst_key_column)``; keys are scoped by label, so equal key numbers of two
    labels stay distinct edges.
    """
    frames = [
        edges.select(F.lit(src).alias("src_label"), F.col(sk).alias("src_key"),
                     F.lit(dst).alias("dst_label"), F.col(dk).alias("dst_key"))
        for src, dst, edges, sk, dk in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
