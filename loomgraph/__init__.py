"""loomgraph: load relational tables into property graphs kept as Spark tables.

Node labels and edge sets are plain DataFrames (one per label, one per
(source label, edge type, target label)), written as Parquet under a graph
root.  Keyed merges, endpoint lookups and key constraints, which a graph
database would normally perform, are expressed as Spark joins, windows and
aggregations so that Catalyst plans them and the work scales with the cluster.

Subpackages:

* ``sources``   - reading CSV / Parquet / JDBC / catalog tables, staging and
  dropping catalog tables, batched file export, schema reports.
* ``functions`` - column-level helpers: casts, date literals, random ids,
  content hashes and the deterministic row order used for tie-breaks.
* ``operators`` - DataFrame-to-DataFrame operators: projections, dedup,
  upserts, endpoint matching, merges, appends, repartitioning.
* ``plans``     - declarative jobs and whole pipelines (warehouse graph, retail
  graph, member change feed) plus analytics over the loaded graphs.
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

from loomgraph.graph import GraphStore, NodeRef, EdgeRef

__all__ = ["GraphStore", "NodeRef", "EdgeRef"]
