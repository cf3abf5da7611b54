"""DataFrame-to-DataFrame operators of the graph loads."""

from loomgraph.operators.dedup import dedup_by_key, keep_first, keep_last
from loomgraph.operators.merge import (
    edges_by_type, key_violations, match_endpoints, merge_edges,
    merge_keyed_edges, missing_endpoint_nodes, upsert,
)
from loomgraph.operators.projection import (
    filter_min_date, partition_source, project_columns, project_expressions,
    repartition_by_key, repartition_single,
)

__all__ = [
    "dedup_by_key", "edges_by_type", "filter_min_date", "keep_first",
    "keep_last", "key_violations", "match_endpoints", "merge_edges", "merge_keyed_edges",
    "missing_endpoint_nodes", "partition_source", "project_columns", "project_expressions",
    "repartition_by_key", "repartition_single", "upsert",
]
