"""Bringing a stored graph in line with a newer snapshot of its source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.projection import project_expressions
from loomgraph.plans.tpch import ORDER_NODES

ORDER = ("node", "Order", None, None)
ORDERED = ("edge", "ORDERED", "Customer", "Order")
HAS_LINE_ITEM = ("edge", "HAS_LINE_ITEM", "Order", "SupplierPart")


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many keys were added, updated, removed and left unchanged.

    A key is updated if another column's value differs; nulls equal nulls."""
    row = lambda df: F.struct(F.lit(True).alias("present"), *sorted(set(df.columns) - set(keys)))
    both = old.select(*keys, row(old).alias("old")).join(new.select(*keys, row(new).alias("new")), list(keys), "full")
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    return both.agg(F.count_if(~was).alias("added"), F.count_if(was & now & ~same).alias("updated"),
                    F.count_if(~now).alias("removed"), F.count_if(same).alias("unchanged"))


def sync_graph(store: GraphStore, wanted: Mapping[tuple, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Make every table of ``wanted`` (table to rows and key columns) hold exactly those rows.

    All tables change in one commit, so nodes never disappear without their edges, and a
    run that stops early leaves the graph as it was.  Returns one row per table: name and
    numbers of added, updated, removed and unchanged keys.
    """
    before = {table: store.read(table) for table in wanted}
    store.commit_many([(table, "replace", store.write_part(table, rows)) for table, (rows, _) in wanted.items()])
    counts = []
    for table, (_, keys) in wanted.items():
        now = store.read(table)
        old = before[table] if before[table] is not None else now.limit(0)
        counts.append(compare_tables(old, now, keys).select(F.lit(table[1]).alias("name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def order_graph(orders: DataFrame, lines: DataFrame) -> dict[tuple, tuple[DataFrame, list[str]]]:
    """Order nodes with their ORDERED and HAS_LINE_ITEM edges, as :func:`sync_graph` takes them.

    Edges with a null endpoint and lines of orders not in ``orders`` are left out."""
    placed = orders.select(F.col("o_custkey").alias("src_customerKey"), F.col("o_orderkey").alias("dst_orderKey"))
    items = (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
             .select(F.col("l_orderkey").alias("src_orderKey"), F.col("l_partkey").alias("dst_psPartKey"),
                     F.col("l_suppkey").alias("dst_psSupplierKey")))
    return {
        ORDER: (project_expressions(orders, ORDER_NODES.columns), ["orderKey"]),
        ORDERED: (placed.dropna().distinct(), placed.columns),
        HAS_LINE_ITEM: (items.dropna().distinct(), items.columns),
    }
