"""Reports on who supplies what: dependence on single suppliers and dangling references."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.session import stored


def supplier_failure_impact(partsupp: DataFrame, lines: DataFrame) -> DataFrame:
    """Per supplier: parts offered, parts nobody else offers, and the orders and revenue
    that depend on those.

    A line depends on the only supplier of its part, whoever delivered it.  Lines equal in
    every column count once; a line without a price or discount adds no revenue.
    """
    offers = partsupp.select("ps_partkey", F.col("ps_suppkey").alias("supplierKey")).distinct()
    sole = (offers.groupBy("ps_partkey")
            .agg(F.min("supplierKey").alias("supplierKey"), F.count(F.lit(1)).alias("suppliers"))
            .where("suppliers = 1").drop("suppliers"))
    parts = offers.groupBy("supplierKey").agg(F.count(F.lit(1)).alias("parts"))
    sole_parts = sole.groupBy("supplierKey").agg(F.count(F.lit(1)).alias("sole_parts"))
    # One row per part and order before the join, so a part on many lines weighs less in it.
    revenue = (lines.distinct().groupBy("l_partkey", "l_orderkey")
               .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")))
    risk = (revenue.join(sole, F.col("l_partkey") == F.col("ps_partkey")).groupBy("supplierKey")
            .agg(F.countDistinct("l_orderkey").alias("orders_at_risk"),
                 F.sum("revenue").alias("revenue_at_risk")))
    return (parts.join(sole_parts, "supplierKey", "left").join(risk, "supplierKey", "left")
            .fillna(0, ["sole_parts", "orders_at_risk", "revenue_at_risk"]))


@dataclass(frozen=True)
class Reference:
    """An edge job's source table and the columns that name its two endpoints."""

    type: str
    src_label: str
    dst_label: str
    table: str
    src_columns: tuple[str, ...]
    dst_columns: tuple[str, ...]


#: Label, source table and key columns of every node.
NODE_KEYS = (
    ("Customer", "customer", ("c_custkey",)),
    ("Order", "orders", ("o_orderkey",)),
    ("SupplierPart", "partsupp", ("ps_partkey", "ps_suppkey")),
    ("Part", "part", ("p_partkey",)),
    ("Supplier", "supplier", ("s_suppkey",)),
    ("Nation", "nation", ("n_nationkey",)),
    ("Region", "region", ("r_regionkey",)),
)
#: The edge jobs, in the order in which they create missing endpoints.
REFERENCES = (
    Reference("ORDERED", "Customer", "Order", "orders", ("o_custkey",), ("o_orderkey",)),
    Reference("HAS_LINE_ITEM", "Order", "SupplierPart", "supply_lines",
              ("l_orderkey",), ("l_partkey", "l_suppkey")),
    Reference("IS_PART", "SupplierPart", "Part", "partsupp",
              ("ps_partkey", "ps_suppkey"), ("ps_partkey",)),
    Reference("FROM_SUPPLIER", "SupplierPart", "Supplier", "partsupp",
              ("ps_partkey", "ps_suppkey"), ("ps_suppkey",)),
    Reference("FROM", "Customer", "Nation", "customer", ("c_custkey",), ("c_nationkey",)),
    Reference("FROM", "Supplier", "Nation", "supplier", ("s_suppkey",), ("s_nationkey",)),
    Reference("LOCATED_IN", "Nation", "Region", "nation", ("n_nationkey",), ("n_regionkey",)),
)


def endpoint_nodes(read) -> DataFrame:
    """All nodes (label, key), with the edge jobs that refer to them.

    ``jobs`` holds the places of those jobs in ``REFERENCES``.  ``created_by`` is the first
    of them if no source table has the node, so that it exists with its key only; else -1.
    Source rows with a null in an endpoint key are skipped.
    """
    def keys(rows: DataFrame, label: str, columns: tuple[str, ...], job: int) -> DataFrame:
        return rows.dropna(subset=list(columns)).select(
            F.lit(label).alias("label"), F.array(*[F.col(c).cast("long") for c in columns]).alias("key"),
            F.lit(job).alias("job"))

    found = [keys(read(table), label, columns, -1) for label, table, columns in NODE_KEYS]
    for job, ref in enumerate(REFERENCES):
        rows = read(ref.table).dropna(subset=list(ref.src_columns + ref.dst_columns))
        found += [keys(rows, ref.src_label, ref.src_columns, job), keys(rows, ref.dst_label, ref.dst_columns, job)]
    return (reduce(DataFrame.unionByName, found).groupBy("label", "key")
            .agg(F.array_remove(F.collect_set("job"), -1).alias("jobs"), F.min("job").alias("created_by")))


def dangling_endpoints(nodes: DataFrame) -> DataFrame:
    """Per edge job and side: distinct endpoints, and those it had to create.

    ``nodes`` comes from :func:`endpoint_nodes`; jobs without endpoints get zeros."""
    sides = [(job, ref.type, ref.src_label, side, label) for job, ref in enumerate(REFERENCES)
             for side, label in (("source", ref.src_label), ("target", ref.dst_label))]
    listed = nodes.sparkSession.createDataFrame(
        sides, "job int, edge_type string, src_label string, side string, label string")
    counts = (nodes.select("label", "created_by", F.explode("jobs").alias("job")).groupBy("job", "label")
              .agg(F.count(F.lit(1)).alias("endpoints"), F.count_if(F.col("job") == F.col("created_by")).alias("created")))
    return (listed.join(counts, ["job", "label"], "left").fillna(0, ["endpoints", "created"])
            .select("edge_type", "src_label", "side", "label", "endpoints", "created"))


def supplier_failure_impact_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    return supplier_failure_impact(read("partsupp"), read("supply_lines"))


def dangling_endpoints_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the nodes, key-only ones with the job that created them, and reports on them."""
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    return dangling_endpoints(stored(endpoint_nodes(read), "endpoint-nodes"))
