"""Reading the supply-chain graph back: questions answered by walking edges.

Each function takes a :class:`~loomgraph.graph.GraphStore` holding the
warehouse graph and returns a DataFrame.  Walks are equi-joins of edge sets
with node tables; distinct counts are pre-aggregated on (group, key) pairs so
that a supplier or segment with very many orders never gathers its raw rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.merge import edges_by_type
from loomgraph.plans import tpch
from loomgraph.plans.jobs import parquet_reader, run_jobs
from loomgraph.session import scratch_path


def _need(df: DataFrame | None, what: str) -> DataFrame:
    if df is None:
        raise ValueError(f"the graph has no {what}")
    return df


def segment_order_value(store: GraphStore) -> DataFrame:
    """Orders and order value per customer market segment.

    Walks Customer -ORDERED-> Order.  One row per segment among customers with
    at least one order (a null segment is its own row); ``orders`` counts
    distinct orders, ``value`` sums their totalPrice (nulls skipped).
    """
    customers = _need(store.nodes("Customer"), "Customer nodes")
    orders = _need(store.nodes("Order"), "Order nodes")
    ordered = _need(store.edges("Customer", "ORDERED", "Order"), "ORDERED edges")
    reached = (ordered.join(customers.select(F.col("customerKey").alias("src_customerKey"),
                                             "marketSegment"), "src_customerKey")
               .select("marketSegment", F.col("dst_orderKey").alias("orderKey"))
               .dropDuplicates(["marketSegment", "orderKey"]))
    return (reached.join(orders.select("orderKey", "totalPrice"), "orderKey")
            .groupBy("marketSegment")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("totalPrice").alias("value")))


def segment_order_value_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load Customer, Order and ORDERED from Parquet tables in ``folder``, then
    answer :func:`segment_order_value` over that graph."""
    store = GraphStore(spark, scratch_path(spark, "warehouse-graph"))
    jobs = [tpch.JOBS_BY_NAME[name]
            for name in ("tpch_customer_nodes", "tpch_order_nodes", "tpch_ordered_edges")]
    run_jobs(store, jobs, parquet_reader(spark, folder))
    return segment_order_value(store)


def supplier_nation_reach(store: GraphStore) -> DataFrame:
    """Per Supplier node: distinct orders reaching it, and distinct customer nations.

    Order -HAS_LINE_ITEM-> SupplierPart -FROM_SUPPLIER-> Supplier gives the
    orders; Customer -ORDERED-> those orders and Customer -FROM-> Nation give
    the nations.  Suppliers reached by nothing get 0 and 0.
    """
    suppliers = _need(store.nodes("Supplier"), "Supplier nodes").select("supplierKey")
    lines = _need(store.edges("Order", "HAS_LINE_ITEM", "SupplierPart"), "HAS_LINE_ITEM edges")
    from_supplier = _need(store.edges("SupplierPart", "FROM_SUPPLIER", "Supplier"),
                          "FROM_SUPPLIER edges")
    ordered = _need(store.edges("Customer", "ORDERED", "Order"), "ORDERED edges")
    cust_from = _need(store.edges("Customer", "FROM", "Nation"), "Customer FROM edges")
    supplier_orders = (
        lines.select(F.col("src_orderKey").alias("orderKey"),
                     F.col("dst_psPartKey").alias("psPartKey"),
                     F.col("dst_psSupplierKey").alias("psSupplierKey"))
        .join(from_supplier.select(F.col("src_psPartKey").alias("psPartKey"),
                                   F.col("src_psSupplierKey").alias("psSupplierKey"),
                                   F.col("dst_supplierKey").alias("supplierKey")),
              ["psPartKey", "psSupplierKey"])
        .select("supplierKey", "orderKey").distinct())
    order_nations = (
        ordered.select(F.col("src_customerKey").alias("customerKey"),
                       F.col("dst_orderKey").alias("orderKey"))
        .join(cust_from.select(F.col("src_customerKey").alias("customerKey"),
                               F.col("dst_nationKey").alias("nationKey")), "customerKey")
        .select("orderKey", "nationKey").distinct())
    order_counts = supplier_orders.groupBy("supplierKey").agg(F.count(F.lit(1)).alias("orders"))
    nation_counts = (supplier_orders.join(order_nations, "orderKey")
                     .select("supplierKey", "nationKey").distinct()
                     .groupBy("supplierKey").agg(F.count(F.lit(1)).alias("customer_nations")))
    return (suppliers.join(order_counts, "supplierKey", "left")
            .join(nation_counts, "supplierKey", "left")
            .select("supplierKey",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("customer_nations", F.lit(0)).cast("long")
                    .alias("customer_nations")))


def region_revenue(store: GraphStore) -> DataFrame:
    """Line revenue per customer region and order year.

    Each HAS_LINE_ITEM edge counts once for the region reached by
    Order <-ORDERED- Customer -FROM-> Nation -LOCATED_IN-> Region and for the
    year of the order date.  revenue = sum of extendedPrice * (1 - discount),
    nulls skipped.
    """
    lines = _need(store.edges("Order", "HAS_LINE_ITEM", "SupplierPart"), "HAS_LINE_ITEM edges")
    orders = _need(store.nodes("Order"), "Order nodes")
    ordered = _need(store.edges("Customer", "ORDERED", "Order"), "ORDERED edges")
    cust_from = _need(store.edges("Customer", "FROM", "Nation"), "Customer FROM edges")
    located = _need(store.edges("Nation", "LOCATED_IN", "Region"), "LOCATED_IN edges")
    regions = _need(store.nodes("Region"), "Region nodes")
    order_region = (
        ordered.select(F.col("src_customerKey").alias("customerKey"),
                       F.col("dst_orderKey").alias("orderKey"))
        .join(cust_from.select(F.col("src_customerKey").alias("customerKey"),
                               F.col("dst_nationKey").alias("nationKey")), "customerKey")
        .join(located.select(F.col("src_nationKey").alias("nationKey"),
                             F.col("dst_regionKey").alias("regionKey")), "nationKey")
        .join(regions.select("regionKey", "regionName"), "regionKey")
        .select("orderKey", "regionName").distinct())
    dated = (lines.select(F.col("src_orderKey").alias("orderKey"), "dst_psPartKey",
                          "dst_psSupplierKey", "extendedPrice", "discount")
             .join(orders.where(F.col("orderDate").isNotNull())
                   .select("orderKey", F.year("orderDate").alias("year")), "orderKey"))
    return (dated.join(order_region, "orderKey")
            .groupBy("regionName", "year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("extendedPrice") * (1 - F.col("discount"))).alias("revenue")))


def from_edges_by_type(store: GraphStore) -> DataFrame:
    """All FROM edges as one type over Customer->Nation and Supplier->Nation."""
    return edges_by_type([
        ("Customer", "Nation", _need(store.edges("Customer", "FROM", "Nation"), "FROM edges"),
         "src_customerKey", "dst_nationKey"),
        ("Supplier", "Nation", _need(store.edges("Supplier", "FROM", "Nation"), "FROM edges"),
         "src_supplierKey", "dst_nationKey"),
    ])
