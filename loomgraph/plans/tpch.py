"""The warehouse-to-graph pipeline: TPC-H tables as a supply-chain graph.

Seven node jobs, then seven edge jobs::

    (Customer)-[ORDERED]->(Order)-[HAS_LINE_ITEM]->(SupplierPart)-[IS_PART]->(Part)
    (SupplierPart)-[FROM_SUPPLIER]->(Supplier)-[FROM]->(Nation)
    (Customer)-[FROM]->(Nation)-[LOCATED_IN]->(Region)

Every key is cast to a 64-bit integer and every money or quantity column to
double.  Column names are matched case-insensitively, so the expressions use
the TPC-H specification's upper-case names and read lower-case files as well.

Two property names of Part are kept as the original mapping has them: ``type``
holds ``P_BRAND`` and ``size`` holds ``P_TYPE``; ``P_SIZE`` is not stored.

HAS_LINE_ITEM keeps one edge per (order, supplier-part) pair carrying the
line's properties; of several lines of one pair the one with the highest line
number wins.  Edge sources name a partition column, but the count is left to
adaptive execution instead of funnelling the load through one writer.
"""

from __future__ import annotations

from loomgraph.graph import GraphStore
from loomgraph.plans.jobs import (
    EdgeTarget, Endpoint, Job, JobReport, NodeTarget, Partition, Reader, Source, run_jobs,
)

CUSTOMER_NODES = Source("CUSTOMER", (
    ("CAST(C_CUSTKEY AS LONG)", "customerKey"),
    ("C_MKTSEGMENT", "marketSegment"),
))
ORDER_NODES = Source("ORDERS", (
    ("CAST(O_ORDERKEY AS LONG)", "orderKey"),
    ("O_ORDERSTATUS", "orderStatus"),
    ("CAST(O_TOTALPRICE AS DOUBLE)", "totalPrice"),
    ("CAST(O_ORDERDATE AS DATE)", "orderDate"),
    ("O_ORDERPRIORITY", "orderPriority"),
))
SUPPLIER_PART_NODES = Source("PARTSUPP", (
    ("CAST(PS_PARTKEY AS LONG)", "psPartKey"),
    ("CAST(PS_SUPPKEY AS LONG)", "psSupplierKey"),
    ("CAST(PS_SUPPLYCOST AS DOUBLE)", "supplyCost"),
))
PART_NODES = Source("PART", (
    ("CAST(P_PARTKEY AS LONG)", "partKey"),
    ("P_NAME", "partName"),
    ("P_MFGR", "manufacturer"),
    ("P_BRAND", "type"),
    ("P_TYPE", "size"),
    ("P_CONTAINER", "container"),
    ("CAST(P_RETAILPRICE AS DOUBLE)", "retailPrice"),
))
SUPPLIER_NODES = Source("SUPPLIER", (("CAST(S_SUPPKEY AS LONG)", "supplierKey"),))
NATION_NODES = Source("NATION", (
    ("CAST(N_NATIONKEY AS LONG)", "nationKey"),
    ("N_NAME", "nationName"),
))
REGION_NODES = Source("REGION", (
    ("CAST(R_REGIONKEY AS LONG)", "regionKey"),
    ("R_NAME", "regionName"),
))

ORDERED_SOURCE = Source("ORDERS", (
    ("CAST(O_CUSTKEY AS LONG)", "customerKey"),
    ("CAST(O_ORDERKEY AS LONG)", "orderKey"),
), Partition(by="customerKey"))
LINE_ITEM_SOURCE = Source("LINEITEM", (
    ("CAST(L_ORDERKEY AS LONG)", "orderKey"),
    ("CAST(L_PARTKEY AS LONG)", "psPartKey"),
    ("CAST(L_SUPPKEY AS LONG)", "psSupplierKey"),
    ("CAST(L_LINENUMBER AS LONG)", "lineNumber"),
    ("CAST(L_QUANTITY AS DOUBLE)", "quantity"),
    ("CAST(L_EXTENDEDPRICE AS DOUBLE)", "extendedPrice"),
    ("CAST(L_DISCOUNT AS DOUBLE)", "discount"),
    ("CAST(L_TAX AS DOUBLE)", "tax"),
    ("L_RETURNFLAG", "returnFlag"),
    ("L_LINESTATUS", "lineStatus"),
), Partition(by="orderKey"))
# One PARTSUPP source feeds both IS_PART and FROM_SUPPLIER.
PARTSUPP_EDGE_SOURCE = Source("PARTSUPP", (
    ("CAST(PS_PARTKEY AS LONG)", "psPartKey"),
    ("CAST(PS_SUPPKEY AS LONG)", "psSupplierKey"),
    ("CAST(PS_PARTKEY AS LONG)", "partKey"),
    ("CAST(PS_SUPPKEY AS LONG)", "supplierKey"),
), Partition(by="partKey"))
CUSTOMER_FROM_SOURCE = Source("CUSTOMER", (
    ("CAST(C_CUSTKEY AS LONG)", "customerKey"),
    ("CAST(C_NATIONKEY AS LONG)", "nationKey"),
), Partition(by="nationKey"))
SUPPLIER_FROM_SOURCE = Source("SUPPLIER", (
    ("CAST(S_SUPPKEY AS LONG)", "supplierKey"),
    ("CAST(S_NATIONKEY AS LONG)", "nationKey"),
), Partition(by="nationKey"))
LOCATED_IN_SOURCE = Source("NATION", (
    ("CAST(N_NATIONKEY AS LONG)", "nationKey"),
    ("CAST(N_REGIONKEY AS LONG)", "regionKey"),
), Partition(by="regionKey"))

CUSTOMER = Endpoint("Customer", (("customerKey", "customerKey"),))
ORDER = Endpoint("Order", (("orderKey", "orderKey"),))
SUPPLIER_PART = Endpoint("SupplierPart", (("psPartKey", "psPartKey"),
                                          ("psSupplierKey", "psSupplierKey")))
PART = Endpoint("Part", (("partKey", "partKey"),))
SUPPLIER = Endpoint("Supplier", (("supplierKey", "supplierKey"),))
NATION = Endpoint("Nation", (("nationKey", "nationKey"),))
REGION = Endpoint("Region", (("regionKey", "regionKey"),))

NODE_JOBS = (
    Job("tpch_customer_nodes", CUSTOMER_NODES, NodeTarget("Customer", ("customerKey",))),
    Job("tpch_order_nodes", ORDER_NODES, NodeTarget("Order", ("orderKey",))),
    Job("tpch_supplier_part_nodes", SUPPLIER_PART_NODES,
        NodeTarget("SupplierPart", ("psPartKey", "psSupplierKey"))),
    Job("tpch_part_nodes", PART_NODES, NodeTarget("Part", ("partKey",))),
    Job("tpch_supplier_nodes", SUPPLIER_NODES, NodeTarget("Supplier", ("supplierKey",))),
    Job("tpch_nation_nodes", NATION_NODES, NodeTarget("Nation", ("nationKey",))),
    Job("tpch_region_nodes", REGION_NODES, NodeTarget("Region", ("regionKey",))),
)
EDGE_JOBS = (
    Job("tpch_ordered_edges", ORDERED_SOURCE, EdgeTarget("ORDERED", CUSTOMER, ORDER)),
    Job("tpch_line_item_edges", LINE_ITEM_SOURCE,
        EdgeTarget("HAS_LINE_ITEM", ORDER, SUPPLIER_PART, order_by=("lineNumber",))),
    Job("tpch_is_part_edges", PARTSUPP_EDGE_SOURCE,
        EdgeTarget("IS_PART", SUPPLIER_PART, PART, properties=())),
    Job("tpch_from_supplier_edges", PARTSUPP_EDGE_SOURCE,
        EdgeTarget("FROM_SUPPLIER", SUPPLIER_PART, SUPPLIER, properties=())),
    Job("tpch_customer_from_edges", CUSTOMER_FROM_SOURCE, EdgeTarget("FROM", CUSTOMER, NATION)),
    Job("tpch_supplier_from_edges", SUPPLIER_FROM_SOURCE, EdgeTarget("FROM", SUPPLIER, NATION)),
    Job("tpch_located_in_edges", LOCATED_IN_SOURCE, EdgeTarget("LOCATED_IN", NATION, REGION)),
)
JOBS = NODE_JOBS + EDGE_JOBS
JOBS_BY_NAME = {job.name: job for job in JOBS}


def load(store: GraphStore, reader: Reader, start: int = 0, stop: int | None = None,
         parallelism: int = 8) -> list[JobReport]:
    """Run the fourteen jobs (or ``JOBS[start:stop]``) in order into ``store``.

    Every job is idempotent, so rerunning the whole load over a complete or
    an interrupted one leaves the graph one uninterrupted load would leave.
    """
    return run_jobs(store, JOBS, reader, start=start, stop=stop, parallelism=parallelism)


def run_named(store: GraphStore, reader: Reader, name: str) -> JobReport:
    """Run a single job of the pipeline by name."""
    return run_jobs(store, [JOBS_BY_NAME[name]], reader)[0]
