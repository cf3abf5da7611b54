"""The warehouse pipeline over small hand-made tables."""

import datetime as dt

import pytest

from loomgraph.graph import GraphStore
from loomgraph.plans import tpch, warehouse


@pytest.fixture()
def tables(spark):
    t = {
        "CUSTOMER": spark.createDataFrame(
            [(1, 0, "AUTOMOBILE"), (2, 1, "BUILDING "), (3, 0, None)],
            "c_custkey long, c_nationkey int, c_mktsegment string"),
        "ORDERS": spark.createDataFrame(
            [(10, 1, "O", 100.0, dt.datetime(1995, 1, 2, 0, 0), "1-URGENT"),
             (11, 1, "F", 50.5, dt.datetime(1996, 3, 4, 0, 0), "2-HIGH"),
             (12, 9, "O", 7.0, dt.datetime(1996, 5, 6, 0, 0), "3-MEDIUM")],
            "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
            "o_orderdate timestamp_ntz, o_orderpriority string"),
        "LINEITEM": spark.createDataFrame(
            [(10, 5, 7, 1, 2.0, 20.0, 0.1, 0.0, "N", "O"),
             (10, 5, 7, 4, 3.0, 30.0, 0.0, 0.0, "N", "O"),
             (11, 6, 8, 1, 1.0, 10.0, 0.5, 0.0, "R", "F"),
             (99, 5, 7, 2, 1.0, 11.0, 0.0, 0.0, "A", "F")],
            "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, "
            "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
            "l_returnflag string, l_linestatus string"),
        "PARTSUPP": spark.createDataFrame([(5, 7, 1.25), (6, 8, 2.5)],
                                          "ps_partkey long, ps_suppkey long, ps_supplycost double"),
        "PART": spark.createDataFrame(
            [(5, "bolt", "Manufacturer#1", "Brand#2", "ECONOMY", "SM BOX", 9.5)],
            "p_partkey long, p_name string, p_mfgr string, p_brand string, p_type string, "
            "p_container string, p_retailprice double"),
        "SUPPLIER": spark.createDataFrame([(7, 0), (1, 0)], "s_suppkey long, s_nationkey int"),
        "NATION": spark.createDataFrame([(0, "FRANCE", 3), (1, "PERU", 1)],
                                        "n_nationkey int, n_name string, n_regionkey int"),
        "REGION": spark.createDataFrame([(3, "EUROPE"), (1, "AMERICA")],
                                        "r_regionkey int, r_name string"),
    }
    return lambda name: t[name]


def snapshot(store):
    out = {}
    for element in store.elements():
        df = store.read(element)
        out[element] = sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()),
                              key=lambda row: tuple((v is not None, str(v)) for v in row))
    return out


def test_load_counts_and_rules(spark, tmp_path, tables):
    store = GraphStore(spark, str(tmp_path / "g"))
    tpch.load(store, tables)
    counts = {(r.kind, r.name, r.src_label): r.rows for r in store.counts().collect()}
    assert counts[("node", "Customer", None)] == 4  # customer 9 added as key-only
    assert counts[("node", "Order", None)] == 4     # order 99 added as key-only
    assert counts[("node", "Part", None)] == 2
    assert counts[("node", "Supplier", None)] == 3
    assert counts[("edge", "HAS_LINE_ITEM", "Order")] == 3
    assert counts[("edge", "FROM", "Customer")] == 3
    assert counts[("edge", "FROM", "Supplier")] == 2
    part = store.nodes("Part").where("partKey = 5").first()
    assert (part.type, part.size) == ("Brand#2", "ECONOMY")
    line = store.edges("Order", "HAS_LINE_ITEM", "SupplierPart").where("src_orderKey = 10").first()
    assert line.lineNumber == 4
    order = store.nodes("Order").where("orderKey = 10").first()
    assert order.orderDate == dt.date(1995, 1, 2)


def test_rerun_and_restart_leave_one_load(spark, tmp_path, tables):
    once = GraphStore(spark, str(tmp_path / "once"))
    tpch.load(once, tables)
    restarted = GraphStore(spark, str(tmp_path / "restart"))
    tpch.load(restarted, tables, stop=9)
    tpch.load(restarted, tables)
    tpch.load(restarted, tables)
    assert snapshot(once) == snapshot(restarted)


def test_read_back_queries(spark, tmp_path, tables):
    store = GraphStore(spark, str(tmp_path / "g"))
    tpch.load(store, tables)
    seg = {r.marketSegment: (r.orders, r.value)
           for r in warehouse.segment_order_value(store).collect()}
    assert seg == {"AUTOMOBILE": (2, 150.5), None: (1, 7.0)}
    reach = {r.supplierKey: (r.orders, r.customer_nations)
             for r in warehouse.supplier_nation_reach(store).collect()}
    assert reach == {7: (2, 1), 8: (1, 1), 1: (0, 0)}
    rev = {(r.regionName, r.year): (r.lines, r.revenue)
           for r in warehouse.region_revenue(store).collect()}
    assert rev == {("EUROPE", 1995): (1, 30.0), ("EUROPE", 1996): (1, 5.0)}
