"""Stock allocation on rows written here."""

import datetime

from loomgraph.plans.stock import allocate_stock


def test_oldest_orders_first_and_odd_rows(spark):
    day = datetime.date(2020, 1, 1)
    orders = spark.createDataFrame([(1, day + datetime.timedelta(1)), (2, day), (3, None)], "o_orderkey long, o_orderdate date")
    offers = spark.createDataFrame([(5, 6, 7, 1.0), (5, 6, 7, 1.0), (5, 6, 3, 2.0), (5, 6, None, 3.0), (5, 8, -4, 1.0)],
                                   "ps_partkey long, ps_suppkey long, ps_availqty long, ps_supplycost double")
    line = lambda order, number, part, supplier, quantity: (order, number, part, supplier, quantity, 1.0, 0.0)
    lines = [line(1, 1, 5, 6, 6.0), line(1, 1, 5, 6, 6.0), line(2, 1, 5, 6, 5.0), line(2, 2, 5, 6, -2.0), line(3, 1, 5, 6, 1.0),
             line(1, 2, 5, 8, 1.0), line(1, 3, None, 6, 1.0), line(9, 1, 7, 7, 1.0)]
    table = spark.createDataFrame(lines, "l_orderkey long, l_linenumber long, l_partkey long, l_suppkey long, l_quantity double, "
                                         "l_extendedprice double, l_discount double")
    got = {(r.l_orderkey, r.l_linenumber): (r.served, r.unserved) for r in allocate_stock(table, offers, orders).collect()}
    assert got == {(2, 1): (5.0, 0.0), (2, 2): (0.0, 0.0), (1, 1): (5.0, 1.0), (3, 1): (0.0, 1.0), (1, 2): (0.0, 1.0),
                   (1, 3): (0.0, 1.0), (9, 1): (0.0, 1.0)}
