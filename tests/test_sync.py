"""Syncing a stored order graph, and jobs that write outside the graph."""

from loomgraph.graph import GraphStore
from loomgraph.plans import sync
from loomgraph.plans.jobs import Job, Source, TableTarget, run_jobs


def snapshot(spark, orders, lines):
    return sync.order_graph(
        spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderstatus string, "
                                      "o_totalprice double, o_orderdate date, o_orderpriority string"),
        spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_suppkey long"))


def counts(df):
    return {r.name: tuple(r)[1:] for r in df.collect()}


def test_sync_removes_what_the_source_no_longer_holds(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    lines = [(1, 5, 6), (1, 5, 6), (2, 5, 6), (3, 5, None), (9, 5, 6)]
    old = snapshot(spark, [(1, 7, "O", 1.0, None, None), (2, 7, "O", 2.0, None, None), (3, None, "O", None, None, "x")], lines)
    assert counts(sync.sync_graph(store, old)) == {
        "Order": (3, 0, 0, 0), "ORDERED": (2, 0, 0, 0), "HAS_LINE_ITEM": (2, 0, 0, 0)}
    new = snapshot(spark, [(1, 7, "O", 1.5, None, None), (3, None, "O", None, None, "x"), (4, 8, "F", 1.0, None, None)], lines)
    assert counts(sync.sync_graph(store, new)) == {
        "Order": (1, 1, 1, 1), "ORDERED": (1, 0, 1, 1), "HAS_LINE_ITEM": (0, 0, 1, 1)}
    assert {r.src_orderKey for r in store.read(sync.HAS_LINE_ITEM).collect()} == {1}
    assert counts(sync.sync_graph(store, new)) == {
        "Order": (0, 0, 0, 3), "ORDERED": (0, 0, 0, 2), "HAS_LINE_ITEM": (0, 0, 0, 1)}


def test_job_writes_to_another_data_source(spark, tmp_path):
    target = TableTarget("parquet", (("path", str(tmp_path / "out")),), "overwrite")
    job = Job("copy", Source("NUMBERS", (("CAST(id AS STRING)", "name"),)), target)
    for _ in range(2):
        report, = run_jobs(GraphStore(spark, str(tmp_path / "graph")), [job], lambda table: spark.range(3))
    assert report.schema == [("name", "string")]
    assert {r.name for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"0", "1", "2"}
