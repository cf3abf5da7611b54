"""Physical plans: pruned scans, no Python UDFs, no Cartesian products."""

import os

from loomgraph.plans import purchase_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_dir):
    t = purchase_reports.read_tables(spark, os.path.join(data_dir, "sf0.001"))
    for df in (purchase_reports.co_purchased_articles(t), purchase_reports.repurchase_rate(t),
               purchase_reports.member_segment_spend(t)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    t = purchase_reports.read_tables(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(purchase_reports.daily_channel_sales(t))
    assert "ingested_at" not in text and "article_id" not in text


def test_load_plans_have_no_cartesian_or_single_partition_exchange(spark, tmp_path):
    from loomgraph.graph import GraphStore
    from loomgraph.operators.merge import upsert
    from loomgraph.plans import tpch
    from loomgraph.plans.jobs import edge_frame, project_source

    lineitem = spark.createDataFrame(
        [(1, 2, 3, 1, 1.0, 2.0, 0.0, 0.0, "N", "O")],
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string")
    job = tpch.JOBS_BY_NAME["tpch_line_item_edges"]
    edges, identity = edge_frame(project_source(job.source, lambda _: lineitem), job.target)
    store = GraphStore(spark, str(tmp_path / "g"))
    element = ("edge", "HAS_LINE_ITEM", "Order", "SupplierPart")
    store.replace(element, upsert(None, edges, identity, job.target.order_by))
    for df in (upsert(None, edges, identity, job.target.order_by),
               upsert(store.read(element), edges, identity, job.target.order_by)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "SinglePartition" not in text
        assert "PythonUDF" not in text and "BatchEvalPython" not in text
