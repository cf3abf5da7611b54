"""Unit cases of the merge rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loomgraph.functions.casts import add_uuid, cast_long, content_key
from loomgraph.graph import GraphStore
from loomgraph.operators.dedup import dedup_by_key, keep_last
from loomgraph.operators.merge import (
    add_missing_endpoints, edges_by_type, key_violations, match_endpoints, merge_edges,
    merge_keyed_edges, upsert,
)
from loomgraph.operators.projection import filter_min_date
from loomgraph.plans.jobs import Job, NodeTarget, Source, run_job
from tests.helpers import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dedup_keeps_a_whole_row(spark):
    df = spark.createDataFrame([(1, "b", 1), (1, "a", 9)], "key int, x string, y int")
    assert rows(dedup_by_key(df, ["key"])) == [(1, "a", 9)]


def test_upsert_last_batch_row_wins(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b")], "key int, x string")
    batch = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "key int, x string")
    assert_same_rows(rows(upsert(existing, batch, ["key"])), [(1, "a"), (2, "d"), (3, "e")])


def test_upsert_null_clears_and_absent_column_survives(spark):
    existing = spark.createDataFrame([(1, "a", 5)], "key int, x string, y int")
    batch = spark.createDataFrame([(1, None)], "key int, x string")
    assert rows(upsert(existing, batch, ["key"])) == [(1, None, 5)]


def test_upsert_null_key_fails(spark):
    batch = spark.createDataFrame([(None, "a")], "key int, x string")
    with pytest.raises(Exception, match="null key"):
        upsert(None, batch, ["key"]).collect()


def test_upsert_conflicting_types_raise(spark):
    existing = spark.createDataFrame([(1, "a")], "key int, x string")
    batch = spark.createDataFrame([(1, 2)], "key int, x int")
    with pytest.raises(TypeError):
        upsert(existing, batch, ["key"])


def test_composite_keys_do_not_collide(spark):
    existing = spark.createDataFrame([(1, 23, "old")], "k1 long, k2 long, v string")
    batch = spark.createDataFrame([(12, 3, "new")], "k1 long, k2 long, v string")
    assert_same_rows(rows(upsert(existing, batch, ["k1", "k2"])),
                     [(1, 23, "old"), (12, 3, "new")])


def test_upsert_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "key int, x string, y int")
    batch = spark.createDataFrame([(2, "z"), (3, None), (3, "q")], "key int, x string")
    once = upsert(existing, batch, ["key"])
    twice = upsert(spark.createDataFrame(once.collect(), once.schema), batch, ["key"])
    assert_same_rows(rows(once), rows(twice))


def test_missing_endpoint_becomes_key_only_node(spark):
    nodes = spark.createDataFrame([("c1", "x")], "customer_id string, name string")
    edges = spark.createDataFrame([("c9",), ("c9",), ("c1",)], "customer_id string")
    assert_same_rows(rows(add_missing_endpoints(nodes, edges, ["customer_id"])),
                     [("c1", "x"), ("c9", None)])


def _nodes(spark):
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    articles = spark.createDataFrame([("a1",), ("a2",), ("a1",)], "article_id string")
    return [(customers, {"customer_id": "customer_id"}),
            (articles, {"article_id": "article_id"})]


def test_merge_edges_drops_dangling_rows(spark):
    batch = spark.createDataFrame(
        [("c1", "a1"), ("c1", "a1"), ("c9", "a1"), (None, "a1")],
        "customer_id string, article_id string")
    matched = match_endpoints(batch, _nodes(spark))
    assert rows(matched) == [("c1", "a1"), ("c1", "a1")]
    assert rows(merge_edges(None, matched, ["customer_id", "article_id"])) == [("c1", "a1")]


def test_keyed_merge_never_updates(spark):
    schema = "src string, dst string, tid string, price int"
    existing = spark.createDataFrame([("c1", "a1", "t1", 10)], schema)
    batch = spark.createDataFrame(
        [("c1", "a1", "t1", 99), ("c1", "a1", "t2", 20), ("c1", "a2", "t1", 30)], schema)
    new = merge_keyed_edges(existing, batch, ["src", "dst", "tid"])
    assert_same_rows(rows(existing.unionByName(new)),
                     [("c1", "a1", "t1", 10), ("c1", "a1", "t2", 20), ("c1", "a2", "t1", 30)])


def test_keyed_merge_null_edge_key_fails(spark):
    batch = spark.createDataFrame([("c1", "a1", None, 10)],
                                  "src string, dst string, tid string, price int")
    with pytest.raises(Exception, match="null edge key"):
        merge_keyed_edges(None, batch, ["src", "dst", "tid"]).collect()


def test_parallel_lines_keep_highest_line_number(spark):
    lines = spark.createDataFrame([(1, 2, 3, 1), (1, 2, 3, 4)],
                                  "o long, p long, s long, lineNumber long")
    assert rows(keep_last(lines, ["o", "p", "s"], ["lineNumber"])) == [(1, 2, 3, 4)]


def test_uuid_differs_for_identical_rows(spark):
    df = add_uuid(spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string"), "tid")
    ids = [r.tid for r in df.collect()]
    assert len(set(ids)) == 2
    assert all(len(i) == 36 and i[14] == "4" for i in ids)


def test_min_date_filter_is_inclusive_and_drops_nulls(spark):
    df = spark.createDataFrame([(dt.date(2020, 8, 10),), (dt.date(2020, 8, 11),), (None,)],
                               "t_dat date")
    assert rows(filter_min_date(df, "t_dat", "2020-08-11")) == [(dt.date(2020, 8, 11),)]
    assert len(rows(filter_min_date(df, "t_dat", None))) == 3


def test_cast_long_truncates_and_rejects_text(spark):
    df = spark.createDataFrame([("1.9",), ("-1.9",)], "x string")
    assert [r[0] for r in df.select(cast_long(F.col("x").cast("double"))).collect()] == [1, -1]
    bad = spark.createDataFrame([("x",)], "x string")
    with pytest.raises(PySparkException):
        bad.select(cast_long("x")).collect()


def test_edges_by_type_keeps_equal_keys_of_two_labels(spark):
    c = spark.createDataFrame([(1, 0)], "src_customerKey long, dst_nationKey long")
    s = spark.createDataFrame([(1, 0)], "src_supplierKey long, dst_nationKey long")
    out = edges_by_type([("Customer", "Nation", c, "src_customerKey", "dst_nationKey"),
                         ("Supplier", "Nation", s, "src_supplierKey", "dst_nationKey")])
    assert_same_rows(rows(out), [("Customer", 1, "Nation", 0), ("Supplier", 1, "Nation", 0)])


def test_key_violations_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert_same_rows(rows(key_violations(df, ["k"])), [("a", 2), (None, 1)])


def test_content_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    got = df.select(content_key("a", "b")).first()[0]
    import hashlib
    assert got == hashlib.md5(b"x|").hexdigest()


def test_job_reports_rows_that_lost_their_key_on_a_first_load(spark, tmp_path):
    tables = {"T": spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string"),
              "EMPTY": spark.createDataFrame([], "k long, v string")}
    store = GraphStore(spark, str(tmp_path / "g"))
    columns = (("k", "k"), ("v", "v"))
    for table, superseded, stored in (("T", 1, 2), ("EMPTY", 0, 2)):
        job = Job("load", Source(table, columns), NodeTarget("Thing", ("k",)))
        assert run_job(store, job, tables.get).superseded == superseded
        assert store.nodes("Thing").count() == stored
