"""Commit log behaviour of the graph store."""

import pyarrow.parquet as pq
import pytest

from loomgraph.graph import GraphStore
from loomgraph.operators.merge import upsert

NODE = ("node", "Thing", None, None)


def test_replace_append_and_read(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    assert store.read(NODE) is None
    store.replace(NODE, spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append(NODE, spark.createDataFrame([(2, "b")], "k long, v string"))
    assert sorted(tuple(r) for r in store.read(NODE).collect()) == [(1, "a"), (2, "b")]
    store.replace(NODE, spark.createDataFrame([(3, "c")], "k long, v string"))
    assert [tuple(r) for r in store.read(NODE).collect()] == [(3, "c")]
    # A second handle on the same folder sees the committed state.
    again = GraphStore(spark, str(tmp_path / "g"))
    assert [tuple(r) for r in again.read(NODE).collect()] == [(3, "c")]
    assert [tuple(r) for r in again.counts().collect()] == [("node", "Thing", None, None, 1)]


def test_empty_append_is_not_committed(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    store.replace(NODE, spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append(NODE, spark.createDataFrame([], "k long, v string"), skip_empty=True)
    assert len(store._parts(NODE)) == 1


def test_key_only_part_reads_with_nulls(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    store.replace(NODE, spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append(NODE, spark.createDataFrame([(2,)], "k long"))
    assert sorted(tuple(r) for r in store.read(NODE).select("k", "v").collect()) == [
        (1, "a"), (2, None)]


def test_part_written_without_commit_is_invisible(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    store.replace(NODE, spark.createDataFrame([(1, "a")], "k long, v string"))
    # A job that stopped after writing its part but before committing it.
    store.write_part(NODE, spark.createDataFrame([(9, "z")], "k long, v string"))
    reopened = GraphStore(spark, str(tmp_path / "g"))
    assert [tuple(r) for r in reopened.read(NODE).collect()] == [(1, "a")]
    reopened.replace(NODE, spark.createDataFrame([(1, "b")], "k long, v string"))
    assert [tuple(r) for r in reopened.read(NODE).collect()] == [(1, "b")]


def test_batch_tags_make_replays_detectable(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    assert not store.has_batch("load-7")
    path = store.write_part(NODE, spark.createDataFrame([(1, "a")], "k long, v string"))
    store.commit_many([(NODE, "append", path)], batch="load-7")
    assert GraphStore(spark, str(tmp_path / "g")).has_batch("load-7")
    assert store.read(NODE).count() == 1


def _upsert(store, batch):
    changes = store.merge_by_key(NODE, ["k"], batch, lambda old, new: upsert(old, new, ["k"]))
    if changes:
        store.commit_many(changes)


def _files(tmp_path):
    return {str(f) for f in (tmp_path / "g" / "nodes").rglob("*.parquet")}


def test_small_batch_leaves_other_partitions_alone(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"), key_groups=8)
    _upsert(store, spark.range(100).selectExpr("id as k", "'old' as v"))
    before = _files(tmp_path)
    _upsert(store, spark.createDataFrame([(5, "new")], "k long, v string"))
    after = _files(tmp_path)
    changed = {f.split("key_group=")[1][0] for f in before ^ after}
    assert len(changed) == 1 and len(before & after) >= 7
    # A second handle, made with another number of groups, goes on with the table as it is.
    again = GraphStore(spark, str(tmp_path / "g"), key_groups=3)
    _upsert(again, spark.createDataFrame([(5, None), (200, "more")], "k long, v string"))
    rows = {r.k: r.v for r in again.read(NODE).collect()}
    assert rows == {**dict.fromkeys(range(100), "old"), 5: None, 200: "more"}
    assert again.read(NODE).count() == 101 and again.read(NODE).columns == ["k", "v"]


def test_merges_by_key_with_new_columns_empty_batches_and_key_only_rows(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    nothing = spark.createDataFrame([], "k long, v string")
    _upsert(store, nothing)
    assert store.read(NODE).columns == ["k", "v"] and store.read(NODE).isEmpty()
    _upsert(store, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    _upsert(store, nothing)
    _upsert(store, spark.createDataFrame([(2, 7)], "k long, w long"))
    assert store.insert_by_key(NODE, ["k"], spark.createDataFrame([(3,)], "k long")) == []
    assert sorted(tuple(r) for r in store.read(NODE).select("k", "v", "w").collect()) == [
        (1, "a", None), (2, "b", 7), (3, None, None)]


def test_table_written_whole_becomes_partitioned_by_key_when_merged(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    store.replace(NODE, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    store.append(NODE, spark.createDataFrame([(3, "c")], "k long, v string"))
    _upsert(store, spark.createDataFrame([(3, "d")], "k long, v string"))
    assert len(store._parts(NODE)) == 1
    assert sorted(tuple(r) for r in store.read(NODE).collect()) == [(1, "a"), (2, "b"), (3, "d")]


def test_a_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    _upsert(store, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    with pytest.raises(Exception, match="null"):
        _upsert(store, spark.createDataFrame([(1, "x"), (None, "y")], "k long, v string"))
    assert sorted(tuple(r) for r in store.read(NODE).collect()) == [(1, "a"), (2, "b")]


def test_tables_are_stored_compactly(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "g"))
    store.append(("edge", "LINKS", "A", "B"), spark.range(0, 5, 1, 1).selectExpr("id as src_id", "uuid() as link_id"))
    files = list((tmp_path / "g" / "edges").rglob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
