"""Erasing former members.  Ids and purchases are made up for the test."""

import datetime as dt
import glob
import os

from loomgraph.graph import GraphStore
from loomgraph.plans.erasure import erase_former_members, store_members_and_purchases

DAY, T = dt.date(2020, 1, 1), dt.datetime(2020, 2, 1)


def write_tables(spark, folder):
    members = [("stays", "ACTIVE"), ("leaves", "left  club "), ("leaves later", "ACTIVE"), ("returns", "LEFT CLUB"), ("quiet", None)]
    updates = [("leaves later", T, "LEFT CLUB"), ("returns", T, "ACTIVE"), ("joins and leaves", T, "Left Club"), (None, T, "LEFT CLUB")]
    buys = [("stays", 1), ("leaves", 1), ("leaves", 1), ("leaves", 9), ("returns", 1), (None, 1), ("unknown", 1), ("joins and leaves", 1)]
    for name, rows, schema in [
        ("members", members, "customer_id string, club_member_status string"),
        ("member_updates", updates, "customer_id string, updated_at timestamp_ntz, club_member_status string"),
        ("purchases", [(DAY, c, a, 0.1) for c, a in buys], "t_dat date, customer_id string, article_id long, price double"),
        ("articles", [(1,), (1,), (2,)], "article_id long"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def stored_bytes(root: str) -> bytes:
    return b"".join(open(p, "rb").read() for p in glob.glob(f"{root}/**/*.parquet", recursive=True) if os.path.isfile(p) and "/_log/" not in p)


def test_former_members_leave_no_trace(spark, tmp_path):
    write_tables(spark, tmp_path)
    store = GraphStore(spark, str(tmp_path / "graph"))
    store_members_and_purchases(store, str(tmp_path))
    kept_edges = store.read(("edge", "PURCHASED", "Customer", "Article")).where("src_customer_id in ('stays', 'returns')").collect()
    assert b"leaves later" in stored_bytes(store.root)
    report = {r["table_name"]: (r["removed_rows"], r["kept_rows"]) for r in erase_former_members(store).collect()}
    assert report == {"Customer": (3, 3), "PURCHASED": (3, 2), "members": (2, 3), "member_updates": (2, 2), "purchases": (4, 4)}
    held = stored_bytes(store.root)
    assert b"leaves" not in held and b"stays" in held
    assert sorted(store.read(("edge", "PURCHASED", "Customer", "Article")).collect()) == sorted(kept_edges)
    assert spark.read.parquet(f"{tmp_path}/members.parquet").count() == 5
    assert {r["removed_rows"] for r in erase_former_members(store).collect()} == {0}


def test_parts_without_erased_rows_stay_and_those_of_earlier_runs_are_reported(spark, tmp_path, caplog):
    write_tables(spark, tmp_path)
    store = GraphStore(spark, str(tmp_path / "graph"))
    store_members_and_purchases(store, str(tmp_path))
    raw = ("table", "purchases", None, None)
    store.append(raw, spark.createDataFrame([(DAY, "stays", 2, 0.2)], store.read(raw).schema))
    first, second = store._parts(raw)
    reopened = GraphStore(spark, store.root)
    assert erase_former_members(reopened).where("table_name = 'purchases'").first()["removed_rows"] == 4
    assert second in reopened._parts(raw) and first not in reopened._parts(raw)
    assert first in caplog.text and os.path.exists(first)
