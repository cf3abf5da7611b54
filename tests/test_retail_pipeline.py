"""Staging CSV exports and loading the purchase graph, on small files written here.

All names, ids and prices below are made up for the test.
"""

import uuid

import pytest

from loomgraph.graph import GraphStore
from loomgraph.plans import purchase_graph, retail

ARTICLES_CSV = (
    "article_id,product_code,prod_name,product_type_no,product_type_name,product_group_name,"
    "colour_group_code,detail_desc\n"
    "0100001001,100001,Luna,253,Vest top,Garment Upper body,9,\"Soft, light\"\n"
    "0100001002,100001,  Luna,253,Vest top,Garment Upper body,10,\n"
    "0100001002,100001,  Luna,253,Vest top,Garment Upper body,10,\n"
    "0100002001,100002,Sol ,265,Dress,Garment Full body,9,Long dress\n"
)
CUSTOMERS_CSV = (
    "customer_id,FN,Active,club_member_status,age\n"
    "c1,1.0,1.0,ACTIVE ,24\n"
    "c2,,,PRE-CREATE,\n"
)
TRANSACTIONS_CSV = (
    "t_dat,customer_id,article_id,price,sales_channel_id\n"
    "2020-08-10,c1,0100001001,0.05,2\n"
    "2020-08-11,c1,0100001001,0.05,2\n"
    "2020-08-11,c1,0100001001,0.05,2\n"
    "2020-08-12,c2,0100002001,,1\n"
    "2020-08-12,c9,0100002001,0.02,1\n"
    "2020-08-12,c1,0999999999,0.02,1\n"
    ",,0100001002,0.01,1\n"
)


@pytest.fixture()
def staged(spark, tmp_path):
    paths = {}
    for name, text in (("articles", ARTICLES_CSV), ("customers", CUSTOMERS_CSV),
                       ("transactions", TRANSACTIONS_CSV)):
        path = tmp_path / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        paths[name] = str(path)
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    names = retail.StagedNames.in_database(db)
    counts = {r.table_name: r.rows for r in retail.stage_tables(spark, paths, names).collect()}
    assert counts == {"hmArticles": 4, "hmCustomers": 2, "hmTransactions": 7}
    return names, paths


def test_staging_types_and_ids(spark, staged):
    names, paths = staged
    art = spark.table(names.articles)
    assert dict(art.dtypes)["article_id"] == "int"
    assert {r.prod_name for r in art.collect()} == {"Luna", "  Luna", "Sol "}
    tx = spark.table(names.transactions)
    assert dict(tx.dtypes)["t_dat"] == "date"
    ids = [r.transaction_id for r in tx.collect()]
    assert len(set(ids)) == 7
    assert ids == [r.transaction_id for r in spark.table(names.transactions).collect()]
    with pytest.raises(Exception):
        retail.stage_articles(spark, paths["articles"], names.articles)


def test_graph_load_and_rerun(spark, staged, tmp_path):
    names, _ = staged
    for merge_mode, purchased_after_rerun in ((False, 8), (True, 4)):
        store = GraphStore(spark, str(tmp_path / f"g{merge_mode}"))
        first = {r.name: r.rows for r in retail.load_graph(spark, store, names, merge_mode).collect()}
        assert first == {"Customer": 2, "Article": 3, "Product": 2, "IS_VARIANT_OF": 3,
                         "PURCHASED": 4}
        again = {r.name: r.rows for r in retail.load_graph(spark, store, names, merge_mode).collect()}
        assert again["PURCHASED"] == purchased_after_rerun
        assert again["Article"] == 3 and again["IS_VARIANT_OF"] == 3
    product = store.nodes("Product").where("product_code = 100001").first()
    assert product.prod_name == "  Luna"


def test_quick_demo_filter(spark, staged, tmp_path):
    names, _ = staged
    store = GraphStore(spark, str(tmp_path / "g"))
    retail.load_customers(store, spark.table(names.customers))
    retail.load_articles(store, spark.table(names.articles))
    added = retail.append_purchases(store, spark.table(names.transactions),
                                    min_date=retail.QUICK_DEMO_MIN_DATE)
    assert sorted(str(r.transaction_date) for r in added.collect()) == [
        "2020-08-11", "2020-08-11", "2020-08-12"]


def test_graph_reports_and_export(spark, staged, tmp_path):
    names, _ = staged
    store = GraphStore(spark, str(tmp_path / "g"))
    retail.load_graph(spark, store, names)
    degree = {r.article_id: (r.lines, r.buyers) for r in purchase_graph.article_degree(store).collect()}
    assert degree == {100001001: (3, 1), 100001002: (0, 0), 100002001: (1, 1)}
    hist = {r.degree: r.customers for r in purchase_graph.customer_degree_histogram(store).collect()}
    assert hist == {3: 1, 1: 1}
    exported = {r.name: (r.rows, r.max_file_rows)
                for r in purchase_graph.export_graph(store, str(tmp_path / "out"), 1).collect()}
    assert exported["PURCHASED"] == (4, 1)


def test_reset_drops_tables_once(spark, staged):
    names, _ = staged
    out = {r.table_name: (r.existed_before, r.exists_after)
           for r in retail.reset(spark, names).collect()}
    assert out == {"hmArticles": (True, False), "hmCustomers": (True, False),
                   "hmTransactions": (True, False)}
    with pytest.raises(Exception):
        retail.reset(spark, names)


def test_conflicting_rows_of_a_first_load_are_reported(spark, tmp_path, caplog):
    store = GraphStore(spark, str(tmp_path / "g"))
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "customer_id string, age long")
    assert retail.load_customers(store, rows) == 1
    assert "Customer: 1 source rows were superseded" in caplog.text
    assert retail.load_customers(store, rows.where("age > 1")) == 0
    assert sorted(tuple(r) for r in store.read(retail.CUSTOMER).collect()) == [("a", 2), ("b", 3)]
