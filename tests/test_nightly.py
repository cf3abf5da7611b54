"""Nightly loads: the same graph however the nights are grouped, and a fate for every line."""

import datetime

from loomgraph.graph import GraphStore
from loomgraph.plans import nightly
from loomgraph.plans.members import CUSTOMER, QUARANTINE
from loomgraph.plans.retail import PURCHASED

DAY = datetime.date(2020, 1, 1)


def _tables(spark):
    at = lambda day, hour: datetime.datetime(2020, 1, day, hour)
    lines = [(DAY, "a", 1, 0.1, 2, at(2, 1)), (DAY, "a", 1, 0.1, 2, at(2, 1)),  # two units on one receipt
             (DAY, "a", 1, 0.1, 2, at(2, 5)), (DAY, "a", 1, 0.1, 2, at(4, 1)),  # delivered again, the same night and later
             (DAY, "new", 1, 0.1, 2, at(2, 1)), (DAY, "new", 1, 0.2, 2, at(3, 1)),  # before and after the member joins
             (DAY, "new", 1, 0.1, 2, at(4, 1)),  # again, now that the member is known
             (None, "a", 1, None, None, at(3, 1)), (None, "a", 1, None, None, at(4, 1)),
             (DAY, None, 1, 0.1, 2, at(3, 1)), (DAY, "a", None, 0.1, 2, at(3, 1)), (DAY, "a", 9, 0.1, 2, at(3, 1))]
    records = [("new", at(3, 9), 20), ("new", at(4, 9), 21), ("a", at(3, 9), None), ("a", at(3, 8), 50), (None, at(5, 1), 1)]
    return (spark.createDataFrame(lines, "t_dat date, customer_id string, article_id long, price double, sales_channel_id long, "
                                         "ingested_at timestamp_ntz"),
            spark.createDataFrame(records, "customer_id string, updated_at timestamp_ntz, age long"),
            spark.createDataFrame([("a", 40), ("b", 41)], "customer_id string, age long"),
            spark.createDataFrame([(1,), (1,)], "article_id long"))


def _started(spark, path):
    purchases, updates, members, articles = _tables(spark)
    store = GraphStore(spark, str(path))
    nightly.start_graph(store, members, articles)
    return store, purchases, updates


def _state(store):
    rows = lambda element: sorted((tuple(r) for r in store.read(element).collect()), key=str)
    return [rows(e) for e in (nightly.NIGHTS, CUSTOMER, PURCHASED, nightly.REJECTED, QUARANTINE)]


def test_each_line_meets_its_fate(spark, tmp_path):
    store, purchases, updates = _started(spark, tmp_path / "g")
    nights = sorted(tuple(r) for r in nightly.load_nights(store, purchases, updates).collect())
    assert [(n[0].day, *n[1:]) for n in nights] == [(2, 0, 0, 4, 1, 1, 2), (3, 1, 1, 5, 0, 3, 2), (4, 0, 1, 3, 3, 0, 0), (5, 0, 0, 0, 0, 0, 0)]
    assert {r.customer_id: r.age for r in store.read(CUSTOMER).collect()} == {"a": None, "b": 41, "new": 21}


def test_nights_loaded_singly_again_or_after_a_stop(spark, tmp_path, monkeypatch):
    store, purchases, updates = _started(spark, tmp_path / "together")
    nightly.load_nights(store, purchases, updates)
    want = _state(store)
    nightly.load_nights(store, purchases, updates)
    assert _state(store) == want
    store, *_ = _started(spark, tmp_path / "singly")
    for day in (2, 3, 4, 5):
        if day == 3:  # the load stops just before its commit
            with monkeypatch.context() as patch:
                patch.setattr(store, "commit_many", lambda changes: None)
                nightly.load_nights(store, purchases, updates, datetime.date(2020, 1, day))
            store = GraphStore(spark, str(tmp_path / "singly"))
        nightly.load_nights(store, purchases, updates, datetime.date(2020, 1, day))
    assert _state(store) == want
