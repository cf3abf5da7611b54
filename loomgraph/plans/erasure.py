"""Erasing members from the purchase graph and from the stored raw tables.

A member who asks to be forgotten, or who left the club, must not remain in any stored
table, nor in an older copy of one.  Only the stored parts that hold an erased id are
written anew; the rest of a table stays as it is.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.merge import match_endpoints
from loomgraph.plans.members import CUSTOMER, KEY, apply_updates
from loomgraph.plans.retail import PURCHASED
from loomgraph.session import scratch_path

log = logging.getLogger(__name__)

#: Stored raw tables with a member id, beside the graph.
RAW_TABLES = ("members", "member_updates", "purchases")


def plain_text(column: str | Column) -> Column:
    """Upper case, one blank for every run of white space, none at the ends."""
    return F.upper(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def _holding_parts(store: GraphStore, element: tuple, column: str, ids: DataFrame) -> set[str]:
    """The parts of a table with at least one row of an erased id."""
    parts = store._parts(element)
    part = F.regexp_extract("_metadata.file_path", r".*/(part-[^/]+)/", 1)
    held = reduce(DataFrame.union, [rows.select(F.col(column).alias(KEY), part.alias("part"))
                                    for rows in store.part_frames(parts)])
    names = {row["part"] for row in held.join(ids, KEY, "left_semi").select("part").distinct().collect()}
    return {path for path in parts if path.rsplit("/", 1)[1] in names}


def erase(store: GraphStore, tables: Mapping[str, tuple[tuple, str]], ids: DataFrame) -> DataFrame:
    """Remove every row with an erased id from the stored ``tables``.

    ``tables`` maps a report name to (element, id column), and ``ids`` has customer_id.  Rows with a
    null id stay.  All tables change in one commit; then the parts they replace are deleted.  Parts
    that an earlier run left behind are not touched but logged as a warning, with their paths.
    Returns table_name, removed_rows and kept_rows.  A second run removes nothing.
    """
    ids = ids.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    before = {name: store.read(element).count() for name, (element, _) in tables.items()}
    changes = []
    for element, column in tables.values():
        parts = store._parts(element)
        holding = _holding_parts(store, element, column, ids)
        if not holding:
            continue
        rows = store.load_parts(sorted(holding))
        kept = rows.join(ids.withColumnRenamed(KEY, column), column, "left_anti").select(rows.columns)
        current = [part for part in parts if part not in holding] + [store.write_part(element, kept)]
        changes += [(element, "append" if i else "replace", part) for i, part in enumerate(current)]
    if changes:
        store.commit_many(changes)
    left = store.drop_superseded([element for element, _ in tables.values()])
    if left:
        log.warning("parts of earlier runs may still hold erased ids: %s", left)
    after = {name: store.read(element).count() for name, (element, _) in tables.items()}
    return store.spark.createDataFrame([(name, rows - after[name], after[name]) for name, rows in before.items()],
                                       "table_name string, removed_rows bigint, kept_rows bigint")


def erase_former_members(store: GraphStore) -> DataFrame:
    """Erase the members whose Customer node says that they left the club."""
    nodes = store.read(CUSTOMER)
    former = nodes.where(plain_text("club_member_status") == "LEFT CLUB").select(KEY)
    tables = {"Customer": (CUSTOMER, KEY), "PURCHASED": (PURCHASED, f"src_{KEY}")}
    return erase(store, tables | {name: (("table", name, None, None), KEY) for name in RAW_TABLES}, former)


def store_members_and_purchases(store: GraphStore, folder: str) -> None:
    """Store the raw tables and the purchase graph: members brought up to date by their change
    records, and an edge for each purchase of a known article by a known member."""
    raw = {name: store.spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in (*RAW_TABLES, "articles")}
    for name in RAW_TABLES:
        store.replace(("table", name, None, None), raw[name])
    store.replace(CUSTOMER, apply_updates(raw["members"], raw["member_updates"])[0])
    matched = match_endpoints(raw["purchases"], [(store.read(CUSTOMER), {KEY: KEY}), (raw["articles"], {"article_id": "article_id"})])
    store.replace(PURCHASED, matched.select(F.col(KEY).alias(f"src_{KEY}"), F.col("article_id").alias("dst_article_id"),
                                            F.col("t_dat").alias("transaction_date"), "price"))


def member_erasure_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the retail tables and their graph, then erase all members who left the club."""
    store = GraphStore(spark, scratch_path(spark, "erasure"))
    store_members_and_purchases(store, folder)
    return erase_former_members(store)
