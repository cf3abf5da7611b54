"""Nightly loads of the purchase graph, with an account of every line that arrived."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.operators.merge import upsert
from loomgraph.plans.members import CUSTOMER, KEY, QUARANTINE, STAMP, latest_records, split_keyless
from loomgraph.plans.retail import ARTICLE, PURCHASED
from loomgraph.session import scratch_path, stored

#: Member ids with the night that brought them; null for those there from the start.
KNOWN = ("node", "KnownMember", None, None)
REJECTED = ("edge", "REJECTED_PURCHASE", "Customer", "Article")
NIGHTS = ("node", "LoadedNight", None, None)
#: What makes two purchase lines the same; a later arrival of one is a redelivery.
CONTENT = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]


def start_graph(store: GraphStore, members: DataFrame, articles: DataFrame) -> None:
    """Customer nodes of the member list and Article nodes, before the first night."""
    known = members.select(KEY, F.lit(None).cast("date").alias("since"))
    store.commit_many([
        *store.merge_by_key(CUSTOMER, [KEY], members, lambda _, rows: rows),
        (KNOWN, "replace", store.write_part(KNOWN, known)),
        *store.merge_by_key(ARTICLE, ["article_id"], articles, lambda _, rows: upsert(None, rows, ["article_id"]))])


def _fates(store: GraphStore, lines: DataFrame, known: DataFrame) -> DataFrame:
    """``lines`` with their ``fate``: redelivered, rejected or linked."""
    content = F.struct(*CONTENT)
    first = lines.groupBy(content.alias("line")).agg(F.min("ingested_at").alias("first_at"))
    for element in (PURCHASED, REJECTED):
        loaded = store.read(element)
        if loaded is not None:  # lines of earlier nights; each arrived before all of these
            earlier = loaded.select(content.alias("line"), F.lit(True).alias("again"))
            earlier = earlier.join(first.select("line"), "line", "left_semi").distinct()
            first = (first.join(earlier, "line", "left")
                     .select("line", F.when(F.col("again").isNull(), F.col("first_at")).alias("first_at")))
    articles = store.read(ARTICLE).select("article_id", F.lit(True).alias("is_article"))
    fate = (F.when(F.col("first_at").isNull() | (F.col("ingested_at") > F.col("first_at")), "redelivered")
            .when(F.col("is_article") & F.col("is_member") & (F.col("since").isNull() | (F.col("since") <= F.col("night"))), "linked")
            .otherwise("rejected"))
    return (lines.withColumn("line", content).join(first, "line").join(articles, "article_id", "left")
            .join(known.withColumn("is_member", F.lit(True)), KEY, "left").select(*lines.columns, fate.alias("fate")))


def load_nights(store: GraphStore, purchases: DataFrame, updates: DataFrame,
                until: datetime.date | None = None) -> DataFrame:
    """Load every night after the last one loaded, up to ``until``; returns one row per night so far.

    A row belongs to the night of its arrival.  Member records come first: the last of each
    member replaces the Customer node.  Of the purchase lines, those that arrived before are redelivered, those without
    a customer or article node that night are rejected and set aside, and each other one becomes a PURCHASED edge.

    Nights loaded singly or together give the same graph.  Everything but the Customer nodes changes in one commit, and
    applying member records twice changes nothing, so a load that stopped is simply run again.
    """
    done = store.read(NIGHTS)
    last = done.agg(F.max("night")).first()[0] if done is not None else None

    def new(rows: DataFrame, stamp: str) -> DataFrame:
        rows = rows.withColumn("night", F.col(stamp).cast("date"))
        rows = rows if last is None else rows.where(F.col("night") > F.lit(last))
        return rows if until is None else rows.where(F.col("night") <= F.lit(until))

    lines, records = new(purchases, "ingested_at"), new(updates, STAMP)
    if lines.isEmpty() and records.isEmpty():
        return done if done is not None else store.spark.createDataFrame([], "night date")
    keyed, keyless = split_keyless(records)
    known = store.read(KNOWN)
    arrived = stored(keyed.groupBy(KEY).agg(F.min("night").alias("since")).join(known, KEY, "left_anti"), "arrived")
    known = known.unionByName(arrived)
    fates = stored(_fates(store, lines, known), "fates")

    seen = keyed.select("night", KEY).distinct().join(known, KEY)
    is_new = F.coalesce(F.col("since") == F.col("night"), F.lit(False))
    tallies = (records.select("night").unionByName(fates.select("night", "fate"), allowMissingColumns=True)
               .groupBy("night").agg(F.count(F.col("fate")).alias("lines"),
                                     *[F.count_if(F.col("fate") == f).alias(f) for f in ("redelivered", "rejected", "linked")]))
    members = seen.groupBy("night").agg(F.count_if(is_new).alias("members_added"), F.count_if(~is_new).alias("members_updated"))
    nights = tallies.join(members, "night", "left").fillna(0).select(
        "night", "members_added", "members_updated", "lines", "redelivered", "rejected", "linked")

    added = [(NIGHTS, nights), (KNOWN, arrived), (QUARANTINE, keyless.drop("night")),
             (PURCHASED, fates.where("fate = 'linked'").drop("fate")), (REJECTED, fates.where("fate = 'rejected'").drop("fate"))]
    changes = [(element, "append", store.write_part(element, rows)) for element, rows in added]
    latest = latest_records(keyed.drop("night")).drop(STAMP)
    changes += store.merge_by_key(CUSTOMER, [KEY], latest, lambda nodes, batch: upsert(nodes, batch, [KEY]))
    store.commit_many(changes)
    return store.read(NIGHTS)


def nightly_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Start a graph from the member list and the articles, and load all nights."""
    purchases, updates, members, articles = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
                                             for t in ("purchases", "member_updates", "members", "articles"))
    store = GraphStore(spark, scratch_path(spark, "nightly"))
    start_graph(store, members, articles)
    return load_nights(store, purchases, updates)
