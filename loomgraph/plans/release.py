"""Releasing members and their purchases for analysis outside, under pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.plans.erasure import plain_text
from loomgraph.session import scratch_path

KEY = "customer_id"
#: Attributes that are released, in the order in which rare combinations keep them longest.
ATTRIBUTES = ["age_band", "club_member_status", "fashion_news_frequency"]


def hide_rare(combinations: DataFrame, at_least: int) -> DataFrame:
    """``combinations`` (attributes, n) with ``hidden``: how many attributes, from the last on, must be
    left out for at least ``at_least`` members to look alike; null where even leaving out all does not do."""
    found = combinations.withColumn("hidden", F.lit(None).cast("int"))
    for lost in range(len(ATTRIBUTES)):
        alike = Window.partitionBy(*ATTRIBUTES[:len(ATTRIBUTES) - lost], F.col("hidden").isNull())
        found = (found.withColumn("alike", F.sum("n").over(alike))
                 .withColumn("hidden", F.coalesce("hidden", F.when(F.col("alike") >= at_least, F.lit(lost)))))
    rest = found.where("hidden is null").agg(F.sum("n")).first()[0] or 0
    everything = F.lit(len(ATTRIBUTES) if rest >= at_least else None).cast("int")
    return found.withColumn("hidden", F.coalesce("hidden", everything)).drop("alike")


def release_members(members: DataFrame, purchases: DataFrame, folder: str, at_least: int = 10) -> DataFrame:
    """Write ``folder``/members and ``folder``/purchases without ids; returns the released members.

    Every released combination of attributes is shared by ``at_least`` members or more.  Rare ones
    lose attributes, the news frequency first, and members who stand out even then are left out.  A pseudonym is a
    hash of the id with a random key that exists only while this runs: the same in both tables, another in each
    release, and not to be found by hashing all ids.  Rows are in order of pseudonyms, which tells nothing about the
    order of the source.
    """
    key = secrets.token_hex(32)
    people = members.select(
        KEY, F.sha2(F.concat(F.lit(key), F.col(KEY)), 256).alias("pseudonym"),
        (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band"),
        *[plain_text(c).alias(c) for c in ATTRIBUTES[1:]])
    groups = hide_rare(people.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")), at_least).where("hidden is not null")
    groups = groups.select(*[F.col(c).alias(f"of_{c}") for c in ATTRIBUTES], "hidden")
    lines = purchases.groupBy(KEY).agg(F.count(F.lit(1)).alias("lines"))
    shown = [F.when(F.col("hidden") < len(ATTRIBUTES) - i, F.col(c)).alias(c) for i, c in enumerate(ATTRIBUTES)]
    alike = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ATTRIBUTES]
    released = people.join(groups, alike).join(lines, KEY, "left")
    _write(released.select("pseudonym", *shown, "hidden", F.coalesce("lines", F.lit(0)).alias("lines")), f"{folder}/members")
    _write(purchases.join(released.select(KEY, "pseudonym"), KEY)
           .select("pseudonym", "t_dat", "article_id", "price", "sales_channel_id"), f"{folder}/purchases")
    return members.sparkSession.read.parquet(f"{folder}/members")


def _write(rows: DataFrame, path: str) -> None:
    order = [c for c in rows.columns if c != "pseudonym"]
    rows.repartitionByRange("pseudonym", *order).sortWithinPartitions("pseudonym", *order).write.parquet(path)


def anonymous_release_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    members, purchases = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("members", "purchases"))
    return release_members(members, purchases, scratch_path(spark, "release"))
