"""Reports over the raw retail tables: validation, integrity and sales analytics.

Every function takes DataFrames (purchases, members, articles, member
updates) and returns a DataFrame; the ``*_from_tables(spark, folder)``
functions read the Parquet tables of a folder first.

"Matched lines" are purchase rows whose customer_id is a member and whose
article_id is a catalogue article, exactly as the graph load's endpoint
lookup keeps them (semi joins: a repeated article row never multiplies a
line, a null key never matches).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.operators.merge import match_endpoints
from loomgraph.operators.pairs import pair_counts
from loomgraph.session import broadcast_if_small, stored


@dataclass(frozen=True)
class RetailTables:
    purchases: DataFrame
    members: DataFrame
    articles: DataFrame
    member_updates: DataFrame


def read_tables(spark: SparkSession, folder: str) -> RetailTables:
    read = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    return RetailTables(read("purchases"), read("members"), read("articles"),
                        read("member_updates"))


def matched_lines(t: RetailTables) -> DataFrame:
    """Purchase rows whose customer and article both exist, all columns unchanged."""
    return match_endpoints(t.purchases, [
        (t.members, {"customer_id": "customer_id"}),
        (t.articles, {"article_id": "article_id"}),
    ])


def _dated(t: RetailTables) -> DataFrame:
    return matched_lines(t).where(F.col("t_dat").isNotNull())


def _article_groups(t: RetailTables) -> DataFrame:
    # Repeated article rows are identical, so one row per article survives.
    return t.articles.select("article_id", "product_group_name").dropDuplicates(["article_id"])


# -- validation --------------------------------------------------------------

def tag_purchases(t: RetailTables) -> DataFrame:
    """Every purchase row with ``reason``: the first failing check, or null.

    Checks in order: null_customer, null_article, unknown_customer,
    unknown_article.  Prices, dates and channels are not checked.
    """
    members = t.members.select("customer_id", F.lit(True).alias("__known_c"))
    articles = t.articles.select("article_id").distinct().withColumn("__known_a", F.lit(True))
    # Lines without a key need no lookup; in the joins they would all meet in one task.
    keyed = F.col("customer_id").isNotNull() & F.col("article_id").isNotNull()
    tagged = (t.purchases.where(keyed).join(members, "customer_id", "left")
              .join(articles, "article_id", "left")
              .unionByName(t.purchases.where(~keyed), allowMissingColumns=True))
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("article_id").isNull(), "null_article")
              .when(F.col("__known_c").isNull(), "unknown_customer")
              .when(F.col("__known_a").isNull(), "unknown_article"))
    return tagged.select(*[F.col(c) for c in t.purchases.columns], reason.alias("reason"))


def quarantine_purchases(t: RetailTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected purchase lines in one pass.

    The tagged rows are written once, partitioned by status, to ``out_dir``;
    returns (accepted, rejected) read back from there.  Rejected rows keep
    every column plus ``reason``; repeats are rejected repeatedly.
    """
    tagged = tag_purchases(t).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = t.purchases.sparkSession.read.parquet(out_dir)
    cols = t.purchases.columns
    accepted = stored.where(F.col("status") == "accepted").select(*cols)
    rejected = stored.where(F.col("status") == "rejected").select(*cols, "reason")
    return accepted, rejected


def reference_integrity(t: RetailTables) -> DataFrame:
    """Null, dangling and valid rows for each reference between the raw tables."""
    def one(label: str, referring: DataFrame, column: str, target: DataFrame, key: str):
        keys = target.select(F.col(key).alias(column)).distinct().withColumn("__hit", F.lit(True))
        # One row per key before the join, so that no frequent key meets in one task.
        j = referring.groupBy(column).agg(F.count(F.lit(1)).alias("n")).join(keys, column, "left")
        dangling = F.col(column).isNotNull() & F.col("__hit").isNull()
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        return j.agg(
            rows(F.lit(True)).alias("rows"),
            rows(F.col(column).isNull()).alias("null_rows"),
            rows(dangling).alias("dangling_rows"),
            rows(F.col("__hit")).alias("valid_rows"),
            F.count_if(dangling).alias("dangling_keys"),
        ).select(F.lit(label).alias("reference"), "rows", "null_rows", "dangling_rows",
                 "valid_rows", "dangling_keys")
    return reduce(DataFrame.unionByName, [
        one("purchases.customer_id", t.purchases, "customer_id", t.members, "customer_id"),
        one("purchases.article_id", t.purchases, "article_id", t.articles, "article_id"),
        one("member_updates.customer_id", t.member_updates, "customer_id", t.members,
            "customer_id"),
    ])


# -- sales analytics ---------------------------------------------------------

def daily_channel_sales(t: RetailTables) -> DataFrame:
    """Lines, revenue and distinct buyers per (day, channel) over all rows."""
    return (t.purchases.groupBy("t_dat", "sales_channel_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                 F.countDistinct("customer_id").alias("buyers")))


def _frequent(rows: DataFrame, item: str, least: int) -> DataFrame:
    """The rows whose item has at least ``least`` rows: others cannot be in a pair that
    shares so many groups."""
    often = rows.groupBy(item).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return rows.join(often, item, "left_semi")


def _pairs_sharing(rows: DataFrame, group: str, item: str, least: int) -> DataFrame:
    """(item_a, item_b, groups) for the pairs of items that share at least ``least`` groups.

    Such a pair shares a group besides the ``least - 1`` largest.  Those can hold most of all
    pairs (a card that a shop uses for everyone), so pairs are formed in the other groups
    only, and the largest ones are added to the counts of the pairs found.  ``rows`` holds
    distinct (group, item) and is read several times, so store it first.
    """
    by_size = Window.orderBy(F.desc("n"), F.asc(group))
    # At most 62 groups reach this window, one for each bit of a long.
    largest = F.broadcast(rows.groupBy(group).agg(F.count("*").alias("n"))
                          .orderBy(F.desc("n"), F.asc(group)).limit(min(least - 1, 62))
                          .select(group, (F.row_number().over(by_size) - 1).alias("bit")))
    inside = broadcast_if_small(stored(rows.join(largest, group).groupBy(item)
                                       .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("inside")), "largest-groups"))
    pairs = pair_counts(rows.join(largest, group, "left_anti"), [group], item)
    for side in ("a", "b"):
        pairs = pairs.join(inside.select(F.col(item).alias(f"item_{side}"), F.col("inside").alias(f"inside_{side}")),
                           f"item_{side}", "left")
    both = F.coalesce(F.bit_count(F.col("inside_a").bitwiseAND(F.col("inside_b"))), F.lit(0))
    return (pairs.select("item_a", "item_b", (F.col("groups") + both).alias("groups"))
            .where(F.col("groups") >= least))


def co_purchased_articles(t: RetailTables, min_baskets: int = 2) -> DataFrame:
    """Article pairs bought in the same basket (customer, day), with basket counts."""
    items = _dated(t).select("customer_id", "t_dat", "article_id").distinct()
    items = _frequent(items, "article_id", min_baskets)
    return (pair_counts(items, ["customer_id", "t_dat"], "article_id")
            .where(F.col("groups") >= min_baskets)
            .select(F.col("item_a").alias("article_a"), F.col("item_b").alias("article_b"),
                    F.col("groups").alias("baskets")))


def customer_recent_articles(t: RetailTables, k: int = 12) -> DataFrame:
    """Per customer, the ``k`` distinct articles bought most recently."""
    last = (_dated(t).groupBy("customer_id", "article_id")
            .agg(F.max("t_dat").alias("last_date")))
    w = Window.partitionBy("customer_id").orderBy(F.desc("last_date"), F.asc("article_id"))
    return (last.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "article_id",
                    "last_date"))


def _last_days(t: RetailTables, days: int, offset: int = 0) -> DataFrame:
    """Matched lines in the ``days`` days ending ``offset`` days before the latest day."""
    latest = t.purchases.select(F.max("t_dat")).scalar()
    end = F.date_sub(latest, offset)
    return _dated(t).where((F.col("t_dat") >= F.date_sub(end, days - 1))
                           & (F.col("t_dat") <= end))


def top_sellers(lines: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` articles with most lines (ties to the smaller id), ranked."""
    top = (lines.groupBy("article_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_id").alias("buyers"))
           .orderBy(F.desc("lines"), F.asc("article_id")).limit(k))
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("lines"), F.asc("article_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "article_id", "lines",
                      "buyers")


def popular_last_week(t: RetailTables, k: int = 12) -> DataFrame:
    """The ``k`` best-selling articles of the final seven days of data."""
    return top_sellers(_last_days(t, 7), k)


def repurchase_rate(t: RetailTables) -> DataFrame:
    """Per product group: buyers, buyers of one article on two or more days, rate."""
    days = (_dated(t).join(_article_groups(t), "article_id")
            .groupBy("product_group_name", "customer_id", "article_id")
            .agg(F.countDistinct("t_dat").alias("days")))
    per_buyer = (days.groupBy("product_group_name", "customer_id")
                 .agg(F.max("days").alias("max_days")))
    return (per_buyer.groupBy("product_group_name")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("max_days") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("rate", F.col("repeat_buyers") / F.col("buyers")))


def member_segment_spend(t: RetailTables) -> DataFrame:
    """Members, buyers, lines and spend per (age band, club member status)."""
    per_customer = (matched_lines(t).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    members = t.members.select(
        "customer_id", (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band"),
        "club_member_status")
    return (members.join(per_customer, "customer_id", "left")
            .groupBy("age_band", "club_member_status")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count("lines").alias("buyers"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def product_jaccard_pairs(t: RetailTables, min_common: int = 3) -> DataFrame:
    """Exact Jaccard similarity of product buyer sets for pairs with at least
    ``min_common`` common buyers."""
    products = t.articles.select("article_id", "product_code").dropDuplicates(["article_id"])
    buyers = stored(matched_lines(t).select("customer_id", "article_id")
                    .join(products, "article_id").select("customer_id", "product_code").distinct(), "product-buyers")
    sizes = broadcast_if_small(stored(buyers.groupBy("product_code").agg(F.count(F.lit(1)).alias("n")), "product-sizes"))
    often = buyers.join(sizes.where(F.col("n") >= min_common), "product_code", "left_semi")
    common = _pairs_sharing(often, "customer_id", "product_code", min_common)
    return (common
            .join(sizes.select(F.col("product_code").alias("item_a"), F.col("n").alias("na")),
                  "item_a")
            .join(sizes.select(F.col("product_code").alias("item_b"), F.col("n").alias("nb")),
                  "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("groups").alias("common"),
                    (F.col("groups") / (F.col("na") + F.col("nb") - F.col("groups")))
                    .alias("jaccard")))


def weekly_article_sales(t: RetailTables) -> DataFrame:
    """Gap-free weekly lines and revenue per article (weeks named by their Monday),
    from each article's first week to the week of the latest purchase day."""
    catalogue = t.articles.select("article_id").distinct()
    lines = (t.purchases.where(F.col("t_dat").isNotNull())
             .join(catalogue, "article_id", "left_semi")
             .withColumn("week", F.date_trunc("week", F.col("t_dat")).cast("date")))
    weekly = lines.groupBy("article_id", "week").agg(F.count(F.lit(1)).alias("lines"),
                                                     F.sum("price").alias("revenue"))
    last_week = F.date_trunc("week", t.purchases.select(F.max("t_dat")).scalar()).cast("date")
    spans = (weekly.groupBy("article_id").agg(F.min("week").alias("first_week"))
             .select("article_id", F.explode(F.sequence(
                 F.col("first_week"), last_week, F.expr("INTERVAL 7 DAYS"))).alias("week")))
    return (spans.join(weekly, ["article_id", "week"], "left")
            .select("article_id", "week",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def customer_next_purchase_gap(t: RetailTables) -> DataFrame:
    """Per member with purchases: distinct purchase days, first and last day,
    largest and mean gap in days between consecutive purchase days."""
    days = (t.purchases.where(F.col("t_dat").isNotNull())
            .join(t.members.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "t_dat").distinct())
    # A customer has at most one row per calendar day, so the window is bounded.
    w = Window.partitionBy("customer_id").orderBy("t_dat")
    gaps = days.withColumn("gap", F.datediff("t_dat", F.lag("t_dat").over(w)))
    summary = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("t_dat").alias("first_day"),
        F.max("t_dat").alias("last_day"), F.max("gap").cast("int").alias("max_gap"))
    return summary.withColumn(
        "mean_gap", F.when(F.col("days") > 1, F.datediff("last_day", "first_day")
                           / (F.col("days") - 1)))


def cohort_retention(t: RetailTables) -> DataFrame:
    """Share of each month's new buyers who buy again, for every later month up to the last.

    A member belongs to the month of its first line; months without a buyer give 0."""
    months = (t.purchases.where(F.col("t_dat").isNotNull())
              .join(t.members.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id", F.trunc("t_dat", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(first, "customer_id").groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    last = months.select(F.max("month")).scalar()
    grid = sizes.select("cohort_month", "members", F.explode(F.sequence(
        F.col("cohort_month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counted = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "members", counted.alias("active"), (counted / F.col("members")).alias("retention"))


# -- folder entry points -----------------------------------------------------

def match_endpoints_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines whose customer and article exist as nodes."""
    return matched_lines(read_tables(spark, folder))


def reference_integrity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reference_integrity(read_tables(spark, folder))


def daily_channel_sales_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_channel_sales(read_tables(spark, folder))


def co_purchased_articles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return co_purchased_articles(read_tables(spark, folder))


def customer_recent_articles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return customer_recent_articles(read_tables(spark, folder))


def popular_last_week_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return popular_last_week(read_tables(spark, folder))


def repurchase_rate_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase_rate(read_tables(spark, folder))


def member_segment_spend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return member_segment_spend(read_tables(spark, folder))


def product_jaccard_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_jaccard_pairs(read_tables(spark, folder))


def weekly_article_sales_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_article_sales(read_tables(spark, folder))


def customer_next_purchase_gap_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return customer_next_purchase_gap(read_tables(spark, folder))


def cohort_retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(read_tables(spark, folder))


def purchases_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected purchase lines with their reason (accepted ones are written too)."""
    from loomgraph.session import scratch_path
    _accepted, rejected = quarantine_purchases(read_tables(spark, folder),
                                               scratch_path(spark, "purchase-quarantine"))
    return rejected
