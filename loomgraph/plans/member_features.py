"""Purchase behaviour of members as it was known at the start of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = "customer_id"


def _month(day) -> F.Column:
    return F.trunc(day, "month")


def member_monthly_features(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and month from the first at which a line of theirs is known.

    A line is known from the first month that starts after both its day and its arrival, so
    lines that arrive later never change a month's features.  ``buys``, the value to learn, is the exception: it tells
    whether the member has any line in that month.  Columns: days since the last known purchase day, purchase days
    in the last 30 and 365 days, articles ever bought, spend in the last 365 days.
    """
    known = members.select(KEY)
    bought = purchases.where("t_dat is not null").select(KEY, "t_dat", "article_id", "price", "ingested_at")
    days = bought.groupBy(KEY).agg(F.max("t_dat").alias("t_dat")).join(known, KEY, "left_semi")
    last = F.lit(days.agg(_month(F.max("t_dat"))).first()[0]).cast("date")

    # Dealt by member once; every later step works within members, so the lines stay where they are.
    lines = bought.repartition(KEY).join(known, KEY, "left_semi")
    seen = F.add_months(_month(F.greatest("t_dat", F.col("ingested_at").cast("date"))), 1)
    first = lambda column: F.row_number().over(Window.partitionBy(KEY, column).orderBy("seen")) == 1
    lines = (lines.withColumns({"seen": seen, "until": F.least(_month(F.date_add("t_dat", 365)), last)})
             .withColumns({"new_article": F.col("article_id").isNotNull() & first("article_id"), "new_day": first("t_dat")}))

    # A purchase day counts in each month that starts within a year after it, once it is known.
    counted = F.when(F.col("seen") <= F.col("until"), F.sequence("seen", "until", F.expr("interval 1 month")))
    own = F.array("seen", _month("t_dat"))
    lines = lines.withColumn("month", F.explode(F.array_union(own, F.coalesce(counted, own))))
    arrives, recent = F.col("month") == F.col("seen"), F.col("month").between(F.col("seen"), F.col("until"))
    months = lines.groupBy(KEY, "month").agg(
        F.max(F.when(arrives, F.col("t_dat"))).alias("latest"), F.count_if(arrives & F.col("new_article")).alias("articles"),
        F.count_if(recent & F.col("new_day") & (F.col("t_dat") >= F.date_sub("month", 30))).alias("days_30"),
        F.count_if(recent & F.col("new_day")).alias("days_365"), F.sum(F.when(recent, F.col("price"))).alias("spend_365"),
        F.bool_or(F.col("month") == _month("t_dat")).alias("buys"))

    # Months in which nothing changes follow the one before them.
    past = Window.partitionBy(KEY).orderBy("month")
    until_next = F.greatest("month", F.coalesce(F.add_months(F.lead("month").over(past), -1), last))
    months = months.select(
        "*", F.max("latest").over(past).alias("known_day"), F.sum("articles").over(past).alias("known_articles"),
        until_next.alias("end")).where("known_day is not null")
    months = months.withColumn("at", F.explode(F.sequence("month", "end", F.expr("interval 1 month")))).where(F.col("at") <= last)
    here = lambda column, none: F.coalesce(F.when(F.col("at") == F.col("month"), F.col(column)), F.lit(none)).alias(column)
    return months.select(
        KEY, F.col("at").alias("month"), F.datediff("at", "known_day").alias("days_since_last"), here("days_30", 0),
        here("days_365", 0), F.col("known_articles").alias("articles"), here("spend_365", 0.0), here("buys", False))


def member_monthly_features_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    purchases, members = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("purchases", "members"))
    return member_monthly_features(purchases, members)
