"""Serving order lines from supplier stock, oldest orders first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAIR = ["l_partkey", "l_suppkey"]


def allocate_stock(lines: DataFrame, offers: DataFrame, orders: DataFrame) -> DataFrame:
    """``served`` and ``unserved`` quantity of every order line.

    Repeated rows of ``lines`` and ``offers`` count once.  The lines of a part and supplier draw on its stock in order
    of order date (unknown last), order, line number, quantity, price and discount.  Each gets what the lines before it
    left, up to its quantity.  Lines without a stocked pair or a positive quantity get nothing.

    A part in great demand does not make one long task: what earlier days take is summed by day first,
    so only lines of one pair and day are put in order together.
    """
    stock = (offers.distinct().groupBy(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey"))
             .agg(F.sum(F.greatest("ps_availqty", F.lit(0))).alias("stock")))
    days = orders.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.min("o_orderdate").alias("day"))
    dated = (lines.distinct().join(days, "l_orderkey", "left")
             .withColumn("asked", F.greatest("l_quantity", F.lit(0.0))))
    earlier_days = Window.partitionBy(*PAIR).orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = (dated.groupBy(*PAIR, "day").agg(F.sum("asked").alias("asked")).join(stock, PAIR)
            .select(*[F.col(c).alias(f"of_{c}") for c in (*PAIR, "day")],
                    (F.col("stock") - F.coalesce(F.sum("asked").over(earlier_days), F.lit(0.0))).alias("left")))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*PAIR, "day")]
    earlier_lines = (Window.partitionBy(*PAIR, "day")
                     .orderBy("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount")
                     .rowsBetween(Window.unboundedPreceding, -1))
    remaining = F.coalesce("left", F.lit(0.0)) - F.coalesce(F.sum("asked").over(earlier_lines), F.lit(0.0))
    return (dated.join(left, same, "left").withColumn("served", F.greatest(F.least("asked", remaining), F.lit(0.0)))
            .select("l_orderkey", "l_linenumber", *PAIR, "l_quantity", "served", (F.col("asked") - F.col("served")).alias("unserved")))


def order_stock_allocation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines, offers, orders = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("supply_lines", "partsupp", "orders"))
    return allocate_stock(lines, offers, orders)
