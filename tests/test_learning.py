"""Learning jobs on purchase lines built here (customers and articles are made up)."""

import datetime as dt
import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loomgraph.plans import forecast
from loomgraph.plans.purchase_reports import RetailTables, read_tables

START = dt.date(2020, 6, 1)


def tables(spark, seed=4, customers=300, days=70):
    rng = random.Random(seed)
    weights = [1.0 / (a + 1) for a in range(40)]
    # Two kinds of made-up customers: frequent buyers and rare buyers.
    activity = {c: (1.0 if rng.random() < 0.3 else 0.05) for c in range(customers)}
    rows = []
    for d in range(days):
        for c in range(customers):
            if rng.random() < 0.08 * activity[c]:
                a = rng.choices(range(40), weights)[0]
                rows.append((START + dt.timedelta(days=d), f"c{c}", 1000 + a, 0.02, 1, None))
    purchases = spark.createDataFrame(
        rows, "t_dat date, customer_id string, article_id long, price double, "
              "sales_channel_id long, ingested_at timestamp_ntz")
    members = spark.createDataFrame(
        [(f"c{c}", None, 1.0, "ACTIVE", "NONE", 20 + c % 50, "p") for c in range(customers)],
        "customer_id string, FN double, Active double, club_member_status string, "
        "fashion_news_frequency string, age long, postal_code string")
    articles = spark.createDataFrame([(1000 + a, f"G{a % 4}", a // 2) for a in range(40)],
                                     "article_id long, product_group_name string, product_code long")
    return RetailTables(purchases, members, articles, None)


def test_demand_forecast_beats_last_week(spark, data_dir, tmp_path):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    got = forecast.article_demand_forecast(t.purchases, t.articles, str(tmp_path / "model"))
    lines = t.purchases.join(t.articles, "article_id", "left_semi").where("t_dat is not null")
    last = lines.agg(F.max("t_dat")).first()[0]
    back = F.datediff(F.lit(last), "t_dat")
    seen = lines.groupBy("article_id").agg(F.count_if(back < 7).alias("actual"), F.count_if(back >= 7).alias("before"),
                                           F.count_if((back >= 7) & (back < 14)).alias("repeated")).where("before > 0")
    rows = seen.join(got, "article_id", "full").collect()
    assert all(r.forecast is not None and r.forecast >= 0 and r.before for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error <= 0.95 * sum(abs(r.repeated - r.actual) for r in rows)
