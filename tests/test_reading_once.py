"""Long jobs read their purchase lines a few times, however many steps follow."""

import datetime as dt
from loomgraph.plans.member_features import member_monthly_features
from loomgraph.plans.purchase_reports import RetailTables

DAY = dt.date(2020, 1, 1)


def counted(spark, rows, schema):
    """The rows, and a counter of how many were read in all."""
    read = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    return spark.createDataFrame(rows, schema).mapInPandas(count, schema), read


def baskets():
    return [(f"c{i % 20}", DAY + dt.timedelta(i % 3), i * 7 % 11) for i in range(200)]


def test_monthly_features_read_the_lines_a_few_times(spark):
    purchases, read = counted(spark, [(*row, 1.0, dt.datetime(2020, 1, 5)) for row in baskets()],
                              "customer_id string, t_dat date, article_id long, price double, ingested_at timestamp_ntz")
    members = spark.createDataFrame([(f"c{i}",) for i in range(20)], "customer_id string")
    later = spark.createDataFrame([("c0", dt.date(2020, 3, 9), 1, 2.0, dt.datetime(2020, 3, 9))], purchases.schema)
    rows = member_monthly_features(purchases.unionByName(later), members).where("customer_id = 'c0'").collect()
    assert read.value <= 2 * 200
    assert sorted((r.month.month, r.days_since_last, r.days_30, r.days_365, r.spend_365, r.buys) for r in rows) == [
        (2, 29, 2, 3, 10.0, False), (3, 58, 0, 3, 10.0, True)]
