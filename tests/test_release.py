"""Released members: rare combinations are hidden, and nothing leads back to an id."""

from collections import Counter

from loomgraph.plans.release import release_members


def test_rare_members_lose_attributes_and_all_lose_their_ids(spark, tmp_path):
    groups = [(12, 34.0, " active", "None"), (4, 31.0, "ACTIVE", "Monthly"), (7, 39.0, "Active ", None), (6, 45.0, "LEFT", None),
              (5, 47.0, None, None), (3, 61.0, "ACTIVE", "NONE"), (8, None, None, None)]
    people = [(f"id{g}-{i}", age, status, news, "z") for g, (n, age, status, news) in enumerate(groups) for i in range(n)]
    members = spark.createDataFrame(people, "customer_id string, age double, club_member_status string, fashion_news_frequency string, postal_code string")
    lines = spark.createDataFrame([("id0-0", None, 1, 0.1, 2)] * 3 + [("id5-0", None, 1, 0.1, 2), (None, None, 1, 0.1, 2)],
                                  "customer_id string, t_dat date, article_id long, price double, sales_channel_id long")
    got = release_members(members, lines, str(tmp_path / "out")).collect()
    assert Counter(tuple(r)[1:5] for r in got) == {
        (30, "ACTIVE", "NONE", 0): 12, (30, "ACTIVE", None, 1): 11, (40, None, None, 2): 11, (None, None, None, 3): 11}
    assert len({r.pseudonym for r in got}) == len(got) and sum(r.lines for r in got) == 4
    sold = spark.read.parquet(str(tmp_path / "out/purchases"))
    assert Counter(r.pseudonym for r in sold.collect()) == {r.pseudonym: r.lines for r in got if r.lines}
    assert not {"customer_id", "postal_code"} & {*sold.columns, *got[0].asDict()}
    again = release_members(members, lines, str(tmp_path / "again"))
    assert not {r.pseudonym for r in again.collect()} & {r.pseudonym for r in got}


def test_too_few_members_are_left_out(spark, tmp_path):
    members = spark.createDataFrame([("a", 30.0, "x", "y")], "customer_id string, age double, club_member_status string, fashion_news_frequency string")
    lines = spark.createDataFrame([], "customer_id string, t_dat date, article_id long, price double, sales_channel_id long")
    assert release_members(members, lines, str(tmp_path / "out")).count() == 0
