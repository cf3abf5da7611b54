"""Ids are packed without loss, and long rows are matched with their nodes without being shuffled."""

import uuid
from loomgraph.operators.merge import match_endpoints, match_many
from loomgraph.plans.retail import spread_by_article

# Made up for the test.
TEXTS = ["", "a", "ab", "AB", "abc", "0f" * 32, "ab\n", "é", "a-b", "\x01ab", str(uuid.UUID(int=7)),
         str(uuid.UUID(int=7)).replace("-", ""), str(uuid.UUID(int=7)) + "\n", str(uuid.UUID(int=10)).upper(), None]


def test_many_rows_match_as_few_do(spark):
    rows = spark.createDataFrame([(c, a, i) for i, (c, a) in enumerate(
        [("0a", 1), ("0a", 1), ("0b", 1), ("0a", 9), (None, 1), ("0a", None), ("x", 2), ("X", 2)])], "c string, a int, n int")
    people = spark.createDataFrame([("0a",), ("0a",), ("x",), (None,)], "id string")
    things = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    lookups = [(people, {"c": "id"}), (things, {"a": "id"})]
    expected = sorted(r.n for r in match_endpoints(rows, lookups).collect())
    assert expected == [0, 1, 6]
    for few in (0, 3, 100):
        matched = match_many(rows, lookups, few)
        assert matched.columns == rows.columns
        assert sorted(r.n for r in matched.collect()) == expected


def test_edges_are_spread_with_packed_ids(spark):
    edges = spark.createDataFrame([("0f" * 32, i % 3, str(uuid.UUID(int=i))) for i in range(9)],
                                  "src_customer_id string, dst_article_id int, transaction_id string")
    spread = spread_by_article(edges)
    assert sorted(spread.collect()) == sorted(edges.collect())
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan[plan.index("RebalancePartitions"):]
