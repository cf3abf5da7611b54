"""Block-wise pair enumeration against a brute-force count."""

import itertools
import random
from collections import Counter
from loomgraph.plans import purchase_reports


def brute(groups):
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] += 1
    return counts


def test_similar_products_do_not_pair_up_all_that_the_largest_buyers_have(spark, monkeypatch):
    rng = random.Random(11)
    baskets = {f"c{c}": set(rng.sample(range(60), 6)) for c in range(40)}
    baskets |= {"shop": set(range(60)), "staff": set(range(50)), "resale": set(range(20, 50))}
    lines = [(c, p * 10) for c, products in baskets.items() for p in products]
    members = spark.createDataFrame([(c,) for c in baskets], "customer_id string")
    articles = spark.createDataFrame([(p * 10, p) for p in range(60)], "article_id long, product_code long")
    purchases = spark.createDataFrame(lines, "customer_id string, article_id long")
    paired, formed = purchase_reports.pair_counts, []

    def noted(items, *args):
        formed.append({r.customer_id for r in items.select("customer_id").distinct().collect()})
        return paired(items, *args)

    monkeypatch.setattr(purchase_reports, "pair_counts", noted)
    tables = purchase_reports.RetailTables(purchases, members, articles, members)
    got = {(r.product_a, r.product_b): (r.common, round(r.jaccard, 9))
           for r in purchase_reports.product_jaccard_pairs(tables).collect()}
    buyers = Counter(p for products in baskets.values() for p in products)
    assert got == {(a, b): (n, round(n / (buyers[a] + buyers[b] - n), 9))
                   for (a, b), n in brute(baskets).items() if n >= 3}
    assert formed == [set(baskets) - {"shop", "staff"}]
