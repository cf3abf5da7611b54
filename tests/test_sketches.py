"""Sketches against exact answers on rows built here (ids are made up)."""

import itertools
import math
import random

from loomgraph.plans import sketches


def lines_frame(spark, pairs):
    return spark.createDataFrame([(c, a, p) for c, a, p in pairs],
                                 "customer_id string, article_id long, price double")


def test_distinct_buyers_within_five_percent(spark):
    rng = random.Random(3)
    rows = [(f"c{rng.randint(0, 40000)}", 1, 1.0) for _ in range(60000)]
    rows += [(f"c{i}", 2, 1.0) for i in range(7)] + [("c1", 2, 1.0), (None, 2, 1.0)]
    df = lines_frame(spark, rows)
    est = {r.article_id: r.buyers_estimate for r in sketches.approx_distinct_buyers(df).collect()}
    exact = {a: len({c for c, x, _ in rows if x == a and c is not None}) for a in (1, 2)}
    for a in exact:
        assert abs(est[a] - exact[a]) <= 0.05 * exact[a]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    rows = [("c", 7, 1.0)] * 3000 + [("c", 8, 1.0)] * 120
    rows += [("c", rng.randint(100, 100000), 1.0) for _ in range(40000)]
    df = lines_frame(spark, rows).repartition(6)
    got = {r.article_id: r.lines_estimate
           for r in sketches.heavy_hitters(df, share=0.001, counters=2000).collect()}
    counts = {}
    for _, a, _ in rows:
        counts[a] = counts.get(a, 0) + 1
    total = len(rows)
    assert {a for a, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[a] >= 0.0005 * total for a in got)
    assert all(abs(got[a] - counts[a]) <= total / 2001 for a in got)


def test_price_quantiles_are_occurring_prices_near_the_rank(spark):
    rng = random.Random(9)
    prices = [round(rng.uniform(-0.01, 0.09), 4) for _ in range(5000)] + [0.0] * 20
    rows = [(f"c{i}", i % 3, p) for i, p in enumerate(prices)] + [("x", 0, None)]
    articles = spark.createDataFrame([(0, "A"), (1, "A"), (2, "B"), (2, "B")],
                                     "article_id long, product_group_name string")
    out = sketches.approx_price_quantiles(lines_frame(spark, rows), articles).collect()
    for r in out:
        group = sorted(p for c, a, p in rows if p is not None and (a < 2) == (r.product_group_name == "A"))
        assert r.lines == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(group))) for k in ranks) <= 0.01 * len(group)


def test_minhash_finds_similar_pairs_and_rejects_dissimilar(spark):
    rng = random.Random(11)
    sets = {}
    base = [f"u{i}" for i in range(40)]
    sets[1] = set(base)
    sets[2] = set(base[:34]) | {f"v{i}" for i in range(3)}          # J about 0.79
    sets[3] = set(base[:26]) | {f"w{i}" for i in range(10)}         # J about 0.52
    for a in range(10, 60):
        sets[a] = {f"r{rng.randint(0, 5000)}" for _ in range(30)}   # unrelated
    rows = [(c, a, 1.0) for a, s in sets.items() for c in s]
    got = {(r.article_a, r.article_b): r.jaccard_estimate
           for r in sketches.minhash_similar_pairs(lines_frame(spark, rows), min_jaccard=0.45).collect()}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for a, b in itertools.combinations(sorted(sets), 2)}
    assert {p for p, j in exact.items() if j >= 0.6} <= set(got)
    assert all(exact[p] >= 0.3 and abs(got[p] - exact[p]) <= 0.1 for p in got)
