"""Components and gapless numbers against plain Python on built rows."""

import random

from loomgraph.operators.components import connected_components
from loomgraph.operators.numbering import number_within


def test_components_of_a_chain_a_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, 1000 + i) for i in range(1, 200)]
    edges += [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)]
    edges += [(7, 7), (9000, 9000), (None, 3), (1, 0), (1, 0)]
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted((x, root(x)) for x in parent)


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_numbers_have_no_gaps_in_a_hot_group(spark):
    rows = [("hot", i % 700) for i in range(2000)] + [("cold", 5), (None, 1), (None, None)]
    numbered = number_within(spark.createDataFrame(rows, "g string, v long"), ["g"], ["v"], "n", blocks=16).collect()
    for group in ("hot", "cold"):
        numbers = sorted(r["n"] for r in numbered if r["g"] == group)
        assert numbers == list(range(len(numbers)))
