"""Benchmark search: edited items are found, other texts are not."""

import random

import numpy as np

from loomgraph.llm.decontamination import edit_distances, find_benchmark
from tests.llm.helpers import sentence


def edit(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
    return words


def test_finds_items_with_edits_and_nothing_else(spark):
    rng = random.Random(6)
    items = [sentence(rng, rng.randrange(12, 60)) for _ in range(60)]
    docs, want = [], set()
    for number, item in enumerate(items):
        changed = edit(rng, item, int(0.15 * len(item)))
        docs.append((number, " ".join(sentence(rng, 40) + changed + sentence(rng, 25)).upper() + "!", "x"))
        want.add((number, number))
        docs.append((1000 + number, " ".join(sentence(rng, 50) + item[: len(item) // 3]), "x"))
    docs += [(2000, None, "x"), (2001, "", "x"), (2002, " ".join(items[0]), "x"), (2002, " ".join(items[0]), "x"),
             (2003, " ".join(sentence(rng, 20000) + items[1]), "x")]
    want |= {(2002, 0), (2003, 1)}
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "too short")],
                                  "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    found = find_benchmark(table, bench)
    assert found.count() == len(docs)
    got = {(r["doc_id"], r["item_id"]) for r in found.selectExpr("doc_id", "inline(leaks)").collect()}
    assert got <= want and len(got) >= 0.97 * len(want)
    assert find_benchmark(table, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_edit_distance_takes_the_best_stretch():
    region = np.array([9, 9, 1, 2, 4, 5, 9])
    assert edit_distances([np.array([1, 2, 3, 4, 5]), np.array([7, 8])], [region, region]).tolist() == [1, 2]


def plain_distance(item: list[int], region: list[int]) -> int:
    row = [0] * (len(region) + 1)
    for number, word in enumerate(item, 1):
        last, row = row, [number]
        for place, other in enumerate(region):
            row.append(min(last[place] + (word != other), last[place + 1] + 1, row[-1] + 1))
    return min(row)


def test_edit_distances_of_many_pairs_equal_those_of_each():
    rng = random.Random(8)
    pairs = [([rng.randrange(1, 6) for _ in range(rng.randrange(1, 30))], [rng.randrange(1, 6) for _ in range(rng.randrange(40))])
             for _ in range(300)]
    got = edit_distances([np.array(i, dtype=np.uint64) for i, _ in pairs], [np.array(r, dtype=np.uint64) for _, r in pairs])
    assert got.tolist() == [plain_distance(i, r) for i, r in pairs]


def test_short_items_are_found_unchanged(spark):
    bench = spark.createDataFrame([(1, "Green river stone"), (2, "omega"), (3, "...")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a green river, stone cold"), (2, "green river"), (3, "green stone river omega"), (4, "...")],
                                 "doc_id long, text string")
    found = find_benchmark(docs, bench).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2)}


def test_many_items_with_a_common_opening(spark):
    rng = random.Random(9)
    opening = sentence(rng, 8)
    items = [opening + sentence(rng, rng.randrange(10, 40)) for _ in range(200)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    text = " ".join(" ".join(opening + sentence(rng, 12)) for _ in range(200)) + " " + " ".join(items[7])
    found = find_benchmark(spark.createDataFrame([(1, text)], "doc_id long, text string"), bench)
    assert [r["item_id"] for r in found.selectExpr("inline(leaks)").collect()] == [7]
