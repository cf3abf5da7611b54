"""Quality selection: held-out accuracy, the k-th largest value, and odd rows."""

import random

from loomgraph.llm.quality import kth_largest, select_quality
from tests.llm.helpers import sentence


def test_held_out_documents_and_odd_rows(spark):
    rng, docs, labels, good = random.Random(10), [], [], set()
    for number in range(1500):
        words = sentence(rng, rng.randrange(20, 120))
        if number % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["spamword", "junkword"])
        else:
            good.add(number)
        docs.append((number, " ".join(words), 1.5, "x"))
        if number % 3:  # the others are held out
            labels.append((number, int(number % 8 == 0), int(number % 8 == 0)) if number % 4 == 0 else (number, 1, 0))
    docs += [(2000, None, None, None), (2001, "", None, None), (2001, "", None, None)]
    labels += [(2000, None, 0), (None, 1, 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, weight double, good string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = select_quality(table, marks)
    assert kept.columns == table.columns
    ids = {r["doc_id"] for r in kept.collect()}
    held_out = [n for n in range(1500) if n % 3 == 0]
    assert sum((n in ids) == (n in good) for n in held_out) >= 0.95 * len(held_out)
    assert select_quality(table, marks.limit(0)).count() == len(docs)
    assert select_quality(table.limit(0), marks).count() == 0


def test_kth_largest(spark):
    rng = random.Random(11)
    values = [rng.gauss(0, 1) for _ in range(500)] + [0.5] * 300 + [1e9, -1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 150, 400, len(values)):
        assert kth_largest(table, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]
