"""Passage removal against counting every window in plain Python."""

import hashlib
import random
from collections import Counter

from loomgraph.llm.substring_dedup import remove_repeats
from tests.llm.helpers import sentence

WINDOW = 12


def expected(texts: list[str | None]) -> list[tuple[int, int, str]]:
    parts = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(p[i : i + WINDOW]) for p in parts for i in range(len(p) - WINDOW + 1))
    out = []
    for p in parts:
        gone = [False] * len(p)
        for i in range(len(p) - WINDOW + 1):
            if windows[tuple(p[i : i + WINDOW])] > 1:
                gone[i : i + WINDOW] = [True] * WINDOW
        out.append((len(p), sum(gone), b" ".join(w for w, g in zip(p, gone) if not g).decode()))
    return out


def corpus() -> list[str | None]:
    rng = random.Random(1)
    shared, copied = sentence(rng, 30), " ".join(sentence(rng, 40))
    texts: list[str | None] = [" ".join(sentence(rng, rng.randrange(5, 60))) for _ in range(40)]
    texts += [" ".join(sentence(rng, 9) + shared[i : i + 20] + sentence(rng, 9)) for i in range(8)]
    texts += [copied] * 6 + [copied.replace(" ", "\n", 3), copied + " end", "start\t" + copied]
    texts += [None, "", " \x0b ", "one", " ".join(["again"] * 30), " ".join(["a", "b", "c"] * 9), "café x " * 14]
    texts.append(" ".join(sentence(rng, 9000) + shared))
    return texts


def test_matches_brute_force_on_copies_passages_and_odd_texts(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, key string")
    found = remove_repeats(docs.repartition(5), window=WINDOW, anchor=4).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in found] == expected(texts)
    digests = remove_repeats(docs, window=WINDOW, anchor=4, digest=True).orderBy("doc_id").collect()
    assert [r["kept"] for r in digests] == [hashlib.sha256(k.encode()).hexdigest() for _, _, k in expected(texts)]


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "other words")], "doc_id long, text string")
    found = remove_repeats(docs, window=WINDOW, anchor=4).collect()
    assert sorted((r["n_words"], r["n_removed"]) for r in found) == [(2, 0), (20, 20), (20, 20), (20, 20)]
    assert remove_repeats(docs.limit(0), window=WINDOW, anchor=4).count() == 0
