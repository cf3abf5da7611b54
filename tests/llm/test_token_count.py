"""Token counts against greedy longest match on strings."""

import random

from loomgraph.llm.token_count import WORD_START, count_tokens

PIECES = ["▁", "▁a", "▁ab", "▁abcd", "b", "bc", "bcda", "cd", "d", "dab", "é", "été", "abab", "▁ba"]


def greedy(text: str | None) -> int:
    vocabulary, count = {p.encode() for p in PIECES}, 0
    for word in (text or "").encode().split():
        rest = WORD_START.encode() + word
        while rest:
            size = next((n for n in range(len(rest), 1, -1) if rest[:n] in vocabulary), 1)
            rest, count = rest[size:], count + 1
    return count


def test_counts_match_greedy_pieces(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabbcd ét\n中") for _ in range(rng.randrange(80))) for _ in range(400)]
    texts += [None, "", "  ", "abcd" * 4000, "▁ab ▁", "a" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, [p.encode() for p in PIECES]).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [greedy(t) for t in texts]
    assert count_tokens(docs.limit(0), [b"a"]).count() == 0
