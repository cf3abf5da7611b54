"""Packing: the plan fills few sequences and the tokens are the tokenizer's own."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loomgraph.llm.bin_plan import make_plan
from loomgraph.llm.packing import pack, tokenize_pieces


@pytest.mark.parametrize("count", [0, 1, 7, 200, 20000])
def test_plan_places_every_piece_in_few_sequences(count):
    rng = random.Random(count)
    lengths = Counter(min(1024, int(rng.lognormvariate(5, 1.3)) + 1) for _ in range(count))
    plan = make_plan(lengths, 1024)
    filled = Counter()
    for length, number in lengths.items():
        for sequence in plan.lookup(np.full(number, length), np.arange(number)).tolist():
            filled[sequence] += length
    total = sum(n * c for n, c in lengths.items())
    assert sum(filled.values()) == total and max(filled.values(), default=0) <= 1024
    assert len(filled) == plan.sequences <= 1.02 * total / 1024 + 2


def test_pieces_and_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(9)
    texts = [None, "", "It's  the DOG'S\ttail", "naïve“q” 12'34 ''s 'll'd", "ẞ İ ΣΑΣ é <|endoftext|>x", "no\x1cbreak here"]
    texts += [" ".join(rng.choice(["Word", "ÉTÉ!", "x1", "don't", "..."]) for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(6, texts[6], 1)], "doc_id long, text string, length int")
    pieces = tokenize_pieces(docs, path, capacity=128, with_ids=True)
    rows = pack(pieces, capacity=128).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for number, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [found[number][p] for p in range(len(found[number]))]
        assert [i for p in parts for i in p["ids"]] == ids
        assert [(p["start"], p["length"]) for p in parts] == [(s, len(ids[s : s + 128])) for s in range(0, len(ids), 128)]
        assert parts[0]["ids_crc32"] == zlib.crc32(np.array(ids[:128], dtype="<u4").tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert pack(tokenize_pieces(docs.limit(0), path)).count() == 0
