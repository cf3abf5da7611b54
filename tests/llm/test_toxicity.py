"""Plain spelling of disguised words, and toxicity scores on held-out texts.

All texts are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from loomgraph.llm.spelling import Speller, count_trigrams
from loomgraph.llm.toxicity import score_toxicity
from tests.llm.helpers import sentence

RUDE = ["blockhead", "nitwit", "dimwit", "scoundrel"]


def disguise(word: str, rng: random.Random) -> str:
    way = rng.randrange(3)
    if way == 0:
        return word.replace("i", "1").replace("o", "0").replace("e", "3")
    if way == 1:
        return " ".join(word)
    return word.replace("i", "iiii").replace("o", "ooo")


def corpus(rng: random.Random, count: int) -> list[tuple[int, str, int]]:
    rows = []
    for i in range(count):
        words, toxic = sentence(rng, 30), i % 4 == 0
        if toxic:
            for word in rng.sample(RUDE, 3):
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(corpus(random.Random(5), 400), "doc_id long, text string, toxic int").cache()


def test_disguised_words_are_spelt_out(texts):
    speller = Speller(count_trigrams(texts))
    rng = random.Random(1)
    written = [[disguise(w, rng) for w in rng.sample(RUDE, 2)] for _ in range(60)]
    restored = speller.restore_texts(pa.array([f"river stone {a} cloud, {b}." for a, b in written])).to_pylist()
    right = [sum(w in text.split() or w + "." in text.split() for w in RUDE) == 2 for text in restored]
    assert np.mean(right) > 0.9


def test_texts_without_disguise_stay_as_they_are(texts):
    speller = Speller(count_trigrams(texts))
    column = pa.array(["river stone, 1984 and 7.5 %\nnorth", "", "a b", "été ---- $$$ !!", "x" * 2, "é1"[:1]])
    assert speller.restore_texts(column).to_pylist() == column.to_pylist()
    odd = pa.array([None, "a" * 5000, "1" * 50 + "a", "a.b.c.d " * 900, "ß4ß", "\x00a4"])
    assert len(speller.restore_texts(odd)) == len(odd)
    assert len(speller.restore_texts(odd.slice(1, 3))) == 3


def test_held_out_and_disguised_texts_are_told_apart(spark, texts):
    rng = random.Random(9)
    unseen = corpus(random.Random(6), 200)
    hidden = [(1000 + i, " ".join(disguise(w, rng) if w in RUDE else w for w in text.split()), toxic) for i, text, toxic in unseen]
    odd = [(5000, None, 0), (5001, "", 0), (5001, "", 0), (5002, "river " * 40000, 0)]
    rows = spark.createDataFrame([*hidden, *odd], texts.schema).unionByName(texts)
    scored = score_toxicity(rows.withColumnRenamed("toxic", "evidence"), texts).where("doc_id >= 1000").collect()
    assert len(scored) == 204
    found = {r["doc_id"]: r["toxicity"] >= 0.5 for r in scored}
    assert np.mean([found[i] == bool(toxic) for i, _, toxic in hidden]) > 0.97
    assert not any(found[i] for i, _, _ in odd)


def test_no_rows_no_labels_and_one_label_only(spark, texts):
    assert score_toxicity(texts.limit(0), texts).count() == 0
    for labels in (texts.limit(0), texts.where("toxic = 1"), texts.selectExpr("doc_id", "cast(null as int) as toxic")):
        assert {r["toxicity"] for r in score_toxicity(texts.drop("toxic"), labels).collect()} == {0.0}
