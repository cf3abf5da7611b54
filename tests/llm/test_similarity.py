"""Similar texts and vectors against comparing all pairs."""

import random

import numpy as np
import pytest

from loomgraph.llm import blocks, embedding_dedup, jaccard_join
from loomgraph.llm.embedding_dedup import link_vectors
from loomgraph.llm.jaccard_join import join_similar
from loomgraph.session import stored
from tests.llm.helpers import components, sentence


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().replace(".", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_links_and_classes(spark):
    rng = random.Random(7)
    texts: list[str | None] = []
    for size in (1, 2, 3, 9, 300):
        base = sentence(rng, 150)
        for _ in range(size):
            words = list(base)
            for at in rng.sample(range(150), rng.randrange(6)):
                words[at] = "changed" + str(rng.randrange(999))
            texts.append(" ".join(words))
    texts += [None, "", " . ", "two words", "Two. words", "two", texts[-1], texts[0], " ".join(sentence(rng, 15000))]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for b in range(len(texts)) for a in range(b)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    classes = components(list(range(len(texts))), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r["doc_id"]: r for r in join_similar(docs).collect()}
    assert len(found) == len(texts)
    for number in range(len(texts)):
        assert found[number]["class_id"] == classes[number]
        assert found[number]["n_links"] == sum(number in pair for pair in links)
    assert join_similar(docs.limit(0)).count() == 0


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 64)
    monkeypatch.setattr(embedding_dedup, "UNIT", 64)


def test_vector_links_and_components(spark, small_blocks):
    rng = np.random.default_rng(8)
    rows = []
    for size in (1, 1, 2, 5, 200):
        centre = rng.standard_normal(24)
        rows += [((centre + 0.2 * rng.standard_normal(24)).tolist(), 1 + size % 2) for _ in range(size)]
    rows += [(rng.standard_normal(24).tolist(), 1) for _ in range(300)]
    rows += [(rows[-1][0], 2), (rows[-1][0], None), (None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), ([None] + [1.0] * 23, 1),
             ([float("inf")] * 24, 1), ([], 1), (rows[5][0][:12], 1)]
    usable = [v is not None and g is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v, g in rows]
    links = []
    for b in range(len(rows)):
        for a in range(b):
            (v, g), (w, h) = rows[a], rows[b]
            if usable[a] and usable[b] and g == h and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                    links.append((a, b))
    expected = components(list(range(len(rows))), links)
    table = spark.createDataFrame([(i, v, g, "x") for i, (v, g) in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int, payload string")
    found = {r["vec_id"]: r for r in link_vectors(table).collect()}
    assert len(found) == len(rows)
    right = sum(found[i]["component_id"] == expected[i] and found[i]["n_links"] == sum(i in p for p in links) for i in range(len(rows)))
    assert right >= 0.99 * len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert link_vectors(table.limit(0)).count() == 0


def close_to(rng: np.random.Generator, centre: np.ndarray, cosine: float) -> np.ndarray:
    """A unit vector at that cosine to the unit vector `centre`."""
    away = rng.standard_normal(len(centre))
    away -= away @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away)


def unit(rng: np.random.Generator, size: int = 64) -> np.ndarray:
    vector = rng.standard_normal(size)
    return vector / np.linalg.norm(vector)


def test_linked_groups_of_copies_are_one_component(spark):
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(30):
        centre = unit(rng)
        for middle in (centre, close_to(rng, centre, 0.95)):
            rows += [close_to(rng, middle, 0.9999).tolist() for _ in range(40)]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in link_vectors(table).collect()}
    assert found == {i: (i // 80 * 80, 79) for i in range(len(rows))}


def test_audit_counts_vectors_and_not_links(spark):
    rng = np.random.default_rng(10)
    centre = unit(rng)
    rows = [close_to(rng, centre, 0.99) for _ in range(300)]
    for _ in range(50):
        rows.append(unit(rng))
        rows.append(close_to(rng, rows[-1], 0.94))
    nodes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(rows)], "node long, group long, payload array<double>")
    # The large group is connected and so are 30 of the 50 pairs.
    linked = spark.createDataFrame([(i, 0) for i in range(300)] + [(i, i // 2 * 2) for i in range(300, 360)], "node long, component long")
    assert embedding_dedup._audit(nodes, linked, 0.93) == (pytest.approx(0.9), pytest.approx(0.6))


def test_lone_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(11)
    centre = unit(rng)
    rows = [close_to(rng, centre, 0.99).tolist() for _ in range(3000)]
    for _ in range(3000):
        one = unit(rng)
        rows += [one.tolist(), close_to(rng, one, 0.94).tolist()]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["component_id"] for r in link_vectors(table).collect()}
    assert sum(found[i + 1] == i for i in range(3000, 9000, 2)) >= 0.99 * 3000


def test_pairs_at_the_threshold_are_found_after_all_splits(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 1)
    rng = np.random.default_rng(12)
    one = rng.integers(0, 2**31, (8000, jaccard_join.FUNCTIONS))
    two = np.where(rng.random(one.shape) < jaccard_join.SIMILARITY, one, rng.integers(0, 2**31, one.shape))
    sets = spark.createDataFrame([(2 * i + k, row) for k, part in enumerate((one, two)) for i, row in enumerate(part.tolist())],
                                 "node long, sketch array<int>")
    found = {r["node"] // 2 for r in jaccard_join._candidate_links(stored(sets, "sets")).select("node").distinct().collect()}
    assert len(found) >= 0.988 * len(one)
