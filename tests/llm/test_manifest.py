"""Manifests against trees built by recursion over small tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loomgraph.llm import manifest
from loomgraph.llm.manifest import fold, path_text, prove_rows, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[str]]:
    """Root of the digests and each one's siblings up to it."""
    proofs, places = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(places):
            first = place - place % 8
            proofs[leaf] += "".join(d for i, d in enumerate(digests[first : first + 8]) if first + i != place)
        digests = [sha("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
        places = [place // 8 for place in places]
    return digests[0], proofs


def expected(rows):
    leaf = [sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows]
    langs = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots, out = [], []
    for lang in langs:
        mine = sorted((r[0] if r[0] is not None else -1, leaf[i]) for i, r in enumerate(rows) if r[1] == lang)
        subroot, proofs = tree([d for _, d in mine])
        subroots.append(subroot)
        out.append([(d, subroot, p) for (_, d), p in zip(mine, proofs)])
    root, upper = tree(subroots)
    return sorted((d, s, root, p + u) for group, u in zip(out, upper) for d, s, p in group)


@pytest.mark.parametrize("levels", [1, 4])
def test_matches_recursion(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    sizes = {None: 1, "": 8, "de": 9, "en": 130, "é": 64, "fr": 65, "z": 2, "zz": 1, "y": 3, "x": 2}
    rows = [(i * 10 + len(lang or ""), lang, f"text {i} é") for lang, size in sizes.items() for i in range(size)]
    rows += [(5, "en", "twice"), (5, "en", "twice"), (5, "en", None), (None, "en", "x"), (7, "en", ""), (8, "en", "long " * 50000)]
    table = spark.createDataFrame(rows, "id long, lang string, digest string").repartition(7)
    named = table.withColumn("leaf", row_digest(["id", "lang", "digest"]))
    proven = prove_rows(named, "lang", ["id"], "leaf")
    found = proven.select("leaf", "subroot", "root", path_text("path"), fold("leaf", "path").alias("folded"),
                          fold(F.sha2("leaf", 256), "path").alias("changed")).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r["folded"] == r["root"] != r["changed"] for r in found)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "d" * 64)], "id long, lang string, leaf string")
    row = prove_rows(one, "lang", ["id"], "leaf").first()
    assert (row["subroot"], row["root"], row["path"]) == ("d" * 64, "d" * 64, [])
    assert prove_rows(one.limit(0), "lang", ["id"], "leaf").count() == 0
