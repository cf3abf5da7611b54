"""The corpus pipeline on the smallest tables: every stage takes effect."""

import os
import random

import corpus_pipeline
from loomgraph.session import stored
from tests.llm.helpers import sentence


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == columns
            assert 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before


def test_one_of_each_by_rows_not_ids(spark):
    rng = random.Random(12)
    shared, alone, other = (" ".join(sentence(rng, 40)) for _ in range(3))
    rows = [(1, shared, "a"), (2, shared, "a"), (2, alone, "a"), (3, other, "a"), (3, other, "a"), (3, other, "b"),
            (4, None, "a"), (4, None, "a"), (5, "", "a"), (6, "...", "a"), (None, shared, "a"), (7, shared + " more", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, document string")
    kept = corpus_pipeline.keep_one_of_each(spark, table, "")
    assert kept.columns == table.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert got == sorted([(None, shared), (2, alone), (3, other), (4, None), (5, ""), (6, "...")], key=str)
    assert corpus_pipeline.keep_one_of_each(spark, table.limit(0), "").count() == 0
