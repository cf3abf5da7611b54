"""Rendezvous shards: balance, stability and gapless slots."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from loomgraph.llm.sharding import assign_shards, rendezvous_shard


def test_slots_sizes_and_growth(spark):
    texts = ["same"] * 900 + [f"text é {i}" for i in range(2000)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(3, "same", 7)] * 2 + [(None, "x", 7)],
                                 "doc_id long, text string, shard int")
    rows = assign_shards(docs, 10).collect()
    assert len(rows) == len(texts) + 3
    for shard in range(10):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 200
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {10}
    for r in rows:
        if r["doc_id"] is not None:
            data = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert assign_shards(docs.limit(0)).count() == 0


def test_weights_set_the_shares(spark):
    shards = spark.range(20000).select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).collect()
    assert abs(Counter(r["s"] for r in shards)[1] / 20000 - 0.75) < 0.02
