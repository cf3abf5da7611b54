"""Rendezvous hashing: records go to the shard that draws their highest score.

Every (record key, shard) pair has a fixed pseudo-random score, scaled by the shard's
weight.  A new shard only takes the records for which it draws the highest score, and
a removed one only gives up its own: no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.operators.numbering import number_within
from loomgraph.session import stored

SHARDS = 40


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard for a record key, in proportion to positive weights.

    Scores are -weight / ln(u) for u uniform in (0, 1); equal scores go to the higher
    number.  A null key is a key like any other.
    """
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"] if scores else F.lit(None).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, `size` in bytes (UTF-8 text and 16 more), `text_crc32`,
    `shard`, `slot` (its place in the shard, from 0 without gaps) and `grown_shard` (its
    shard if there were one more).

    A null text counts as empty.  Repeated rows share a shard and get slots of
    their own.  Only these small columns are shuffled, never texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col(id_col), [1.0] * (shards + 1)).alias("grown_shard")), "shards")
    return number_within(placed, ["shard"], [id_col, "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write whole documents as Parquet, one folder `shard=N` for each shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for forty shards and for one more."""
    return (assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
