"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept.  ``run`` writes
every stage's result as Parquet under the shared checkpoint folder and reads it back for
the next, so a lost executor never sends the work back to the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm.decontamination import find_benchmark
from loomgraph.llm.jaccard_join import join_similar
from loomgraph.llm.packing import pack, tokenize_pieces
from loomgraph.llm.quality import select_quality
from loomgraph.llm.secret_scan import scan_secrets
from loomgraph.operators.dedup import dedup_by_key
from loomgraph.session import broadcast_if_small, stored

#: Stands in the text where a secret was.
REDACTED = "[secret]"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality selection rejects."""
    return select_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Rows with the same id and text are one document, of which one row stays.  Other texts
    under the id of a copy stay, and so do null texts and texts without words.
    """
    document = F.struct("doc_id", F.xxhash64("text"))
    found = (join_similar(docs.select(document.alias("document"), "text"), "document")
             .groupBy("document").agg(F.count("*").alias("rows"), F.min("class_id").alias("kept")))
    found = stored(found.where("rows > 1 or document != kept"), "copies")
    match = lambda rows: document.eqNullSafe(rows["document"])
    others = broadcast_if_small(found)
    rest = docs.join(others, match(others), "left_anti")
    repeated = found.where("rows > 1 and document = kept")
    if repeated.isEmpty():
        return rest
    repeated = broadcast_if_small(repeated)
    return rest.union(dedup_by_key(docs.join(repeated, match(repeated), "left_semi"), ["doc_id", "text"]))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    searched = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return searched.where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts and count their characters anew."""
    changed = scan_secrets(docs, redact=REDACTED)
    counted = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", counted).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(tokenize_pieces(docs, path), "pieces"))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
