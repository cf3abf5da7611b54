"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of target texts and one of the whole
corpus, give every document the log of its importance weight: how much likelier
it is as a target text than as a corpus text.  Gumbel noise on that weight and a
cut at the k-th largest value draw k documents in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import words as W
from loomgraph.session import stored

BUCKET_BITS = 20
#: Labelled documents that the target model and the cut are fitted on, at most.
LABELLED_ROWS = 50_000
#: Counts by which rare n-grams are drawn towards equal likelihood.
PRIOR = 5.0
#: n-grams whose likelihoods differ less than two-fold are no evidence.
LEAST_RATIO = np.log(2.0)
#: Standard deviations by which labelled documents must confirm evidence against a text.
SURPRISE = 5.0
#: Weights are taken to this power, so that noise only decides between near equals.
SHARPNESS = 10.0


def ngram_buckets(column: pa.Array, bits: int = BUCKET_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of all words and of what stands between two words, such as
    punctuation and line ends."""
    words = W.split_plain(column)
    owner, single = words.runs(1)
    between = np.flatnonzero(owner[1:] == owner[:-1])
    gaps = W.mix(W.hash_spans(words.data, words.ends[between], words.starts[between + 1]) + np.uint64(1))
    return (np.concatenate([owner, owner[between]]),
            (np.concatenate([single, gaps]) >> np.uint64(64 - bits)).astype(np.int64))


@dataclass(frozen=True)
class Model:
    """Log likelihood ratio of each bucket, and the weight from which a document is good."""

    ratios: np.ndarray
    least: float = 0.0

    def weigh(self, column: pa.Array) -> np.ndarray:
        text, bucket = ngram_buckets(column, int(np.log2(len(self.ratios))))
        return np.bincount(text, weights=self.ratios[bucket], minlength=len(column))


def fit(docs: DataFrame, labels: DataFrame, bits: int = BUCKET_BITS, labelled_rows: int = LABELLED_ROWS) -> Model:
    """Count the n-grams of all documents and of the labelled good ones (quality 1,
    not toxic), and choose the weight that tells good and other labelled documents apart.

    An n-gram that is rarer in target texts than in the corpus only speaks against a
    document if labelled documents confirm it: else a text with many unlabelled
    copies would speak against itself.  All n-grams count towards the totals.  Those seen
    fewer than `PRIOR` times are then left out: with the prior, their likelihoods never differ
    two-fold.

    Labels with a null are ignored.  Without any good label nothing is rejected.
    """
    sample = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min(F.expr("quality = 1 and toxic = 0")).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << bits), dtype=np.int64)
        for batch in W.slices(batches):
            text, bucket = ngram_buckets(batch["text"], bits)
            good = batch["good"].cast(pa.int8()).fill_null(2).to_numpy()[text]
            for row, part in zip(total, (bucket, bucket[good == 1], bucket[good == 0])):
                np.add.at(row, part, 1)
        seen = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(c) for c in (seen, *total[:, seen])], ["bucket", "raw", "target", "other"])

    # One row per bucket at most: the table is as large for any corpus.
    table = stored(marked.mapInArrow(count, "bucket bigint, raw bigint, target bigint, other bigint").groupBy("bucket")
                   .agg(*[F.sum(c).alias(c) for c in ("raw", "target", "other")]), "ngrams")
    all_raw, all_target, all_other = table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("raw", "target", "other")]).first()
    counts = table.where(f"raw >= {PRIOR}").toArrow()
    bucket, raw, target, other = (counts[c].to_numpy() for c in ("bucket", "raw", "target", "other"))
    ratios = np.zeros(1 << bits)
    if all_target:
        expected = raw * (all_target / all_raw)
        ratio = np.log((target + PRIOR) / (expected + PRIOR))
        chance = (target + other) * (all_other / (all_target + all_other))
        confirmed = other - chance > SURPRISE * np.sqrt(chance)
        ratios[bucket] = np.where((np.abs(ratio) < LEAST_RATIO) | ((ratio < 0) & ~confirmed), 0.0, ratio)
    weights = _weigh(marked.where("good is not null"), Model(ratios)).select("good", "weight").toPandas()
    return Model(ratios, _best_cut(weights["weight"].to_numpy(), weights["good"].to_numpy(dtype=bool)))


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight at which the shares of good documents kept and others rejected are largest."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    gain = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    last = np.append(weights[1:] != weights[:-1], False)  # equal weights stay together
    if not last.any():
        return -np.inf
    best = int(np.argmax(np.where(last, gain, -np.inf)))
    return float((weights[best] + weights[best + 1]) / 2) if gain[best] > 0 else -np.inf


def _weigh(docs: DataFrame, model: Model) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            yield batch.append_column("weight", pa.array(model.weigh(batch["text"])))

    return docs.mapInArrow(run, docs.selectExpr("*", "0D as weight").schema)


def _draw(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with `weight` and `drawn`, the sharpened weight with its document's Gumbel noise."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("draw"), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return _weigh(docs, model).withColumn("drawn", F.col("weight") * SHARPNESS - F.log(-F.log(uniform)))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column without nulls, by counting ever narrower bins.
    Only counts of bins go to the driver."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        if not low < low + width < high:
            break
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = (values.where(F.col(column).between(low, high)).groupBy(part.alias("bin"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                 .orderBy(F.desc("bin")).collect())
        for row in found:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents drawn, with all their columns.

    As many are drawn as have a weight that marks good documents.  Null and empty
    texts weigh nothing for or against them.  Rows with equal id and text are drawn
    or left together.
    """
    model = fit(docs, labels)
    drawn = stored(_draw(docs.select("doc_id", "text"), model).select("weight", "drawn"), "drawn")
    number = drawn.where(F.col("weight") >= model.least).count()
    if not number:
        return docs.limit(0)
    least = kth_largest(drawn, "drawn", number)
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    kept = _draw(docs.withColumnsRenamed(names), model).where(F.col("drawn") >= least).drop("weight", "drawn")
    return kept.withColumnsRenamed({v: k for k, v in names.items()}).select(docs.columns)


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and weights of the documents that the quality selection keeps."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels)
    drawn = stored(_draw(docs.select("doc_id", "text"), model).drop("text"), "drawn")
    number = drawn.where(F.col("weight") >= model.least).count()
    return drawn.where(F.col("drawn") >= kth_largest(drawn, "drawn", number)) if number else drawn.limit(0)
