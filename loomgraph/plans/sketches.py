"""Bounded-memory summaries of the purchase lines.

* :func:`approx_distinct_buyers` - HyperLogLog sketches per article
  (``hll_sketch_agg``): fixed memory per article whatever its buyer count,
  mergeable across partitions.
* :func:`approx_price_quantiles` - Greenwald-Khanna quantile summaries per
  product group (``percentile_approx``); every answer is a price that occurs.
* :func:`heavy_hitters` - Misra-Gries frequent-item summaries built per
  partition over Arrow batches and merged by summing counters.
* :func:`minhash_similar_pairs` - MinHash signatures with banded
  locality-sensitive hashing to find candidate article pairs, then the exact
  Jaccard index of each candidate.

All take the matched purchase lines (see
:func:`loomgraph.plans.purchase_reports.matched_lines`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.operators.pairs import pairs_within_groups
from loomgraph.plans.purchase_reports import matched_lines, read_tables

# HLL sketch size: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_buyers(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per article."""
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("article_id")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
            .select("article_id", F.hll_sketch_estimate("sketch").cast("double")
                    .alias("buyers_estimate")))


def approx_price_quantiles(lines: DataFrame, articles: DataFrame,
                           rank_error: float = 0.01) -> DataFrame:
    """Median, 90th and 99th percentile of price per product group.

    ``percentile_approx`` keeps a summary whose rank error is at most
    1/accuracy of the group size; accuracy is set ten times tighter than
    ``rank_error``.
    """
    accuracy = int(round(10 / rank_error))
    groups = articles.select("article_id", "product_group_name").dropDuplicates(["article_id"])
    priced = lines.where(F.col("price").isNotNull()).join(groups, "article_id")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("product_group_name")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("product_group_name", "lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of item ids.

    Each batch is counted with pandas and merged into at most ``counters``
    counters by subtracting the (counters+1)-th largest count, which keeps
    the undercount of every item at most n / (counters + 1).  Emits the
    counters plus one row with a null item holding the partition's row count.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(batch)
            summary = summary.add(items.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), -(counters + 1))[-(counters + 1)]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index.astype("int64"),
                            "count": summary.to_numpy(dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})],
                        ignore_index=True).astype({"item": "Int64", "count": "int64"})
    return summarise


def heavy_hitters(lines: DataFrame, share: float = 0.001, counters: int = 20000) -> DataFrame:
    """Articles holding at least ``share`` of all lines, with estimated counts.

    Summed per-partition summaries undercount an article by at most
    T / (counters + 1) in total, so reporting every article whose summed
    count reaches ``share * T - T / (counters + 1)`` misses no heavy hitter;
    the reported estimate adds back half of that bound.
    """
    items = lines.select(F.col("article_id").alias("item"))
    summaries = items.mapInPandas(_misra_gries(counters), "item long, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    total = merged.where(F.col("item").isNull()).select(F.sum("count")).scalar()
    slack = total / (counters + 1)
    return (merged.where(F.col("item").isNotNull()
                         & (F.col("count") >= total * share - slack))
            .select(F.col("item").alias("article_id"),
                    F.round(F.col("count") + slack / 2).cast("long").alias("lines_estimate")))


def _signatures(buyers: DataFrame, hashes: int) -> DataFrame:
    mins = [F.min(F.xxhash64(F.col("customer_id"), F.lit(seed))).alias(f"h{seed}")
            for seed in range(hashes)]
    return buyers.groupBy("article_id").agg(*mins)


def minhash_similar_pairs(lines: DataFrame, min_buyers: int = 5, bands: int = 40,
                          rows_per_band: int = 3, min_jaccard: float = 0.5) -> DataFrame:
    """Article pairs with overlapping buyer sets, found without comparing all pairs.

    Each article gets ``bands * rows_per_band`` MinHash values; articles
    whose values agree on a whole band become candidates (a pair with
    Jaccard J is missed with probability (1 - J^r)^b, about 6e-5 at J = 0.6
    with the defaults).  Candidates sharing a band bucket are paired block by
    block, so a crowded bucket never lands in one task.  Each candidate's
    exact Jaccard index is then computed from the buyer sets and pairs
    reaching ``min_jaccard`` are returned.
    """
    buyers = lines.select("article_id", "customer_id").distinct()
    sizes = buyers.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = buyers.join(sizes.where(F.col("n") >= min_buyers).select("article_id"),
                           "article_id")
    sig = _signatures(eligible, bands * rows_per_band)
    band_cols = [F.xxhash64(*[F.col(f"h{b * rows_per_band + i}") for i in range(rows_per_band)])
                 for b in range(bands)]
    buckets = sig.select("article_id", F.posexplode(F.array(*band_cols)).alias("band", "bucket"))
    candidates = (pairs_within_groups(buckets, ["band", "bucket"], "article_id")
                  .select("item_a", "item_b").distinct())
    common = (candidates
              .join(eligible.select(F.col("article_id").alias("item_a"), "customer_id"), "item_a")
              .join(eligible.select(F.col("article_id").alias("item_b"), "customer_id"),
                    ["item_b", "customer_id"], "left_semi")
              .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("common")))
    jac = (common
           .join(sizes.select(F.col("article_id").alias("item_a"), F.col("n").alias("na")),
                 "item_a")
           .join(sizes.select(F.col("article_id").alias("item_b"), F.col("n").alias("nb")),
                 "item_b")
           .select(F.col("item_a").alias("article_a"), F.col("item_b").alias("article_b"),
                   (F.col("common") / (F.col("na") + F.col("nb") - F.col("common")))
                   .alias("jaccard_estimate")))
    return jac.where(F.col("jaccard_estimate") >= min_jaccard)


def approx_distinct_buyers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers(matched_lines(read_tables(spark, folder)))


def approx_price_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return approx_price_quantiles(matched_lines(t), t.articles)


def heavy_hitter_articles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(matched_lines(read_tables(spark, folder)))


def minhash_similar_articles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return minhash_similar_pairs(matched_lines(read_tables(spark, folder)))
