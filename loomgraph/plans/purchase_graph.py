"""Questions answered over the stored purchase graph.

Inputs are the node and edge tables of a :class:`~loomgraph.graph.GraphStore`
loaded by :mod:`loomgraph.plans.retail`.  Purchase edges are first reduced to
one row per article or customer (partial aggregation happens before the
shuffle, so a best-selling article or a shared store card costs one row per
map task), and only then joined with node tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.graph import GraphStore
from loomgraph.plans.retail import ARTICLE, CUSTOMER, IS_VARIANT_OF, PRODUCT, PURCHASED
from loomgraph.session import compact_writer


def _need(store: GraphStore, element: tuple) -> DataFrame:
    df = store.read(element)
    if df is None:
        raise ValueError(f"the graph has no {element[1]} table")
    return df


def _article_sales(store: GraphStore) -> DataFrame:
    edges = _need(store, PURCHASED)
    return (edges.groupBy(F.col("dst_article_id").alias("article_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("src_customer_id").alias("buyers"),
                 F.sum("price").alias("revenue")))


def top_articles_per_group(store: GraphStore, k: int = 12) -> DataFrame:
    """The ``k`` articles with most PURCHASED edges in each product group
    (ties to the smaller article_id)."""
    lines = (_need(store, PURCHASED).groupBy(F.col("dst_article_id").alias("article_id"))
             .agg(F.count(F.lit(1)).alias("lines")))
    groups = _need(store, ARTICLE).select("article_id", "product_group_name")
    ranked = lines.join(groups, "article_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("product_group_name")
                                    .orderBy(F.desc("lines"), F.asc("article_id"))))
    return (ranked.where(F.col("rank") <= k)
            .select("product_group_name", F.col("rank").cast("int").alias("rank"),
                    "article_id", "lines"))


def article_degree(store: GraphStore) -> DataFrame:
    """Per Article node: incoming PURCHASED edges, distinct buyers, revenue (0s when none)."""
    articles = _need(store, ARTICLE).select("article_id")
    return (articles.join(_article_sales(store), "article_id", "left")
            .select("article_id",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def customer_degree_histogram(store: GraphStore) -> DataFrame:
    """How many Customer nodes have each number of outgoing PURCHASED edges."""
    degree = (_need(store, PURCHASED).groupBy(F.col("src_customer_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("degree")))
    return (_need(store, CUSTOMER).select("customer_id").join(degree, "customer_id", "left")
            .select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
            .groupBy("degree").agg(F.count(F.lit(1)).alias("customers")))


def product_variant_summary(store: GraphStore) -> DataFrame:
    """Per Product: its variant articles, their distinct colours, purchase lines
    and revenue (0 when unsold)."""
    variants = _need(store, IS_VARIANT_OF).select(
        F.col("src_article_id").alias("article_id"), F.col("dst_product_code").alias("product_code"))
    colours = _need(store, ARTICLE).select("article_id", "colour_group_code")
    sales = (_need(store, PURCHASED).groupBy(F.col("dst_article_id").alias("article_id"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    per_product = (variants.join(colours, "article_id", "left")
                   .join(sales, "article_id", "left")
                   .groupBy("product_code")
                   .agg(F.countDistinct("article_id").alias("articles"),
                        F.countDistinct("colour_group_code").alias("colours"),
                        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    return (_need(store, PRODUCT).select("product_code").join(per_product, "product_code", "left")
            .select("product_code",
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
                    F.coalesce("colours", F.lit(0)).cast("long").alias("colours"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def export_graph(store: GraphStore, out_dir: str, max_rows: int = 50_000) -> DataFrame:
    """Write every node label and edge set to its own folder as Parquet files of
    at most ``max_rows`` rows, for bulk import elsewhere.

    Returns name, rows, files and max_file_rows per folder, measured by
    reading the written files back.
    """
    spark = store.spark
    frames = []
    for kind, name, src, dst in store.elements():
        folder = name if kind == "node" else f"{src}-{name}-{dst}"
        path = os.path.join(out_dir, folder)
        (compact_writer(store.read((kind, name, src, dst))).mode("errorifexists")
         .option("maxRecordsPerFile", max_rows).save(path))
        per_file = (spark.read.parquet(path).select(F.input_file_name().alias("file"))
                    .groupBy("file").agg(F.count(F.lit(1)).alias("n")))
        frames.append(per_file.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_file_rows"))
            .select(F.lit(name if kind == "node" else name).alias("name"),
                    "rows", "files", "max_file_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
