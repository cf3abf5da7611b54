"""One agreed record per product, from articles that disagree on product-level columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGREED = ("prod_name", "product_type_name", "product_group_name")


def _cleaned(column: str):
    """Runs of white space, non-breaking included, as one blank; none at the ends."""
    return F.trim(F.regexp_replace(column, r"(?U)\s+", " "))


def product_golden_records(articles: DataFrame) -> DataFrame:
    """One row per product with the name, type and group that most of its articles hold.

    Texts that differ in case or white space only are one value, written as most articles
    write it; ties go to the smaller text.  ``product_type_no`` is the most common number
    among the articles of the chosen type.  ``conflicts`` counts the texts on which the
    articles disagree.  Repeated rows of an article count once.
    """
    votes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _cleaned(c).alias("text")) for c in AGREED])).alias("vote")
    values = (articles.dropDuplicates(["article_id"]).select("product_code", "product_type_no", votes)
              .groupBy("product_code", "vote.column", F.lower("vote.text").alias("value"))
              .agg(F.count(F.lit(1)).alias("n"), F.mode("vote.text", True).alias("text"),
                   F.mode("product_type_no", True).alias("number")))
    ranked = F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value", "text", "number"))
    chosen = (values.groupBy("product_code", "column")
              .agg(F.min(ranked).alias("best"), F.sum("n").alias("articles"), F.count("value").alias("values")))
    of = lambda column, field: F.max(F.when(F.col("column") == column, F.col(f"best.{field}")))
    return chosen.groupBy("product_code").agg(
        F.max("articles").alias("articles"), of("prod_name", "text").alias("prod_name"),
        of("product_type_name", "number").alias("product_type_no"),
        of("product_type_name", "text").alias("product_type_name"),
        of("product_group_name", "text").alias("product_group_name"),
        F.count_if(F.col("values") > 1).cast("int").alias("conflicts"))


def product_golden_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_golden_records(spark.read.parquet(f"{folder.rstrip('/')}/articles.parquet"))
