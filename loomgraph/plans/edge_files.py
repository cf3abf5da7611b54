"""PURCHASED edges in files that a look-up of one customer or one article can mostly skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.plans.purchase_reports import matched_lines, read_tables
from loomgraph.session import scratch_path, stored
from loomgraph.sources.tables import describe_files, write_for_lookups

ENDS = ["customer_id", "article_id"]


def store_edges_for_lookups(edges: DataFrame, path: str, max_rows: int = 50_000) -> DataFrame:
    """Write the edges; returns one row per file, with its rows and the range of each end.

    Read an end's edges with a plain filter: ``spark.read.parquet(path).where("article_id = 7")``."""
    write_for_lookups(edges, path, *ENDS, max_rows=max_rows)
    return describe_files(edges.sparkSession.read.parquet(path), ENDS)


def purchase_edge_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines = matched_lines(read_tables(spark, folder))
    edges = stored(lines.select(*ENDS, F.col("t_dat").alias("transaction_date"), "price"), "edges")
    return store_edges_for_lookups(edges, scratch_path(spark, "edge-files"))
