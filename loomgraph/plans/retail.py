"""The retail pipeline: CSV exports -> staged catalog tables -> purchase graph.

Graph::

    (Customer)-[PURCHASED]->(Article)-[IS_VARIANT_OF]->(Product)

Staging reads each CSV export with its header row and inferred types and
creates a managed catalog table (``hmArticles``, ``hmCustomers``,
``hmTransactions``); transactions get a random UUID ``transaction_id`` that is
fixed once the table is written.  Staging fails when a table exists, and the
reset fails when one is missing, unless asked otherwise.

The graph load reads the staged tables by name and writes, in order, the
Customer, Article and Product nodes, the IS_VARIANT_OF edges and the
PURCHASED edges.  Purchases are appended by default (one edge per staged row,
no duplicate check: a rerun doubles them) or, with ``merge_mode``, merged by
(customer, article, transaction_id) so that a rerun adds nothing.  Rows
naming unknown customers or articles create nothing and are dropped silently.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.functions.casts import add_uuid
from loomgraph.functions.packing import pack_columns, text_columns, unpack_columns
from loomgraph.graph import GraphStore
from loomgraph.operators.dedup import dedup_by_key
from loomgraph.operators.merge import match_endpoints, match_many, merge_edges, merge_keyed_edges
from loomgraph.operators.projection import filter_min_date, project_columns
from loomgraph.plans.jobs import check_node_keys, upsert_table
from loomgraph.sources.tables import (
    drop_table, save_table, scan_catalog_table, scan_csv, sql_select_all, table_exists,
)

ARTICLES = "hmArticles"
CUSTOMERS = "hmCustomers"
TRANSACTIONS = "hmTransactions"

CUSTOMER = ("node", "Customer", None, None)
ARTICLE = ("node", "Article", None, None)
PRODUCT = ("node", "Product", None, None)
IS_VARIANT_OF = ("edge", "IS_VARIANT_OF", "Article", "Product")
PURCHASED = ("edge", "PURCHASED", "Customer", "Article")

PRODUCT_COLUMNS = ("product_code", "prod_name", "product_type_name", "product_type_no",
                   "product_group_name")
# Demo cut-off of the quick purchase load: transactions on or after this day.
QUICK_DEMO_MIN_DATE = "2020-08-11"
# Rows per written file of a purchase load.
WRITE_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class StagedNames:
    """Catalog names of the three staged tables (optionally database-qualified)."""

    articles: str = ARTICLES
    customers: str = CUSTOMERS
    transactions: str = TRANSACTIONS

    @classmethod
    def in_database(cls, database: str | None) -> "StagedNames":
        if not database:
            return cls()
        return cls(f"{database}.{ARTICLES}", f"{database}.{CUSTOMERS}",
                   f"{database}.{TRANSACTIONS}")


# -- staging -----------------------------------------------------------------

def stage_articles(spark: SparkSession, csv_path: str, name: str = ARTICLES,
                   fmt: str = "parquet", if_exists: str = "error") -> DataFrame:
    """Create ``hmArticles`` from the article export; returns the staged rows.

    Descriptions may hold quoted line breaks, so the (small) article file is
    parsed in multi-line mode.
    """
    save_table(scan_csv(spark, csv_path, multi_line=True), name, fmt, if_exists)
    return sql_select_all(spark, name)


def stage_customers(spark: SparkSession, csv_path: str, name: str = CUSTOMERS,
                    fmt: str = "parquet", if_exists: str = "error") -> DataFrame:
    """Create ``hmCustomers`` from the member export; returns the staged rows."""
    save_table(scan_csv(spark, csv_path), name, fmt, if_exists)
    return sql_select_all(spark, name)


def stage_transactions(spark: SparkSession, csv_path: str, name: str = TRANSACTIONS,
                       fmt: str = "parquet", if_exists: str = "error") -> DataFrame:
    """Create ``hmTransactions`` with a random UUID ``transaction_id`` per row.

    The ids are drawn while the table is written, so reading the table again
    returns the same ids while staging again draws new ones.  Each file is sorted by
    customer, so that it stores the long id of one with several lines about once.
    """
    lines = scan_csv(spark, csv_path).sortWithinPartitions("customer_id")
    save_table(add_uuid(lines, "transaction_id"), name, fmt, if_exists)
    return sql_select_all(spark, name)


def stage_tables(spark: SparkSession, csv_paths: Mapping[str, str],
                 names: StagedNames = StagedNames(), fmt: str = "parquet") -> DataFrame:
    """Stage the three exports; ``csv_paths`` has keys articles, customers,
    transactions.  Returns one row per table: table_name, rows."""
    staged = [
        (ARTICLES, stage_articles(spark, csv_paths["articles"], names.articles, fmt)),
        (CUSTOMERS, stage_customers(spark, csv_paths["customers"], names.customers, fmt)),
        (TRANSACTIONS, stage_transactions(spark, csv_paths["transactions"],
                                          names.transactions, fmt)),
    ]
    frames = [df.groupBy().count().select(F.lit(label).alias("table_name"),
                                          F.col("count").alias("rows"))
              for label, df in staged]
    return reduce(DataFrame.unionByName, frames)


def reset(spark: SparkSession, names: StagedNames = StagedNames(), if_exists: bool = False
          ) -> DataFrame:
    """Drop the three staged tables with their data; graph tables are untouched.

    Returns table_name, existed_before, exists_after.  A missing table fails
    the reset unless ``if_exists``.
    """
    rows = []
    for label, name in ((ARTICLES, names.articles), (CUSTOMERS, names.customers),
                        (TRANSACTIONS, names.transactions)):
        before = table_exists(spark, name)
        drop_table(spark, name, if_exists=if_exists)
        rows.append((label, before, table_exists(spark, name)))
    return spark.createDataFrame(
        rows, "table_name string, existed_before boolean, exists_after boolean")


# -- graph load --------------------------------------------------------------

def _upsert_nodes(store: GraphStore, element: tuple, batch: DataFrame, key: str) -> int:
    check_node_keys(store, element[1], [key])
    superseded, changes = upsert_table(store, element, batch, [key])
    if changes:
        store.commit_many(changes)
    return superseded


def load_customers(store: GraphStore, customers: DataFrame) -> int:
    """Customer nodes keyed by customer_id, every staged column a property.

    Returns how many rows lost their id to another row, as :func:`load_articles` does."""
    return _upsert_nodes(store, CUSTOMER, customers, "customer_id")


def load_articles(store: GraphStore, articles: DataFrame) -> int:
    """Article nodes keyed by article_id, every staged column a property."""
    return _upsert_nodes(store, ARTICLE, articles, "article_id")


def product_rows(articles: DataFrame) -> DataFrame:
    """One row per product_code: the product columns of one whole article row,
    the first by prod_name, product_type_name, product_type_no,
    product_group_name (ascending, nulls first, by code point)."""
    return dedup_by_key(project_columns(articles, PRODUCT_COLUMNS), ["product_code"],
                        order_by=PRODUCT_COLUMNS[1:])


def load_products(store: GraphStore, articles: DataFrame) -> None:
    """Product nodes keyed by product_code, extracted from the article table."""
    _upsert_nodes(store, PRODUCT, product_rows(articles), "product_code")


def _need(store: GraphStore, element: tuple) -> DataFrame:
    df = store.read(element)
    if df is None:
        raise ValueError(f"{element[1]} must be loaded first")
    return df


def variant_rows(store: GraphStore, articles: DataFrame) -> DataFrame:
    """IS_VARIANT_OF edges a merge would add: pairs between existing nodes, once."""
    matched = match_endpoints(articles, [
        (_need(store, ARTICLE), {"article_id": "article_id"}),
        (_need(store, PRODUCT), {"product_code": "product_code"}),
    ])
    edges = matched.select(F.col("article_id").alias("src_article_id"),
                           F.col("product_code").alias("dst_product_code"))
    return merge_edges(store.read(IS_VARIANT_OF), edges, ["src_article_id", "dst_product_code"])


def load_variants(store: GraphStore, articles: DataFrame) -> None:
    """Add missing IS_VARIANT_OF edges from each Article to its Product."""
    store.append(IS_VARIANT_OF, variant_rows(store, articles), skip_empty=True)


def purchase_edges(store: GraphStore, transactions: DataFrame,
                   min_date: str | None = None) -> DataFrame:
    """PURCHASED edge rows for staged transactions whose customer and article exist.

    The optional date filter runs before the endpoint lookups (and reaches
    the scan).
    """
    rows = filter_min_date(transactions, "t_dat", min_date)
    matched = match_many(rows, [
        (_need(store, CUSTOMER), {"customer_id": "customer_id"}),
        (_need(store, ARTICLE), {"article_id": "article_id"}),
    ])
    return matched.select(F.col("customer_id").alias("src_customer_id"),
                          F.col("article_id").alias("dst_article_id"),
                          "transaction_id",
                          F.col("t_dat").alias("transaction_date"), "price")


def spread_by_article(edges: DataFrame) -> DataFrame:
    """Group writes by article while letting adaptive execution split a
    best-selling article over several writers (a rebalance, not a plain
    hash repartition, so one hot key cannot make one huge task).  Ids are
    packed on the way, as they are most of what is moved."""
    ids = text_columns(edges)
    return unpack_columns(pack_columns(edges, ids).hint("rebalance", "dst_article_id"), ids)


def append_purchases(store: GraphStore, transactions: DataFrame,
                     min_date: str | None = None) -> DataFrame:
    """Append one PURCHASED edge per matched staged row (no duplicate check).

    Returns the edges this run added.
    """
    edges = spread_by_article(purchase_edges(store, transactions, min_date))
    before = len(store._parts(PURCHASED))
    store.append(PURCHASED, edges, max_records_per_file=WRITE_BATCH_ROWS)
    return store.read_part(PURCHASED, before)


def merge_purchases(store: GraphStore, transactions: DataFrame,
                    min_date: str | None = None) -> DataFrame:
    """Add PURCHASED edges keyed by (customer, article, transaction_id) only when
    absent; never update a stored edge.  Returns the edges this run added."""
    edges = purchase_edges(store, transactions, min_date)
    ids = text_columns(edges)
    existing = store.read(PURCHASED)
    if existing is not None:
        existing = pack_columns(existing, ids)
    new = merge_keyed_edges(existing, pack_columns(edges, ids),
                            ["src_customer_id", "dst_article_id", "transaction_id"],
                            order_by=["transaction_date", "price"])
    before = len(store._parts(PURCHASED))
    # The merge has dealt the edges by their identity, which is even: they need no other shuffle.
    store.append(PURCHASED, unpack_columns(new, ids), max_records_per_file=WRITE_BATCH_ROWS)
    return store.read_part(PURCHASED, before)


def load_graph(spark: SparkSession, store: GraphStore, names: StagedNames = StagedNames(),
               merge_mode: bool = False, min_date: str | None = None,
               parallelism: int = 3) -> DataFrame:
    """Load the staged tables into the purchase graph; returns stored row counts.

    All nodes first (Customer, Article and Product, written concurrently as
    they are separate tables), then the edges (IS_VARIANT_OF and PURCHASED,
    also concurrently); PURCHASED is appended, or merged when ``merge_mode``.
    """
    from concurrent.futures import ThreadPoolExecutor

    articles = scan_catalog_table(spark, names.articles)
    customers = scan_catalog_table(spark, names.customers)
    transactions = scan_catalog_table(spark, names.transactions)
    purchases = merge_purchases if merge_mode else append_purchases
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda step: step(), [
            lambda: load_customers(store, customers),
            lambda: load_articles(store, articles),
            lambda: load_products(store, articles),
        ]))
        list(pool.map(lambda step: step(), [
            lambda: load_variants(store, articles),
            lambda: purchases(store, transactions, min_date),
        ]))
    return store.counts()
