"""Even ranges of a column, so that a table can be extracted in parallel.

A read that is split into equal steps between two bounds is slow where values are
crowded, and its first task also gets the nulls.  Here quantiles of the column set the cuts, a frequent value
has a range of its own, and so do nulls.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ranges of a column, besides the one for nulls, at most.
RANGES = 16
#: Split column of each warehouse table.
WAREHOUSE_SPLITS = {
    "customer": "c_nationkey", "orders": "o_custkey", "lineitem": "l_orderkey", "partsupp": "ps_partkey",
    "part": "p_partkey", "supplier": "s_nationkey", "nation": "n_regionkey", "region": "r_regionkey",
}


def _literal(value) -> str:
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP '{value}'"
    return f"DATE '{value}'" if isinstance(value, datetime.date) else str(value)


def even_ranges(df: DataFrame, column: str, ranges: int = RANGES) -> list[str]:
    """SQL conditions on a number or date column, of which every row of ``df`` meets exactly one.

    So does any other value, however small or large.  The last condition takes the nulls.  The others are at most
    ``ranges``; each holds up to two of ``ranges`` equal shares of the rows, or rows of one value.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(column, shares, 100_000)).first()[0] or []
    # The cut before, and whether the range after it starts with its value.
    conditions, before = [], ""
    for cut in sorted(set(cuts)):
        value = _literal(cut)
        conditions.append(f"{before}{column} < {value}")
        if cuts.count(cut) > 1:  # so frequent that several cuts fall on it
            conditions.append(f"{column} = {value}")
            before = f"{column} > {value} AND "
        else:
            before = f"{column} >= {value} AND "
    conditions.append(before.removesuffix(" AND ") or f"{column} IS NOT NULL")
    return [*conditions, f"{column} IS NULL"]


def count_ranges(df: DataFrame, conditions: list[str]) -> DataFrame:
    """``condition`` and ``rows``, how many rows of ``df`` meet it, counted in one pass."""
    counts = df.agg(*[F.count_if(F.expr(c)).alias(f"c{i}") for i, c in enumerate(conditions)])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("condition"), F.col(f"c{i}").alias("rows"))
                                            for i, c in enumerate(conditions)])))


def read_ranges(spark: SparkSession, url: str, table: str, conditions: list[str],
                properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table, read by one task for each condition."""
    return spark.read.jdbc(url, table, predicates=conditions, properties=dict(properties or {}))


def warehouse_ranges_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of every warehouse table, with their numbers of rows."""
    frames = []
    for name, column in WAREHOUSE_SPLITS.items():
        keys = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(column)
        frames.append(count_ranges(keys, even_ranges(keys, column))
                      .select(F.lit(name).alias("table_name"), F.lit(column).alias("split_column"), "condition", "rows"))
    return reduce(DataFrame.unionByName, frames)
