"""Projections, the optional date filter and write distribution.

Projections are plain ``select``s, so Catalyst prunes the scan to the columns
named and pushes filters to the Parquet or JDBC reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.casts import date_literal


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*names)


def project_expressions(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Evaluate SQL expressions and alias them: ``[(expr, alias), ...]``.

    One input column may feed several outputs (a key that is also the key of
    the other endpoint, for example).
    """
    return df.select(*[F.expr(expr).alias(alias) for expr, alias in columns])


def filter_min_date(df: DataFrame, column: str, min_date: str | None) -> DataFrame:
    """Keep rows with ``column >= min_date`` (inclusive); no-op when no date is given.

    With the filter on, rows whose date is null are dropped; the comparison is
    pushed down to the scan.
    """
    if min_date is None:
        return df
    return df.where(F.col(column) >= date_literal(min_date))


def partition_source(df: DataFrame, number: int | None = None, by: str | None = None) -> DataFrame:
    """Hash-partition a projected source by an output column before it is written.

    ``number=None`` leaves the partition count to adaptive query execution.
    A count of one sends every row through a single writer and is only
    honoured when asked for.
    """
    if by is None and number is None:
        return df
    if by is None:
        return df.repartition(number)
    if number is None:
        return df.repartition(by)
    return df.repartition(number, by)


def repartition_single(df: DataFrame) -> DataFrame:
    """Send every row through one writer (opt-in only: it serialises the write)."""
    return df.repartition(1)


def repartition_by_key(df: DataFrame, keys: Sequence[str], number: int | None = None) -> DataFrame:
    """Send equal keys to the same writer."""
    if number is None:
        return df.repartition(*keys)
    return df.repartition(number, *keys)
