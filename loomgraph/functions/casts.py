"""Scalar helpers: casts, date literals, ids and key guards.

All of them build JVM-side column expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_long(col: str | Column) -> Column:
    """64-bit integer cast of a key or line number.

    Fractions truncate toward zero; under ANSI mode (the Spark 4 default)
    malformed or overflowing input raises instead of turning into null.
    """
    return (F.col(col) if isinstance(col, str) else col).cast("long")


def cast_double(col: str | Column) -> Column:
    """Double cast of a measure (money, quantity, rate)."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def date_literal(text: str) -> Column:
    """A DATE literal from ``yyyy-mm-dd`` text; malformed text raises at once."""
    return F.lit(dt.date.fromisoformat(text))


def add_uuid(df: DataFrame, name: str = "transaction_id") -> DataFrame:
    """Append a random version-4 UUID to every row, identical rows included.

    The ids are random, so they are only fixed once the rows are written;
    recomputing the DataFrame draws new ones.
    """
    return df.withColumn(name, F.expr("uuid()"))


def content_key(*cols: str | Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``sep``.

    Nulls become empty text (so the key is never null); dates render as
    ``yyyy-mm-dd`` and integers in decimal.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def require_not_null(df: DataFrame, cols: Iterable[str], what: str = "key") -> DataFrame:
    """Fail the job when any of ``cols`` is null, without an extra pass.

    The check is folded into the projection with ``raise_error``; it fires in
    the task that meets the first offending row.
    """
    out = df
    for c in cols:
        out = out.withColumn(
            c, F.when(F.col(c).isNull(),
                      F.raise_error(F.lit(f"null {what} column {c}"))).otherwise(F.col(c)))
    return out
