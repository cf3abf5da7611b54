"""Keeping one whole row per key.

``row_number() == 1`` over a window partitioned by the key lets Spark insert a
per-partition group limit before the shuffle, so a hot key is cut down to one
row per input partition before it moves; the survivor is chosen by the total
row order of :mod:`loomgraph.functions.ordering`, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.functions.ordering import row_order

_RN = "__row_in_key"


def _keep(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool) -> DataFrame:
    order = row_order(df, order_by=order_by, exclude=keys, last=last)
    if not order:
        return df.dropDuplicates(list(keys))
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first in the order ``order_by`` then every other column."""
    return _keep(df, keys, order_by, last=False)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the last in the order ``order_by`` then every other column."""
    return _keep(df, keys, order_by, last=True)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Extract a dimension from a wide table: one whole row per key, the first in row order."""
    return keep_first(df, keys, order_by)
