"""The deterministic row order used to break ties.

When several rows compete for one key, the winner must not depend on file or
partition order.  Rows are ordered by the caller's ``order_by`` columns first,
then by every remaining column in schema order, each ascending with nulls
first.  "First" is the smallest row in that order and "last" the largest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_order(df: DataFrame, order_by: Sequence[str] = (), exclude: Sequence[str] = (),
              last: bool = False) -> list[Column]:
    """Sort expressions over the whole row; ``last=True`` reverses them."""
    skip = set(exclude) | set(order_by)
    names = list(order_by) + [c for c in df.columns if c not in skip]
    if last:
        return [F.col(c).desc_nulls_last() for c in names]
    return [F.col(c).asc_nulls_first() for c in names]
