"""Gapless numbers within groups, without a task that sees a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str,
                  blocks: int = 256) -> DataFrame:
    """``rows`` with a column ``name`` that counts each group's rows from 0.

    A group is dealt into ``blocks`` by a hash of the ``order`` columns; rows are
    numbered inside their block, behind the counts of the blocks before it.  Rows
    that agree in ``order`` must be alike, or a recomputed task may swap them.
    ``rows`` is read twice, so store it first if it is costly.
    """
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    keys = [*group, "_block"]
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    skipped = (dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
               .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_skipped")))
    return (dealt.join(skipped, keys)
            .withColumn(name, F.col("_skipped") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
            .select(*rows.columns, name))
