"""Ordering helpers: global top-k and top-k within groups.

Both are a ``row_number`` filtered to ``<= k``. For the grouped form Spark inserts
a partial per-task group limit before the shuffle, so only ``k`` rows per group and
task travel even when one group holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based ``rank``.

    Planned as a take-ordered: every task keeps its own ``k`` best rows and only
    those are merged, so the work does not grow with ``k`` times the input.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
