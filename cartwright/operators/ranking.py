"""Ranking: top-k overall and dense-rank top-n per group.

``dense_rank_top`` filters a literal bound right above the window, which lets Spark insert a
partial per-group limit before the shuffle (``WindowGroupLimit``): each map task forwards only
the rows at its own top n distinct values per group, so a huge group is cut down before it
reaches the one task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_top(df: DataFrame, partition_by: Sequence[str], order_by: str, n: int,
                   rank_col: str = "rank") -> DataFrame:
    """Rows at the top ``n`` distinct values of ``order_by`` (descending, nulls last) per group.

    Ties share a rank and ranks have no gaps, so a group may yield more than ``n`` rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_by).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order. Spark plans ``orderBy`` + ``limit`` as a
    top-k (``TakeOrderedAndProject``): each task keeps k rows, nothing is fully sorted."""
    return df.orderBy(*order_by).limit(k)
