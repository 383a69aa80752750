"""Reference checks between tables, written as anti joins.

Where the right side is the larger table, it is reduced to its distinct non-null keys before the
join, which collapses hot keys (a walk-in account holding a large share of orders, a best-selling
product) to a single row. Where its key is unique anyway, it is joined as it is: an aggregation
between shuffle and join would keep adaptive execution from splitting a hot key of the left side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _distinct_keys(right: DataFrame, right_key: str) -> DataFrame:
    return right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_key")).distinct()


def unmatched(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              unique: bool = False) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no ``right_key``; left rows with a null key
    are kept (they match nothing). Repeated left rows stay repeated. ``unique`` says that the right
    key hardly repeats; the result is the same either way."""
    keys = right.select(F.col(right_key).alias("_key")) if unique else _distinct_keys(right, right_key)
    return left.join(keys, F.col(left_key) == keys["_key"], "left_anti")


def unknown_reference(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is set but matches no ``right_key`` (dangling references)."""
    return unmatched(left.where(F.col(left_key).isNotNull()), right, left_key, right_key, unique=True)
