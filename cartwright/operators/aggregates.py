"""Aggregations that reduce the large fact tables before anything is joined to them.

Order lines are the largest table and one product holds a large share of them, so each report
first reduces lines to one row per order or per product (Spark's partial aggregation combines
rows map-side, so a hot key never reaches one task in bulk) and joins dimensions afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.money import money_sum


def order_totals(items: DataFrame) -> DataFrame:
    """One row per ``order_item_order_id``: ``order_id``, ``item_count`` lines and exact ``total``.

    Repeated line rows count each time; null subtotals are ignored (an all-null order has a
    null total).
    """
    return (items.groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("item_count"),
                 money_sum("order_item_subtotal").alias("total")))


def revenue_by_product(items: DataFrame) -> DataFrame:
    """One row per non-null product id: exact ``revenue`` and ``item_count`` of its lines."""
    return (items.where(F.col("order_item_product_id").isNotNull())
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(money_sum("order_item_subtotal").alias("revenue"),
                 F.count(F.lit(1)).alias("item_count")))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key tuple (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def copies_of(df: DataFrame, keys: list[str], min_copies: int = 2, name: str = "copies") -> DataFrame:
    """Key tuples occurring at least ``min_copies`` times, with their number of rows.

    Grouping treats nulls as equal, so fully null-keyed duplicates are found too.
    """
    return count_by(df, *keys, name=name).where(F.col(name) >= min_copies)
