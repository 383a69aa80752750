"""The JSON order feed: typed rows with a real order timestamp, plus rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.calendar import parse_feed_timestamp
from cartwright.sources.files import BROKEN_LINE


def with_order_ts(feed: DataFrame) -> DataFrame:
    """Add ``order_ts`` parsed from the feed's ``order_date`` text (null when unreadable)."""
    return feed.withColumn("order_ts", parse_feed_timestamp("order_date"))


def parse_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into ``(parsed, rejects)``.

    ``parsed`` has order_id, order_ts, order_customer_id, order_status, received_at for every
    row whose order_date reads as a timestamp; ``rejects`` keeps the other rows unchanged,
    lines that were no records (column ``broken_line``, if there is one) included.
    Repeated rows stay repeated.
    """
    staged = with_order_ts(feed)
    if BROKEN_LINE in feed.columns:  # a broken line may still have given some values
        staged = staged.withColumn("order_ts", F.when(F.col(BROKEN_LINE).isNull(), F.col("order_ts")))
    parsed = staged.where(F.col("order_ts").isNotNull()).select(
        "order_id", "order_ts", "order_customer_id", "order_status", "received_at")
    rejects = staged.where(F.col("order_ts").isNull()).select(*feed.columns)
    return parsed, rejects
