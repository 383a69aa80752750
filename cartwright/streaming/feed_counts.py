"""How many records the order feed has delivered for each order day, counted while they arrive.

Spark keeps one row of state for each day, so nothing has to expire: a record counts for its day
however late its file comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.calendar import utc_date
from cartwright.sources.feed import parse_order_feed
from cartwright.streaming.order_feed import order_feed_stream, started
from cartwright.streaming.snapshots import read_snapshot, write_snapshot

COUNTS_TABLE = "order_day date, on_time long, late long"


def feed_counts(feed: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Records for each UTC order day, those received more than ``max_delay_hours`` after the order apart.

    Records whose order date can't be read are left out. ``feed`` may be a stream.
    """
    parsed, _ = parse_order_feed(feed)
    late = F.coalesce(F.unix_micros("received_at") - F.unix_micros("order_ts") > int(max_delay_hours * 3_600_000_000), F.lit(False))
    return parsed.groupBy(utc_date("order_ts").alias("order_day")).agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))


def read_feed_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts as of the last finished batch. Empty before the first."""
    return read_snapshot(spark, target, COUNTS_TABLE)


def start_feed_counts(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None,
                      max_delay_hours: float = 24) -> StreamingQuery:
    """Start keeping the counts in the folder ``target`` up to date with the JSON files under ``source``.

    The settings are those of :func:`~cartwright.streaming.order_status.start_order_status`.
    """
    counts = feed_counts(order_feed_stream(spark, source, max_files_per_trigger), max_delay_hours)
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda table, batch: write_snapshot(table, target, batch))
    return started(writer, checkpoint, available_now, processing_time)


def update_feed_counts(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       max_delay_hours: float = 24) -> DataFrame:
    """Count every feed file that has arrived, then stop; returns the counts."""
    start_feed_counts(spark, source, target, checkpoint, max_files_per_trigger=max_files_per_trigger,
                      max_delay_hours=max_delay_hours).awaitTermination()
    return read_feed_counts(spark, target)
